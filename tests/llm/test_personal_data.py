"""Personal data found from anchors, against plain patterns. All data is made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from classlens.llm.personal_data import (
    BASE_KINDS,
    KINDS,
    _automaton,
    find_personal_data,
    find_spans,
    mask_personal_data,
    personal_spans,
)
from tests.llm.brute import sha

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    worth = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(w - 9 if w > 9 else w for w in worth) % 10 == 0


def holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plain(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text) if holds(kind, m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_kinds_equal_plain_patterns():
    draw, anchors, n = random.Random(3), _automaton(), 0
    alphabets = ["a1@.+ ", "0123456789 -", "01.2 5", "+1234 ().-5", "ab@.-é", "@a.b/:1+", "aé12.3@+ -٣"]
    for _ in range(20_000):
        text = "".join(draw.choices(draw.choice(alphabets), k=draw.randrange(45)))
        found = [(KINDS[k], a, b) for a, k, b in find_spans(text, anchors)]
        assert [f for f in found if f[0] in BASE_KINDS] == plain(text), text
        n += len(found)
    assert n > 500


@pytest.mark.parametrize("text,kind,found", [
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC", "iban", "DE89 3704 0044 0532 0130 00"),
    ("to GB82WEST12345698765432, thanks", "iban", "GB82WEST12345698765432"),
    ("to GB82WEST12345698765433, thanks", "iban", None),
    ("see ftp://joe:pw1@host.org:21/x", "login", "ftp://joe:pw1@host.org:21"),
    ("see https://host.org/a:b@c", "login", None),
    ("Account no. 12345678 is closed", "account", "12345678"),
    ("Passport: X1234567", "account", "X1234567"),
    ("accounts 12345678", "account", None),
])
def test_boundaries_of_accounts_and_logins(text, kind, found):
    spans = [text[a:b] for a, k, b in find_spans(text, _automaton()) if KINDS[k] == kind]
    assert spans == ([found] if found else [])


@pytest.mark.parametrize("piece", ["a.b", "1", "1.", "+1 ", "a@", "@", "://a", "account ", " ", "0"])
def test_time_grows_in_step_with_very_long_texts(piece):
    anchors = _automaton()
    began = time.process_time()
    find_spans("account " + piece * (2_000_000 // len(piece)), anchors)
    assert time.process_time() - began < 20


def test_odd_rows_and_masks(spark):
    rows = [(1, "mail a.b@c.org now", "x"), (1, "mail a.b@c.org now", "x"), (None, "1.2.3.4", None),
            (3, None, "y"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, findings string")
    found = {(r.doc_id, tuple(map(tuple, r.findings))) for r in find_personal_data(docs).collect()}
    assert found == {(1, (("email", 5, 14),)), (None, (("ip", 0, 7),)), (3, ()), (4, ())}
    masked = mask_personal_data(docs)
    assert masked.schema == docs.schema
    assert sorted(map(str, (r.text for r in masked.collect()))) == [
        "", "None", "[ip]", "mail [email] now", "mail [email] now"]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_counts_and_digests_of_places(spark, tmp_path):
    texts = {1: "a@b.org 4111 1111 1111 1111 or +39 02 1234567, IBAN DE89370400440532013000", 2: None,
             3: "10.0.0.1 and 10.0.0.256 and x@y.z.com"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for r in personal_spans(spark, str(tmp_path)).collect():
        base = plain(texts[r.doc_id] or "")
        listed = [":".join(map(str, f)) for f in base]
        assert [r[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(f[0] == kind for f in base) for kind in BASE_KINDS]
        assert r.base_sha256 == sha(",".join(listed))
        assert [s for s in r.spans.split(",") if s.split(":")[0] in BASE_KINDS] == listed or not base
