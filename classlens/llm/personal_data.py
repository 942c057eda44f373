"""Find personal data by expanding from anchors.

One pass of an Aho-Corasick automaton over a text finds the places where personal data can
be: at-signs, URL schemes, plus signs before digits, digits, and words that announce an
account. A parser for each kind then reads outwards from the anchor to the boundaries of the
candidate and validates it. A parser never reads again what it has already read, so the time
a text takes grows in step with its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.inputs import read_table
from classlens.llm.words import chunks

#: Kinds in the order in which findings at one place are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login", "account")

#: Words after which an account or identity number may stand.
CUES = (
    "account", "acct", "iban", "ssn", "social security", "passport", "tax id", "customer id",
    "konto", "compte", "cuenta", "conto",
)
#: Length of an IBAN by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26,
    "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15,
    "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
}

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9])+")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+(?::[0-9]+)?")
_NUMBER = re.compile(r"(?i:\x20*+(?:number|no|nr|num)\b\.?)?\x20*+[:#=]?\x20*+"
                     r"([A-Z]{0,3}[0-9](?:[\x20/-]?[0-9]){5,})")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("at", 1))
    found.add_word("://", ("scheme", 3))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
        found.add_word("+" + digit, ("plus", 2))
    for cue in CUES:
        for written in {cue, cue.capitalize(), cue.title(), cue.upper()}:
            found.add_word(written, ("cue", len(written)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def _iban_end(text: str, start: int) -> int | None:
    """Where the IBAN that starts at ``start`` ends, if there is one with right check digits."""
    match = _IBAN.match(text, start, start + 2 * max(IBAN_LENGTHS.values()))
    left = IBAN_LENGTHS[text[start : start + 2]]
    if not match:
        return None
    at = start
    while left and at < match.end():
        left -= text[at] != " "
        at += 1
    if left or text[at : at + 1].isalnum():
        return None
    plain = text[start:at].replace(" ", "")
    return at if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else None


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Findings of one text as (start, index of the kind, end), in order."""
    found: list[tuple[int, int, int]] = []

    def add(kind: str, start: int, end: int) -> None:
        found.append((start, KINDS.index(kind), end))

    # How far emails, dotted numbers and grouped digits have been read.
    mail = dotted = grouped = 0
    for last, (anchor, size) in anchors.iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= dotted:
                match = _DOTTED.match(text, at)
                dotted = match.end()
                parts = match.group().split(".")
                begin = at
                for i in range(0, len(parts) - 3, 4):
                    end = begin + sum(map(len, parts[i : i + 4])) + 3
                    if all(len(p) <= 3 and int(p or 0) <= 255
                           for p in (part.lstrip("0") for part in parts[i : i + 4])):
                        add("ip", begin, end)
                    begin = end + 1
            if at >= grouped:
                match = _GROUPED.match(text, at)
                grouped = match.end()
                if match.end() - at >= 12:
                    digits = _NOT_DIGIT.sub("", match.group())
                    if 12 <= len(digits) <= 19 and _luhn(digits):
                        add("card", at, match.end())
                if text[max(at - 2, 0) : at] in IBAN_LENGTHS and (
                        at == 2 or not text[at - 3].isalnum()):
                    end = _iban_end(text, at - 2)
                    if end:
                        add("iban", at - 2, end)
        elif anchor == "at":
            match = _DOMAIN.match(text, at + 1)
            before = text[mail:at]
            name = len(before) - len(before.rstrip(_LOCAL_CHARS))
            if match and name:
                add("email", at - name, match.end())
                mail = match.end()
            else:
                mail = at + 1
        elif anchor == "plus":
            match = _PHONE.match(text, at)
            if match and 9 <= len(_NOT_DIGIT.sub("", match.group())) <= 15:
                add("phone", at, match.end())
        elif anchor == "scheme":
            match = _LOGIN.match(text, last + 1)
            scheme = text[max(at - 12, 0) : at]
            letters = len(scheme) - len(scheme.rstrip(_LOCAL_CHARS[:62]))
            if match and letters:
                add("login", at - letters, match.end())
        elif not text[max(at - 1, 0) : at].isalnum() and not text[last + 1 : last + 2].isalnum():
            match = _NUMBER.match(text, last + 1)
            if match:
                add("account", match.start(1), match.end())
    return sorted(set(found))


FINDINGS = "array<struct<kind: string, start: int, end: int>>"
_ARROW_FINDINGS = pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _automaton()
    for batch in chunks(batches):
        found = [
            [{"kind": KINDS[kind], "start": start, "end": end}
             for start, kind, end in find_spans(text, anchors)] if text else []
            for text in batch.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, _ARROW_FINDINGS)],
            names=["doc_id", "findings"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in each document: ``doc_id`` and ``findings``.

    Each finding has its ``kind``, ``start`` and ``end`` (code points, end exclusive); they are
    ordered by start, then as ``KINDS`` lists them. There is one row per input row, repeated
    rows and null ids included; null and empty texts have no findings, and an empty table
    gives an empty result. Other columns are not read. Texts of any length are read whole, each
    in one piece.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_scan, f"doc_id long, findings {FINDINGS}")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _automaton()
    for batch in chunks(batches):
        texts = []
        for text in batch.column("text").to_pylist():
            pieces, at = [], 0
            for start, kind, end in find_spans(text, anchors) if text else []:
                if start >= at:
                    pieces += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            texts.append("".join([*pieces, text[at:]]) if pieces else text)
        i = batch.schema.get_field_index("text")
        yield batch.set_column(i, "text", pa.array(texts, batch.schema.field(i).type))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each finding replaced by its kind in brackets.

    Overlapping findings become one mark, named after the first. All other columns stay as
    they are, ``n_chars`` among them.
    """
    return documents.mapInArrow(_mask, documents.schema)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: how much personal data of each base kind it holds, the
    digest of its places, and all places as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    kinds = F.col("findings.kind")
    counts = [(F.size("findings") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
