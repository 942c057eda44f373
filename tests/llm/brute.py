"""Plain single-process versions of the corpus operators, to compare small results with."""

from __future__ import annotations

import hashlib
import re

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def leaks(text: str | None, items: list[tuple[object, str | None]]) -> tuple[int, int, list[str]]:
    """Words of a text, words inside benchmark windows, and the items found."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = re.findall(pattern, (text or "").translate(LOWER))
    hit, found = set(), set()
    for item, passage in items:
        own = re.findall(pattern, (passage or "").translate(LOWER))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def components(docs: dict[int, str | None]) -> dict[int, int]:
    """The smallest id that each document reaches over links of similar shingle sets."""
    sets = {i: shingles(t) for i, t in docs.items()}
    at = {i: i for i in docs}

    def root(i: int) -> int:
        while at[i] != i:
            i = at[i]
        return i

    lists: dict[tuple, list[int]] = {}
    for i, s in sorted(sets.items()):
        near = {j for x in s for j in lists.get(x, ())}
        for j in near:
            if 100 * len(s & sets[j]) >= 75 * len(s | sets[j]):
                a, b = sorted((root(i), root(j)))
                at[b] = a
        for x in s:
            lists.setdefault(x, []).append(i)
    return {i: root(i) for i in docs}


def without_repeats(docs: dict[int, str | None], size: int = 100) -> dict[int, tuple]:
    """Bytes, removed bytes, removed runs and the digest of what is left of each document."""
    seen: set[bytes] = set()
    out = {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1):
            piece = data[at : at + size]
            if piece in seen:
                gone[at : at + size] = b"\x01" * size
            seen.add(piece)
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))), sha(left))
    return out


def secrets(text: str | None) -> tuple[int, int, int, str]:
    """Secrets of each base kind and the digest of their places."""
    text = text or ""
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    found = [
        (m.start(), k, kind, m.end())
        for k, (kind, (pattern, group, least)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text, re.ASCII)
        if len(m.group(group)) >= least
    ]
    places = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    n = [sum(f[2] == kind for f in found) for kind in kinds]
    return (*n, sha(places))
