"""Encode and decode texts as the pieces of a published vocabulary.

The vocabulary is compiled into a weighted transducer: the normaliser turns spaces into the
piece separator, each piece is an arc from its characters to its number, and a character
without a piece falls back to the arcs of its bytes. A text is encoded by the path of least
weight. In a unigram vocabulary an arc weighs its piece's negative score. In a merge
vocabulary (BPE) arcs weigh nothing, but two arcs may only follow each other when merging
their joined text would part it at the same place; exactly one path is then left, the one
that merging finds.

Separators only start pieces, so a text's words are composed with the transducer one by one,
and a task remembers the words it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.inputs import read_table
from classlens.llm.words import chunks

SEPARATOR = "▁"
#: Words a task remembers at most, twice over.
REMEMBERED = 300_000

UNIGRAM, BPE = 1, 2
_NORMAL, _BYTE = (1, 4), 6


class _Words(dict):
    """The numbers of words encoded lately; ``older`` holds those from before."""

    def __init__(self, transducer: Transducer, older: dict[str, bytes]):
        super().__init__()
        self.transducer, self.older = transducer, older

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.transducer.encode_word(word)
        self[word] = found
        return found


class Transducer:
    """The compiled vocabulary. ``pieces`` lists text, score and type of each number."""

    def __init__(self, pieces: list[tuple[str, float, int]], kind: int, prefix: bool = True):
        self.pieces, self.kind, self.prefix = pieces, kind, prefix
        self.arcs = {p: i for i, (p, _, t) in enumerate(pieces) if t in _NORMAL}
        self.bytes = {int(p[1:-1], 16): i for i, (p, _, t) in enumerate(pieces) if t == _BYTE}
        self.unknown = next((i for i, (_, _, t) in enumerate(pieces) if t == 2), 0)
        self.longest = max(map(len, self.arcs), default=1)
        #: For each start of two characters, how long its pieces are, longest first.
        starts: dict[str, set[int]] = {}
        for p in self.arcs:
            if len(p) > 1:
                starts.setdefault(p[:2], {1}).add(len(p))
        self.lengths = {start: tuple(sorted(n, reverse=True)) for start, n in starts.items()}
        self.out = [
            bytes([int(p[1:-1], 16)]) if t == _BYTE else
            p.replace(SEPARATOR, " ").encode() if t in _NORMAL else b""
            for p, _, t in pieces
        ]
        self.fits: dict[str, dict[str, bool]] = {}
        self.recent = _Words(self, {})
        if any(SEPARATOR in p.lstrip(SEPARATOR) for p in self.arcs):
            raise ValueError("pieces with a separator after a character are not supported")

    def __reduce__(self):
        return compiled, (tuple(self.pieces), self.kind, self.prefix)

    def _merged(self, text: str) -> list[str]:
        """The parts that merging leaves: always the best-scored pair, the first of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = self.arcs.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.pieces[piece][1] > best):
                    best, at = self.pieces[piece][1], i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: str, after: str) -> bool:
        """Whether merging parts the joined text into just these two (or this one)."""
        fit = self._merged(before + after) == ([before, after] if before else [after])
        self.fits.setdefault(before, {})[after] = fit
        return fit

    def _merge_path(self, word: str) -> list[str]:
        """The path of a merge vocabulary, trying the longest piece first. Every start of a
        word has one path, so a place that leads nowhere is never tried again."""
        arcs, lengths, fits, n = self.arcs, self.lengths, self.fits, len(word)
        path: list[str] = []
        dead: set[int] = set()
        before, at = "", 0
        while at < n:
            known = fits.get(before, _NOTHING)
            for length in lengths.get(word[at : at + 2], _ONE):
                end = at + length
                part = word[at:end]
                if end <= n and end not in dead and (length == 1 or part in arcs):
                    fit = known.get(part)
                    if fit is None:
                        fit = self._may_follow(before, part)
                    if fit:
                        path.append(part)
                        before, at = part, end
                        break
            else:
                if not path:
                    return self._merged(word)
                dead.add(at)
                at -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _light_path(self, word: str) -> list[str]:
        """The path of least weight in a unigram vocabulary."""
        worst = min((s for _, s, t in self.pieces if t in _NORMAL), default=0.0) - 10.0
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                piece = self.arcs.get(word[start:end])
                if piece is not None or end - start == 1:
                    score = worst if piece is None else self.pieces[piece][1]
                    ways.append((best[start][0] - score, start))
            best.append(min(ways))
        path, end = [], len(word)
        while end:
            start = best[end][1]
            path.append(word[start:end])
            end = start
        return path[::-1]

    def encode_word(self, word: str) -> bytes:
        """The numbers of one word, separators included."""
        numbers: list[int] = []
        for part in self._merge_path(word) if self.kind == BPE else self._light_path(word):
            piece = self.arcs.get(part)
            if piece is not None:
                numbers.append(piece)
            elif self.bytes:
                numbers += [self.bytes[b] for b in part.encode()]
            else:
                numbers.append(self.unknown)
        return np.array(numbers, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The numbers of a text's pieces, as 32-bit integers."""
        if not text:
            return b""
        if len(self.recent) > REMEMBERED:
            self.recent = _Words(self, dict(self.recent))
            if sum(map(len, self.fits.values())) > 4 * REMEMBERED:
                self.fits = {}
        text = ((" " if self.prefix else "") + text).replace(SEPARATOR, " ").replace(" ", SEPARATOR)
        return b"".join(map(self.recent.__getitem__, _WORD.findall(text)))

    def decode(self, numbers: np.ndarray) -> str:
        """The text of a run of numbers, without the space put before it."""
        data = b"".join(map(self.out.__getitem__, numbers.tolist()))
        return data[self.prefix and data[:1] == b" ":].decode(errors="replace")


_ONE = (1,)
_NOTHING: dict[str, bool] = {}
_WORD = re.compile(f"{SEPARATOR}*[^{SEPARATOR}]+|{SEPARATOR}+")
_compiled: dict[int, Transducer] = {}


def compiled(pieces: tuple, kind: int, prefix: bool) -> Transducer:
    """The transducer of a vocabulary, compiled once in each worker process."""
    key = hash((pieces, kind, prefix))
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Transducer(list(pieces), kind, prefix)
    return _compiled[key]


def load(path: str) -> Transducer:
    """Read a SentencePiece model file whose normaliser keeps characters as they are."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError("only vocabularies that keep characters and spaces are supported")
    return Transducer([(p.piece, p.score, p.type) for p in model.pieces],
                      model.trainer_spec.model_type, rules.add_dummy_prefix)


def encode_documents(documents: DataFrame, transducer: Transducer) -> DataFrame:
    """The pieces of each document and the text they decode to.

    Returns ``doc_id``, ``n_pieces``, ``pieces`` and ``decoded``, one row per input row. A
    null or empty text has no pieces. The decoded text equals the original, but that the
    separator character comes back as a space.
    """
    shared = documents.sparkSession.sparkContext.broadcast(transducer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in chunks(batches):
            runs = [own.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = [0, *accumulate(len(r) // 4 for r in runs)]
            pieces = np.frombuffer(b"".join(runs), np.int32)
            decoded = [own.decode(pieces[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces)),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_pieces", "pieces", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_pieces long, pieces array<int>, decoded string")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The pieces of every document of ``documents``; ``model`` is a vocabulary file, by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, data_dir, "documents"), load(path))
