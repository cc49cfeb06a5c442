"""Pack documents into fixed-length token sequences along a space-filling curve.

Every document becomes token ids and a point: its words, hashed to signed
buckets, are projected to four dimensions and cut to a grid.  The point's
position on a Hilbert curve is the document's key.  Documents are range-sorted
by that key, so texts with similar words meet, and each slice of the curve is
cut into sequences one after another.  Only the last sequence of a slice can be
short; it is divided into lengths that are powers of two, which need no
padding.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.workspace import materialize

AXES, AXIS_BITS = 4, 8
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Byte-level vocabularies write these bytes as the characters of the same number, and the others, in order, as those from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class _Remembered(dict):
    """A dict that computes what it lacks."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class Encoder:
    """Token ids of whole texts, encoding each distinct word once.

    For byte-level tokenizers that lower-case, drop white space and split words
    into runs of letters, digits and marks.  A text's ids are then those of its
    words in order.  A lower-case word of letters is a single run and goes
    straight to the merge rules; so does one followed by ASCII marks, whose ids
    follow.  All others pass the whole tokenizer.  At most ``limit`` words are
    remembered.
    """

    def __init__(self, path: str, limit: int = 900_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.limit, self.known = Tokenizer.from_file(path), limit, _Remembered(self._word)
        self.model = self.tokenizer.model

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        letters = stem.decode("utf-8")
        if letters.isalpha() and letters == letters.lower() and unicodedata.is_normalized("NFC", letters):
            run = self.model.tokenize(stem.decode("latin-1").translate(BYTE_CHARACTERS))
            ids = struct.pack(f"<{len(run)}I", *[t.id for t in run])
            return ids + self.known[word[len(stem):]] if len(stem) < len(word) else ids
        encoded = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False)
        return struct.pack(f"<{len(encoded.ids)}I", *encoded.ids)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        data = (text or "").encode("utf-8", "replace")
        # "<|" may open one of the tokenizer's special tokens, which are matched before letters are lower-cased.
        words = (data if b"<|" in data else data.lower()).split()
        if len(self.known) > self.limit:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """A worker process's encoder; its words serve all tasks that run there."""
    return Encoder(path)


def hilbert_key(point: list[int], bits: int = AXIS_BITS) -> int:
    """The position of a grid point on the Hilbert curve through the grid (Skilling's transform)."""
    x, n = list(point), len(point)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            if x[i] & q:
                x[0] ^= p
            else:
                t = (x[0] ^ x[i]) & p
                x[0] ^= t
                x[i] ^= t
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t, q = 0, 1 << (bits - 1)
    while q > 1:
        if x[-1] & q:
            t ^= q - 1
        q >>= 1
    key = 0
    for b in range(bits - 1, -1, -1):
        for value in x:
            key = key << 1 | ((value ^ t) >> b & 1)
    return key


def curve_key(ids: np.ndarray, projection: np.ndarray) -> int:
    """The Hilbert key of a document: its ids, counted in hashed buckets and projected to a few axes."""
    counts = np.bincount(ids % len(projection), minlength=len(projection)).astype(float)
    point = np.sqrt(counts) @ projection / max(1.0, np.sqrt(counts.sum()))
    grid = np.clip((np.tanh(point) + 1) * (1 << (AXIS_BITS - 1)), 0, (1 << AXIS_BITS) - 1)
    return hilbert_key(grid.astype(int).tolist())


def tokenized(docs: DataFrame, tokenizer: str, *, end_id: int, doc_id: str = "doc_id", text: str = "text",
              buckets: int = 1024) -> DataFrame:
    """``doc_id``, ``place`` (its key on the curve) and the binary ``ids`` of each whole text, ``end_id`` last."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection = encoder_of(tokenizer), np.random.default_rng(0).normal(size=(buckets, AXES))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(t) + end for t in part.column(1).to_pylist()]
                places = [curve_key(np.frombuffer(data, dtype="<u4"), projection) for data in ids]
                # Ids below 65,536 travel as two bytes.
                small = [np.frombuffer(data, dtype="<u4").astype("<u2").tobytes() if encoder.tokenizer.get_vocab_size() <= 1 << 16
                         else data for data in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(places, pa.int64()), pa.array([len(d) // 4 for d in ids], pa.int64()),
                                                  pa.array(small, pa.binary())], ["doc_id", "place", "doc_tokens", "ids"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(
        of, "doc_id long, place long, doc_tokens long, ids binary")


def _pieces(docs: Iterator[tuple], length: int, first: int) -> Iterator[tuple]:
    """Cut a stream of (doc_id, ids) into full sequences; the rest into sequences of power-of-two lengths."""
    sequence, used, waiting = first, 0, []
    for doc, ids in docs:
        start = 0
        while start < len(ids):
            part = min(length - used, len(ids) - start)
            waiting.append((doc, start, ids[start:start + part], len(ids), used))
            start, used = start + part, used + part
            if used == length:
                yield from ((d, s, p, n, sequence, at) for d, s, p, n, at in waiting)
                sequence, used, waiting = sequence + 1, 0, []
    room = 0
    for doc, start, ids, n, _ in waiting:
        while len(ids):
            if not room:
                size = room = 1 << (used.bit_length() - 1)
                used -= size
            part = min(room, len(ids))
            yield doc, start, ids[:part], n, sequence, size - room
            start, ids, room = start + part, ids[part:], room - part
            sequence += not room


def pack(docs: DataFrame, tokenizer: str, *, length: int = 4096, end_id: int = 2, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    ``doc_id``; ``start`` and ``length`` of the piece in its document's ids;
    ``ids`` (little-endian 32-bit); ``doc_tokens``; ``sequence_id``; ``offset``
    in the sequence.  A document is its text's ids and ``end_id``; a NULL or
    empty text is that id alone.  Each row of ``docs`` is packed once, also if
    it repeats another.
    """
    tokens = materialize(tokenized(docs, tokenizer, end_id=end_id, doc_id=doc_id, text=text), "tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc, n, data in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2)), strict=True):
                    yield doc, np.frombuffer(data, dtype="<u2" if len(data) == 2 * n else "<u4").astype("<u4")

        waiting = []
        for piece in _pieces(rows(), length, TaskContext.get().partitionId() << 40):
            waiting.append(piece)
            if len(waiting) == 2000:
                yield batch_of(waiting)
                waiting = []
        yield batch_of(waiting)

    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        column = lambda k: pa.array([p[k] for p in pieces], pa.int64())
        return pa.RecordBatch.from_arrays([column(0), column(1), pa.array([len(p[2]) for p in pieces], pa.int64()),
                                           pa.array([p[2].tobytes() for p in pieces], pa.binary()),
                                           column(3), column(4), column(5)], names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    order = ["place", "doc_id", "doc_tokens", "ids"]
    return (tokens.repartitionByRange("place", "doc_id").sortWithinPartitions(*order).select("doc_id", "doc_tokens", "ids")
            .mapInArrow(cut, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)))
