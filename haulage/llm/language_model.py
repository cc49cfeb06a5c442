"""Score texts with a backoff n-gram model of any number of training texts.

The model is a weighted automaton.  A state is a context of up to ``order - 1``
words.  A word that followed the context in training has an arc with its
probability; any other word takes the failure arc, which costs the context's
backoff weight and drops the oldest word.  Both weights follow from counts:
``p(w | h) = (n(hw) + PRIOR * p(w | h')) / (n(h) + PRIOR)``, where ``h'`` is
``h`` without its oldest word, so a failure arc weighs ``PRIOR / (n(h) + PRIOR)``.

Every n-gram of the training texts counts, however rare it is, so the automaton
grows with them and no machine holds all of it.  Texts are cut into slices.  A
slice sends each of its distinct n-grams once to the range of hashes that the
n-gram falls into; there the counts of all slices meet, and the sums go back.
From them a slice builds the part of the automaton that its own texts can
reach, and walks its texts through it from left to right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many occurrences of a context the next shorter context's prediction weighs.
PRIOR = 100.0
#: Ends every text; a newline, which no word equals.
END = np.uint64(xxhash.xxh64_intdigest(b"\n")).view(np.int64)


def token_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased, and of a newline, which no word equals, for the end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(b"\n")
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, cut after ``size`` tokens, with all their tokens and each text's number of tokens."""
    for batch in batches:
        start, held, tokens = 0, 0, []
        for at, text in enumerate(batch.column(column), 1):
            tokens.append(token_hashes(text.as_py()))
            held += len(tokens[-1])
            if held >= size or at == len(batch):
                yield batch.slice(start, at - start), np.concatenate(tokens), np.array([len(t) for t in tokens])
                start, held, tokens = at, 0, []


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in _parts(batches, 0):
        words, n = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word hash occurs in a one-column table of texts."""
    return texts.mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_codes(tokens: np.ndarray, order: int, spare: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 1- to ``order``-grams that end at each token, a row for each size, and which of them lie in one text.

    The last ``spare`` bits of all but single words are zero, which makes them cheaper to send.
    """
    words, ends = tokens.view(np.uint64), tokens == END
    codes, inside = np.zeros((order, len(words)), np.uint64), np.zeros((order, len(words)), bool)
    codes[0], inside[0] = words, True
    for k in range(1, order):
        mixed = (codes[k - 1, :-1] ^ (codes[k - 1, :-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[1:]
        codes[k, 1:] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        inside[k, 1:] = inside[k - 1, :-1] & ~ends[:-1]
    codes[1:] &= np.uint64((1 << 64) - (1 << spare))
    return codes, inside


def single_and_longer(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all single words, and those of all longer n-grams."""
    return codes[0], codes[1:][inside[1:]]


def _pack(values: np.ndarray) -> bytes:
    """The number of values, then their bytes with those of the same rank side by side, so that small numbers take little room."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").ravel()


@dataclass
class Weights:
    """What the weights of all arcs share; ``discount`` is taken from each seen word for the unseen ones."""

    order: int
    tokens: int
    distinct: int
    discount: float

    @property
    def unseen(self) -> float:
        """Probability of an unseen word.  With no training text every word is unseen, and certain."""
        return self.discount * self.distinct / self.tokens if self.tokens else 1.0

    @property
    def spare(self) -> int:
        """Bits that n-gram hashes can do without: the rest mistake one n-gram in a million for another."""
        return max(0, 64 - 20 - (self.order * self.tokens).bit_length())


@dataclass
class Automaton:
    """Contexts as states; state 0 is the empty context, in which every text starts.

    An arc's key is its state times the number of words, plus the number of its word.
    """

    order: int
    unseen: float
    word_counts: np.ndarray
    keys: np.ndarray
    gains: np.ndarray
    targets: np.ndarray
    failures: np.ndarray
    costs: np.ndarray

    @classmethod
    def build(cls, weights: Weights, tokens: np.ndarray, numbers: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> Automaton:
        """The states and arcs that a sequence of tokens can reach.

        ``numbers`` gives each token's word number, and ``counts`` how often each of the sorted hashes ``grams`` occurs
        in training; all n-grams of the sequence are among them.
        """
        order = weights.order
        codes, inside = gram_codes(tokens, order, weights.spare)
        own, first, index = np.unique(codes[inside], return_index=True, return_inverse=True)
        counts = counts[np.searchsorted(grams, own)]
        # An n-gram's state number; 0 is left for the empty context.
        state = np.zeros(codes.shape, np.int64)
        state[inside] = index + 1
        size, at = np.divmod(np.flatnonzero(inside)[first], max(1, len(tokens)))
        context = np.where(size > 0, state[size - 1, at - 1], 0)
        shorter = np.where(size > 0, state[size - 1, at], 0)
        n = np.concatenate([[weights.tokens], counts])
        p = np.concatenate([[1.0], np.where(n[1:] > 0, (n[1:] - weights.discount) / max(1, weights.tokens), weights.unseen)])
        for k in range(1, order):
            of = np.flatnonzero(size == k)
            p[of + 1] = (n[of + 1] + PRIOR * p[shorter[of]]) / (n[context[of]] + PRIOR)
        # The longest contexts forget their oldest word before they take the next; the end of a text leads back to the start.
        target = np.where(size == order - 1, shorter, np.arange(1, len(n)))
        target[tokens[at] == END] = 0
        word_counts = np.zeros(numbers.max(initial=0) + 1, np.int64)
        word_counts[numbers[at[size == 0]]] = counts[size == 0]
        keys, seen = context * len(word_counts) + numbers[at], np.flatnonzero(n[1:] > 0)
        seen = seen[np.argsort(keys[seen])]
        last = np.iinfo(np.int64).max  # no arc has this key, so every search ends at or before it
        return cls(order, float(np.log10(weights.unseen)), word_counts, np.append(keys[seen], last), np.log10(p[seen + 1]), target[seen],
                   np.append(0, shorter), np.log10(PRIOR / (n + PRIOR)))

    def walk(self, numbers: np.ndarray, lanes: int = 4096) -> np.ndarray:
        """Log10 probability of each word of a sequence of word numbers, from left to right.

        A state recalls at most ``order - 1`` words.  The sequence is therefore cut into lanes that start that many words
        early and take their steps side by side.
        """
        length = -(-len(numbers) // lanes)
        starts = np.arange(0, len(numbers), max(1, length))
        state, scores = np.zeros(len(starts), np.int64), np.zeros(len(numbers))
        for step in range(1 - self.order, length):
            place = starts + step
            moving = np.flatnonzero((place >= 0) & (place < len(numbers)))
            score = np.zeros(len(starts))
            walked = moving
            while len(moving):
                key = state[moving] * len(self.word_counts) + numbers[place[moving]]
                arc = np.searchsorted(self.keys, key)
                found = self.keys[arc] == key
                score[moving[found]] += self.gains[arc[found]]
                state[moving[found]] = self.targets[arc[found]]
                moving = moving[~found]
                empty = state[moving] == 0
                score[moving[empty]] += self.unseen
                moving = moving[~empty]
                score[moving] += self.costs[state[moving]]
                state[moving] = self.failures[state[moving]]
            if step >= 0:
                scores[place[walked]] = score[walked]
        return scores


@dataclass
class LanguageModel(Weights):
    texts: DataFrame

    @cached_property
    def automaton(self) -> Automaton:
        """The whole automaton in this process, for training texts that fit in its memory; words are numbered by their hashes."""
        tokens = np.concatenate([np.zeros(0, np.int64), *(token_hashes(r[0]) for r in self.texts.toLocalIterator())])
        codes, inside = gram_codes(tokens, self.order, self.spare)
        return Automaton.build(self, tokens, np.unique(tokens, return_inverse=True)[1],
                               *np.unique(codes[inside], return_counts=True))


def train(texts: DataFrame, *, order: int = 3) -> LanguageModel:
    """A model of a one-column table of texts; their n-grams are counted when texts are scored."""
    n = F.col("n")
    total, distinct, once, twice = count_words(texts).agg(F.coalesce(F.sum(n), F.lit(0)), F.count("*"), F.count_if(n == 1), F.count_if(n == 2)).first()
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.1
    return LanguageModel(order, total, distinct, discount, texts)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each slice of ``(doc_id, text, trained)``; its tokens are numbers in its own vocabulary, frequent words first."""
    first = TaskContext.get().partitionId() << 32
    for k, (part, tokens, lengths) in enumerate(_parts(batches, 1)):
        words, index, n = np.unique(tokens, return_inverse=True, return_counts=True)
        often = np.argsort(-n, kind="stable")
        rank = np.empty_like(often)
        rank[often] = np.arange(len(often))
        yield pa.RecordBatch.from_arrays(
            [pa.array([first + k]), pa.array([_pack(words[often].view(np.uint64))]), pa.array([_pack(rank[index])]), pa.array([lengths.tolist()]),
             pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([part.column(2).to_pylist()], pa.list_(pa.bool_()))],
            ["slice", "words", "tokens", "lengths", "doc_ids", "trained"])


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a slice's texts, and their numbers in its vocabulary."""
    numbers = _unpack(row["tokens"]).astype(np.int64)
    return _unpack(row["words"])[numbers].view(np.int64), numbers


def _sent(weights: Weights, ranges: int, answered: bool):
    """Each slice's distinct n-grams and how often its training texts hold them, cut into ranges of hashes."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)
        for row in (r for b in batches for r in b.to_pylist()):
            codes, inside = gram_codes(_tokens(row)[0], weights.order, weights.spare)
            trained = np.broadcast_to(np.repeat(np.array(row["trained"], bool), row["lengths"]), codes.shape)
            for longer, (grams, of_trained) in enumerate(zip(single_and_longer(codes, inside), single_and_longer(trained, inside), strict=True)):
                grams, index = np.unique(grams, return_inverse=True)
                n = np.bincount(index, of_trained, len(grams)).astype(np.int64)
                cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    part = slice(cuts[k], cuts[k + 1])
                    yield pa.RecordBatch.from_pydict({"range": [k], "longer": [longer], "slice": pa.array([row["slice"] if answered else None], pa.int64()),
                                                      "codes": [_pack(np.diff(grams[part], prepend=np.uint64(0)))], "n": [_pack(n[part])]})
    return of


def _summed(table: pa.Table) -> pa.Table:
    """Answer every slice with the sums over all slices, in the order of its own n-grams."""
    codes = [np.cumsum(_unpack(c), dtype=np.uint64) for c in table["codes"].to_pylist()]
    distinct, index = np.unique(np.concatenate(codes), return_inverse=True)
    sums = np.bincount(index, np.concatenate([_unpack(n) for n in table["n"].to_pylist()]), len(distinct)).astype(np.int64)
    answers = np.split(sums[index], np.cumsum([len(c) for c in codes])[:-1])
    asked = pa.compute.is_valid(table["slice"])
    return table.select(["slice", "longer", "range"]).append_column("n", pa.array(map(_pack, answers), pa.binary())).filter(asked)


def score(docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", text: str = "text", trained: Column | None = None,
          range_size: int = 1 << 20, part_size: int = 1 << 17) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    ``score`` is the log10 probability of the whole text and its end.
    ``base_score`` is that of single words with one added to every count.  A
    NULL text is empty.  Rows that repeat an id are scored each on its own.
    If the model's training texts are rows of ``docs``, ``trained`` tells which,
    and they are not read again for their counts.  ``range_size`` is the number
    of training tokens for each range of n-gram hashes, and ``part_size`` the
    number of tokens that one automaton is built for.
    """
    smooth, ranges = model.tokens + model.distinct + 1, model.tokens // range_size + 1
    weights = Weights(model.order, model.tokens, model.distinct, model.discount)
    schema = "slice long, words binary, tokens binary, lengths array<long>, doc_ids array<long>, trained array<boolean>"
    sent = lambda slices, answered: slices.mapInArrow(_sent(weights, ranges, answered), "range long, longer long, slice long, codes binary, n binary")
    # Both readers of the slices find them in this one shuffle.
    slices = docs.select(F.col(doc_id).cast("long"), text, F.lit(False) if trained is None else trained).mapInArrow(_slices, schema).repartition("slice")
    grams = sent(slices, True)
    if trained is None:
        own = model.texts.select(F.lit(None).cast("long"), model.texts.columns[0], F.lit(True))
        grams = grams.unionAll(sent(own.mapInArrow(_slices, schema), False))
    answers = grams.groupBy("range").applyInArrow(_summed, "slice long, longer long, range long, n binary")

    def scored(slices: pa.Table, answers: pa.Table) -> pa.Table:
        row = slices.to_pylist()[0]
        tokens, numbers = _tokens(row)
        answers = answers.sort_by([("longer", "ascending"), ("range", "ascending")])["n"].to_pylist()
        parts = map(np.sort, single_and_longer(*gram_codes(tokens, weights.order, weights.spare)))
        grams = np.concatenate([g[np.diff(g, prepend=~g[:1]) != 0] for g in parts])
        order = np.argsort(grams, kind="stable")  # merges the two sorted parts
        grams, sums = grams[order], np.concatenate([_unpack(n) for n in answers]).astype(np.int64)[order]
        known, scores = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
        for start in range(0, len(tokens), part_size):
            # The words before a part lead to the state that it starts in.
            lead, end = max(0, start - weights.order + 1), start + part_size
            automaton = Automaton.build(weights, tokens[lead:end], numbers[lead:end], grams, sums)
            known[start:end] = automaton.word_counts[numbers[start:end]]
            scores[start:end] = automaton.walk(numbers[lead:end])[start - lead:]
        starts = np.cumsum([0, *row["lengths"][:-1]])
        of_text = lambda values: np.add.reduceat(values, starts)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": pa.array(row["lengths"], pa.int64()),
                         "n_known": of_text((known > 0).astype(np.int64)), "base_score": of_text(np.log10((known + 1) / smooth)),
                         "score": of_text(scores)})

    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")
