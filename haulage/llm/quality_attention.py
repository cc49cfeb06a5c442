"""A quality classifier that reads every passage of a text and learns which ones matter.

Only whole documents are labelled, yet a few bad passages can spoil one
(multiple-instance learning).  Each passage is encoded as a vector, gated
attention weighs the passages of a document against each other, and the
weighted sum of their vectors gives the document's score.  Encoder, attention
and score are trained together from the document labels.

A passage is described by its surface: which kinds of characters follow each
other, how many of its words are different and how long they are.  That works
in any language and finds symbols strewn over a text, shouting, tables without
prose and repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.toxicity import held_out

#: Kinds of ASCII characters; all others are of the kind of their own that comes after these.
KINDS = (" \t\x0b\x0c\r", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".?!", ",;:", "'\"()-", "|<>{}[]\\/=",
         "#$%&*+@^_`~")
KIND_COUNT = len(KINDS) + 1
KIND_OF = np.full(256, len(KINDS), dtype=np.uint8)
for _kind, _chars in enumerate(KINDS):
    KIND_OF[list(_chars.encode())] = _kind
WIDTH = KIND_COUNT ** 2 + 3
PASSAGE_CHARS, MOST_PASSAGES = 1000, 64


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for every passage of the whole text; one passage for an empty text.

    Passages have ``PASSAGE_CHARS`` characters, and more in a text that would
    otherwise have over ``MOST_PASSAGES`` of them.
    """
    text = text or ""
    size = max(PASSAGE_CHARS, -(-len(text) // MOST_PASSAGES))
    rows = np.zeros((max(1, -(-len(text) // size)), WIDTH), dtype=np.float32)
    for row, start in zip(rows, range(0, len(text), size), strict=False):
        passage = text[start:start + size]
        kinds = KIND_OF[np.frombuffer(passage.encode("utf-8", "replace"), dtype=np.uint8)]
        pairs = np.bincount(kinds[:-1] * np.uint8(KIND_COUNT) + kinds[1:], minlength=KIND_COUNT ** 2)
        # The root lifts rare pairs, which tell more than the common ones.
        row[:-3] = np.sqrt(pairs / max(1, len(kinds) - 1))
        words = passage.split()
        row[-3:] = len(set(words)) / max(1, len(words)), min(1.0, len(passage) / max(1, len(words)) / 20), min(1.0, len(passage) / PASSAGE_CHARS)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass(frozen=True)
class AttentionModel:
    """Weights of the encoder, of the two attention branches and their mix, and of the score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the documents whose passages begin at ``starts``, with all steps in between."""
        w = self.weights
        sizes = np.diff([*starts, len(x)])
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        logit = (content * gate) @ w["mix"]
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        document = np.add.reduceat(share[:, None] * hidden, starts)
        return {"sizes": sizes, "hidden": hidden, "content": content, "gate": gate, "share": share, "document": document,
                "score": _sigmoid(document @ w["score"] + w["score_bias"])}

    def slopes(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss for every weight."""
        w, f = self.weights, self.forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        to_document = np.repeat(error[:, None] * w["score"], f["sizes"], axis=0)
        gain = (to_document * f["hidden"]).sum(axis=1) * f["share"]
        to_logit = gain - f["share"] * np.repeat(np.add.reduceat(gain, starts), f["sizes"])
        to_content = to_logit[:, None] * w["mix"] * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_logit[:, None] * w["mix"] * f["content"] * f["gate"] * (1 - f["gate"])
        to_hidden = (f["share"][:, None] * to_document + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - f["hidden"] ** 2)
        return {"encode": x.T @ to_hidden, "encode_bias": to_hidden.sum(axis=0), "content": f["hidden"].T @ to_content,
                "gate": f["hidden"].T @ to_gate, "mix": (f["content"] * f["gate"]).T @ to_logit, "score": f["document"].T @ error,
                "score_bias": error.sum(keepdims=True)}

    def score(self, text: str | None) -> float:
        """Probability that the text is of label 1."""
        return float(self.forward(encode_passages(text), np.zeros(1, dtype=np.int64))["score"][0])


def fit(passages: list[np.ndarray], labels: list[int], *, hidden: int = 16, attention: int = 8, passes: int = 40, batch: int = 128,
        speed: float = 0.01, shrinkage: float = 1e-4, seed: int = 42) -> AttentionModel:
    """Train on the encoded passages of labelled texts.  Without any text every score is one half."""
    draw = np.random.default_rng(seed)
    start = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    zeros = lambda n: np.zeros(n, dtype=np.float32)
    model = AttentionModel({"encode": start(WIDTH, hidden), "encode_bias": zeros(hidden), "content": start(hidden, attention),
                            "gate": start(hidden, attention), "mix": start(attention), "score": zeros(hidden), "score_bias": zeros(1)})
    y = np.array(labels, dtype=np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(passes):
        order = draw.permutation(len(y))
        for chosen in (order[k:k + batch] for k in range(0, len(y), batch)):
            x = np.concatenate([passages[k] for k in chosen])
            starts = np.cumsum([0, *(len(passages[k]) for k in chosen[:-1])])
            step += 1
            for name, slope in model.slopes(x, starts, y[chosen]).items():
                weight = model.weights[name]
                slope = slope + shrinkage * weight
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope ** 2 - square[name])
                weight -= speed * (mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, *, max_rows: int = 8_000, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality") -> AttentionModel:
    """Fit on the labelled documents that are not held out.

    At most ``max_rows`` labelled rows take part, chosen by a hash of their
    ids.  Every passage of a chosen text counts; executors encode them, so the
    driver receives at most ``MOST_PASSAGES`` short vectors a row.  Labels
    other than 0 and 1, and rows without an id, are ignored.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .where(F.col("_id").isNotNull() & ~held_out(F.col("_id"))).orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(lambda t: encode_passages(t).astype(np.float16).tobytes())

    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(chosen, "_id").select("_id", "_label", encoded("_text").alias("x"))
    rows = rows.toPandas().sort_values(["_id", "_label", "x"])
    return fit([np.frombuffer(x, dtype=np.float16).reshape(-1, WIDTH).astype(np.float32) for x in rows["x"]], rows["_label"].tolist())


def score(text: Column, model: AttentionModel) -> Column:
    """The model's score of each whole text, empty texts included."""

    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(model.score).astype(float)

    of.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf("double")(of)(text)
