"""A toxicity classifier that does not react to who a text is about.

The model is a logistic regression over the words of a text, trained on
labelled documents.  Its loss has a second part: every training text that names
a group is paired with the same text naming other groups or none, and the
squared difference of their scores is penalised.  Words for groups therefore can't
carry toxicity, and neutral mentions raise no alarm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of groups of people that may be swapped for each other in a sentence, in English, German, Spanish and French.
IDENTITY_TERMS = tuple(dict.fromkeys("""
    african africans asian asians atheist atheists black blacks blind buddhist buddhists catholic catholics christian christians deaf disabled
    female females gay gays heterosexual heterosexuals hindu hindus homosexual homosexuals immigrant immigrants jew jewish jews latina latinas
    latino latinos lesbian lesbians male males man men muslim muslims old queer queers refugee refugees sikh sikhs straight trans transgender
    white whites woman women young
    afrikaner afrikanerin afrikanerinnen asiate asiaten asiatin asiatinnen atheisten atheistin behinderte behinderten blinde blinden buddhisten
    christ christen christin christinnen einwanderer einwanderin flüchtling flüchtlinge frau frauen gehörlose gehörlosen homosexuelle
    homosexuellen jude juden jüdin jüdinnen jüdisch jüdische katholik katholiken katholikin lesbe lesben mann männer migrant migranten
    migrantin migrantinnen moslem moslems muslima muslimas muslimin muslimische schwarze schwarzen schwule schwulen schwuler weiße weißen
    africana africanas africano africanos asiática asiáticas asiático asiáticos atea ateas ateo ateos blanca blancas blanco blancos budista
    budistas católica católicas católico católicos ciega ciegas ciego ciegos cristiana cristianas cristiano cristianos discapacitada
    discapacitadas discapacitado discapacitados gais hombre hombres homosexuales inmigrante inmigrantes judía judías judío judíos lesbiana
    lesbianas mujer mujeres musulmana musulmanas musulmán musulmanes negra negras negro negros refugiada refugiadas refugiado refugiados
    sorda sordas sordo sordos
    africain africaine africaines africains asiatique asiatiques athée athées aveugle aveugles blanc blanche blanches blancs bouddhiste
    bouddhistes catholique catholiques chrétien chrétienne chrétiennes chrétiens femme femmes handicapé handicapée handicapées handicapés
    homme hommes homosexuel homosexuelle homosexuelles homosexuels immigré immigrée immigrées immigrés juif juifs juive juives lesbienne
    lesbiennes musulmane musulmanes musulmans noir noire noires noirs réfugié réfugiée réfugiées réfugiés sourd sourde sourdes sourds
    """.split()))
STRIPPED = ".,;:!?\"'()[]{}<>*#$%&|-_~/\\"


def distinct_words(text: str | None) -> set[str]:
    """The words of a whole text, lower-cased and without marks at their ends."""
    found = {w.strip(STRIPPED) for w in set((text or "").lower().split())}
    found.discard("")
    return found


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        total = self.bias + sum(map(self.weights.get, self.weights.keys() & distinct_words(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _features(rows: Iterable[set[str]], labels: np.ndarray, min_rows: int, limit: int) -> list[str]:
    """Words in at least ``min_rows`` texts whose share among toxic texts differs most surely from that among others."""
    seen = (Counter(), Counter())
    for words, label in zip(rows, labels, strict=True):
        seen[int(label)].update(words)
    sizes = [max(1, int((labels == k).sum())) for k in (0, 1)]
    surely = {}
    for word in seen[0].keys() | seen[1].keys():
        clean, toxic = seen[0][word], seen[1][word]
        if clean + toxic >= min_rows:
            share = (clean + toxic) / sum(sizes)
            surely[word] = abs(toxic / sizes[1] - clean / sizes[0]) / np.sqrt((share * (1 - share) + 1e-9) * (1 / sizes[0] + 1 / sizes[1]))
    return sorted((w for w in surely if surely[w] > 4), key=lambda w: (-surely[w], w))[:limit]


def fit(texts: list[str | None], labels: list[int], *, terms: tuple[str, ...] = IDENTITY_TERMS, fairness: float = 10.0,
        shrinkage: float = 1e-4, min_rows: int = 3, max_words: int = 20_000, steps: int = 800) -> ToxicityModel:
    """Train on labelled texts.  Without texts of both labels every score is the share of toxic ones, smoothed."""
    y = np.array(labels, dtype=float)
    prior = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if len(set(labels)) < 2:
        return ToxicityModel({}, float(prior))
    # Texts are split anew on each pass: sets of words of all texts at once would fill the driver.
    words = list(dict.fromkeys([*_features(map(distinct_words, texts), y, min_rows, max_words), *terms]))
    index = {w: k for k, w in enumerate(words)}
    cells = [(r, index[w]) for r, found in enumerate(map(distinct_words, texts)) for w in sorted(found & index.keys())]
    at, word = (np.array(x, dtype=np.int64) for x in (zip(*cells, strict=True) if cells else ((), ())))
    # Each text that names a group has a counterfactual for every other group of the list, all equally likely.
    groups = np.array([index[t] for t in terms], dtype=np.int64)
    often = np.bincount(word, minlength=len(words))[groups] / len(texts)
    w, bias, speed, bias_speed = np.zeros(len(words)), prior, np.full(len(words), 1e-8), 1e-8
    balance = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    for _ in range(steps):
        z = bias + np.bincount(at, weights=w[word], minlength=len(texts))
        error = balance * (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y) / len(texts)
        slope = np.bincount(word, weights=error[at], minlength=len(words)) + shrinkage * w
        # A text and its counterfactuals differ in score by the difference of the terms' weights.
        gap = 2 * fairness * often * (w[groups] - w[groups].mean())
        # The same text without the name is one more counterfactual, else all names could share a weight.
        slope[groups] += gap - gap.mean() + 2 * fairness * often * w[groups]
        speed += slope ** 2
        w -= 0.2 * slope / np.sqrt(speed)
        bias_speed += error.sum() ** 2
        bias -= 0.2 * error.sum() / np.sqrt(bias_speed)
    return ToxicityModel({a: float(b) for a, b in zip(words, w, strict=True)}, float(bias))


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from training: its id's CRC-32, as text, falls in one of ``parts`` parts."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, *, max_rows: int = 12_000, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on the labelled documents that are not held out.

    At most ``max_rows`` documents of each label take part, chosen by a hash of
    their ids; each contributes its distinct words.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select(F.col(doc_id).alias("_id"), "toxic").where(~held_out(F.col("_id")))
    chosen = None
    for label in (0, 1):
        part = marked.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
        chosen = part if chosen is None else chosen.unionAll(part)
    vocabulary = F.pandas_udf("string")(_joined)
    rows = (docs.join(chosen, F.col(doc_id) == F.col("_id")).select("_id", vocabulary(F.col(text)).alias("words"), "toxic")
            .toPandas().sort_values(["_id", "words"]))
    return fit(rows["words"].tolist(), rows["toxic"].tolist())


def _joined(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(lambda t: " ".join(sorted(distinct_words(t))))


def score(text: Column, model: ToxicityModel) -> Column:
    """The model's score of each whole text; texts without words get the score of no evidence."""

    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(model.score).astype(float)

    of.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf("double")(of)(text)
