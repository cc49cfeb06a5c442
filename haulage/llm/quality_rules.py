"""Quality rules: a decision list learned from labelled documents.

The statistics of a text (:func:`text_statistics`) are plain Spark expressions.
:func:`learn_rules` learns an ordered list of rules such as
``upper_share > 0.61 AND n_words <= 812`` by sequential covering: it grows a
conjunction one threshold at a time on one part of the labelled rows, prunes it
on the other part, sets the rows it covers aside and starts the next.  All
counts come from Spark aggregations over every labelled row; only bin totals
reach the driver.  :func:`rejects` turns the list into one ordered conditional
expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.text import lines, words
from haulage.workspace import materialize

SYMBOLS = "[#*$%&|<>]"
#: Ratios the rules may test; each is defined for every text, also an empty one.
FEATURES = ("n_words", "mean_word_chars", "symbol_share", "upper_share", "dup_line_share", "repeat_share",
            "distinct_share")


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, with ``above`` false, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the ratios that rules test; a text without words has 0 in each."""
    return statistics.withColumns({
        "mean_word_chars": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "word_chars"),
        "upper_share": _share("n_upper", "word_chars"),
        "dup_line_share": _share("n_dup_lines", "n_lines"),
        "repeat_share": _share("n_repeat_words", "n_words"),
        "distinct_share": _share("n_distinct_words", "n_words"),
    })


def breaks_base_rules(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them inside repeated three-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, line and repetition counts of each whole text.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text.  Windows are compared by their hash; sorting hashes
    with positions brings equal windows together, so the work per text is
    n log n, however repetitive it is.  A NULL text has no words.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({"_words": words(value), "_lines": F.filter(lines(value), lambda x: x.rlike(r"[^\x09-\x0D ]"))})
    n = F.size("_words")
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    hashed = split.withColumn("_windows", F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), window))
                              .otherwise(F.array().cast("array<bigint>")))
    # Each window's whole hash and its position.  Sorted, equal windows are neighbours.
    keys = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # Most texts repeat no window; only the others need the sorted keys.
    keyed = hashed.withColumn("_keys", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), keys))
    same = lambda x, i: F.get("_keys", i)["hash"].eqNullSafe(x["hash"])
    repeated = F.filter("_keys", lambda x, i: same(x, i + 1) | same(x, i - 1))
    starts = F.transform(repeated, lambda x: x["at"])
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    joined = F.array_join("_words", "")
    return (keyed
            .withColumns({"n_words": n.cast("long"), "_joined": joined,
                          "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                          "n_lines": F.size("_lines").cast("long"),
                          "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
                          "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)).cast("long")})
            .withColumns({"word_chars": F.length("_joined").cast("long"),
                          "n_symbols": F.regexp_count("_joined", F.lit(SYMBOLS)).cast("long"),
                          "n_upper": F.regexp_count("_joined", F.lit(r"\p{Lu}")).cast("long")})
            .drop("_words", "_lines", "_windows", "_keys", "_joined"))


def _cuts(rows: DataFrame, features: tuple[str, ...], steps: int) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of each feature over all rows and over the bad ones."""
    shares = [i / steps for i in range(steps + 1)]
    found = rows.agg(*[F.percentile_approx(F.when(seen, F.col(f).cast("double")), shares, 10_000).alias(f"{f}{k}")
                       for f in features for k, seen in enumerate((F.lit(True), F.col("bad") == 1))]).first()
    return {f: sorted({*(found[f"{f}0"] or []), *(found[f"{f}1"] or [])}) for f in features}


def _all(conditions: Rule) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition.column()
    return out


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], min_covered: int) -> tuple[Condition | None, int, int]:
    """The threshold with the largest information gain over ``rows``, and the good and bad rows that come in."""
    features = list(cuts)
    bins = [sum(((F.col(f) > c).cast("int") for c in cuts[f]), F.lit(0)) for f in features]
    totals = defaultdict(lambda: [0, 0])
    for feature, at, bad, n in (rows.select(F.posexplode(F.array(*bins)), "bad").groupBy("pos", "col")
                                .agg(F.sum("bad"), F.count("*")).collect()):
        totals[feature, at] = [n - bad, bad]
    good, bad = (sum(totals[0, at][k] for at in range(len(cuts[features[0]]) + 1)) for k in (0, 1))
    if not good or not bad:
        return None, good, bad
    best, most = None, 0.0
    for k, feature in enumerate(features):
        below = [0, 0]
        for at, cut in enumerate(cuts[feature]):
            below = [a + b for a, b in zip(below, totals[k, at], strict=True)]
            for above, (g, b) in ((False, below), (True, (good - below[0], bad - below[1]))):
                if b >= min_covered:
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                    if gain > most:
                        best, most = Condition(feature, above, cut), gain
    return best, good, bad


def learn_rules(rows: DataFrame, features: tuple[str, ...] = FEATURES, *, max_rules: int = 8, max_conditions: int = 4,
                min_precision: float = 0.95, min_covered: int = 5, steps: int = 20) -> list[Rule]:
    """An ordered list of rules that pick the rows with ``bad = 1``.

    ``rows`` holds the features, ``bad`` (0 or 1; other rows are left out) and
    ``part``, a number from 0 to 2 that deals the rows evenly: parts 0 and 1
    grow rules, part 2 prunes them.  A rule is kept if at least
    ``min_precision`` of the rows it picks in the pruning part are bad.  No
    labelled rows, or labels of one kind, give an empty list.
    """
    left = rows.where(F.col("bad").isin(0, 1))
    cuts = _cuts(left, features, steps)
    if not all(cuts.values()):
        return []
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition, good, bad = _best_condition(left.where(F.col("part") < 2).where(_all(rule)), cuts, min_covered)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        counts = left.where("part = 2").agg(*[F.count(F.when(_all(p) & (F.col("bad") == b), 1)) for p in prefixes
                                              for b in (1, 0)]).first()
        worth = [((b - g) / (b + g) if b + g else -1.0, -k) for k, (b, g) in enumerate(zip(counts[::2], counts[1::2], strict=True))]
        value, at = max(worth)
        if (1 + value) / 2 < min_precision:
            break
        rules.append(prefixes[-at])
        left = left.where(~_all(rules[-1]))
    return rules


def rejects(rules: list[Rule]) -> Column:
    """One conditional expression that is true where the first matching rule rejects."""
    if not rules:
        return F.lit(False)
    out = F.when(_all(rules[0]), F.lit(True))
    for rule in rules[1:]:
        out = out.when(_all(rule), F.lit(True))
    return out.otherwise(F.lit(False))


def judge(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows of :func:`text_statistics`.

    The rules learn from every row of ``labels`` (``quality`` 1 good, 0 bad)
    whose document passes the base rules.  ``statistics`` is read many times, so
    pass a written table.
    """
    judged = with_features(statistics).withColumn("base_failed", breaks_base_rules())
    marks = labels.select(F.col(doc_id).alias("_id"), (1 - F.col("quality")).alias("bad")).where("bad is not null")
    known = (judged.where(~F.col("base_failed")).join(marks, F.col(doc_id) == F.col("_id"))
             .select(*FEATURES, "bad", F.pmod(F.xxhash64("_id"), F.lit(3)).alias("part")))
    rules = learn_rules(materialize(known, "labelled"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejects(rules))
