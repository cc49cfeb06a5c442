"""Phrase mining against counting every phrase in memory, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from haulage.llm.collocations import _weakest_cuts, _with_frequent, mine_collocations


def mined(rows, longest, least, top):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    found, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            split = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(split)
            found.update((lang or "und", tuple(split[i:i + k])) for k in range(1, longest + 1) for i in range(len(split) - k + 1))
    phrases = {p: n for p, n in found.items() if len(p[1]) > 1 and n >= least}
    inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
    ranked = {}
    for (lang, phrase), a in phrases.items():
        if not any(lang == other and inside(phrase, q) and 100 * n >= 50 * a for (other, q), n in phrases.items()):
            score, _, l, r = min((10**6 * a * a // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k, found[lang, phrase[:k]], found[lang, phrase[k:]])
                                 for k in range(1, len(phrase)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {(lang, k + 1, phrase.decode(), -a, l, r, words[lang], -score)
            for lang, best in ranked.items() for k, (score, a, phrase, l, r) in enumerate(sorted(best)[:top])}


@pytest.mark.parametrize("broadcast_rows", [1000, 1])
def test_same_phrases_as_counting_all(spark, broadcast_rows):
    draw = random.Random(6)
    words = ["New", "york", "city", "é", "ß", "the", "the", "of", "\t", "\n", "a,", "b.", "", "ÉA"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choice(words) for _ in range(draw.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, " \t"), ("en", "new york city hall " * 500), ("fr", "one"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, doc string")
    for longest, top in ((3, 2000), (4, 7)):
        found = mine_collocations(docs, longest=longest, least=5, top=top, broadcast_rows=broadcast_rows).collect()
        assert len(found) > 10 and {tuple(r) for r in found} == mined(rows, longest, 5, top)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10**12 + 1
    counts = [("en", "a", 1, big), ("en", "b", 1, big + 10), ("en", "a b", 2, big - 7)]
    row = _weakest_cuts(spark.createDataFrame(counts, "lang string, phrase string, size int, found long")).first()
    assert row.score == 10**6 * (big - 7) ** 2 // (big * (big + 10))


def test_many_frequent_phrases_are_picked_where_they_lie(spark):
    occurrences = spark.range(20_000).selectExpr("cast(id % 5000 as string) as phrase")
    frequent = spark.range(0, 5000, 2).selectExpr("xxhash64(cast(id as string)) as _key")
    kept = _with_frequent(occurrences, frequent, ["phrase"], broadcast_rows=1)
    found = Counter(int(r.phrase) % 2 for r in kept.collect())
    assert found[0] == 10_000 and found[1] < 1000
    assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
