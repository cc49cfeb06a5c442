"""Pipeline stages on rows without ids and with columns named like the stages' own."""

from __future__ import annotations

import pytest

from haulage.llm import jobs


def test_sources_meet_their_targets_without_ids(spark):
    rows = [(None, f"five words in text {k}", "a") for k in range(100)] + [(7, f"one {k}", "b") for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [r.source for r in jobs.apply_source_mix(spark, docs, "").collect()]
    # Source b may take 3 times its 100 words; the other 300 words fall to source a.
    assert taken.count("b") * 2 == 300
    assert taken.count("a") * 5 == pytest.approx(300, abs=5)


def test_line_stage_keeps_columns_named_like_its_counts(spark):
    rows = [(1, "a line that repeats\nfirst", 7, 70, 0), (2, "a line that repeats\nsecond", 8, 80, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines long, n_dropped long, n_chars long")
    found = jobs.remove_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, rows[0][1], 7, 70, 25), (2, "second", 8, 80, 6)]
