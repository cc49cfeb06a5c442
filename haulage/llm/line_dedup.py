"""Line deduplication against a growing index of line hashes.

The index is a set of runs.  A run is a table of (line hash, first document),
bucketed and sorted by the hash, so that joining it shuffles only the new
batch.  Each batch is anti-joined to every run, and the lines no run holds
become a run of level 0.  When a level has ``fan_in`` runs, they are merged
into one run of the next level, so a batch meets few runs however many came
before it.

A line's key is the line without white space at its ends and with A-Z
lower-cased.  Keys shorter than ``min_chars`` are never duplicates.  Any other
key keeps its lines in the first document that holds it: the smallest id of the
earliest batch.  Feed batches in ascending id order to make that the smallest
id overall.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.text import as_row, ascii_lower, from_row, lines, strip
from haulage.workspace import materialize, new_database

#: A missing document id counts as the largest one.
LAST_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    return ascii_lower(strip(line))


def _identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    row = F.col("_row")
    return as_row(docs).withColumns({"_id": F.coalesce(row[doc_id].cast("long"), F.lit(LAST_ID)), "_text": F.xxhash64(row[text])})


def line_hashes(docs: DataFrame, min_chars: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each line whose key has at least ``min_chars`` characters: document, position and 128-bit hash."""
    return (_identified(docs, doc_id, text).select("_id", "_text", F.posexplode(lines(F.col("_row")[text])).alias("at", "line"))
            .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
            .select("_id", "_text", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))


def without_lines(docs: DataFrame, dropped: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove the lines at the positions ``dropped`` lists; add ``n_lines`` (before) and ``n_dropped``."""
    kept = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), F.col("_drop"))
    rest = F.array_join(F.transform(kept, lambda i: F.get("_split", i)), "\n")
    whole = F.coalesce(F.col("_row")[text], F.lit(""))
    cleaned = (_identified(docs, doc_id, text).join(dropped, ["_id", "_text"], "left").withColumn("_split", lines(whole))
               .withColumns({"_row": F.col("_row").withField(f"`{text}`", F.when(F.col("_drop").isNull(), whole).otherwise(rest)),
                             "n_lines": F.size("_split").cast("long"),
                             "n_dropped": F.coalesce(F.size("_drop"), F.lit(0)).cast("long")}))
    return from_row(cleaned, "n_lines", "n_dropped")


class LineIndex:
    """The line hashes seen so far, in levelled sorted runs.

    The runs are tables of a database that the index creates under the
    checkpoint folder; :meth:`drop` removes them.
    """

    def __init__(self, spark: SparkSession, *, fan_in: int = 4, buckets: int | None = None):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.database = new_database(spark, "line_runs")
        self.levels: list[list[str]] = [[]]

    def _write_run(self, hashes: DataFrame, level: int) -> DataFrame:
        name = f"{self.database}.run_{level}_{uuid.uuid4().hex[:8]}"
        (hashes.repartition(self.buckets, "h1").write.bucketBy(self.buckets, "h1").sortBy("h1", "h2")
         .format("parquet").saveAsTable(name))
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        return self.spark.table(name)

    def _compact(self) -> None:
        """Merge each full level into one run of the next."""
        for level, names in enumerate(list(self.levels)):
            if len(names) >= self.fan_in:
                self._write_run(reduce(DataFrame.unionAll, map(self.spark.table, names)), level + 1)
                self.levels[level] = []
                for name in names:
                    self.spark.sql(f"DROP TABLE {name}")

    def add(self, hashes: DataFrame) -> DataFrame:
        """Take in a written batch of :func:`line_hashes` and return the line positions to drop.

        A line stays if no run holds its hash and its document is the smallest
        id of the batch that has it.  Returns ``_id``, ``_text`` and the
        positions ``_drop`` of each document that loses lines.
        """
        self._compact()
        new = hashes.groupBy("h1", "h2").agg(F.min("_id").alias("_id"))
        for name in [name for level in self.levels for name in level]:
            new = new.join(self.spark.table(name).select("h1", "h2"), ["h1", "h2"], "left_anti")
        owned = self._write_run(new, 0)
        # The id is part of the join key, so a line that half the documents hold spreads over all partitions.
        dropped = hashes.join(owned, ["h1", "h2", "_id"], "left_anti")
        return materialize(dropped.groupBy("_id", "_text").agg(F.collect_set("at").alias("_drop")), "dropped")

    def drop(self) -> None:
        """Remove the index's own tables."""
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")


def drop_repeated_lines(docs: DataFrame, *, batches: int = 4, min_chars: int = 10, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Keep each repeated line only in the smallest document id that holds it.

    Returns the rows and columns of ``docs`` with the remaining lines as
    ``text``, and with ``n_lines`` and ``n_dropped``.  The lines pass a
    :class:`LineIndex` in ``batches`` ascending id ranges of about equal size.
    A NULL or empty text is one empty line.  Rows that repeat an id count as
    the same document, as do rows without an id; each row keeps its own lines.
    """
    found = materialize(line_hashes(docs, min_chars, doc_id, text), "lines")
    cuts = found.agg(F.percentile_approx("_id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    bounds = [-(2**63), *sorted(set(cuts)), LAST_ID]
    index = LineIndex(docs.sparkSession, fan_in=max(2, batches - 1))
    parts = [index.add(found.where((F.col("_id") >= low + (k > 0)) & (F.col("_id") <= high)))
             for k, (low, high) in enumerate(pairwise(bounds))]
    index.drop()
    return without_lines(docs, reduce(DataFrame.unionAll, parts), doc_id, text)
