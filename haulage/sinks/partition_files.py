"""Partitions kept as compressed files with a manifest each, and brought back into a table whose columns have changed since."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.sinks.tables import NULL_LABEL, LoadError, align_to, for_partitioned_write, in_partitions, insert_with_mode, list_partitions
from haulage.workspace import list_folders, path_exists, read_small_text, remove_own_path, write_scratch, write_small_text

MANIFEST = "_manifest.json"


@dataclass
class RestoreReport:
    """The partitions brought back, their number of rows, and the partitions whose files don't hold what their manifest says."""

    restored: list[str] = field(default_factory=list)
    rows_restored: int = 0
    damaged: list[str] = field(default_factory=list)


class RestoreFailed(LoadError):
    """Some partitions could not be restored; ``report`` tells which, the others are in the table."""

    def __init__(self, report: RestoreReport):
        super().__init__(f"files of {len(report.damaged)} partitions don't hold their manifest's rows: {', '.join(report.damaged[:5])}")
        self.report = report


def _folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of every partition by its label."""
    return {unquote(name.partition("=")[2]): f"{path}/{name}" for name in list_folders(spark, path) if "=" in name}


def write_partition_files(df: DataFrame, path: str, column: str, *, compression: str = "gzip") -> None:
    """Add one folder of compressed files for each value of ``column``, with a manifest of its columns, types and row count."""
    spark = df.sparkSession
    df.hint("rebalance", column).write.partitionBy(column).option("compression", compression).mode("append").parquet(path)
    folders = _folders(spark, path)
    label = F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(NULL_LABEL))
    for name, rows in df.groupBy(label).count().collect():
        write_small_text(spark, f"{folders[name]}/{MANIFEST}", json.dumps({"columns": df.dtypes, "row_count": rows}, indent=1))


def restore_partitions(spark: SparkSession, path: str, target: str, *, column: str) -> RestoreReport:
    """Bring back every archived partition that a table, partitioned by ``column``, doesn't hold.

    Each partition is read by its own manifest: columns are matched by name and
    take the table's types, those that the table lacks are left out, and those
    that the files lack are NULL.  Partitions of one layout are read together.
    The rows are staged and counted before any is loaded.  If a partition has
    another number of rows than its manifest says, the others are loaded and
    the job ends with :class:`RestoreFailed`.  Running again adds nothing.
    """
    held = {p[column] for p in list_partitions(spark, target)}
    layouts, expected = defaultdict(list), {}
    for label, folder in _folders(spark, path).items():
        if label in held:
            continue
        expected[label] = None
        if path_exists(spark, f"{folder}/{MANIFEST}"):
            manifest = json.loads(read_small_text(spark, f"{folder}/{MANIFEST}"))
            expected[label] = manifest["row_count"]
            layouts[tuple(map(tuple, manifest["columns"]))].append(folder)
    if not expected:
        return RestoreReport()
    counts, staged, scratch = {}, None, None
    try:
        if layouts:
            # A file that can't be read counts as empty, so only its own partition fails.
            read = lambda columns, folders: (spark.read.schema(", ".join(f"`{name}` {kind}" for name, kind in columns))
                                             .options(basePath=path, ignoreCorruptFiles="true").parquet(*folders))
            rows = reduce(DataFrame.unionByName, [align_to(read(*layout), spark, target)[0] for layout in layouts.items()])
            staged, scratch = write_scratch(rows, "restore")
            counts = dict(staged.groupBy(F.coalesce(F.col(column).cast("string"), F.lit(NULL_LABEL))).count().collect())
        intact = sorted(label for label, rows in expected.items() if rows is not None and counts.get(label, 0) == rows)
        if intact:
            chosen = staged.where(in_partitions([{column: label} for label in intact]))
            insert_with_mode(for_partitioned_write(chosen, spark, target), target, overwrite=True, dynamic=True)
    finally:
        if scratch:
            remove_own_path(spark, scratch)
    report = RestoreReport(intact, sum(expected[label] for label in intact), sorted(expected.keys() - set(intact)))
    if report.damaged:
        raise RestoreFailed(report)
    return report
