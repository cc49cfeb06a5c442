"""Move old partitions of a table to a compressed archive, dropping none that the archive does not hold intact."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.align import declared_type
from haulage.operators.compare import checksum
from haulage.sinks.tables import for_partitioned_write, list_partitions, sql_literal

RUN = "archive_run"
UNFINISHED = "haulage.archiving"


@dataclass
class ArchiveReport:
    """The partitions that moved, their number of rows, and the partitions that stay because the archive failed the check."""

    archived: list[str] = field(default_factory=list)
    rows_archived: int = 0
    kept: list[str] = field(default_factory=list)


def create_archive(spark: SparkSession, table: str, archive: str, column: str) -> None:
    """An archive table for the partitions of ``table``: gzip-compressed, one folder for each partition and run."""
    columns = ", ".join(f"`{f.name}` {declared_type(f)}" for f in spark.table(table).schema if f.name != column)
    label = spark.table(table).schema[column].dataType.simpleString()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {archive} ({columns}, `{column}` {label}, {RUN} string) USING parquet "
              f"OPTIONS ('compression' = 'gzip') PARTITIONED BY (`{column}`, {RUN})")


def _drop(spark: SparkSession, table: str, specs: Sequence[dict[str, str]]) -> None:
    clauses = ["PARTITION (" + ", ".join(f"`{k}` = {sql_literal(v)}" for k, v in spec.items()) + ")" for spec in specs]
    if clauses:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(clauses)}")


def intact_partitions(spark: SparkSession, table: str, archive: str, column: str, labels: Sequence[str], run: str) -> dict[str, int]:
    """The partitions whose archived rows equal the table's, with their number of rows.

    Rows are compared by checksums that don't depend on their order.  A file
    that can't be read counts as empty, so its partition fails and no other.
    """
    columns, setting = spark.table(table).columns, "spark.sql.files.ignoreCorruptFiles"
    sums = lambda rows: {tuple(r) for r in rows.where(F.col(column).isin(list(labels))).groupBy(column).agg(*checksum(columns)).collect()}
    stored, before = sums(spark.table(table)), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        found = sums(spark.table(archive).where(F.col(RUN) == run))
    finally:
        spark.conf.set(setting, before)
    return {r[0]: r[1] for r in stored & found}


def archive_partitions(spark: SparkSession, table: str, archive: str, *, column: str, labels: Sequence[str], check=intact_partitions) -> ArchiveReport:
    """Move the partitions ``labels`` of a table to its archive: write, read back, compare, and only then drop.

    A partition that fails the check stays in the table, and its part of the
    archive is dropped.  So is what a run that died before dropping had
    written of partitions that the table still has: no row is ever in both
    places once a run ends.  Running again archives nothing more.
    """
    create_archive(spark, table, archive, column)
    existing = {p[column] for p in list_partitions(spark, table)}
    died = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(UNFINISHED)
    if died:
        _drop(spark, archive, [p for p in list_partitions(spark, archive) if p[RUN] == died and p[column] in existing])
    chosen = sorted(existing & set(labels))
    if not chosen:
        return ArchiveReport()
    run = uuid.uuid4().hex[:12]
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{UNFINISHED}' = '{run}')")
    rows = spark.table(table).where(F.col(column).isin(chosen)).withColumn(RUN, F.lit(run))
    for_partitioned_write(rows.select(*spark.table(archive).columns), spark, archive).write.insertInto(archive)
    intact = check(spark, table, archive, column, chosen, run)
    _drop(spark, table, [{column: label} for label in intact])
    kept = [label for label in chosen if label not in intact]
    _drop(spark, archive, [{column: label, RUN: run} for label in kept])
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{UNFINISHED}')")
    return ArchiveReport(sorted(intact), sum(intact.values()), kept)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived rows with the columns of the table they came from."""
    return spark.table(archive).drop(RUN)
