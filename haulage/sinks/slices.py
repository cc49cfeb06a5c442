"""Copy part of a table together with the reference rows it needs, and no others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.sinks.tables import LoadError, LoadReport, replace


@dataclass(frozen=True)
class Reference:
    """``column`` of table ``referring`` holds values of ``key`` of ``table``."""

    referring: str
    column: str
    table: str
    key: str


def _used_keys(spark: SparkSession, targets: Mapping[str, str], references: Sequence[Reference]) -> DataFrame:
    """``(used, num_refs)``: the keys that copied rows refer to through any of the references; NULL refers to nothing."""
    named = [spark.table(targets[r.referring]).select(F.col(r.column).alias("used")) for r in references]
    return reduce(DataFrame.unionAll, named).where("used is not null").groupBy("used").agg(F.count("*").alias("num_refs"))


def copy_with_references(rows: DataFrame, name: str, sources: Mapping[str, DataFrame], references: Sequence[Reference],
                         targets: Mapping[str, str]) -> tuple[list[LoadReport], DataFrame]:
    """Load ``rows`` as table ``name``, and from every reference table exactly the rows that they refer to.

    References may lead on from one reference table to the next; list them in
    that order.  ``sources`` and ``targets`` give each table's rows and the
    table to load.  Targets are replaced, so running again gives the same tables.

    Returns one report for each table loaded, and one row for each key referred
    to: ``ref_table``, ``ref_key``, ``num_refs`` (how many copied rows do) and
    ``copied``, which is false for a key that the reference table lacks.
    """
    spark, loaded = rows.sparkSession, [replace(rows, targets[name])]
    done, found = {name}, []
    for table in dict.fromkeys(r.table for r in references):
        own = [r for r in references if r.table == table]
        if table in done or len({r.key for r in own}) > 1 or not done.issuperset(r.referring for r in own):
            raise LoadError(f"references to {table} must share one key and follow those to the tables that they come from")
        used, key = _used_keys(spark, targets, own), own[0].key
        loaded.append(replace(sources[table].join(used, F.col(f"`{key}`") == F.col("used"), "left_semi"), targets[table]))
        done.add(table)
        there = spark.table(targets[table]).select(F.col(f"`{key}`").alias("there")).distinct()
        found.append(used.join(there, F.col("used") == F.col("there"), "left").select(
            F.lit(table).alias("ref_table"), F.col("used").cast("string").alias("ref_key"), "num_refs", F.col("there").isNotNull().alias("copied")))
    return loaded, reduce(DataFrame.unionAll, found)
