"""Load audit: row-count reconciliation, an append-only run log and timed queries."""

from __future__ import annotations

import time
import traceback
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_LOG_DDL = ("etlflow string, worker string, num_rows int, status string, err_msg string, "
               "elapsed_sec decimal(18,2), created_dt timestamp_ntz, log_id string")


def reconcile_counts(spark: SparkSession, pairs: Sequence[tuple[str, DataFrame, Callable[[], DataFrame] | None]]
                     ) -> DataFrame:
    """Count rows on both sides of each copy and flag mismatches.

    ``pairs`` holds (table_name, source, target) where ``target`` is a
    callable returning the target DataFrame, or None when it is missing.
    All counts are tagged aggregates combined with ``unionByName`` and run as
    one Spark job; Parquet answers counts from file footers.  A missing target
    gives NULL target_rows and matched false.
    """
    parts = []
    for name, source, target in pairs:
        parts.append(source.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("source").alias("side"), "n"))
        if target is not None:
            try:
                tdf = target()
            except Exception:
                tdf = None
            if tdf is not None:
                parts.append(tdf.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit("target").alias("side"), "n"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    wide = counts.groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "source", F.col("n"))).alias("source_rows"),
        F.max(F.when(F.col("side") == "target", F.col("n"))).alias("target_rows"))
    return wide.select("table_name", "source_rows", "target_rows",
                       F.coalesce(F.col("source_rows") == F.col("target_rows"), F.lit(False)).alias("matched"))


@dataclass
class RunLog:
    """An append-only run-log table: one row per executed step.

    Rows written by a step are counted by an ``Observation`` during its write,
    not by a second scan.  A failed step is logged with its error and does not
    stop the log.
    """

    spark: SparkSession
    table: str
    etlflow: str
    deferred: bool = False
    pending: list = field(default_factory=list)

    def ensure(self) -> None:
        if not self.spark.catalog.tableExists(self.table):
            self.spark.sql(f"CREATE TABLE {self.table} ({RUN_LOG_DDL}) USING parquet")

    def run(self, worker: str, step: Callable[[Callable[[DataFrame], DataFrame]], None]) -> dict:
        """Run a step; ``step`` receives ``counted(df)`` to wrap the DataFrame it writes."""
        obs = Observation(f"log_{uuid.uuid4().hex[:8]}")
        used = []

        def counted(df: DataFrame) -> DataFrame:
            used.append(True)
            return df.observe(obs, F.count(F.lit(1)).alias("rows"))

        start = time.monotonic()
        try:
            step(counted)
            rows = int(obs.get["rows"]) if used else None
            status, err = "OK", None
        except Exception as exc:
            rows, status = None, "FAILED"
            err = f"{type(exc).__name__}: {exc}".strip() or traceback.format_exc()
        elapsed = Decimal(f"{time.monotonic() - start:.2f}")
        record = {"etlflow": self.etlflow, "worker": worker, "num_rows": rows, "status": status,
                  "err_msg": err, "elapsed_sec": elapsed, "created_dt": datetime.now(),
                  "log_id": uuid.uuid4().hex}
        self.append([record])
        return record

    def append(self, records: list[dict]) -> None:
        """Write log rows now, or keep them until ``flush`` when the log is deferred."""
        if self.deferred:
            self.pending.extend(records)
            return
        self._write(records)

    def flush(self) -> None:
        """Write the log rows a deferred log has kept back, in one insert."""
        if self.pending:
            self._write(self.pending)
            self.pending = []

    def _write(self, records: list[dict]) -> None:
        self.ensure()
        df = self.spark.createDataFrame([tuple(r[k] for k in
                                               ["etlflow", "worker", "num_rows", "status", "err_msg",
                                                "elapsed_sec", "created_dt", "log_id"]) for r in records],
                                        RUN_LOG_DDL)
        df.write.insertInto(self.table)


def timed_queries(spark: SparkSession, queries: Sequence[tuple[str, Callable[[], DataFrame], bool]],
                  log: RunLog | None = None) -> DataFrame:
    """Run each query to completion and record its elapsed time and row count.

    ``queries`` holds (name, build, is_count).  The rows of each result are
    counted by an ``Observation`` while the result is consumed, so each query
    runs exactly once.  For count queries the count itself is the result value.
    """
    out = []
    for name, build, is_count in queries:
        start = time.monotonic()
        df = build()
        if is_count:
            value = int(df.first()[0])
            rows, result = 1, value
        else:
            obs = Observation(f"timed_{uuid.uuid4().hex[:8]}")
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
            rows, result = int(obs.get["rows"]), None
        elapsed = time.monotonic() - start
        out.append((name, rows, result, elapsed))
        if log is not None:
            log.append([{"etlflow": log.etlflow, "worker": name, "num_rows": rows, "status": "OK",
                         "err_msg": None, "elapsed_sec": Decimal(f"{elapsed:.2f}"),
                         "created_dt": datetime.now(), "log_id": uuid.uuid4().hex}])
    return spark.createDataFrame(out, "query_name string, rows_returned bigint, result_value bigint, "
                                      "elapsed_sec double")
