"""Continuous ingestion of landed records with Structured Streaming.

Landed lines arrive as files in a folder.  Each micro-batch is parsed and
validated exactly like a batch load (same column expressions), good rows go
to the target table and rejects, with their reason, to a quarantine table.

Exactly once: the stream's checkpoint records which files each batch read,
and each batch writes its rows into its own ``ingest_batch`` partition with
dynamic overwrite.  A batch replayed after a crash overwrites the partition
it wrote before, so a restart neither loses nor repeats records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from haulage.operators.rejects import REASON
from haulage.sinks.tables import insert_with_mode

BATCH_COLUMN = "ingest_batch"


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    spark = df.sparkSession
    fields = [f for f in spark.table(table).schema.fields if f.name != BATCH_COLUMN]
    out = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                      else F.lit(None).cast(f.dataType).alias(f.name) for f in fields],
                    F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
    insert_with_mode(out, table, overwrite=True, dynamic=True)


def create_batch_table(spark: SparkSession, table: str, ddl: str) -> None:
    """A table partitioned by the micro-batch that wrote each row."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, {BATCH_COLUMN} bigint) "
              f"USING parquet PARTITIONED BY ({BATCH_COLUMN})")


def ingest_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                  classify: Callable[[DataFrame], DataFrame], target: str, quarantine: str,
                  checkpoint: str, *, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the ingestion of a folder of landed lines.

    ``classify`` turns raw lines into typed columns plus a reject reason.
    With ``available_now`` the query processes what has arrived and stops,
    which suits scheduled runs; otherwise it keeps running.
    """
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        try:
            _write_batch(classified.where(F.col(REASON).isNull()), target, batch_id)
            _write_batch(classified.where(F.col(REASON).isNotNull()), quarantine, batch_id)
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
