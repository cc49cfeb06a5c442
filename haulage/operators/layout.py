"""Fixed-width record layouts: each column's width and 1-based inclusive positions.

Widths come from declared lengths where a column has one; other text
columns take the longest value actually present (one aggregate pass over
the table, partial per task).  Dates and timestamps take 28 characters,
zoned timestamps 30 and numbers 32.  Positions are the running sum of the
widths in column order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.operators.align import declared_type

# Widths of non-text fields in a fixed-width record.
DATE_WIDTH = 28
ZONED_TIMESTAMP_WIDTH = 30
NUMBER_WIDTH = 32


def _fixed_width(f: T.StructField) -> int | None:
    m = re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type(f))
    if m:
        return int(m.group(1))
    t = f.dataType
    if isinstance(t, T.TimestampType):
        return ZONED_TIMESTAMP_WIDTH
    if isinstance(t, T.DateType | T.TimestampNTZType):
        return DATE_WIDTH
    if isinstance(t, T.NumericType | T.BooleanType):
        return NUMBER_WIDTH
    return None


def record_layout(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, width, start_pos, end_pos; plus the record width.

    Output columns: column_name, data_type, width, start_pos, end_pos, record_width.
    """
    fields = df.schema.fields
    measured = [f.name for f in fields if _fixed_width(f) is None]
    longest = {}
    if measured:
        row = df.agg(*[F.max(F.char_length(F.col(f"`{c}`"))).alias(c) for c in measured]).first()
        longest = {c: int(row[c] or 0) for c in measured}
    rows, pos = [], 1
    for f in fields:
        width = _fixed_width(f) or longest[f.name]
        rows.append((f.name, declared_type(f), width, pos, pos + width - 1))
        pos += width
    out = spark.createDataFrame(rows, "column_name string, data_type string, width int, start_pos int, end_pos int")
    return out.withColumn("record_width", F.lit(pos - 1))
