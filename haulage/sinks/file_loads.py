"""Load text files into tables: earlier exports (with manifests) and positional files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.sinks.tables import LoadReport, append, replace
from haulage.sinks.text import load_export
from haulage.sources.landing import read_text_lines, split_record


def load_exported_files(spark: SparkSession, exports: Sequence[str], targets: Sequence[str], *,
                        truncate: bool = False) -> list[LoadReport]:
    """Load export folders into tables, paired by position, on the columns both share.

    Each folder's manifest gives its columns and types; header lines are
    skipped and empty fields become NULL.  With ``truncate`` each target is
    replaced (staged first), otherwise the rows are appended.
    """
    if len(exports) != len(targets):
        raise ValueError("give one target table per export")
    reports = []
    for path, target in zip(exports, targets):
        rows = load_export(spark, path)
        reports.append(replace(rows, target) if truncate else append(rows, target))
    return reports


def _typed(text, dtype: T.DataType, date_format: str, ts_format: str):
    v = F.when(F.length(text) > 0, text)
    if isinstance(dtype, T.DateType):
        return F.to_date(v, date_format)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(v, F.lit(ts_format))
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(v, ts_format)
    if isinstance(dtype, T.StringType | T.CharType | T.VarcharType):
        return v
    return v.cast(dtype)


def positional_rows(spark: SparkSession, path: str, target_schema: T.StructType, *, separator: str = "|",
                    date_format: str = "yyyy/MM/dd", ts_format: str = "yyyy/MM/dd HH:mm:ss") -> DataFrame:
    """Fields of a delimited file mapped to the target's columns by position.

    An empty field is NULL; other text is kept exactly.  Dates and timestamps
    are read with the warehouse formats; a value that does not convert fails
    the load (ANSI conversion).
    """
    parts = split_record(F.col("value"), separator)
    cols = [_typed(F.get(parts, i), f.dataType, date_format, ts_format).alias(f.name)
            for i, f in enumerate(target_schema.fields)]
    return read_text_lines(spark, path).select(*cols)


def load_positional_file(spark: SparkSession, path: str, target: str, *, separator: str = "|",
                         date_format: str = "yyyy/MM/dd", truncate: bool = False) -> LoadReport:
    """Load a delimited file into a table by column position; truncate first when asked."""
    rows = positional_rows(spark, path, spark.table(target).schema, separator=separator,
                           date_format=date_format)
    return replace(rows, target) if truncate else append(rows, target)
