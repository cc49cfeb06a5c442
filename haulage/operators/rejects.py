"""Type, length and field-count validation of text records, with reject reasons.

ANSI casts and declared string lengths fail a whole write on the first bad
value, so records are classified *before* anything is written: each row gets
its typed columns and a ``reject_reason`` (NULL when the row is good).  A
value is bad when it is present (not NULL) and its conversion is NULL.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.functions.formats import parse_date_text
from haulage.sinks.tables import LoadError, LoadReport
from haulage.workspace import remove_own_path, scratch_path

REASON = "reject_reason"


@dataclass(frozen=True)
class Field:
    """One declared column of a record layout, e.g. ``Field('trade_ref', 'varchar(16)')``."""

    name: str
    sql_type: str

    @property
    def max_length(self) -> int | None:
        m = re.fullmatch(r"(?:var)?char\((\d+)\)", self.sql_type.strip().lower())
        return int(m.group(1)) if m else None

    @property
    def spark_type(self) -> T.DataType:
        t = self.sql_type.strip().lower()
        if self.max_length is not None or t == "string":
            return T.StringType()
        return T._parse_datatype_string(t)


def convert(text: Column, f: Field, pivot: int = 50) -> Column:
    """Convert one text field to the declared type; an unconvertible value is NULL."""
    t = f.spark_type
    if isinstance(t, T.StringType):
        return text
    if isinstance(t, T.DateType):
        return parse_date_text(text, pivot)
    if isinstance(t, T.NumericType):
        # A cast alone would also read Java's forms, such as 1.5d and NaN.
        return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast(t))
    return text.try_cast(t)


def classify(df: DataFrame, layout: Sequence[Field], *, n_fields: str = "n_fields",
             max_fields: int | None = None, pivot: int = 50, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns plus the first reason a record is rejected (NULL if good).

    Checks, in order: too many fields; a value longer than its declared
    length (characters); a value that does not convert to its type.
    """
    max_fields = max_fields or len(layout)
    checks: list[tuple[Column, Column]] = [
        (F.col(n_fields) > max_fields,
         F.concat(F.lit("too many fields: "), F.col(n_fields).cast("string")))]
    typed = []
    for f in layout:
        raw = F.col(f.name)
        if f.max_length is not None:
            checks.append((F.char_length(raw) > f.max_length, F.lit(f"too long: {f.name}")))
        value = convert(raw, f, pivot)
        if not isinstance(f.spark_type, T.StringType):
            kind = "date" if isinstance(f.spark_type, T.DateType) else "number"
            checks.append((raw.isNotNull() & value.isNull(), F.lit(f"bad {kind}: {f.name}")))
        typed.append(value.alias(f.name))
    reason = None
    for cond, why in reversed(checks):
        reason = F.when(cond, why) if reason is None else F.when(cond, why).otherwise(reason)
    return df.select(*keep, *typed, reason.alias(REASON))


def load_classified(classified: DataFrame, layout: Sequence[Field], target: str, reject_table: str, *,
                    budget: int | None = 10) -> LoadReport:
    """Load good rows into ``target`` and rejects into ``reject_table`` under an error budget.

    The classified rows are staged once (one pass over the input, counted
    during that write).  More rejects than ``budget`` fails the job before
    anything reaches either table.
    """
    spark = classified.sparkSession
    path = scratch_path(spark, "rejects")
    obs = Observation(f"classify_{uuid.uuid4().hex[:8]}")
    (classified.withColumn("_hl_ok", F.col(REASON).isNull())
     .observe(obs, F.count(F.lit(1)).alias("rows"), F.count(F.col(REASON)).alias("bad"))
     .write.partitionBy("_hl_ok").parquet(path))
    try:
        bad = int(obs.get["bad"])
        good = int(obs.get["rows"]) - bad
        if budget is not None and bad > budget:
            raise LoadError(f"{bad} rejected records exceed the budget of {budget}")
        staged = spark.read.parquet(path)
        ok = F.col("_hl_ok").cast("string") == "true"
        names = [f.name for f in layout]
        target_cols = [f.name for f in spark.table(target).schema.fields]
        staged.where(ok).select(
            *[F.col(c) if c in names else F.lit(None).alias(c) for c in target_cols]).write.insertInto(target)
        if reject_table:
            rfields = spark.table(reject_table).schema.fields
            staged.where(~ok).select(
                *[F.col(f.name).cast(f.dataType) if f.name in staged.columns
                  else F.lit(None).cast(f.dataType).alias(f.name) for f in rfields]) \
                .write.insertInto(reject_table)
    finally:
        remove_own_path(spark, path)
    return LoadReport(target, good, rows_rejected=bad)


def layout_ddl(layout: Sequence[Field]) -> str:
    return ", ".join(f"`{f.name}` {f.sql_type}" for f in layout)
