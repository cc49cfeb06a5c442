"""Schema description and alignment of a source to a target's columns.

A copy moves only the columns both sides share and never alters the target.
Alignment is a by-name projection, so it costs nothing at run time: Catalyst
folds it into the scan and prunes the columns that are not copied.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DECLARED = "__CHAR_VARCHAR_TYPE_STRING"


def declared_type(f: T.StructField) -> str:
    """A column's SQL type as declared, e.g. ``varchar(4)`` or ``decimal(20,2)``."""
    return f.metadata.get(_DECLARED) or f.dataType.simpleString()


def describe_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, declared type, nullability."""
    rows = [(f.name, i + 1, declared_type(f), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, ordinal int, data_type string, nullable boolean")


@dataclass
class Alignment:
    """The projection that makes a source fit a target, and what it leaves out."""

    columns: list[Column]
    copied: list[str]
    dropped: list[str]
    target_only: list[str] = field(default_factory=list)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns)


def _index(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in schema.fields}


def _null_of(f: T.StructField) -> Column:
    return F.lit(None).cast(f.dataType).alias(f.name)


def align_by_name(source: T.StructType, target: T.StructType) -> Alignment:
    """Match columns by name, ignoring case; the target's type wins.

    Target-only columns become NULL.  A value that does not fit the target
    type fails the write (ANSI casts and declared lengths are enforced).
    """
    src = _index(source)
    cols, copied, target_only = [], [], []
    for f in target.fields:
        s = src.get(f.name.lower())
        if s is None:
            cols.append(_null_of(f))
            target_only.append(f.name)
        else:
            cols.append(F.col(f"`{s.name}`").cast(f.dataType).alias(f.name))
            copied.append(s.name)
    taken = {c.lower() for c in copied}
    dropped = [f.name for f in source.fields if f.name.lower() not in taken]
    return Alignment(cols, copied, dropped, target_only)


def align_strict(source: T.StructType, target: T.StructType) -> Alignment:
    """Match columns equal in name, declared length and type; sorted by name.

    Columns whose declared type differs are not copied and are reported as
    dropped, so nothing is converted silently.
    """
    src = _index(source)
    cols, copied, target_only = [], [], []
    for f in target.fields:
        s = src.get(f.name.lower())
        if s is not None and declared_type(s) == declared_type(f):
            cols.append(F.col(f"`{s.name}`").alias(f.name))
            copied.append(s.name)
        else:
            cols.append(_null_of(f))
            target_only.append(f.name)
    taken = {c.lower() for c in copied}
    dropped = sorted(f.name for f in source.fields if f.name.lower() not in taken)
    return Alignment(cols, sorted(copied), dropped, target_only)


SIMPLE_TYPES = (T.StringType, T.CharType, T.VarcharType, T.DateType, T.TimestampType,
                T.TimestampNTZType, T.NumericType)


def align_simple_types(source: T.StructType, target: T.StructType) -> Alignment:
    """By-name alignment restricted to character, date-time and numeric columns.

    Shared columns of any other type (arrays, maps, structs, booleans, binary)
    are left out, stay NULL in the target and are reported as dropped.
    """
    simple = T.StructType([f for f in source.fields if isinstance(f.dataType, SIMPLE_TYPES)])
    base = align_by_name(simple, target)
    kept = {c.lower() for c in base.copied}
    dropped = [f.name for f in source.fields if f.name.lower() not in kept]
    return Alignment(base.columns, base.copied, dropped, base.target_only)


def schema_diff(spark: SparkSession, source: T.StructType, target: T.StructType) -> DataFrame:
    """Compare two column lists by lower-cased name without blocking anything.

    One row per name on either side with both SQL types (NULL where absent)
    and a status of ``same``, ``type_differs``, ``source_only`` or ``target_only``.
    """
    src = {f.name.lower(): declared_type(f) for f in source.fields}
    tgt = {f.name.lower(): declared_type(f) for f in target.fields}
    rows = []
    for name in list(src) + [n for n in tgt if n not in src]:
        s, t = src.get(name), tgt.get(name)
        if s is None:
            status = "target_only"
        elif t is None:
            status = "source_only"
        else:
            status = "same" if s == t else "type_differs"
        rows.append((name, s, t, status))
    return spark.createDataFrame(
        rows, "column_name string, source_type string, target_type string, status string")
