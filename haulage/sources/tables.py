"""Table, query and partition sources.

Sources are lazy DataFrames: projections and filters given here reach the
Parquet scan (``PushedFilters`` / ``ReadSchema``) or the JDBC query, and a
filter on a partition column prunes whole partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Expose Parquet tables of a folder to SQL under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def scan_table(df: DataFrame, columns: Sequence[str] | None = None, where: str | Column | None = None,
               limit: int = 0) -> DataFrame:
    """Chosen columns of a source, an optional bare predicate and a row limit (0 = all)."""
    out = df
    if where is not None:
        out = out.where(F.expr(where) if isinstance(where, str) else where)
    if columns:
        out = out.select(*columns)
    if limit:
        out = out.limit(limit)
    return out


def combine_predicates(*predicates: str | Column | None) -> Column:
    """AND together a job's conditions, for use in ``where``, which drops NULL results too."""
    cols = [F.expr(p) if isinstance(p, str) else p for p in predicates if p is not None]
    if not cols:
        return F.lit(True)
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def strip_statement(sql: str) -> str:
    """Drop surrounding blanks and trailing semicolons from a query text."""
    return re.sub(r"[\s;]+$", "", sql.strip())


def scan_query(spark: SparkSession, sql: str, where: str | Column | None = None,
               limit: int = 0, args: Mapping[str, object] | None = None) -> DataFrame:
    """SQL text as a source; the job's own filter and limit apply outside it."""
    df = spark.sql(strip_statement(sql), args=dict(args) if args else None)
    if where is not None:
        df = df.where(combine_predicates(where))
    if limit:
        df = df.limit(limit)
    return df


_PLACEHOLDER = re.compile(r"%([A-Za-z_][A-Za-z0-9_]*)%")


def bind_template(template: str, params: Mapping[str, object],
                  identifiers: Iterable[str] = ()) -> tuple[str, dict[str, object]]:
    """Turn ``%NAME%`` placeholders into named parameter markers.

    Values are bound as data (``:name``), never pasted into the text, so a
    value holding a quote cannot change the query.  Names listed in
    ``identifiers`` become ``IDENTIFIER(:name)``.  A placeholder with no
    parameter is an error.
    """
    idents = {i.upper() for i in identifiers}
    lookup = {k.upper(): v for k, v in params.items()}
    args: dict[str, object] = {}

    def swap(m: re.Match) -> str:
        name = m.group(1).upper()
        if name not in lookup:
            raise KeyError(f"no parameter for placeholder %{m.group(1)}%")
        marker = f"p_{name.lower()}"
        args[marker] = lookup[name]
        return f"IDENTIFIER(:{marker})" if name in idents else f":{marker}"

    return _PLACEHOLDER.sub(swap, template), args


def fill_template(template: str, params: Mapping[str, object], identifiers: Iterable[str] = ()) -> str:
    """Write parameters into ``%NAME%`` placeholders as SQL literals, those in ``identifiers`` as quoted names.

    For statements that take no parameter markers.  Quotes, backslashes and
    semicolons in a value stay part of it, and placeholder-like text in a
    value is left alone.
    """
    names, lookup = {i.upper() for i in identifiers}, {k.upper(): v for k, v in params.items()}

    def literal(m: re.Match) -> str:
        name = m.group(1).upper()
        if name not in lookup:
            raise KeyError(f"no parameter for placeholder %{m.group(1)}%")
        value = lookup[name]
        if name in names:
            return ".".join("`" + part.replace("`", "``") + "`" for part in str(value).split("."))
        if value is None:
            return "NULL"
        if isinstance(value, (bool, int, Decimal)):
            return str(value)
        # Line ends are escaped too, so that a placeholder in a comment stays in its line.
        text = "'" + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r") + "'"
        return f"TIMESTAMP_NTZ {text}" if isinstance(value, datetime) else f"DATE {text}" if isinstance(value, date) else text

    return _PLACEHOLDER.sub(literal, template)


def scan_query_params(spark: SparkSession, template: str, params: Mapping[str, object],
                      identifiers: Iterable[str] = ()) -> DataFrame:
    """Fill a query template from job parameters (bound as data) and read its result."""
    sql, args = bind_template(strip_statement(template), params, identifiers)
    return spark.sql(sql, args=args)


def scan_partition(df: DataFrame, column: str, label: str) -> DataFrame:
    """One named partition; on a partitioned table only its files are read."""
    return df.where(F.col(column) == F.lit(label))


def scan_subpartition(df: DataFrame, sub_column: str, label: str, *,
                      partition: str | None = None) -> DataFrame:
    """One named second-level partition; naming a partition as well is an error."""
    if partition is not None:
        raise ValueError("give either a partition or a subpartition, not both")
    return df.where(F.col(sub_column) == F.lit(label))


def partitions_matching(df: DataFrame, column: str, mask: str) -> list[str]:
    """Labels of a partition column that fully match a regular expression.

    Only the label column is read, and the distinct step aggregates partially
    before its shuffle.  No match is an error.
    """
    labels = sorted(r[0] for r in df.select(column).distinct()
                    .where(F.col(column).rlike(f"^(?:{mask})$")).collect())
    if not labels:
        raise ValueError(f"no partition label matches {mask!r}")
    return labels


def scan_partition_regex(df: DataFrame, column: str, mask: str) -> DataFrame:
    """Rows of every partition whose label fully matches ``mask`` (anchored both ends)."""
    return df.where(F.col(column).isin(partitions_matching(df, column, mask)))


def window_days(spec: str, as_of: date, default_end: int = 750) -> list[date]:
    """Days ``as_of - d`` for d in a window: ``"n"`` is [0, n), ``"a:b"`` [a, b), ``"a:"`` [a, 750)."""
    spec = spec.strip()
    if ":" in spec:
        a, b = spec.split(":", 1)
        lo, hi = int(a or 0), int(b) if b.strip() else default_end
    else:
        lo, hi = 0, int(spec)
    return [as_of - timedelta(days=d) for d in range(lo, hi)]


def day_labels(spec: str, as_of: date, label_format: str = "P%Y%m%d") -> list[str]:
    """Partition labels of the days in a window (as_of is a parameter, never the clock)."""
    return [d.strftime(label_format) for d in window_days(spec, as_of)]


def scan_recent_partitions(df: DataFrame, column: str, spec: str, as_of: date,
                           label_format: str = "P%Y%m%d") -> DataFrame:
    """Rows of the day partitions inside a window before ``as_of``.

    Labels without rows simply contribute nothing.  The label list has at most
    750 entries, so it is an ``IN`` list that prunes partitions at the scan.
    """
    return df.where(F.col(column).isin(day_labels(spec, as_of, label_format)))


def recent_predicate(column: str, as_of, days: int, *, truncate: bool = True) -> str:
    """SQL text ``column > trunc(as_of) - days`` (or without truncation), as_of a parameter."""
    at = f"timestamp_ntz'{as_of.isoformat(sep=' ')}'"
    base = f"cast(date_trunc('DAY', {at}) as timestamp_ntz)" if truncate else at
    return f"{column} > {base} - INTERVAL {int(days)} DAYS"


def scan_bucket(df: DataFrame, keys: Sequence[str], buckets: int, bucket: int) -> DataFrame:
    """The rows whose key hashes to one of ``buckets`` buckets (disjoint, together complete).

    Rows with equal keys always share a bucket, so a table can be copied or
    checked bucket by bucket; reading all buckets at once is one scan tagged
    with ``hash_bucket``.
    """
    if not 0 <= bucket < buckets:
        raise ValueError(f"bucket must be in [0, {buckets})")
    return df.where(F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)) == bucket)
