"""Load DataFrames into catalog tables: append, replace, partition refresh.

Parquet tables have no row-level delete or transactional overwrite, so every
operation that removes rows follows the same shape:

1. align the new rows to the target's columns by name;
2. write them beside the old ones (one pass over the source, with the rows
   counted by an ``Observation`` during that write);
3. validate the written rows;
4. publish: point the table at its new folder, overwrite the partitions that
   have new rows, or swap a partition's location; matched partitions with no
   new rows are truncated.

Old rows go only after the new ones are in place, so a failed write leaves the
target as it was.  Publishing several partitions is one Spark write but is not
atomic across partitions.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulage.operators.align import Alignment, align_by_name, align_simple_types, align_strict, declared_type
from haulage.operators.compare import checksum
from haulage.sources.jdbc import key_cuts, read_jdbc
from haulage.workspace import remove_own_path, scratch_path

Validator = Callable[[DataFrame], None]

ALIGNERS = {"by_name": align_by_name, "strict": align_strict, "simple_types": align_simple_types}


@dataclass
class LoadReport:
    """What one load did to its target."""

    target: str
    rows_written: int = 0
    rows_rejected: int = 0
    dropped_columns: list[str] = field(default_factory=list)
    partitions_replaced: list[str] = field(default_factory=list)
    rows_per_shard: dict[int, int] = field(default_factory=dict)
    rows_inserted: int = 0
    rows_updated: int = 0


@dataclass(frozen=True)
class CopyOptions:
    """What one table of a multi-table copy does differently: a filter, a mask over whole partition labels, its alignment."""

    where: str | None = None
    mask_column: str | None = None
    mask: str | None = None
    align: str = "by_name"

    def select(self, df: DataFrame) -> DataFrame:
        if self.mask is not None:
            df = df.where(F.col(self.mask_column).isin(_labels_like(df, self.mask_column, self.mask)))
        return df.where(self.where) if self.where else df


class LoadError(RuntimeError):
    """A load was refused or failed validation; the target is unchanged."""


class CopyFailed(LoadError):
    """Some tables of a multi-table copy failed; ``report`` tells which, the others are loaded."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_target(source: str, *, to_schema: str | None = None, to_table: str | None = None) -> str:
    """Target name of a copy: the source's own schema and table unless overridden; an empty name is an error."""
    if to_schema == "" or to_table == "":
        raise LoadError("a target name that is given must not be empty")
    schema, _, table = source.rpartition(".")
    schema = to_schema if to_schema is not None else schema
    table = to_table if to_table is not None else table
    return f"{schema}.{table}" if schema else table


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def list_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The table's partitions from the catalog (metadata only, no data read)."""
    if not partition_columns(spark, table):
        return []
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {}
        for part in row[0].split("/"):
            k, v = part.split("=", 1)
            spec[unquote(k)] = unquote(v)
        out.append(spec)
    return out


def full_match(mask: str) -> Callable[[str], bool]:
    """A regular-expression mask matched against the whole label."""
    rx = re.compile(mask)
    return lambda label: label is not None and rx.fullmatch(label) is not None


def align_to(df: DataFrame, spark: SparkSession, target: str, how: str = "by_name") -> tuple[DataFrame, Alignment]:
    alignment = ALIGNERS[how](df.schema, spark.table(target).schema)
    return within_declared(alignment.apply(df), spark, target), alignment


def within_declared(df: DataFrame, spark: SparkSession, target: str) -> DataFrame:
    """Fail on text longer than the target declares, while rows are staged and not when they are published.

    Blanks past the declared length are cut, as on any write.
    """
    checked = {}
    for field in spark.table(target).schema.fields:
        if (declared := re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type(field))) and field.name in df.columns:
            value, most = F.col(f"`{field.name}`"), int(declared[1])
            error = F.raise_error(F.lit(f"a value of {field.name} is longer than {declared_type(field)}"))
            checked[field.name] = (F.when(F.length(value) <= most, value).when(F.length(F.rtrim(value)) <= most, F.left(value, F.lit(most)))
                                   .when(value.isNotNull(), error))
    return df.withColumns(checked) if checked else df


def observed(obs: Observation, name: str = "rows") -> int:
    """A count taken during a write.

    When Spark finds at run time that there are no rows, it drops the count
    from the plan and has no metrics to give.
    """
    try:
        return int(obs.get.get(name) or 0)
    except Py4JJavaError as error:
        if "assertion failed" not in str(error.java_exception):
            raise
        return 0


def stage(df: DataFrame, label: str) -> tuple[str, int]:
    """Write rows to a fresh scratch folder; returns the path and the row count."""
    spark = df.sparkSession
    path = scratch_path(spark, f"stage-{label}")
    obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return path, observed(obs)


def _staged(spark: SparkSession, path: str, target: str) -> DataFrame:
    cols = [f.name for f in spark.table(target).schema.fields]
    return spark.read.parquet(path).select(*cols)


def for_partitioned_write(df: DataFrame, spark: SparkSession, target: str) -> DataFrame:
    """Group rows by the target's partition columns before a write.

    Without it every task writes one file into every partition it touches.
    The rebalance hint lets adaptive execution split a hot partition over
    several tasks and merge small ones, so file counts stay proportional to
    the data, not to tasks x partitions.
    """
    parts = partition_columns(spark, target)
    return df.hint("rebalance", *parts) if parts else df


OVERWRITE_MODE_LOCK = threading.Lock()


def insert_with_mode(df: DataFrame, target: str, *, overwrite: bool, dynamic: bool) -> None:
    """``insertInto`` with a chosen partition overwrite mode.

    ``insertInto`` reads the mode from the session, not from write options, so
    it is set for the duration of the write; the lock keeps concurrent loads
    in one process from seeing each other's mode.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    with OVERWRITE_MODE_LOCK:
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic" if dynamic else "static")
        try:
            df.write.insertInto(target, overwrite=overwrite)
        finally:
            spark.conf.set(key, before)


def publish_staged(spark: SparkSession, path: str, target: str, *, overwrite: bool, dynamic: bool) -> None:
    """Write staged rows into the target (static or dynamic partition overwrite)."""
    insert_with_mode(for_partitioned_write(_staged(spark, path, target), spark, target), target,
                     overwrite=overwrite, dynamic=dynamic)


#: The label of a partition whose column is NULL.
NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"


def _truncate_partition(spark: SparkSession, target: str, spec: dict[str, str]) -> None:
    clause = ", ".join(f"{k} = {'null' if v == NULL_LABEL else sql_literal(v)}" for k, v in spec.items())
    spark.sql(f"TRUNCATE TABLE {target} PARTITION ({clause})")


def append(df: DataFrame, target: str, *, align: str = "by_name") -> LoadReport:
    """Append the shared columns to an existing table; duplicates are kept."""
    spark = df.sparkSession
    aligned, alignment = align_to(df, spark, target, align)
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    for_partitioned_write(aligned.observe(obs, F.count(F.lit(1)).alias("rows")), spark, target) \
        .write.insertInto(target)
    return LoadReport(target, observed(obs), dropped_columns=alignment.dropped)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a table; table details follow the columns, one of which may bear the same name."""
    return [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location"][-1]


def _twin_at(spark: SparkSession, target: str, location: str) -> str:
    """A second table with the target's definition and storage options over another folder."""
    twin = f"{target.rpartition('.')[0] or 'default'}.twin_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {twin} LIKE {target} LOCATION {sql_literal(location)}")
    return twin


def switch_together(loads: Mapping[str, DataFrame], *, validate: Validator | None = None) -> dict[str, int]:
    """Replace all rows of several unpartitioned tables, or of none; returns each table's new number of rows.

    The rows are written once, to new folders beside the tables' own, and counted
    again from there.  Then one catalog operation for each table points it
    to its new folder; if one fails, the tables before it are pointed back.
    The old folders are emptied last.  If a load fails, its new files are removed
    and every table has the rows it had.
    """
    spark = next(iter(loads.values())).sparkSession
    old = {target: table_location(spark, target) for target in loads}
    new = {target: f"{re.sub(r'-[0-9a-f]{12}$', '', folder)}-{uuid.uuid4().hex[:12]}" for target, folder in old.items()}
    rows, switched = {}, []
    try:
        for target, df in loads.items():
            twin, obs = _twin_at(spark, target, new[target]), Observation(f"switch_{uuid.uuid4().hex[:8]}")
            try:
                df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(twin)
                rows[target] = observed(obs)
                if spark.table(twin).count() != rows[target]:
                    raise LoadError(f"not all rows for {target} can be read back")
                if validate is not None:
                    validate(spark.table(twin))
            finally:
                spark.sql(f"DROP TABLE IF EXISTS {twin}")
        for target in loads:
            spark.sql(f"ALTER TABLE {target} SET LOCATION {sql_literal(new[target])}")
            switched.append(target)
    except BaseException:
        for target in switched:
            spark.sql(f"ALTER TABLE {target} SET LOCATION {sql_literal(old[target])}")
            spark.catalog.refreshTable(target)
        for folder in new.values():
            remove_own_path(spark, folder)
        raise
    for target, folder in old.items():
        spark.catalog.refreshTable(target)
        replaced = _twin_at(spark, target, folder)
        spark.createDataFrame([], spark.table(target).schema).write.insertInto(replaced, overwrite=True)
        spark.sql(f"DROP TABLE {replaced}")
    return rows


def switch_rows(df: DataFrame, target: str, *, validate: Validator | None = None) -> int:
    """Replace all rows of an unpartitioned table at once; returns the new number of rows."""
    return switch_together({target: df}, validate=validate)[target]


def partition_labels(rows: DataFrame, columns: Sequence[str]) -> list[dict[str, str]]:
    """The partitions that rows fall into, as the catalog names them; their number is bounded by the table's partitions."""
    labels = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_LABEL)).alias(c) for c in columns]
    return [r.asDict() for r in rows.select(*columns).distinct().select(*labels).collect()]


def in_partitions(labels: Sequence[dict[str, str]]) -> "F.Column":
    """Whether a row lies in one of the partitions; plain comparisons, so that only their files are read."""
    def one(label: dict[str, str]) -> "F.Column":
        return reduce(and_, [F.col(c).isNull() if v == NULL_LABEL else F.col(c) == v for c, v in label.items()])

    return reduce(or_, map(one, labels), F.lit(False))


def publish_partitions(spark: SparkSession, path: str, target: str, chosen: Sequence[dict[str, str]]) -> None:
    """Replace the chosen partitions by the staged rows; those without rows are emptied, after the write."""
    present = partition_labels(_staged(spark, path, target), partition_columns(spark, target))
    if present:
        publish_staged(spark, path, target, overwrite=True, dynamic=True)
    known = list_partitions(spark, target)
    for label in chosen:
        if label not in present and label in known:
            _truncate_partition(spark, target, label)


def replace_rows(df: DataFrame, target: str, *, validate: Validator | None = None) -> int:
    """Replace all rows of a table, partitioned or not, by rows aligned to it; returns their number."""
    spark = df.sparkSession
    if not partition_columns(spark, target):
        return switch_rows(df, target, validate=validate)
    path, rows = stage(df, "replace")
    try:
        if validate is not None:
            validate(_staged(spark, path, target))
        publish_partitions(spark, path, target, list_partitions(spark, target))
    finally:
        remove_own_path(spark, path)
    return rows


def replace(df: DataFrame, target: str, *, align: str = "by_name",
            validate: Validator | None = None) -> LoadReport:
    """Truncate-and-load: write and validate the new rows, then let them take the old ones' place.

    The target's definition stays; if writing or validation fails the old rows
    are still there.  Running it twice gives the same table.
    """
    aligned, alignment = align_to(df, df.sparkSession, target, align)
    return LoadReport(target, replace_rows(aligned, target, validate=validate), dropped_columns=alignment.dropped)


def insert_into_empty(df: DataFrame, target: str, *, align: str = "by_name") -> LoadReport:
    """Load only into an empty table; a non-empty target fails with nothing written."""
    spark = df.sparkSession
    if not spark.table(target).isEmpty():
        raise LoadError(f"{target} is not empty; INSERT mode loads only into an empty table")
    return append(df, target, align=align)


LOAD_MODES = {"APPEND": append, "INSERT": insert_into_empty, "REPLACE": replace, "TRUNCATE": replace}


def load(df: DataFrame, target: str, mode: str = "APPEND", **kwargs) -> LoadReport:
    """Load with a named mode: APPEND, INSERT (target must be empty), REPLACE or TRUNCATE."""
    try:
        fn = LOAD_MODES[mode.upper()]
    except KeyError:
        raise ValueError(f"unknown load mode {mode!r}") from None
    return fn(df, target, **kwargs)


def stage_with_labels(df: DataFrame, label: str, column: str) -> tuple[str, int, list[str]]:
    """Stage rows and, in the same pass, collect the distinct labels of ``column``.

    The label set is an observed metric of the write, bounded by the number
    of partitions, so no second pass over the data is needed to learn which
    partitions the rows fall into.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"stage-{label}")
    obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(F.col(column)).alias("labels")) \
        .write.mode("errorifexists").parquet(path)
    got = obs.get
    return path, int(got["rows"]), sorted(got["labels"] or [])


def _labels_like(df: DataFrame, column: str, mask: str) -> list[str]:
    """The source's labels that fully match a mask; only the label column is read."""
    return [r[0] for r in df.select(column).where(F.col(column).rlike(f"^(?:{mask})$")).distinct().collect()]


def replace_partitions(df: DataFrame, target: str, *, column: str, mask: str | None = None,
                       labels: Iterable[str] | None = None, source_column: str | None = None,
                       remap_to: str | None = None, truncate: bool = True, align: str = "by_name",
                       only_nonempty: bool = False, validate: Validator | None = None) -> LoadReport:
    """Replace (or append to) the target partitions selected by a mask or a label list.

    ``column`` is the target's partition column; the source's rows are picked
    by ``source_column`` (default: the same name).  With ``remap_to`` the rows
    of the single selected source label are loaded under that target label.
    Selected partitions come from the request, not from the rows: a selected
    partition that receives no rows is truncated (unless ``only_nonempty``,
    which selects only labels the source has rows for).  A mask matching
    nothing is an error and changes nothing.  The source is read once: the
    matching rows are staged and their labels observed during that write.
    """
    spark = df.sparkSession
    source_column = source_column or column
    existing = [p[column] for p in list_partitions(spark, target)]
    if mask is not None:
        # A list of labels prunes partitions and reaches the file scan, which a pattern does not.
        rows_in = df.where(F.col(source_column).isin(_labels_like(df, source_column, mask)))
        match = full_match(mask)
        requested = [p for p in existing if match(p)]
    else:
        requested = sorted(set(labels or []))
        if not requested:
            raise LoadError("no partition labels given")
        rows_in = df.where(F.col(source_column).isin(requested))
    if remap_to is not None and rows_in.isEmpty():
        raise LoadError(f"the source has no partition {mask or requested} to load as {remap_to!r}")
    if remap_to is not None or source_column != column:
        rows_in = rows_in.withColumn(column, F.col(source_column) if remap_to is None else F.lit(remap_to))
    if not truncate:
        report = append(rows_in, target, align=align)
        report.partitions_replaced = []
        return report
    aligned, alignment = align_to(rows_in, spark, target, align)
    path, rows, present = stage_with_labels(aligned, "partitions", column)
    try:
        if mask is not None and not present and not requested:
            raise LoadError(f"no partition of {target} or its source matches {mask!r}")
        if remap_to is not None:
            chosen = [remap_to]
        elif mask is not None:
            chosen = sorted(set(present) | set(requested))
        else:
            chosen = requested
        stray = sorted(set(present) - set(chosen))
        if stray:
            raise LoadError(f"staged rows fall outside the selected partitions: {stray[:5]}")
        if validate is not None:
            validate(_staged(spark, path, target))
        if rows:
            publish_staged(spark, path, target, overwrite=True, dynamic=True)
        replaced = sorted(present)
        if not only_nonempty:
            for label in chosen:
                if label not in present and label in existing:
                    _truncate_partition(spark, target, {column: label})
            replaced = sorted(set(chosen))
    finally:
        remove_own_path(spark, path)
    return LoadReport(target, rows, dropped_columns=alignment.dropped, partitions_replaced=replaced)


def replace_subpartitions(df: DataFrame, target: str, *, column: str, sub_column: str,
                          sub_mask: str, partition_mask: str | None = None,
                          align: str = "by_name") -> LoadReport:
    """Replace the second-level partitions whose label fully matches ``sub_mask``.

    Every matching subpartition present in the source or the target is replaced
    by the source rows carrying that label; all others stay.  A partition mask
    may not be combined with a subpartition mask.
    """
    if partition_mask is not None:
        raise LoadError("give either a partition mask or a subpartition mask, not both")
    spark = df.sparkSession
    match = full_match(sub_mask)
    existing = [p for p in list_partitions(spark, target) if match(p.get(sub_column))]
    rows_in = df.where(F.col(sub_column).isin(_labels_like(df, sub_column, sub_mask)))
    aligned, alignment = align_to(rows_in, spark, target, align)
    pair = F.concat_ws("\u0000", F.col(column), F.col(sub_column))
    path, rows, pairs = stage_with_labels(aligned.withColumn("_hl_pair", pair), "subpartitions", "_hl_pair")
    try:
        present = {tuple(p.split("\u0000", 1)) for p in pairs}
        if not present and not existing:
            raise LoadError(f"no subpartition matches {sub_mask!r}")
        if rows:
            publish_staged(spark, path, target, overwrite=True, dynamic=True)
        for spec in existing:
            if (spec[column], spec[sub_column]) not in present:
                _truncate_partition(spark, target, {column: spec[column], sub_column: spec[sub_column]})
    finally:
        remove_own_path(spark, path)
    labels = sorted({s for _, s in present} | {p[sub_column] for p in existing})
    return LoadReport(target, rows, dropped_columns=alignment.dropped, partitions_replaced=labels)


def delete_and_reload(df: DataFrame, target: str, predicate: str, *, column: str | None = None,
                      label: str | None = None, align: str = "by_name") -> LoadReport:
    """Delete target rows matching ``predicate`` and load the source rows matching it.

    With ``column``/``label`` both sides are restricted to that partition.
    Only partitions that lose or gain rows are rewritten.  A predicate that is
    NULL counts as false, so such target rows are kept.  A failure leaves the
    target as it was.
    """
    spark = df.sparkSession
    cond = F.coalesce(F.expr(predicate), F.lit(False))
    aligned, alignment = align_to(df, spark, target, align)
    current = spark.table(target)
    if column is not None:
        aligned = aligned.where(F.col(column) == F.lit(label))
        current = current.where(F.col(column) == F.lit(label))
    new_rows, parts = aligned.where(cond), partition_columns(spark, target)
    obs = Observation(f"reload_{uuid.uuid4().hex[:8]}")
    counted = new_rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    if not parts:
        replace_rows(current.where(~cond).unionByName(counted), target)
        return LoadReport(target, observed(obs), dropped_columns=alignment.dropped)
    touched = partition_labels(current.where(cond).select(*parts).unionByName(new_rows.select(*parts)), parts)
    path, _ = stage(current.where(in_partitions(touched)).where(~cond).unionByName(counted), "reload")
    try:
        publish_partitions(spark, path, target, touched)
    finally:
        remove_own_path(spark, path)
    return LoadReport(target, observed(obs), dropped_columns=alignment.dropped,
                      partitions_replaced=sorted("/".join(t.values()) for t in touched))


def merge_latest(df: DataFrame, target: str, keys: Sequence[str], version: str, *, earliest: Sequence[str] = (),
                 align: str = "by_name") -> LoadReport:
    """Bring a table with one row for each key up to date: insert new keys, update those with a later ``version``.

    A key's row holds the values of its latest version, NULLs included, and the
    smallest value ever seen in each ``earliest`` column.  Of rows with equal
    key and version, which should be copies, the largest counts.  The
    result therefore depends neither on the order of rows nor on how they are dealt
    to merges, and merging rows again changes nothing.  Only partitions with a
    changed row are rewritten.  The report counts rows inserted and updated.
    """
    spark = df.sparkSession
    aligned, alignment = align_to(df, spark, target, align)
    current, parts = spark.table(target), partition_columns(spark, target)
    if parts:
        found = aligned.select(*parts)
        if not set(parts) <= set(keys):
            # A later version may lie in another partition than the row it replaces.
            same = reduce(and_, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
            found = found.unionByName(current.alias("old").join(aligned.select(*keys).alias("new"), same, "left_semi").select(*parts))
        current = current.where(in_partitions(partition_labels(found, parts)))
    values = [version, *(c for c in current.columns if c not in {*keys, *earliest, version})]
    side = lambda rows, old: rows.select(*keys, *earliest, F.struct(*values).alias("_row"), F.lit(old).alias("_old"))
    was = lambda c: F.when(F.col("_old"), F.col(c))
    merged = side(current, True).unionByName(side(aligned, False)).groupBy(*keys).agg(
        F.max("_row").alias("_row"), F.max(was("_row")).alias("_was"), *[F.min(c).alias(c) for c in earliest],
        *[F.min(was(c)).alias(f"_was_{c}") for c in earliest])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_was_{c}")) for c in earliest], F.col("_row").eqNullSafe(F.col("_was")))
    obs = Observation(f"merge_{uuid.uuid4().hex[:8]}")
    merged = merged.withColumns({"_new": F.col("_was").isNull(), "_changed": ~same}).observe(
        obs, F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new") & F.col("_changed")).alias("updated"))
    kept = merged.select(*keys, *earliest, "_row.*", "_changed", F.struct(*[(F.col(f"_was.{p}") if p in values else F.col(p)).alias(p) for p in parts]
                                                                       or [F.lit(0).alias("none")]).alias("_from"), "_new")
    path, _ = stage(kept, "merge")
    try:
        report = LoadReport(target, observed(obs, "inserted") + observed(obs, "updated"), dropped_columns=alignment.dropped,
                            rows_inserted=observed(obs, "inserted"), rows_updated=observed(obs, "updated"))
        if report.rows_written and not parts:
            switch_rows(_staged(spark, path, target), target)
        elif report.rows_written:
            staged = spark.read.parquet(path)
            moved = staged.where("_changed").select(*parts).unionByName(staged.where("_changed and not _new").select("_from.*"))
            touched = partition_labels(moved, parts)
            chosen, _ = stage(_staged(spark, path, target).where(in_partitions(touched)), "merged")
            try:
                publish_partitions(spark, chosen, target, touched)
            finally:
                remove_own_path(spark, chosen)
            report.partitions_replaced = sorted("/".join(t.values()) for t in touched)
    finally:
        remove_own_path(spark, path)
    return report


def refresh_stale_partitions(df: DataFrame, target: str, *, column: str, loaded: str, align: str = "by_name") -> LoadReport:
    """Replace the partitions whose source has rows loaded since the last run, however old their business dates are.

    The time of the last run is a property of the target.  It becomes the
    largest ``loaded`` of the source once all partitions are in place, so a failed
    run is made up for by the next.  A target without it is filled whole.
    """
    spark = df.sparkSession
    known = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target}").collect()}
    newest = df.agg(F.max(loaded).cast("string")).first()[0]
    late = df.where(F.col(loaded) >= F.lit(known[LAST_RUN]).cast(df.schema[loaded].dataType)) if LAST_RUN in known else df
    labels = sorted(r[0] for r in late.select(column).distinct().collect())
    report = replace_partitions(df, target, column=column, labels=labels, align=align) if labels else LoadReport(target)
    if newest is not None:
        save_last_run(spark, target, newest)
    return report


def repair_partitions(df: DataFrame, target: str, *, column: str) -> LoadReport:
    """Load again the partitions of a copy whose rows differ from the source's, and drop those the source lacks.

    Partitions are compared over all columns that both sides share, by
    checksums that don't depend on the order of rows, so each side is read
    once and nothing is shuffled but one row for each partition.
    """
    spark = df.sparkSession
    aligned, _ = align_to(df, spark, target)
    shared = [c for c in spark.table(target).columns if c.lower() in {d.lower() for d in df.columns}]
    sums = lambda rows: {r[0]: tuple(r)[1:] for r in rows.groupBy(F.col(column).cast("string")).agg(*checksum(shared)).collect()}
    wanted, found = sums(aligned), sums(spark.table(target))
    differing = sorted(label for label in wanted if label is not None and found.get(label) != wanted[label])
    report = replace_partitions(df, target, column=column, labels=differing) if differing else LoadReport(target)
    surplus = sorted(label for label in found if label is not None and label not in wanted)
    for label in surplus:
        spark.sql(f"ALTER TABLE {target} DROP PARTITION (`{column}` = {sql_literal(label)})")
    report.partitions_replaced = sorted([*differing, *surplus])
    return report


LAST_RUN = "haulage.last_run"


def save_last_run(spark: SparkSession, target: str, time: object) -> None:
    """Record up to which load time a table is complete."""
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{LAST_RUN}' = {sql_literal(time)})")


def clone_uncompressed(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Create an empty twin whose data stays uncompressed, whoever loads it; an older twin is dropped first.

    Returns the twin, which has the source's columns, types and partitioning.
    """
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    schema, parts = spark.table(source).schema, partition_columns(spark, source)
    columns = ", ".join(f"`{f.name}` {declared_type(f)}{'' if f.nullable else ' NOT NULL'}" for f in schema)
    by = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet OPTIONS ('compression' = 'uncompressed'){by}")
    return spark.table(target)


def compressed_files(table: DataFrame) -> int:
    """How many of a table's Parquet files hold compressed data; Spark names each after its codec."""
    return sum(re.search(r"\.(snappy|gz|zstd|lz4|lz4raw|lzo|br)\.parquet$", name) is not None for name in table.inputFiles())


def staged_append(df: DataFrame, target: str, *, align: str = "by_name") -> LoadReport:
    """Append through a temporary twin of the target that is dropped afterwards."""
    spark = df.sparkSession
    db, _, name = target.rpartition(".")
    twin = f"{db + '.' if db else ''}{name}_twin_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {twin} LIKE {target}")
    try:
        report = append(df, twin, align=align)
        spark.table(twin).write.insertInto(target)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {twin}")
    report.target = target
    return report


def exchange_partition(df: DataFrame, target: str, *, column: str, label: str,
                       validate: Validator | None = None, align: str = "by_name") -> LoadReport:
    """Load one partition into a side table, validate it, then swap it in.

    The side table is a separate location holding the partition's rows; after
    validation the target partition is pointed at that location in one
    catalog operation, so readers see either the old or the new partition.
    A failed validation leaves the target unchanged.  The rows then replace the
    old ones in the partition's own folder, and the partition is pointed back, so
    recovering the table's partitions finds nothing outdated.
    """
    spark = df.sparkSession
    rows_in = df.where(F.col(column) == F.lit(label))
    aligned, alignment = align_to(rows_in, spark, target, align)
    data_cols = [c for c in aligned.columns if c != column]
    # The new partition belongs to the table, so it lives in the table's own storage.
    # Its name is not that of a partition, so recovering the table's partitions does not find it.
    location = f"{table_location(spark, target)}/_swapped-{uuid.uuid4().hex[:12]}"
    side = f"side_{uuid.uuid4().hex[:10]}"
    db, _, _ = target.rpartition(".")
    side = f"{db}.{side}" if db else side
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                    for f in aligned.schema.fields if f.name != column)
    spark.sql(f"CREATE TABLE {side} ({ddl}) USING parquet LOCATION '{location}'")
    try:
        obs = Observation(f"side_{uuid.uuid4().hex[:8]}")
        aligned.select(*data_cols).observe(obs, F.count(F.lit(1)).alias("rows")) \
            .write.insertInto(side, overwrite=True)
        rows = int(obs.get["rows"])
        if validate is not None:
            validate(spark.table(side))
        spec = f"{column} = {sql_literal(label)}"
        if any(p.get(column) == label for p in list_partitions(spark, target)):
            details = spark.sql(f"DESCRIBE TABLE EXTENDED {target} PARTITION ({spec})").collect()
            # The partition's own folder is named before the table's.
            own = next(r.data_type for r in details if r.col_name == "Location")
            spark.sql(f"ALTER TABLE {target} PARTITION ({spec}) SET LOCATION '{location}'")
            spark.catalog.refreshTable(target)
            spark.sql(f"CREATE TABLE {side}_own ({ddl}) USING parquet LOCATION {sql_literal(own)}")
            try:
                spark.table(side).write.insertInto(f"{side}_own", overwrite=True)
            finally:
                spark.sql(f"DROP TABLE {side}_own")
            spark.sql(f"ALTER TABLE {target} PARTITION ({spec}) SET LOCATION {sql_literal(own)}")
            remove_own_path(spark, location)
        else:
            spark.sql(f"ALTER TABLE {target} ADD PARTITION ({spec}) LOCATION '{location}'")
        spark.catalog.refreshTable(target)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {side}")
    return LoadReport(target, rows, dropped_columns=alignment.dropped, partitions_replaced=[label])


def clone_table(spark: SparkSession, source: str, target: str, *, drop_first: bool = False) -> DataFrame:
    """Create an empty twin with the same columns, types, order and partitioning.

    Returns the twin's columns: column_name, ordinal, data_type, is_partition.
    """
    if drop_first:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"CREATE TABLE {target} LIKE {source}")
    parts = set(partition_columns(spark, target))
    rows = [(f.name, i + 1, declared_type(f), f.name in parts)
            for i, f in enumerate(spark.table(target).schema.fields)]
    return spark.createDataFrame(rows, "column_name string, ordinal int, data_type string, is_partition boolean")


def create_from_query(df: DataFrame, target: str) -> LoadReport:
    """Create a table from a result's shape and load it; an existing target aborts."""
    if df.sparkSession.catalog.tableExists(target):
        raise LoadError(f"{target} already exists")
    obs = Observation(f"create_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .format("parquet").saveAsTable(target)
    return LoadReport(target, int(obs.get["rows"]))


def copy_tables(spark: SparkSession, names: Sequence[str], source: Callable[[str], DataFrame],
                target: Callable[[str], str], *, mode: str = "TRUNCATE",
                options: Mapping[str, CopyOptions] | None = None, raise_on_failure: bool = True,
                parallelism: int = 1) -> DataFrame:
    """Copy a list of tables; repeated names collapse and ``options`` holds what differs by table.

    Returns one report row per distinct name (lower case): table_name,
    rows_written, status, dropped_columns, error.  With ``parallelism`` > 1 the loads are submitted
    as concurrent Spark jobs that share the cluster.  A failed table keeps
    its old target; with ``raise_on_failure`` the job then fails after the
    report is built.
    """
    seen: list[str] = []
    for n in names:
        if n.lower() not in seen:
            seen.append(n.lower())

    def one(name: str):
        try:
            chosen = (options or {}).get(name, CopyOptions())
            done = load(chosen.select(source(name)), target(name), mode, align=chosen.align)
            return (name, done.rows_written, "OK", done.dropped_columns, None), None
        except Exception as exc:
            return (name, None, "FAILED", None, str(exc)), exc

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, seen))
    rows = [r for r, _ in results]
    failures = [(r[0], e) for r, e in results if e is not None]
    result = spark.createDataFrame(rows, "table_name string, rows_written bigint, status string, "
                                         "dropped_columns array<string>, error string")
    if failures and raise_on_failure:
        raise CopyFailed(f"copy failed for {[n for n, _ in failures]}", result) from failures[0][1]
    return result


def shard_of(key: str, ranges: Sequence[tuple[int, object, object]]) -> "F.Column":
    """The shard number of each row's key: a bounded CASE over at most a few dozen ranges."""
    expr = None
    for shard_no, low, high in ranges:
        cond = F.col(key).isNull() if shard_no == 0 else F.col(key).between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(shard_no)) if expr is None else expr.when(cond, F.lit(shard_no))
    return expr


def _typed_literal(value: object) -> str:
    """A bound in a database's SQL: text quoted, numbers plain, dates and timestamps in the form every JDBC driver translates."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(sep=' ')}'}}"
    if isinstance(value, date):
        return f"{{d '{value.isoformat()}'}}"
    return "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)


def shard_predicates(key: str, ranges: Sequence[tuple[int, object, object]], *, quote: str = '"') -> list[str]:
    """One SQL predicate per shard, e.g. for a parallel JDBC read (one query per shard).

    The key is quoted (``quote``, standard SQL double quotes by default) so a
    database that folds unquoted names to upper case still finds it.
    """
    col = f"{quote}{key}{quote}"
    out = []
    for shard_no, low, high in ranges:
        out.append(f"{col} IS NULL" if shard_no == 0 else f"{col} >= {_typed_literal(low)} AND {col} <= {_typed_literal(high)}")
    return out


def copy_sharded(df: DataFrame, target: str, *, key: str, ranges: Sequence[tuple[int, object, object]],
                 max_shards: int = 20, align: str = "by_name") -> LoadReport:
    """Copy a table as concurrent key-range shards with the result of a plain copy.

    The table is read once: each row is tagged with its shard by a range
    lookup, and the shards are written side by side, each to files of its own,
    so that a later filter on the key skips the other shards' files (for a JDBC
    source ``shard_predicates`` make each shard its own query).  Any failed shard
    fails the whole write, so the job never reports success for a partial
    copy.  The report holds the rows written per shard, counted during the
    write.
    """
    if len([r for r in ranges if r[0] != 0]) > max_shards:
        raise LoadError(f"at most {max_shards} shards are allowed")
    spark = df.sparkSession
    tagged = df.withColumn("_hl_shard", shard_of(key, ranges)).hint("rebalance", "_hl_shard")
    obs = Observation(f"shards_{uuid.uuid4().hex[:8]}")
    counted = tagged.observe(obs, *[F.sum(F.when(F.col("_hl_shard") == s, 1).otherwise(0)).alias(f"s{s}")
                                    for s, _, _ in ranges])
    aligned, alignment = align_to(counted, spark, target, align)
    aligned.write.insertInto(target)
    per = {s: int(obs.get[f"s{s}"] or 0) for s, _, _ in ranges}
    return LoadReport(target, sum(per.values()),
                      dropped_columns=[c for c in alignment.dropped if c != "_hl_shard"],
                      rows_per_shard=per)


def cut_predicates(column: str, cuts: Sequence[object]) -> list[str]:
    """SQL conditions that deal every row of a database table to exactly one range, NULL keys to the last.

    A range holds the keys up to its cut that no range before it holds.  That
    stays complete and free of overlaps even if the database orders text
    differently than Spark does.
    """
    above = [f"{column} > {_typed_literal(c)}" for c in cuts]
    ranges = [" AND ".join([*above[:k], f"{column} <= {_typed_literal(c)}"]) for k, c in enumerate(cuts)]
    return [*ranges, " AND ".join(above or [f"{column} IS NOT NULL"]), f"{column} IS NULL"]


def copy_from_database(spark: SparkSession, alias: str, table: str, target: str, *, key: str, shards: int = 8,
                       max_shards: int = 20, align: str = "by_name") -> LoadReport:
    """Append a database table, read in key ranges side by side by separate queries.

    The key may be a number, date, timestamp or text, repeat and be NULL: rows
    with equal keys share a range and NULL keys have one of their own.  All
    ranges are written by one Spark job, so if one fails nothing is appended.
    The database itself finds where the ranges end.  The report counts the
    rows of each range, the NULL keys as the last.
    """
    if not 1 <= shards <= max_shards:
        raise LoadError(f"between 1 and {max_shards} shards are allowed")
    column = next(f.name for f in read_jdbc(spark, alias, table).schema.fields if f.name.lower() == key.lower())
    quoted = '"' + column.replace('"', '""') + '"'
    predicates = cut_predicates(quoted, key_cuts(spark, alias, table, quoted, shards))
    # Each condition is one partition of the read.
    rows = read_jdbc(spark, alias, table, predicates=predicates).withColumn("_hl_shard", F.spark_partition_id())
    obs = Observation(f"ranges_{uuid.uuid4().hex[:8]}")
    counted = rows.observe(obs, *[F.count(F.when(F.col("_hl_shard") == k, 1)).alias(f"s{k}") for k in range(len(predicates))])
    aligned, alignment = align_to(counted, spark, target, align)
    for_partitioned_write(aligned, spark, target).write.insertInto(target)
    per = {k: observed(obs, f"s{k}") for k in range(len(predicates))}
    return LoadReport(target, sum(per.values()), dropped_columns=[c for c in alignment.dropped if c != "_hl_shard"], rows_per_shard=per)
