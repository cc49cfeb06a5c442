"""Run user SQL statements and script files in order and report status and row counts.

Spark SQL runs ordinary statements.  Parquet tables have no row-level
``DELETE`` or ``UPDATE``, so those two are recognised by Spark's own parser and
their conditions, as parsed, pick the rows to drop or change.  Only partitions
with such rows are written anew, and a table without partitions switches to its
new rows in one step, so a failing statement leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulage.sinks.tables import (in_partitions, partition_columns, partition_labels, publish_partitions, sql_literal, stage, switch_rows,
                                  within_declared)
from haulage.sources.tables import fill_template
from haulage.workspace import read_small_text, remove_own_path


def _rewrite(spark: SparkSession, table: str, alias: str | None, condition: Column | None, changes: Mapping[str, Column] | None) -> int:
    """Drop the rows that meet a condition or change some of their columns; returns how many there were."""
    current = spark.table(table)
    rows, hit = current.alias(alias or table.replace("`", "").rpartition(".")[2]), F.col("_hit")
    marked = rows.select("*", (F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))).alias("_hit"))
    parts, lower = partition_columns(spark, table), {k.lower(): v for k, v in (changes or {}).items()}
    if unknown := lower.keys() - {c.lower() for c in current.columns}:
        raise ValueError(f"{table} has no column {sorted(unknown)}")
    touched = []
    if parts:
        found = marked.where(hit)
        touched = partition_labels(found, parts)
        moved = [lower.get(p.lower(), F.col(p)).cast(current.schema[p].dataType).alias(p) for p in parts]
        # A changed partition column moves rows into partitions whose other rows must stay.
        touched += [t for t in (partition_labels(found.select(*moved), parts) if lower.keys() & {p.lower() for p in parts} else []) if t not in touched]
        if not touched:
            return 0
        marked = marked.where(in_partitions(touched))
    obs = Observation(f"rewrite_{uuid.uuid4().hex[:8]}")
    counted = marked.observe(obs, F.count_if("_hit").alias("n"))
    value = lambda f: F.when(hit, lower[f.name.lower()].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name) if f.name.lower() in lower else F.col(f.name)
    result = counted.where(~hit).drop("_hit") if changes is None else counted.select(*map(value, current.schema.fields))
    result = within_declared(result, spark, table)
    if not parts:
        switch_rows(result, table)
        return int(obs.get["n"])
    path, _ = stage(result, "rewrite")
    try:
        publish_partitions(spark, path, table, touched)
    finally:
        remove_own_path(spark, path)
    return int(obs.get["n"])


def delete_rows(spark: SparkSession, table: str, predicate: str | Column | None, *, alias: str | None = None) -> int:
    """Delete rows matching ``predicate`` (NULL counts as false); returns rows removed."""
    return _rewrite(spark, table, alias, F.expr(predicate) if isinstance(predicate, str) else predicate, None)


def update_rows(spark: SparkSession, table: str, assignments: Mapping[str, str | Column], predicate: str | Column | None, *,
                alias: str | None = None) -> int:
    """Set columns to expressions on rows matching ``predicate``; returns rows changed."""
    changes = {k: F.expr(v) if isinstance(v, str) else v for k, v in assignments.items()}
    return _rewrite(spark, table, alias, F.expr(predicate) if isinstance(predicate, str) else predicate, changes)


def _parts(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _table_name(parts) -> str:
    return ".".join(f"`{p}`" for p in _parts(parts))


def _as_column(spark: SparkSession, parsed) -> Column:
    """A parsed expression as a column, subqueries and qualified names included."""
    return Column(spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(parsed))


def _changed_table(plan) -> tuple[str, str | None]:
    """The table that a DELETE or UPDATE names, and its alias."""
    table, alias = plan.table(), None
    if table.getClass().getSimpleName() == "SubqueryAlias":
        alias, table = table.alias(), table.child()
    return _table_name(table.multipartIdentifier()), alias


def run_statement(spark: SparkSession, sql: str) -> int | None:
    """Run one statement; returns rows deleted, updated, created, inserted or returned."""
    text = sql.strip().rstrip(";").strip()
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    kind = plan.getClass().getSimpleName()
    if kind == "DeleteFromTable":
        table, alias = _changed_table(plan)
        return delete_rows(spark, table, _as_column(spark, plan.condition()), alias=alias)
    if kind == "UpdateTable":
        table, alias = _changed_table(plan)
        sets = {a.key().name().rpartition(".")[2].strip("`"): _as_column(spark, a.value()) for a in _parts(plan.assignments())}
        return update_rows(spark, table, sets, _as_column(spark, plan.condition().get()) if plan.condition().isDefined() else None, alias=alias)
    if kind == "CreateTableAsSelect":
        name = _table_name(plan.name().nameParts())
        if spark.catalog.tableExists(name):
            spark.sql(text)  # an error, or nothing to do with IF NOT EXISTS
            return 0
        spark.sql(text)
        return spark.table(name).count()
    if kind == "InsertIntoStatement":
        name = _table_name(plan.table().multipartIdentifier())
        spec = {pair._1(): pair._2() for pair in _parts(plan.partitionSpec().toSeq())}
        # An overwrite leaves only its own rows in what it replaces.
        written = spark.table(name)
        for column, value in spec.items():
            if value.isDefined():
                written = written.where(f"`{column}` = {sql_literal(value.get())}")
        before = 0 if plan.overwrite() else written.count()
        spark.sql(text)
        return spark.table(name).count() - before if not spec else written.count() - before
    df = spark.sql(text)
    if df.columns and not text.lower().startswith(("create", "drop", "alter", "truncate", "set", "use")):
        return df.count()
    return None


def run_statements(spark: SparkSession, statements: Sequence[str]) -> DataFrame:
    """Run statements in order, stopping at the first failure.

    Output: stmt_no, status ('OK' or 'FAILED') and num_rows (NULL on failure);
    statements after a failure are not run and not reported.
    """
    rows = []
    for i, stmt in enumerate(statements, start=1):
        try:
            rows.append((i, "OK", run_statement(spark, stmt)))
        except Exception:
            rows.append((i, "FAILED", None))
            break
    return spark.createDataFrame(rows, "stmt_no int, status string, num_rows bigint")


def split_script(spark: SparkSession, script: str) -> list[str]:
    """The statements of a script, divided by Spark's parser, so quotes and comments may hold a semicolon."""
    body = script.strip()
    body = body if not body or body.endswith(";") else f"{body}\n;"
    whole = f"BEGIN\n{body}\nEND"
    parsed = spark._jsparkSession.sessionState().sqlParser().parsePlan(whole).collection()
    origins = [part.origin() for part in _parts(parsed)]
    return [whole[o.startIndex().get():o.stopIndex().get() + 1] for o in origins]


def run_script(spark: SparkSession, path: str, parameters: Mapping[str, object], *, identifiers: Sequence[str] = ()) -> DataFrame:
    """Run the statements of a script file in order; see :func:`run_statements` for the report.

    ``%NAME%`` placeholders take their values from ``parameters`` as SQL
    literals, those in ``identifiers`` as names.  A missing parameter or a
    syntax error anywhere stops the script before its first statement.
    """
    script = fill_template(read_small_text(spark, path), parameters, identifiers)
    return run_statements(spark, split_script(spark, script))
