"""Delimited and fixed-width text exports, their manifests and read-back.

Records are rendered by column expressions and written by the executors as a
folder of part files; nothing passes through the driver.  A value that holds
the separator or a newline fails the job inside the same projection, so a
broken record is never written.  Unquoted CSV would be ambiguous, so it is
not used for data; quoted CSV stays available through Spark's CSV writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.functions.formats import DATE_PRESETS, encode_record, guard_fields, render_text
from haulage.operators.align import declared_type
from haulage.operators.numbering import any_rows, with_row_number
from haulage.sinks.tables import observed
from haulage.sources.landing import split_record
from haulage.workspace import path_exists, read_small_text, write_small_text

MANIFEST = "_manifest.json"


@dataclass
class ExportReport:
    """What one export wrote."""

    path: str
    rows_written: int
    columns: list[tuple[str, str]] = field(default_factory=list)
    separator: str = "|"
    header: bool = False
    partitions: list[tuple[str, str]] = field(default_factory=list)


def record_column(df: DataFrame, columns: Sequence[str], separator: str, *,
                  date_preset: str = "export_date", ts_preset: str = "export_ts") -> Column:
    """One unquoted record per row, failing on separator or newline inside a value."""
    fields = [(c, render_text(F.col(f"`{c}`"), df.schema[c].dataType,
                              date_preset=date_preset, ts_preset=ts_preset)) for c in columns]
    return guard_fields(encode_record([f for _, f in fields], separator), fields, separator)


def _with_header_per_partition(lines: DataFrame, header: str) -> DataFrame:
    """Prepend the header to every non-empty partition (one output file each)."""

    def add(batches):
        first = True
        for pdf in batches:
            if first and len(pdf):
                pdf = pd.concat([pd.DataFrame({"value": [header]}), pdf], ignore_index=True)
                first = False
            yield pdf

    return lines.mapInPandas(add, "value string")


def write_lines(lines: DataFrame, path: str, *, mode: str = "errorifexists",
                compression: str | None = None, header: str | None = None,
                partition_by: Sequence[str] = ()) -> None:
    """Write a one-column DataFrame of records (plus partition columns) as text."""
    if partition_by:
        # One set of files per partition value, rebalanced so a hot value spans tasks.
        lines = lines.hint("rebalance", *partition_by)
    if header is not None:
        # The CSV writer puts a header at the top of every file it writes; with one
        # pre-rendered column and quoting, trimming and escaping switched off it
        # writes each record verbatim.
        writer = (lines.select(F.col("value").alias(header), *partition_by).write.mode(mode)
                  .option("header", True).option("sep", "\u0001").option("quote", "\u0000")
                  .option("escapeQuotes", False).option("emptyValue", "").option("nullValue", "")
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .option("lineSep", "\n"))
        if compression:
            writer = writer.option("compression", compression)
        (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)
        return
    writer = lines.write.mode(mode).option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def export_delimited(df: DataFrame, path: str, *, separator: str = "|", header: bool = False,
                     mode: str = "errorifexists", compression: str | None = None,
                     order_by: Sequence[Column] = (), limit: int = 0,
                     partition_by: Sequence[str] = (), source_name: str | None = None,
                     manifest: bool = False, date_preset: str = "export_date",
                     ts_preset: str = "export_ts") -> ExportReport:
    """Export rows as unquoted delimited text, NULL as an empty field.

    Columns are written in the DataFrame's order (select them first to choose
    the order).  ``limit`` keeps any n rows *before* ``order_by`` sorts them;
    a sorted export is range-partitioned, so reading the part files in name
    order reads the rows in sort order.  In append mode no header is written,
    and the files already there are left as they are.  ``partition_by``
    writes one folder per value, named after it.
    """
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in partition_by]
    appending = mode == "append" and path_exists(spark, path)
    prior = read_manifest(spark, path) if appending and path_exists(spark, f"{path}/{MANIFEST}") else None
    if appending and manifest and prior is None:
        raise ValueError(f"{path} has no manifest that an appended run could extend")
    out = any_rows(df, limit) if limit else df
    line = record_column(out, data_cols, separator, date_preset=date_preset, ts_preset=ts_preset)
    if header or (prior and prior["header"]):
        # A reader tells the header by its text, so no record may equal it.
        line = F.when(line == separator.join(data_cols), F.raise_error(F.lit("a record equals the header line"))).otherwise(line)
    if header and not appending:
        # The writer that puts a header into every file would quote such a record.
        line = F.when(F.instr(line, "\r") > 0, F.raise_error(F.lit("a record under a header holds a carriage return"))).otherwise(line)
    obs = Observation(f"export_{uuid.uuid4().hex[:8]}")
    lines = out.select(line.alias("value"), *[F.col(p) for p in partition_by])
    if order_by:
        lines = out.orderBy(*order_by).select(line.alias("value"), *[F.col(p) for p in partition_by])
    lines = lines.observe(obs, F.count(F.lit(1)).alias("rows"))
    head = separator.join(data_cols) if header and not appending else None
    if head is not None and len(data_cols) == 1 and not partition_by:
        lines = _with_header_per_partition(lines, head)
        head_for_writer = None
    else:
        head_for_writer = head
    write_lines(lines, path, mode=mode, compression=compression, header=head_for_writer,
                partition_by=partition_by)
    columns = [(c, declared_type(df.schema[c])) for c in data_cols]
    report = ExportReport(path, observed(obs), columns, separator, head is not None,
                          [(c, declared_type(df.schema[c])) for c in partition_by])
    if prior:
        # The manifest describes the whole export: all its rows, and headers if the first run wrote them.
        whole = replace(report, rows_written=report.rows_written + prior["row_count"], header=prior["header"])
        write_manifest(spark, whole, prior["source_name"], compression=prior["compression"],
                       date_preset=prior["date_preset"], ts_preset=prior["timestamp_preset"])
    elif manifest:
        write_manifest(spark, report, source_name or "", compression=compression,
                       date_preset=date_preset, ts_preset=ts_preset)
    return report


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """An export's records as the column ``value``; a carriage return inside a record does not end it."""
    return spark.read.option("lineSep", "\n").text(path)


def _name_of(value: Column) -> Column:
    """A parameter value as part of a file name: ``n`` for NULL, else ``v`` and the URL-encoded text."""
    return F.coalesce(F.concat(F.lit("v"), F.url_encode(value.cast("string"))), F.lit("n"))


def export_by_parameters(spark: SparkSession, parameters: DataFrame, query: str, path: str) -> None:
    """Save the result of a query for each row of ``parameters`` in files of its own, named after all its values.

    ``query`` is SQL that returns one text column and may use the parameter
    columns as ``p.<name>``; compare with ``<=>`` where a parameter can be
    NULL.  Repeated parameter rows count once.  Spark runs the query for all
    of them together, as a lateral join, so many parameters cost no more jobs.
    """
    names = parameters.columns
    view = f"parameters_{uuid.uuid4().hex[:12]}"
    parameters.distinct().createOrReplaceTempView(view)
    try:
        rows = spark.sql(f"SELECT p.*, q._line FROM {view} AS p, LATERAL ({query}) AS q(_line)")
    finally:
        spark.catalog.dropTempView(view)
    # A column of the parameters may have any name, also that of the text.
    lines = rows.toDF(*[f"_p{k}" for k in range(len(names))], "value")
    broken = F.raise_error(F.lit("a line of the result holds a line end"))
    lines = lines.select(F.when(F.instr("value", "\n") > 0, broken).otherwise(F.coalesce("value", F.lit(""))).alias("value"),
                         *[_name_of(F.col(f"_p{k}")).alias(name) for k, name in enumerate(names)])
    write_lines(lines, path, partition_by=names)


def read_by_parameters(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """The lines written by :func:`export_by_parameters` with the parameter values, as text, from the file names."""
    schema = ", ".join(["value string", *[f"`{n}` string" for n in names]])
    rows = spark.read.schema(schema).option("lineSep", "\n").text(path)
    value = lambda n: F.when(F.col(f"`{n}`") != "n", F.url_decode(F.substring(F.col(f"`{n}`"), 2, 1 << 30))).alias(n)
    return rows.select(*map(value, names), F.col("value").alias("line"))


def write_manifest(spark: SparkSession, report: ExportReport, source_name: str, *,
                   compression: str | None = None, date_preset: str = "export_date",
                   ts_preset: str = "export_ts") -> None:
    """Record columns, types, source, options and row count beside the data files."""
    body = {
        "source_name": source_name,
        "columns": [{"name": n, "ordinal": i + 1, "data_type": t} for i, (n, t) in enumerate(report.columns)],
        "partition_columns": [{"name": n, "data_type": t} for n, t in report.partitions],
        "separator": report.separator,
        "line_separator": "\n",
        "header": report.header,
        "compression": compression,
        "date_preset": date_preset,
        "timestamp_preset": ts_preset,
        "row_count": report.rows_written,
    }
    write_small_text(spark, f"{report.path}/{MANIFEST}", json.dumps(body, indent=1))


def read_manifest(spark: SparkSession, path: str) -> dict:
    return json.loads(read_small_text(spark, f"{path}/{MANIFEST}"))


def manifest_frame(spark: SparkSession, path: str) -> DataFrame:
    """A manifest as rows: column_name, ordinal, data_type, source_name, row_count."""
    m = read_manifest(spark, path)
    rows = [(c["name"], c["ordinal"], c["data_type"], m["source_name"], m["row_count"]) for c in m["columns"]]
    return spark.createDataFrame(
        rows, "column_name string, ordinal int, data_type string, source_name string, row_count bigint")


def export_fixed_width(df: DataFrame, path: str, layout: Sequence[tuple[str, int, int, str]], *,
                       formats: dict[str, str] | None = None, mode: str = "errorifexists") -> ExportReport:
    """Export fixed-width records: (column, start, end, 'left'|'right') at 1-based positions.

    Fields are padded with blanks, NULL is all blanks.  A value longer than
    its width fails the job instead of being cut.
    """
    formats = formats or {}
    parts = []
    for name, start, end, align in layout:
        width = end - start + 1
        c = F.col(f"`{name}`")
        if name in formats:
            text = F.date_format(c, formats[name])
        else:
            text = render_text(c, df.schema[name].dataType)
        text = F.coalesce(text, F.lit(""))
        padded = F.rpad(text, width, " ") if align == "left" else F.lpad(text, width, " ")
        parts.append(F.when(F.char_length(text) > width,
                            F.raise_error(F.lit(f"value of {name} is longer than {width} characters")))
                     .otherwise(padded))
    obs = Observation(f"fixed_{uuid.uuid4().hex[:8]}")
    lines = df.select(F.concat(*parts).alias("value")).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_lines(lines, path, mode=mode)
    return ExportReport(path, int(obs.get["rows"] or 0), [(n, declared_type(df.schema[n])) for n, *_ in layout],
                        "", False)


def export_numbered(df: DataFrame, path: str, key: str, columns: Sequence[str], *,
                    separator: str = "|", mode: str = "errorifexists") -> ExportReport:
    """Export rows prefixed by their 1-based number in key order, numbered without one task."""
    numbered = with_row_number(df.select(*columns), [key], "_hl_rn")
    fields = [F.col("_hl_rn").cast("string")] + [
        render_text(F.col(c), numbered.schema[c].dataType) for c in columns]
    line = guard_fields(encode_record(fields, separator),
                        [(c, f) for c, f in zip(columns, fields[1:])], separator)
    obs = Observation(f"numbered_{uuid.uuid4().hex[:8]}")
    # The numbering range-partitions by key, so part files are already in key order.
    lines = numbered.select(line.alias("value")).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_lines(lines, path, mode=mode)
    return ExportReport(path, int(obs.get["rows"] or 0), [(c, declared_type(df.schema[c])) for c in columns],
                        separator, False)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an export with their file and 1-based position in the file.

    Position comes from the file split a line was read from and its order in
    that split, so large files split across tasks still number correctly.
    Output: file_name, line_in_file, line.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_mid"))
    numbered = with_row_number(raw, [F.col("file_name"), F.col("_blk"), F.col("_mid")], "_rn")
    firsts = numbered.groupBy("file_name").agg(F.min("_rn").alias("_first"))
    return (numbered.join(firsts, "file_name")
            .select("file_name", (F.col("_rn") - F.col("_first") + 1).alias("line_in_file"), "line"))


def read_export_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an export numbered 1..N reading the files in name order."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("_f"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_mid"))
    return with_row_number(raw, [F.col("_f"), F.col("_blk"), F.col("_mid")], "line_no") \
        .select("line_no", "line")


def typed_from_text(text: Column, data_type: str, *, date_preset: str = "export_date",
                    ts_preset: str = "export_ts") -> Column:
    """Convert exported text back to its SQL type; an empty field is NULL."""
    v = F.when(F.length(text) > 0, text)
    t = data_type.lower()
    if t == "date":
        return F.to_date(F.to_timestamp_ntz(v, F.lit(DATE_PRESETS[date_preset])))
    if t.startswith("timestamp"):
        if t == "timestamp_ntz":
            return F.to_timestamp_ntz(v, F.lit(DATE_PRESETS[ts_preset]))
        return F.to_timestamp(v, DATE_PRESETS[ts_preset])
    if t.startswith(("varchar", "char", "string")):
        return v
    return v.cast(T._parse_datatype_string(t))


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the typed rows of an export from its files and manifest alone.

    Lines are split on the recorded separator and header lines dropped; empty
    fields are NULL and each column is converted back to the type the manifest
    records.  Partition columns come last, read as text first, so a label like
    ``007`` stays as it is.
    """
    m = read_manifest(spark, path)
    folders = m.get("partition_columns", [])
    raw = (spark.read.schema(", ".join(["value string", *(f"`{c['name']}` string" for c in folders)]))
           .option("lineSep", "\n").text(path))
    if m["header"]:
        raw = raw.where(F.col("value") != m["separator"].join(c["name"] for c in m["columns"]))
    parts = split_record(F.col("value"), m["separator"])
    typed = lambda text, c: typed_from_text(text, c["data_type"], date_preset=m["date_preset"],
                                            ts_preset=m["timestamp_preset"]).alias(c["name"])
    return raw.select(*[typed(F.get(parts, i), c) for i, c in enumerate(m["columns"])],
                      *[F.col(f"`{c['name']}`").cast(c["data_type"].replace("varchar", "string").split("(")[0]
                                                     if "char" in c["data_type"] else c["data_type"]).alias(c["name"]) for c in folders])


# Quoted CSV keeps any text: separators, quotes, newlines, blanks, empty strings.
_CSV_NULL_SENTINEL = "\u0000null\u0000"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                "lineSep": "\n", "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


def export_quoted_csv(df: DataFrame, path: str, *, separator: str = ",", header: bool = True,
                      mode: str = "errorifexists", compression: str | None = None) -> ExportReport:
    """Export rows as quoted CSV, for text the unquoted format cannot carry.

    Values holding the separator, quotes or newlines are quoted (quotes
    doubled); an empty string is written as ``""`` and NULL as an empty field,
    so the two stay distinct.  Dates and timestamps keep full precision.
    """
    obs = Observation(f"csv_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    for k, v in {**_CSV_OPTIONS, "sep": separator, "header": header, "emptyValue": '""', "nullValue": ""}.items():
        writer = writer.option(k, v)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return ExportReport(path, int(obs.get["rows"] or 0), [(f.name, declared_type(f)) for f in df.schema.fields],
                        separator, header)


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | str, *, separator: str = ",",
                    header: bool = True) -> DataFrame:
    """Read a quoted CSV export back exactly, given the schema it was written with."""
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
    for k, v in {**_CSV_OPTIONS, "sep": separator, "header": header, "emptyValue": "",
                 "nullValue": _CSV_NULL_SENTINEL}.items():
        reader = reader.option(k, v)
    return reader.csv(path)
