"""Web archives (WARC) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives a row per record; the same
columns can be written.  Register the source once with :func:`register`.  The
reader plans partitions of whole files, reads a record's headers first and
passes over the payload of records that the query's filters on header columns
rule out.  Each record is compressed on its own, as the format asks.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

SCHEMA = ("record_id string, type string, target_uri string, payload_digest string, refers_to string, payload_length long, "
          "payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, as every executor reaches it."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path.split("/")[0] else f"file://{path}")


def encode_record(row: dict, date: str) -> bytes:
    """One record: headers, then an HTTP response whose body is the payload; a revisit has no body."""
    payload = row["payload"] or b""
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (b"" if row["type"] == "revisit" else payload)
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    if row["type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    # A header is one line of text, so control characters are escaped.
    lines += [f"{header}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: quote(m[0]), row[column])}"
              for column, header in HEADERS.items() if row[column] is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase, wanted=lambda headers: True) -> Iterator[tuple]:
    """Rows of an uncompressed stream of records; the payload of an unwanted record is passed over."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        left = int(headers.get("content-length", 0))
        row = [headers.get(header.lower()) for header in HEADERS.values()]
        if not wanted(dict(zip(HEADERS, row, strict=True))):
            while left > 0 and (part := stream.read(min(left, 1 << 20))):
                left -= len(part)
            continue
        length, payload = None, None
        if headers.get("content-type", "").startswith("application/http"):
            while left > 0 and (line := stream.readline(left)):
                left -= len(line)
                if not line.rstrip(b"\r\n"):
                    break
                if line.lower().startswith(b"content-length:"):
                    length = int(line.split(b":")[1])
        body = stream.read(left)
        if row[1] != "revisit":
            payload, length = body, len(body)
        yield (*row, length, payload)


@dataclass
class Files(InputPartition):
    paths: list[str]

    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.tests = options["path"], []
        self.partition_bytes = int(options.get("partitionbytes", 64 << 20))

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the tests on header columns; Spark applies the others."""
        for one in filters:
            if isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)) and one.attribute[0] in HEADERS:
                self.tests.append(one)
            else:
                yield one

    def _wanted(self, headers: dict) -> bool:
        for one in self.tests:
            value = headers[one.attribute[0]]
            if value is None or (isinstance(one, EqualTo) and value != one.value) or (isinstance(one, In) and value not in one.value) \
                    or (isinstance(one, StringStartsWith) and not value.startswith(one.value)):
                return False
        return True

    def partitions(self) -> list[Files]:
        """Whole files, small ones together."""
        store, folder = _open(self.folder)
        files = sorted((f for f in store.get_file_info(fs.FileSelector(folder)) if re.search(r"\.warc(\.gz)?$", f.base_name)),
                       key=lambda f: f.path)
        groups, size = [[]], 0
        for file in files:
            if groups[-1] and size + file.size > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [Files(group) for group in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = _open(self.folder)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as raw:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 18)
                yield from read_records(stream, self._wanted)


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceWriter):
    """Each task writes files of its own under hidden names; the commit shows those of the attempts that count."""

    def __init__(self, options: dict):
        self.folder, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")
        self.file_bytes = int(options.get("filebytes", 1 << 30))

    def write(self, rows: Iterator) -> Written:
        store, folder = _open(self.folder)
        store.create_dir(folder, recursive=True)
        paths, out, size = [], None, 0
        for row in rows:
            if out is None or size >= self.file_bytes:
                if out is not None:
                    out.close()
                paths.append(f"{folder}/.part-{uuid.uuid4().hex}.warc.gz.part")
                out, size = store.open_output_stream(paths[-1], compression=None), 0
            data = gzip.compress(encode_record(row.asDict(), self.date), compresslevel=3, mtime=0)
            out.write(data)
            size += len(data)
        if out is not None:
            out.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _open(self.folder)
        for path in (p for m in messages if m is not None for p in m.paths):
            store.move(path, f"{folder}/{path.rsplit('/', 1)[1].removeprefix('.').removesuffix('.part')}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = _open(self.folder)
        for path in (p for m in messages if m is not None for p in m.paths):
            store.delete_file(path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def as_records(pages: DataFrame, page_id: str, url: str, payload: Column, *, min_bytes: int = 100) -> DataFrame:
    """Archive rows for pages: of equal payloads, the smallest id is a response and the others revisit it.

    Payloads under ``min_bytes`` are always responses.  Owners are found on ids
    and digests alone, so a payload that very many pages share moves only once
    per page.  Rows that repeat an id and a payload get the same record type.
    """
    known = pages.select(F.col(page_id).alias("_id"), F.col(url).alias("target_uri"), payload.alias("payload"))
    known = known.withColumns({"payload_digest": F.sha2("payload", 256), "payload_length": F.octet_length("payload").cast("long")})
    narrow = known.where(F.col("payload_length") >= min_bytes).select("_id", "payload_digest").distinct()
    owners = narrow.groupBy("payload_digest").agg(F.min("_id").alias("_owner"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    revisits = (narrow.join(owners, "payload_digest").where(~F.col("_id").eqNullSafe(F.col("_owner")))
                .select(F.col("_id").alias("_revisit"), F.col("payload_digest").alias("_digest"), "_owner"))
    same = F.col("_id").eqNullSafe(F.col("_revisit")) & (F.col("payload_digest") == F.col("_digest"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    return known.join(revisits, same, "left").select(
        urn("_id").alias("record_id"), F.when(F.col("_owner").isNull(), "response").otherwise("revisit").alias("type"), "target_uri",
        F.concat(F.lit("sha256:"), F.col("payload_digest")).alias("payload_digest"),
        F.when(F.col("_owner").isNotNull(), urn("_owner")).alias("refers_to"), "payload_length",
        F.when(F.col("_owner").isNull(), F.col("payload")).alias("payload"))
