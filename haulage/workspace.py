"""Scratch locations for staging, exports and checkpoints.

All intermediate data lives under the session's ``spark.checkpoint.dir``,
which on a cluster names a shared folder that every executor can reach.
Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: staging on one machine's disk would
    break as soon as a second executor takes part.  A local-mode session (one
    machine, e.g. a notebook or a test) without the setting gets a fresh
    folder of its own, set as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; haulage stages data under it")
        root = tempfile.mkdtemp(prefix="haulage-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint root for one run's data."""
    return f"{checkpoint_root(spark)}/haulage/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a path this process created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest) through the Hadoop file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a manifest) through the Hadoop file system."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in a folder, in name order."""
    fs, hpath = _fs_and_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in a folder, in name order."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def new_database(spark: SparkSession, label: str) -> str:
    """Create a database whose managed tables live under the checkpoint root."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = f"{checkpoint_root(spark)}/haulage/db/{name}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def write_scratch(df, label: str):
    """Write a DataFrame under the checkpoint root; returns it read back, and its path.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once (a checkpoint runs it a second time to write its files), and the
    files live in the shared folder, so a lost executor costs nothing.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"mat-{label}")
    df.write.parquet(path)
    # The schema is known, so reading back needs no pass over the file footers.
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df, label: str):
    """A DataFrame written under the checkpoint root and read back, to be used for as long as the session lives."""
    return write_scratch(df, label)[0]
