"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
it keeps, with the columns of ``documents``; the last returns the packed
pieces.  :func:`run` writes every stage's result before the next one starts, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.llm import jobs
from haulage.sources.tables import read_table
from haulage.workspace import materialize

STAGES = [
    ("quality rules", jobs.keep_good_documents),
    ("line deduplication", jobs.remove_repeated_lines),
    ("near-duplicate removal", jobs.keep_first_near_duplicates),
    ("source mix", jobs.apply_source_mix),
    ("packing", jobs.pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
