"""Ready-made corpus jobs over a folder of Parquet tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm import (collocations, html_text, language_model, line_dedup, mixing, neighbours, packing, quality_attention, quality_rules,
                         simhash, toxicity, warc)
from haulage.llm.text import as_row, from_row, words
from haulage.sources.tables import read_table
from haulage.workspace import materialize, scratch_path


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base and the learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    statistics = materialize(quality_rules.text_statistics(docs.select("doc_id", "text")).drop("text"), "statistics")
    judged = quality_rules.judge(statistics, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept")


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of every document after its repeated lines are gone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest document it is linked to through near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _sized(docs: DataFrame) -> DataFrame:
    """What the mix needs of each document: its sources, its number of words and a key for the seeded order.

    The key holds the text too, so that rows without an id, or with the same one, are chosen one by one.
    """
    row = F.col("_row")
    return as_row(docs).withColumns({"members": F.array(row["source"]), "size": F.size(words(row["text"])).cast("long"),
                                     "key": F.xxhash64(row["doc_id"], row["text"])})


def _source_targets(sized: DataFrame) -> tuple[dict, dict]:
    """Sizes and targets by source; in code-point order, NULL last, the sources weigh 1, 2, 3 and again."""
    sizes = {r.source: r.size for r in sized.groupBy(F.col("members")[0].alias("source")).agg(F.sum("size").alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return sizes, mixing.target_sizes(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes, repetitions counted."""
    sized = materialize(_sized(read_table(spark, tables_dir, "documents")).select("members", "size", "_row.doc_id", "key"), "sized")
    sizes, targets = _source_targets(sized)
    plan = mixing.plan_mix(sized, targets)
    mixed = mixing.with_repeats(sized, plan)
    totals = spark.createDataFrame([([s], sizes[s], targets[s]) for s in sizes],
                                   "members array<string>, source_size long, target double")
    return (mixed.join(F.broadcast(totals), "members")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens.

    The environment variable ``TOKENIZER_DIR`` names the folder of the vocabulary files.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the base and the learned quality rules keep."""
    counted = quality_rules.text_statistics(as_row(docs).withColumns({"doc_id": F.col("_row.doc_id"), "text": F.col("_row.text")}))
    counted = materialize(counted.drop("text"), "counted")
    return from_row(quality_rules.judge(counted, read_table(spark, tables_dir, "labels")).where("kept"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without the lines that a smaller document id holds, ``n_chars`` counted anew."""
    # The documents' own columns step aside, since some may be named like the line counts.
    aside = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    cleaned = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(aside)).drop("n_lines", "n_dropped")
    cleaned = cleaned.withColumnsRenamed({new: old for old, new in aside.items()})
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_first_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def apply_source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, each as many times as it repeats them."""
    sized = _sized(docs)
    narrow = materialize(sized.drop("_row"), "sized")
    plan = mixing.plan_mix(narrow, _source_targets(narrow)[1])
    return from_row(mixing.with_repeats(sized, plan).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences ready for training, one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, then read from them what each record holds or revisits."""
    warc.register(spark)
    folder = scratch_path(spark, "archives")
    records = warc.as_records(read_table(spark, tables_dir, "pages"), "page_id", "url",
                              F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    records.write.format("warc").mode("append").save(folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    digest = F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", ""))
    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), digest.alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a classifier trained on four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under an n-gram model of six sevenths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = toxicity.held_out(F.col("doc_id"), 7, 2)
    model = language_model.train(docs.where(~held_out).select("text"))
    return language_model.score(docs, model, trained=~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a classifier of its passages trained on four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_attention.train(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), quality_attention.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
