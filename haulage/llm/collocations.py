"""Phrases whose words occur together more often than apart, mined from sorted occurrence tables.

The first table holds one row for each word of each text, sorted by text and
place.  A merge join of neighbouring places makes phrases one word longer; they
are grouped and counted, and only the occurrences of frequent ones are written
as the next table, from which the search goes on (SETM).  The tables are
bucketed by text and stay in order, so these joins neither move nor sort rows.

Phrases never cross a punctuation mark or line break: a break takes a place of
its own, so the words around it are no neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.text import ascii_lower
from haulage.workspace import materialize, new_database, remove_own_path, scratch_path

BREAKS = r"[.,;:!?\x0A-\x0D]"
#: Slices in which the phrases of one language are ranked before their best ones meet.
SLICES = 64
#: Bits that tell frequent phrases from others: so many for each phrase, but no more than this in all.
BITS_EACH, MOST_BITS = 16, 1 << 29
#: Parquet keeps places, which rise by small steps, as differences.  The tables take half the room.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary#at": "false", "parquet.enable.dictionary#next": "false"}


@contextmanager
def _joins_of_sorted_buckets(spark: SparkSession) -> Iterator[None]:
    """Let Spark join tables bucketed by text on text and place without a shuffle, and trust their order.

    Each table is written once, so the shuffle files behind it go as soon as it is there.
    """
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
                "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def word_occurrences(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(doc, at, lang, phrase)`` of every word, A-Z lower-cased; a NULL language is ``und``.

    ``doc`` numbers the rows of ``docs`` as they are read, so ``docs`` should be a
    stored table, which a repeated task reads in the same order.
    """
    spark = docs.sparkSession
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), BREAKS, " \n ")
    return (docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), plain.alias("text"), F.monotonically_increasing_id().alias("doc"))
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc")
            .select("doc", "lang", F.posexplode(F.split("text", "[ \t]+")).alias("at", "phrase")).where("phrase not in ('', '\n')")
            .select("doc", "at", "lang", ascii_lower(F.col("phrase")).alias("phrase")))


def _store(occurrences: DataFrame, table: str, folder: str, *orders: str) -> list[DataFrame]:
    """Write a table sorted by text and place; returns it once for each column of ``orders`` that names the place."""
    spark = occurrences.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in occurrences.schema)
    options = ", ".join(f"'{key}' '{value}'" for key, value in COMPACT.items())
    for order in orders:
        spark.sql(f"CREATE TABLE {table}_{order} ({columns}) USING parquet OPTIONS ({options}) CLUSTERED BY (doc) SORTED BY (doc, {order}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    occurrences.write.insertInto(f"{table}_{orders[0]}")
    return [spark.table(f"{table}_{order}") for order in orders]


def _with_frequent(occurrences: DataFrame, frequent: DataFrame, parts: list[str], broadcast_rows: int) -> DataFrame:
    """Occurrences whose hash of ``parts`` is among the ``_key`` of ``frequent``; they stay in their buckets.

    If there are more than ``broadcast_rows`` keys, each only sets a bit.  A few
    occurrences of other phrases then stay too, because they share a bit.
    """
    keyed, count = occurrences.withColumn("_key", F.xxhash64(*parts)), frequent.count()
    if count <= broadcast_rows:
        return keyed.join(F.broadcast(frequent), "_key", "left_semi").drop("_key")
    bits = min(MOST_BITS, 1 << max(15, (BITS_EACH * count - 1).bit_length()))
    # A bitmap holds 2^15 bits; as 512 numbers it can be looked up without a search.
    block = F.shiftright(F.col("_key").bitwiseAND(bits - 1), 15)
    bitmaps = (frequent.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(F.col("_key").bitwiseAND(32767)).alias("bitmap"))
               .select("_block", F.expr("transform(sequence(0, 511), i -> cast(conv(hex(substring(bitmap, 8 * i + 1, 8)), 16, -10) as bigint))").alias("_bits")))
    # The first of a number's bytes is its highest.
    is_set = F.expr("getbit(_bits[cast(shiftright(_key & 32767, 6) as int)], cast((_key ^ 56) & 63 as int)) = 1")
    return keyed.withColumn("_at", block).join(F.broadcast(bitmaps), (F.col("_at") == F.col("_block")) & is_set, "left_semi").drop("_key", "_at")


def frequent_phrases(docs: DataFrame, *, longest: int = 3, least: int = 10, lang: str = "lang", text: str = "text",
                     broadcast_rows: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found at least ``least`` times, and the number of words of each language.

    Returns ``(lang, phrase, size, found)`` and ``(lang, n)``.  The hashes of up
    to ``broadcast_rows`` frequent phrases are sent to all machines to pick their
    occurrences; of more phrases only bitmaps are sent, 64 MB at most, so the
    occurrences never move.  Phrases are picked by hash and then counted exactly,
    so a hash or a bit that two of them share does no harm.
    """
    spark, counted = docs.sparkSession, []
    database, folder = new_database(spark, "phrases"), scratch_path(spark, "phrases")
    words = word_occurrences(docs, lang, text).select("doc", "at", (F.col("at") + 1).alias("next"), "lang", "phrase")
    parts = ["lang", "phrase", "word"]

    def count(found: DataFrame, size: int) -> DataFrame:
        counts = found.groupBy("lang", "phrase").agg(F.count("*").alias("found")).where(F.col("found") >= least)
        counted.append(materialize(counts.select("lang", "phrase", F.lit(size).alias("size"), "found"), "phrases"))
        return counted[-1]

    with _joins_of_sorted_buckets(spark):
        found, after = _store(words, f"{database}.words", f"{folder}/words", "next", "at")
        totals = materialize(found.groupBy("lang").agg(F.count("*").alias("n")), "totals")
        kept = _with_frequent(found.drop("at"), count(found, 1).select(F.xxhash64("lang", "phrase").alias("_key")), parts[:2], broadcast_rows)
        following = after.select("doc", F.col("at").alias("next"), F.col("phrase").alias("word")).hint("merge")
        for size in range(2, longest + 1):
            longer = kept.join(following, ["doc", "next"])
            joined = lambda df: df.select("doc", (F.col("next") + 1).alias("next"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"))
            if size < longest:
                often = longer.groupBy(F.xxhash64(*parts).alias("_key")).agg(F.count("*").alias("found")).where(F.col("found") >= least)
                kept = joined(_with_frequent(longer, materialize(often.select("_key"), "keys"), parts, broadcast_rows))
                kept, = _store(kept, f"{database}.size_{size}", f"{folder}/size_{size}", "next")
                count(kept, size)
            else:
                count(joined(longer), size)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    remove_own_path(spark, folder)
    return reduce(DataFrame.unionAll, counted), totals


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of two or more words with its score ``floor(10^6 a^2 / (l r))`` at the cut where that is lowest.

    ``a, l, r`` are how often the phrase, its part before the cut and its part
    behind it were found.  Of equal scores the first cut counts.
    """
    part = lambda start, count: F.array_join(F.slice("words", start, count), " ")
    k = F.col("k")
    cut = (phrases.where("size > 1").withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
           .select("lang", "phrase", "size", F.col("found").alias("a"), "k", part(F.lit(1), k).alias("first"), part(k + 1, F.col("size") - k).alias("rest")))
    of = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("found").alias(count))
    exact = lambda c: f"cast({c} as decimal(19,0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000BD) div ({exact('l')} * {exact('r')})")
    return (cut.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
            .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def _longest_use(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, how often the most frequent of those was found."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: F.array_join(F.slice(F.split("phrase", " "), start, n), " "))))
    return (phrases.where("size > 2").select("lang", "found", F.explode(F.array_distinct(inner)).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("found").alias("longer")))


def mine_collocations(docs: DataFrame, *, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000, lang: str = "lang",
                      text: str = "text", broadcast_rows: int = 2_000_000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is dropped if a longer frequent one that holds it accounts for at
    least ``absorbed`` percent of its occurrences.  The order is by score, then
    by count, then by the phrase's bytes.  NULL and empty texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, longest=longest, least=least, lang=lang, text=text, broadcast_rows=broadcast_rows)
    kept = (_weakest_cuts(phrases).join(_longest_use(phrases), ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each slice of a language's phrases gives up its own best ones first, so no task sees them all.
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
