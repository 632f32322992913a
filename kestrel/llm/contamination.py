"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest k-gram hash of every window of w consecutive k-grams.
Two texts that share ``WINDOW`` = k + w - 1 consecutive words share a whole window of k-grams
and therefore a fingerprint. Documents and benchmark items are joined on fingerprints, and
each hit is extended along its diagonal to the words that really agree. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import texts_of
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table

#: Consecutive words that make a passage.
WINDOW = 13
#: Words in a hashed k-gram.
GRAM = 7
#: k-grams per winnowing window: every shared passage of ``WINDOW`` words spans this many.
SPAN = WINDOW - GRAM + 1
#: A document is contaminated from this share of hit words on (1 in 20).
SHARE = 20
#: Documents with a fingerprint hit are marked in this many buckets, which bounds what is broadcast.
HIT_BUCKETS = 1_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: All ASCII characters but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _UPPER.lower()), _BETWEEN), "")


def gram_hashes(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` consecutive words, in order; empty for fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array())
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def smallest_per_window(hashes: Column) -> Column:
    """Positions (from 0) whose hash is the smallest, first one of equals, of a window of ``SPAN``.

    A position takes the place of a hash's low 30 bits, enough for any text, so one minimum
    finds both. Equal stretches of two texts choose the same places.
    """
    low = (1 << 30) - 1
    placed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
    starts = F.when(F.size(hashes) >= SPAN, F.sequence(F.lit(1), F.size(hashes) - SPAN + 1)).otherwise(F.array())
    windows = F.transform(F.array(placed), lambda p: F.transform(starts, lambda i: F.array_min(F.slice(p, i, SPAN))))
    return F.transform(F.array_distinct(windows[0]), lambda v: v.bitwiseAND(F.lit(low)).cast("int"))


def fingerprints(texts: DataFrame, key: str, short: list[int]) -> DataFrame:
    """Rows (``key``, ``place``, ``hash``) for a frame with ``key`` and ``words``.

    ``short`` lists lengths below ``WINDOW`` for which every run of that many words counts as
    well: such benchmark items have to occur whole.
    """
    hashed = texts.select(key, "words", gram_hashes(F.col("words"), GRAM).alias("hashes"))
    placed = hashed.select(key, "words", "hashes", smallest_per_window(F.col("hashes")).alias("places"))
    found = F.transform("places", lambda p: F.struct(p.alias("place"), F.get("hashes", p).alias("hash")))
    runs = [F.transform(gram_hashes(F.col("words"), n), lambda h, i: F.struct(i.alias("place"), h.alias("hash"))) for n in short]
    return placed.select(key, F.explode(F.concat(found, *runs)).alias("f")).select(key, "f.place", "f.hash")


def _agreeing(words: Column, item: Column, shift: Column) -> Column:
    """Document positions at which a window of ``item``, laid at ``shift``, occurs in ``words``."""
    window = F.least(F.size(item), F.lit(WINDOW))
    first, last = F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size(words) - shift) - window
    starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array())
    same = F.filter(starts, lambda s: F.slice(words, s + shift + 1, window) == F.slice(item, s + 1, window))
    return F.transform(same, lambda s: s + shift)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document occur in passages of the benchmark.

    A passage is any ``WINDOW`` consecutive words of an item, or the whole of a shorter one.
    Returns one row per row of ``docs`` (``doc_id``, ``text``) with ``n_words``, ``n_hit``
    (words inside any passage), ``n_items`` and ``items_sha256`` (SHA-256 of the found
    ``item_id`` values, sorted as text and joined by commas) and ``contaminated`` (from one hit
    word in ``SHARE``). Null and empty texts have no words; repeated rows each get a row; items
    without words are never found and a null ``item_id`` counts as an empty one.
    """
    texts = texts_of(docs).select("doc_id", words_of(F.col("text")).alias("words"))
    items = (
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(F.coalesce("text", F.lit(""))).alias("item"))
        .where(F.size("item") > 0).distinct()
        .withColumn("item_key", F.xxhash64("item_id", "item"))
    )
    short = sorted(r[0] for r in items.select(F.size("item")).where(F.size("item") < WINDOW).distinct().collect())
    long_prints = fingerprints(items.where(F.size("item") >= WINDOW).select("item_key", F.col("item").alias("words")), "item_key", [])
    whole = items.where(F.size("item") < WINDOW).select("item_key", F.lit(0).alias("place"), F.xxhash64("item").alias("hash"))
    of_items = long_prints.union(whole).withColumnRenamed("place", "item_place")
    found = (
        fingerprints(texts, "doc_id", short).join(of_items, "hash")
        .groupBy("doc_id", "item_key").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
        .join(items, "item_key")
        .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "shifts")).alias("found"))
        .withColumnRenamed("doc_id", "found_id")
    )
    found = pinned(found, "benchmark-fingerprints")
    bucket = lambda key: F.pmod(F.xxhash64(key), F.lit(HIT_BUCKETS))
    marked = texts.join(F.broadcast(found.select(bucket("found_id").alias("hit")).distinct()), bucket("doc_id") == F.col("hit"), "left")
    # words are needed, and shuffled, only where a passage may have to be extended
    texts = marked.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("hit").isNotNull(), F.col("words")).alias("words"))
    extended = F.transform(
        F.coalesce("found", F.array()),
        lambda m: F.struct(
            m.item_id.alias("item_id"),
            F.least(F.size(m.item), F.lit(WINDOW)).alias("window"),
            F.array_distinct(F.flatten(F.transform(m.shifts, lambda s: _agreeing(F.col("words"), m.item, s)))).alias("at"),
        ),
    )
    covered = F.flatten(F.transform("hits", lambda m: F.flatten(F.transform(m.at, lambda s: F.sequence(s, s + m.window - 1)))))
    return (
        texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select("doc_id", "n_words", F.filter(extended, lambda m: F.size(m.at) > 0).alias("hits"))
        .select(
            "doc_id", "n_words",
            F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.transform("hits", lambda m: m.item_id))).alias("items"),
        )
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
