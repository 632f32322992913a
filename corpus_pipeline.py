"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that its predecessor kept. All but the last return the
columns of ``documents``; the last returns each document's token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, contamination, language_id, near_duplicates, personal_data
from kestrel.runtime import pinned
from kestrel.sources.tables import read_table


def _kept(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    ids = ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter."""
    model = language_id.train_languages(language_id.training_rows(docs))
    found = language_id.identify_languages(docs, model)
    return _kept(docs, found.where(F.col("lang_pred") != language_id.UNDETERMINED))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = _kept(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
    return kept.dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark passages."""
    hits = contamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return _kept(docs, hits.where(~F.col("contaminated")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and update ``n_chars``."""
    found = personal_data.masked_documents(docs, personal_data.train_field(docs))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ids are decimal, joined by spaces, beside the text they decode to."""
    return bpe.encoded_texts(docs, bpe.tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, each one's result stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pinned(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
