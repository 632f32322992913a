"""Features: hashed term counts, deterministic splits, labelling and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import md5_bucket, tokens


def label_and_union(positive: DataFrame, negative: DataFrame, label: str = "label") -> DataFrame:
    """Label two corpora 1 and 0 and append them (by column name)."""
    return positive.withColumn(label, F.lit(1)).unionByName(negative.withColumn(label, F.lit(0)))


def split_bucket(key: Column | str, seed: int = 42, buckets: int = 10_000) -> Column:
    """Bucket in ``[0, buckets)`` from md5 of ``'<seed>:<key>'``: the same row always lands in
    the same bucket, whatever the partitioning or engine."""
    k = F.col(key) if isinstance(key, str) else key
    return md5_bucket(F.concat(F.lit(f"{seed}:"), k.cast("string")), buckets)


def train_test_split(
    df: DataFrame, key: str, train_share: float = 0.8, seed: int = 42, buckets: int = 10_000, out: str = "split"
) -> DataFrame:
    """Add ``bucket`` and ``out`` ('train' or 'test'): disjoint, complete and reproducible.
    Sizes are approximate (each row is assigned independently)."""
    b = split_bucket(key, seed, buckets)
    cut = int(round(train_share * buckets))
    return df.withColumn("bucket", b).withColumn(out, F.when(F.col("bucket") < cut, "train").otherwise("test"))


def hashed_term_counts(
    df: DataFrame, key: str, text: str, num_features: int = 200, sep: str = " ", keep: Sequence[str] = ()
) -> DataFrame:
    """Long-form hashed term counts: one row ``(*keep, key, bucket, count)`` per non-empty bucket.

    Tokens are ``text`` split on ``sep`` with empty tokens dropped, case kept; a token's
    bucket is the first 8 hex digits of its md5, as an integer, modulo ``num_features``.
    """
    toks = df.select(*keep, key, F.explode(tokens(text, sep)).alias("_tok"))
    return toks.groupBy(*keep, key, md5_bucket(F.col("_tok"), num_features).alias("bucket")).agg(
        F.count(F.lit(1)).cast("int").alias("count")
    )


def hashing_tf(df: DataFrame, text: str, num_features: int = 200, sep: str = " ", out: str = "features") -> DataFrame:
    """Sparse term-count vectors of ``num_features`` hashed buckets, one per row.

    Tokens are ``text`` split on ``sep`` with empty tokens dropped, case kept.
    """
    hashed = HashingTF(inputCol="_tokens", outputCol=out, numFeatures=num_features)
    return hashed.transform(df.withColumn("_tokens", tokens(text, sep))).drop("_tokens")


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features", fill: float | None = 0.0) -> DataFrame:
    """One vector column from numeric feature columns; NULLs become ``fill`` (or the row is
    kept with an error if ``fill`` is None)."""
    src = df
    if fill is not None:
        src = df.fillna({c: fill for c in cols})
    casted = src.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in cols])
    asm = VectorAssembler(inputCols=[f"_f_{c}" for c in cols], outputCol=out, handleInvalid="keep")
    return asm.transform(casted).drop(*[f"_f_{c}" for c in cols])
