"""Jobs over the mail corpus (``mail_lines``: one message per line of ``spam.txt`` or
``ham.txt``): loading with a quarantine for blank lines, text normalisation, word counts,
de-duplication, hashed features, a deterministic split and the spam classifier.

Texts are processed whole: no job truncates a message, and every per-message step is a
native expression (split, translate, regexp, md5) inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import WHITESPACE_CLASS, collapse_whitespace, is_blank, md5_bucket, tokens, translate_chars
from kestrel.ml.classify import text_classifier
from kestrel.ml.features import hashed_term_counts, train_test_split
from kestrel.operators.cleaning import split_by
from kestrel.operators.correlation import column_correlations, counted_matrix
from kestrel.runtime import fresh_dir
from kestrel.sources.tables import SCHEMAS

SPAM_FILE = "spam.txt"
HAM_FILE = "ham.txt"
NUM_FEATURES = 200
SPLIT_SEED = 42


def read_mail_lines(spark: SparkSession, root: str) -> DataFrame:
    """The two mail files as lines, read with their declared schema."""
    return spark.read.schema(SCHEMAS["mail_lines"]).parquet(f"{root.rstrip('/')}/mail_lines.parquet")


def _label() -> F.Column:
    return F.when(F.col("source") == SPAM_FILE, 1).otherwise(0).cast("int")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank lines with their label."""
    lines = read_mail_lines(spark, root)
    return lines.where(~is_blank("body")).withColumn("label", _label())


def load_mail_corpus(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled message table and a quarantine of blank lines; return the
    messages as written. Bodies are kept exactly as stored."""
    target = out_dir or fresh_dir(spark, "mail_corpus")
    lines = read_mail_lines(spark, root)
    messages, blank = split_by(lines, ~is_blank("body"))
    messages.select(
        "line_id", "source", "line_no", _label().alias("label"), "body", F.char_length("body").cast("int").alias("n_chars")
    ).write.mode("errorifexists").parquet(f"{target}/messages")
    blank.select("line_id", "source", "line_no", "body").write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.schema(
        "line_id bigint, source string, line_no int, label int, body string, n_chars int"
    ).parquet(f"{target}/messages")


LOAD_MAIL_CORPUS_SQL = """
SELECT line_id, source, line_no, CAST(CASE WHEN source = 'spam.txt' THEN 1 ELSE 0 END AS INTEGER) AS label, body,
       CAST(length(body) AS INTEGER) AS n_chars
FROM mail_lines WHERE NOT regexp_matches(body, '^[ \\t\\r\\n]*$')
"""


def mail_hashed_features(spark: SparkSession, root: str) -> DataFrame:
    """Hashed term counts of each message in 200 md5 buckets, one row per non-empty bucket."""
    msgs = _messages(spark, root)
    return hashed_term_counts(msgs, "line_id", "body", NUM_FEATURES, keep=["label"]).select(
        "line_id", F.col("label").cast("int"), "bucket", "count"
    )


MAIL_HASHED_FEATURES_SQL = """
WITH m AS (SELECT line_id, CASE WHEN source = 'spam.txt' THEN 1 ELSE 0 END AS label, body FROM mail_lines
           WHERE NOT regexp_matches(body, '^[ \\t\\r\\n]*$')),
t AS (SELECT line_id, label, unnest(string_split(body, ' ')) AS tok FROM m)
SELECT line_id, CAST(label AS INTEGER) AS label,
       CAST(('0x' || substr(md5(tok), 1, 8))::BIGINT % 200 AS INTEGER) AS bucket, CAST(count(*) AS INTEGER) AS count
FROM t WHERE tok <> '' GROUP BY ALL
"""


def mail_feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every two of the hashed word features over all messages."""
    words = F.transform(tokens("body"), lambda word: md5_bucket(word, NUM_FEATURES))
    found = column_correlations(_messages(spark, root).select(words.alias("buckets")), NUM_FEATURES, counted_matrix("buckets", NUM_FEATURES))
    return found.select(F.col("a").alias("bucket_a"), F.col("b").alias("bucket_b"), F.round("correlation", 6).alias("correlation"))


MAIL_FEATURE_CORRELATION_SQL = f"""
WITH f AS ({MAIL_HASHED_FEATURES_SQL}),
m AS (SELECT count(*)::DOUBLE AS n FROM mail_lines WHERE NOT regexp_matches(body, '^[ \\t\\r\\n]*$')),
b AS (SELECT k::INTEGER AS bucket, coalesce(sum(count), 0)::DOUBLE AS s, coalesce(sum(count * count), 0)::DOUBLE AS ss
      FROM range({NUM_FEATURES}) r(k) LEFT JOIN f ON f.bucket = k GROUP BY k),
p AS (SELECT x.bucket AS a, y.bucket AS b, sum(x.count * y.count)::DOUBLE AS xy FROM f x JOIN f y ON x.line_id = y.line_id AND x.bucket < y.bucket GROUP BY 1, 2)
SELECT i.bucket AS bucket_a, j.bucket AS bucket_b,
       round((n * coalesce(xy, 0) - i.s * j.s) / nullif(sqrt((n * i.ss - i.s * i.s) * (n * j.ss - j.s * j.s)), 0), 6) AS correlation
FROM m, b i JOIN b j ON i.bucket < j.bucket LEFT JOIN p ON p.a = i.bucket AND p.b = j.bucket
"""


def mail_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic 80/20 assignment by md5 bucket of ``'42:' || line_id``."""
    msgs = _messages(spark, root)
    return train_test_split(msgs, "line_id", 0.8, SPLIT_SEED).select("line_id", "bucket", "split")


MAIL_TRAIN_TEST_SPLIT_SQL = """
WITH m AS (SELECT line_id, CAST(('0x' || substr(md5('42:' || line_id), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket
           FROM mail_lines WHERE NOT regexp_matches(body, '^[ \\t\\r\\n]*$'))
SELECT line_id, bucket, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS split FROM m
"""


def mail_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct lines per (file, lower-cased word)."""
    lines = read_mail_lines(spark, root)
    words = lines.select(
        "source", "line_id", F.explode(F.split(F.lower("body"), f"{WHITESPACE_CLASS}+", -1)).alias("word")
    ).where(F.col("word") != "")
    return words.groupBy("source", "word").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.count_distinct("line_id").cast("bigint").alias("n_lines")
    )


MAIL_WORD_COUNTS_SQL = """
WITH w AS (SELECT source, line_id, unnest(regexp_split_to_array(lower(body), '[ \\t\\r\\n]+')) AS word FROM mail_lines)
SELECT source, word, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT line_id) AS BIGINT) AS n_lines
FROM w WHERE word <> '' GROUP BY source, word
"""


def mail_text_normalise(spark: SparkSession, root: str) -> DataFrame:
    """White space collapsed; '$', '#', ',' translated to 'X', 'Y', 'Z'; and those removed."""
    lines = read_mail_lines(spark, root)
    return lines.select(
        "line_id",
        collapse_whitespace("body").alias("collapsed"),
        translate_chars("body", "$#,", "XYZ").alias("translated"),
        translate_chars("body", "$#,", "").alias("removed"),
    )


MAIL_TEXT_NORMALISE_SQL = """
SELECT line_id, trim(regexp_replace(body, '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS collapsed,
       translate(body, '$#,', 'XYZ') AS translated, translate(body, '$#,', '') AS removed
FROM mail_lines
"""


def mail_unique_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct text per file, with its first line and number of copies."""
    lines = read_mail_lines(spark, root)
    return lines.groupBy("source", "body").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).cast("bigint").alias("copies")
    )


MAIL_UNIQUE_MESSAGES_SQL = """
SELECT source, body, min(line_id) AS first_line_id, CAST(count(*) AS BIGINT) AS copies FROM mail_lines GROUP BY source, body
"""


def _spam_model(spark: SparkSession, root: str):
    return text_classifier(_messages(spark, root), "body", "label", "line_id", NUM_FEATURES, 0.8, SPLIT_SEED)


def spam_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on the train split and report messages, spam count and accuracy per split."""
    _, scored = _spam_model(spark, root)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("label") == 1, 1)).cast("bigint").alias("n_spam"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def spam_message_scores(spark: SparkSession, root: str) -> DataFrame:
    """Spam probability and predicted label of every held-out message."""
    _, scored = _spam_model(spark, root)
    return scored.where(F.col("split") == "test").select(
        "line_id", F.col("label").cast("int"), F.col("probability").cast("double"), F.col("prediction").cast("int")
    )
