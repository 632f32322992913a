"""Token counts by source, language and tokenizer version, kept up to date by deltas.

Totals are sums, so a change to the corpus is a few signed rows: an insert adds a document
and its tokens, a delete takes them away and a revision does both. Each batch is aggregated
and appended as one small table, then marked as complete. Rows of an attempt that stopped halfway
have no mark and don't count. A batch that is delivered again adds another attempt, and only the
first complete attempt of a batch counts, so commits can be repeated at any time.
"""

from __future__ import annotations

import base64
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bpe import tokenizer_file
from kestrel.runtime import fresh_dir
from kestrel.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are counted in parts that begin with a space after a word, where tokens always end.
PART_CHARS = 100_000

_open: dict[str, tiktoken.Encoding] = {}


def _encoding(path: str) -> tiktoken.Encoding:
    if path not in _open:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _open[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _open[path]


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART_CHARS:
        end = text.find(" ", start + PART_CHARS)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def with_token_counts(docs: DataFrame, ranks: str, version: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` (= ``version``) and ``tokens`` of every row of ``docs``;
    null and empty texts have no tokens. ``ranks`` is the path of a byte-pair rank file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            n = [sum(len(encode(p)) for p in _parts(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("lang"), pa.array(n, pa.int64())], ["source", "lang", "tokens"])

    rows = docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "source string, lang string, tokens long")
    return counted.select("source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Signed rows for new documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Signed rows for removed documents, given as they were counted."""
    return inserts(counts).select(*KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed rows for documents whose count, or source or language, changed."""
    return deletes(before).union(inserts(after))


def commit_batch(deltas: DataFrame, path: str, batch: str) -> None:
    """Append a batch of signed rows to the rollup at ``path``; repeating it changes nothing.

    Rows are summed before the shuffle, so a source with most documents costs no more than
    another. The attempt counts from the moment its mark, a single row, is in place.
    """
    summed = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    names = {"batch": F.lit(batch), "attempt": F.lit(attempt)}
    summed.withColumns(names).write.mode("append").parquet(f"{path}/deltas")
    deltas.sparkSession.range(1, numPartitions=1).select(*[v.alias(c) for c, v in names.items()]).write.mode("append").parquet(f"{path}/complete")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals: ``documents`` and ``tokens`` by source, language and tokenizer; a
    combination without documents left has no row. Null sources and languages are groups too."""
    deltas = spark.read.schema(DELTAS).parquet(f"{path}/deltas")
    complete = spark.read.schema("batch string, attempt string").parquet(f"{path}/complete")
    first = complete.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    valid = deltas.join(first, ["batch", "attempt"])
    summed = valid.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 OR tokens <> 0")


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents, commit them as one batch and return the totals."""
    path = fresh_dir(spark, "token-rollup")
    counts = with_token_counts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), "byte_bpe_50k")
    commit_batch(inserts(counts), path, "documents")
    return totals(spark, path)
