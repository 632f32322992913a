"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-gram buckets per language on the executors and adds them up in one
aggregate; the log-probability matrix (languages x 65,536 buckets, a few MB) is broadcast
and documents are scored a block at a time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import fold, release, texts_of
from kestrel.sources.tables import read_table

BUCKETS = 1 << 16
LONGEST = 3
#: Characters handled at once; longer documents are summed over several blocks.
BLOCK_CHARS = 1 << 19
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[bucket, language]`` and the log share of training documents per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probs: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _buckets(text: str) -> np.ndarray:
    """N-gram buckets, ``LONGEST`` rows by characters; all but letters count as one separator."""
    codes = np.frombuffer((text + " " * LONGEST).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    n = len(codes) - LONGEST
    grams, h = [], np.zeros(n, np.uint32)
    for k in range(LONGEST):
        h = (h ^ codes[k : k + n]) * np.uint32(0x9E3779B1) + np.uint32(k + 1)
        grams.append((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(16))
    return np.stack(grams)


def _blocks(texts: list[str]) -> Iterator[tuple[list[int], str, np.ndarray]]:
    """Documents joined into blocks: their positions, the joined text and where each begins.
    A long document comes in several blocks; a separator keeps n-grams within a document."""
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), BLOCK_CHARS):
            part = text[at : at + BLOCK_CHARS].lower() + " " * (LONGEST - 1)
            if parts and size + len(part) > BLOCK_CHARS:
                yield rows, "".join(parts), np.cumsum([0, *map(len, parts[:-1])])
                rows, parts, size = [], [], 0
            rows.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, "".join(parts), np.cumsum([0, *map(len, parts[:-1])])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for lang in set(langs):
            own = [t for t, x in zip(texts, langs) if x == lang]
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            total[BUCKETS] += len(own)
            for _, joined, _ in _blocks(own):
                total[:BUCKETS] += np.bincount(_buckets(joined).ravel(), minlength=BUCKETS)
    for lang, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found)), pa.array(found, pa.int64()), pa.array(total[found])],
            ["lang", "bucket", "n"],
        )


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on every row of ``labelled`` (``text``, ``lang``); rows with a null in either are left out.

    Only the summed counts reach the driver: at most 65,537 rows per language, and languages
    are a closed list. Without usable rows the model knows no language.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (
        rows.mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"].to_numpy(), [languages.index(x) for x in counts["lang"]]] = counts["n"]
    documents, grams = table[BUCKETS], table[:BUCKETS] + 0.5
    return LanguageModel(
        languages, np.log(documents / max(1, documents.sum())), np.log(grams / grams.sum(axis=0)).astype(np.float32)
    )


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float]]:
    """The most probable language of each text and its posterior probability (0 to 1)."""
    total = np.tile(model.log_prior, (len(texts), 1))
    for rows, joined, starts in _blocks(texts):
        per_char = sum(model.log_probs[grams] for grams in _buckets(joined))
        np.add.at(total, rows, np.add.reduceat(per_char, starts, axis=0, dtype=np.float64))
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[i] for i in best], share.tolist()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    A null text or one without a letter gives ``und`` with score 0, as does a model without
    languages. Ties go to the first language in alphabetical order; repeated rows each get
    their own result; nothing but the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        model = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [i for i, t in enumerate(texts) if model.languages and any(map(str.isalpha, t))]
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if known:
                for i, lang, score in zip(known, *score_texts(model, [texts[i] for i in known])):
                    langs[i], scores[i] = lang, score
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def training_rows(docs: DataFrame) -> DataFrame:
    """The two thirds of the documents that the model learns from (all folds but 1 of 3)."""
    return docs.where(fold(F.col("doc_id"), 3) != 1)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, train_languages(training_rows(docs)))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")
