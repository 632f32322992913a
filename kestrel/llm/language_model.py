"""Language-model scores from a compact bigram trie.

Counting runs as Spark aggregates over all training documents. The model is
written in parts by context word. A part has two levels of sorted keys in Elias-Fano form:
words, and below them every bigram, its context in the upper half of the key. Probabilities are interpolated with the level below and kept in 16 bits.
Executors map the files into memory, so workers on a machine share one copy.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import fold, mix, texts_of, word_hashes
from kestrel.runtime import fresh_dir, pinned
from kestrel.sources.tables import read_table

#: Taken off each bigram count and given to the unigram distribution.
DISCOUNT = 0.75
#: Added to each word count.
SMOOTHING = 0.1
#: Tokens counted or scored at once.
BLOCK_TOKENS = 1 << 20
#: Rows of a model part, about.
PART_ROWS = 1 << 21
#: Quantised logarithms: 16-bit steps of 1/4096.
STEPS = 4096
BEGIN, END = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179)
_HIGH, _32 = np.uint64(0xFFFFFFFF00000000), np.uint64(32)


def bigram_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys that sort by context: its upper half, then a hash of both words."""
    return (context & _HIGH) | (mix(context * np.uint64(3) ^ word) >> _32)


class EliasFano:
    """A sorted sequence of distinct 64-bit values: low bytes as they are, high parts in unary."""

    def __init__(self, low: np.ndarray, high: np.ndarray, base: np.uint64) -> None:
        self.low, self.high, self.base = low, high, base
        self.shift = np.uint64(8 * low.shape[1])
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        base = values[0] if len(values) else np.uint64(0)
        values = values - base
        universe = int(values[-1]) + 1 if len(values) else 1
        width = min(7, -(-max(0, (universe // max(1, len(values))).bit_length() - 1) // 8))
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        places = (values >> np.uint64(8 * width)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(64 * (int(places[-1]) // 64 + 2) if len(values) else 64, bool)
        bits[places] = True
        return cls(np.ascontiguousarray(low), np.packbits(bits, bitorder="little").view(np.uint64), base)

    def _upto(self, part: np.ndarray) -> np.ndarray:
        """Number of values whose high part is at most ``part``: the place of that zero, less the zeros before."""
        block = np.searchsorted(self.zeros, part, side="right") - 1
        left, word = part - self.zeros[block], ~self.high[np.minimum(block, len(self.high) - 1)]
        place = np.zeros(len(part), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count(word & np.uint64((1 << step) - 1)).astype(np.int64)
            later = left >= n
            left = np.where(later, left - n, left)
            place += step * later
            word = np.where(later, word >> np.uint64(step), word)
        return 64 * block + place - part

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1."""
        found, size = np.full(len(values), -1, np.int64), len(self.low)
        total = int(self.zeros[-1])
        inside = np.flatnonzero(values >= self.base)
        wanted = values[inside] - self.base
        part = wanted >> self.shift
        inside, wanted, part = (x[part < np.uint64(total)] for x in (inside, wanted, part))
        part = part.astype(np.int64)
        if not size or not len(inside):
            return found
        first = np.where(part > 0, self._upto(np.maximum(part - 1, 0)), 0)
        last = self._upto(part)
        wanted = wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        live = np.flatnonzero(first < last)
        while len(live):
            middle = (first[live] + last[live]) // 2
            value = np.zeros(len(live), np.uint64)
            for k in range(self.low.shape[1]):
                value |= self.low[middle, k].astype(np.uint64) << np.uint64(8 * k)
            found[inside[live[value == wanted[live]]]] = middle[value == wanted[live]]
            first[live] = np.where(value < wanted[live], middle + 1, first[live])
            last[live] = np.where(value > wanted[live], middle, np.where(value == wanted[live], first[live], last[live]))
            live = live[first[live] < last[live]]
        return found


def _token_blocks(texts: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of documents, each followed by ``END``, in blocks, with each document's length."""
    held: list[np.ndarray] = []
    size = 0
    for text in texts:
        held.append(np.append(word_hashes(text), END))
        size += len(held[-1])
        if size > BLOCK_TOKENS:
            yield np.concatenate(held), np.array([*map(len, held)])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.array([*map(len, held)])


def _contexts(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    before = np.concatenate([[BEGIN], tokens[:-1]])
    before[np.cumsum(lengths)[:-1]] = BEGIN
    return before


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, lengths in _token_blocks(t.as_py() for batch in batches for t in batch.column("text")):
        for level, keys in ((1, tokens), (2, bigram_keys(_contexts(tokens, lengths), tokens))):
            found, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), level, np.int8)), pa.array(found.view(np.int64)), pa.array(n.astype(np.int32))], ["level", "key", "n"])


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if re.match(r"[a-z0-9+]+:/", path) else f"file://{path}")


def _load(path: str) -> np.ndarray:
    """A saved array, mapped into memory where the file system allows it."""
    files, at = _file_system(path)
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        return np.load(at, mmap_mode="r")
    with files.open_input_file(at) as file:
        return np.load(io.BytesIO(file.read()))


class ModelPart:
    """One part of the trie, opened for look-ups."""

    def __init__(self, path: str) -> None:
        get = lambda name: _load(f"{path}-{name}.npy")
        self.words, self.pairs = (EliasFano(get(f"low{k}"), get(f"high{k}"), get(f"base{k}")[0]) for k in (1, 2))
        self.counts, self.backoff, self.probs = get("counts"), get("backoff"), get("probs")


@lru_cache(maxsize=4096)
def _part(path: str) -> ModelPart:
    return ModelPart(path)


def _write_part(path: str, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, seen: np.ndarray) -> None:
    """Save a part. A bigram keeps (count - discount) / (count of its context); what is left of a
    context's probability goes to the words' own distribution."""
    context = np.searchsorted(words >> _32, pairs >> _32)
    kept = np.bincount(context, weights=seen - DISCOUNT, minlength=len(words))
    level_1, level_2 = EliasFano.encode(words), EliasFano.encode(pairs)
    quantised = lambda p: np.minimum(-np.log10(np.maximum(p, 1e-15)) * STEPS, 65535).round().astype(np.uint16)
    arrays = {
        "low1": level_1.low, "high1": level_1.high, "base1": np.array([level_1.base]), "low2": level_2.low, "high2": level_2.high,
        "base2": np.array([level_2.base]), "counts": counts, "backoff": quantised(1 - np.minimum(kept / counts, 1 - 1e-6)),
        "probs": quantised(np.minimum((seen - DISCOUNT) / counts[context], 1.0)) if len(pairs) else np.zeros(0, np.uint16),
    }
    files, at = _file_system(path)
    files.create_dir(at.rpartition("/")[0], recursive=True)
    for name, values in arrays.items():
        with files.open_output_stream(f"{at}-{name}.npy") as file:
            data = io.BytesIO()
            np.save(data, values)
            file.write(data.getvalue())


def train_trie(docs: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Count all of ``docs`` and write the model below ``path``.

    Returns the stored list of parts, the number of training tokens (words and one end per
    document) and of distinct ones. Words are white-space separated with A-Z as a-z.
    """
    counted = texts_of(docs).select("text").mapInArrow(_counted, "level byte, key long, n int")
    begins = docs.groupBy().count().select(F.lit(1).cast("byte").alias("level"), F.lit(int(BEGIN.view(np.int64))).alias("key"), F.col("count").alias("n"))
    summed = counted.groupBy("level", "key").agg(F.sum("n").alias("n"))
    counts = pinned(summed, "ngram-counts")
    total, distinct, rows = counts.agg(F.sum(F.when(F.col("level") == 1, F.col("n"))), F.count_if(F.col("level") == 1), F.count("*")).first()
    bits = max(1, (rows // PART_ROWS).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}

        def done(part: int) -> pa.RecordBatch:
            table = pa.Table.from_batches(held.pop(part))
            level, key, n = (table.column(c).to_numpy() for c in ("level", "key", "n"))
            key = key.view(np.uint64)
            order = np.lexsort((key, level))
            split = int((level == 1).sum())
            name = f"{path}/part-{part}-{TaskContext.get().taskAttemptId()}"
            _write_part(name, key[order[:split]], n[order[:split]], key[order[split:]], n[order[split:]])
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "path": [name]})

        for batch in batches:
            of = batch.column("part").to_numpy()
            for part in dict.fromkeys(of.tolist()):
                for old in [p for p in held if p != part]:
                    yield done(old)
                held.setdefault(part, []).append(batch.filter(pa.array(of == part)))
        for old in [*held]:
            yield done(old)

    placed = counts.union(begins).withColumn("part", F.shiftrightunsigned("key", 64 - bits))
    parts = placed.repartition(1 << bits, "part").sortWithinPartitions("part").mapInArrow(write, "part long, path string")
    return pinned(parts, "trie-parts"), total or 0, distinct


def _grouped(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Ranges of sorted keys by model part."""
    part = keys >> np.uint64(64 - bits)
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(keys)]
    yield from ((int(part[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:]) if a < b)


def score_texts(docs: DataFrame, parts: DataFrame, total: int, distinct: int) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row of ``docs``.

    Scores are log10 probabilities of the whole text: by smoothed word frequencies alone, and
    by the trie. A null or empty text is scored for its end. Without training tokens every word
    has probability 1.
    """
    paths = {r.part: r.path for r in parts.collect()}
    bits = max(1, max(paths, default=1).bit_length())
    scale = np.log10(total + SMOOTHING * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                columns = [[part.column("doc_id")], [], [], [], []]
                for tokens, lengths in _token_blocks(t.as_py() for t in part.column("text")):
                    starts = np.cumsum(lengths) - lengths
                    words, back = np.unique(np.append(tokens, BEGIN), return_inverse=True)
                    counts, backoff = np.zeros(len(words), np.int64), np.zeros(len(words))
                    for p, own in _grouped(words, bits):
                        if p in paths:
                            at = (model := _part(paths[p])).words.find(words[own])
                            known = at >= 0
                            counts[own][known] = model.counts[at[known]]
                            backoff[own][known] = model.backoff[at[known]] / -STEPS
                    back, begin = back[:-1], back[-1]
                    base = np.log10(counts + SMOOTHING)[back] - scale
                    context = np.concatenate([[begin], back[:-1]])
                    context[starts] = begin
                    pairs, again = np.unique(bigram_keys(words[context], tokens), return_inverse=True)
                    seen = np.zeros(len(pairs))
                    for p, own in _grouped(pairs, bits):
                        if p in paths:
                            at = (model := _part(paths[p])).pairs.find(pairs[own])
                            seen[own][at >= 0] = 10 ** (model.probs[at[at >= 0]] / -float(STEPS))
                    mixed = np.log10(seen[again] + 10 ** (backoff[context] + base))
                    known = counts[back] > 0
                    for column, values in zip(columns[1:], (lengths, *(np.add.reduceat(x, starts) for x in (known.astype(np.int64), base, mixed)))):
                        column.append(pa.array(values))
                yield pa.RecordBatch.from_arrays([pa.chunked_array(c).combine_chunks() for c in columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of nine tenths of them; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents")
    parts, total, distinct = train_trie(docs.where(fold(F.col("doc_id"), 10) != 0), fresh_dir(spark, "language-model"))
    held_out = (fold(F.col("doc_id"), 10) == 0).alias("held_out")
    scored = score_texts(docs, parts, total, distinct)
    return scored.select("doc_id", held_out, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
