"""Token-id shards with constant-time access by document key.

Documents are encoded and written in key order: a shard is a payload file of raw
little-endian unsigned 16-bit ids and an index file. The index is a minimal perfect hash of
the shard's keys, which maps n keys to the numbers 0 to n - 1 with about three bits per key.
A stored fingerprint tells a key of the shard from any other, and offsets lead to the ids.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bpe import BytePairCodec, split_pieces, tokenizer_file
from kestrel.llm.texts import mix, texts_of
from kestrel.runtime import fresh_dir, pinned
from kestrel.sources.tables import read_table

END_ID = 2
#: Ids as stored; a vocabulary of more than 65,536 entries needs "<u4".
STORED = np.dtype("<u2")
#: Words whose ids a process remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: Documents in a shard, about; a shard's index is held in memory while it is written.
SHARD_DOCUMENTS = 50_000


class WordIds(dict):
    """Word -> its ids as bytes, from the ``tokenizers`` model; starts afresh when full."""

    def __init__(self, path: str) -> None:
        self.codec = BytePairCodec(path)
        self.model = self.codec._library.model
        self.symbols = {i: s for i, s in enumerate(self.codec._bytes)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids: list[int] = []
        for part in self.codec._specials.split(word) if "<|" in word else [word]:
            if part in self.codec.special:
                ids.append(self.codec.special[part])
            else:
                for w in self.codec.split_words(part):
                    ids += [t.id for t in self.model.tokenize(w.encode("utf-8", "replace").decode("latin-1").translate(self.symbols))]
        self[word] = found = np.array(ids, STORED).tobytes()
        return found


_open: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    if path not in _open:
        _open[path] = WordIds(path)
    return _open[path]


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    Each level is a bit array; a key that alone hits its bit settles there, the others go on
    to the next level. A key's number is the count of settled bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words = [], []
        while len(keys):
            size = 64 * -(-2 * len(keys) // 64)
            places = cls._places(keys, len(sizes), size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[places.astype(np.int64)]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *words]))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 for one that settles nowhere; other foreign keys get any number."""
        found, start, one = np.full(len(keys), -1, np.int64), 0, np.uint64(1)
        for level, size in enumerate(self.sizes):
            place = self._places(keys, level, int(size))
            at, bit = start + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = (found < 0) & ((self.words[at] >> bit) & one == one)
            rank = self.before[at] + np.bitwise_count(self.words[at] & ((one << bit) - one))
            found[hit] = rank[hit]
            start += int(size) // 64
        return found


def key_hashes(keys: list[int | None]) -> np.ndarray:
    """64-bit hashes of document ids; distinct for distinct ids, except that null counts as an id of its own."""
    values = np.array([(1 << 63) if k is None else k % (1 << 64) for k in keys], np.uint64)
    return mix(values)


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if re.match(r"[a-z0-9+]+:/", path) else f"file://{path}")


class Shard:
    """Read access to one shard by document key."""

    def __init__(self, path: str) -> None:
        self.files, at = _file_system(path)
        with self.files.open_input_file(f"{at}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        self.hash = PerfectHash(index["sizes"], index["words"])
        self.prints, self.first, self.offsets = index["prints"], index["first"], index["offsets"]
        self.payload = self.files.open_input_file(f"{at}.ids")

    def get(self, keys: list[int | None]) -> list[list[tuple[int, bytes]]]:
        """For each key, its documents (several if the key was repeated): the number of ids before
        each in this shard, and its ids as 32-bit integers. A key that the shard lacks has none."""
        hashes = key_hashes(keys)
        slots = self.hash.number(hashes)
        known = (slots >= 0) & (self.prints[slots] == (hashes >> np.uint64(32)).astype(np.uint32)) if len(self.prints) else slots >= 0
        return [[self._document(i) for i in range(*self.first[s])] if k else [] for s, k in zip(slots, known)]

    def _document(self, i: int) -> tuple[int, bytes]:
        start, end = int(self.offsets[i]), int(self.offsets[i + 1])
        data = self.payload.read_at(STORED.itemsize * (end - start), STORED.itemsize * start)
        return start, np.frombuffer(data, STORED).astype("<u4").tobytes()


def write_shards(docs: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write the token ids of ``docs`` below ``path`` and return the stored list of shards.

    Each document's ids (none for a null or empty text) are followed by ``END_ID``. Shards hold
    ranges of ``doc_id``, nulls first, and equal ids lie together. Files get a new name per task
    attempt and only those of successful attempts are listed, so a lost executor leaves no gap.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = _word_ids(tokenizer), TaskContext.get()
        name = f"{path}/shard-{task.partitionId():05d}-{task.taskAttemptId()}"
        files, at = _file_system(name)
        files.create_dir(at.rpartition("/")[0], recursive=True)
        keys: list[int | None] = []
        offsets, end = [0], np.array([END_ID], STORED).tobytes()
        with files.open_output_stream(f"{at}.ids", buffer_size=1 << 20) as payload:
            for batch in batches:
                keys += batch.column("doc_id").to_pylist()
                for text in batch.column("text"):
                    size = 0
                    for piece in split_pieces(text.as_py()):
                        size += payload.write(b"".join(map(words.__getitem__, piece))) // STORED.itemsize
                    payload.write(end)
                    offsets.append(offsets[-1] + size + 1)
        if not keys:
            return
        starts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
        hashes = key_hashes([keys[i] for i in starts])
        table = PerfectHash.build(hashes)
        slots = table.number(hashes)
        first, prints = np.zeros((len(starts), 2), np.int64), np.zeros(len(starts), np.uint32)
        first[slots] = np.stack([starts, [*starts[1:], len(keys)]], axis=1)
        prints[slots] = hashes >> np.uint64(32)
        index = io.BytesIO()
        np.savez(index, sizes=table.sizes, words=table.words, prints=prints, first=first, offsets=np.array(offsets, np.int64))
        with files.open_output_stream(f"{at}.index") as file:
            file.write(index.getvalue())
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [name], "last_id": pa.array([keys[-1]], pa.int64()), "n_tokens": [offsets[-1]]})

    texts = texts_of(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    shards = max(texts.sparkSession.sparkContext.defaultParallelism, -(-docs.count() // SHARD_DOCUMENTS))
    ordered = texts.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    return pinned(ordered.mapInArrow(write, "part long, path string, last_id long, n_tokens long"), "token-shards")


def read_documents(keys: DataFrame, shards: DataFrame) -> DataFrame:
    """Look up the ``doc_id`` values of ``keys`` in written shards.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (bytes)
    per stored document with such a key. Only the list of shards, a row for tens of thousands of
    documents, is sent to every task; keys are grouped by shard, so each index is read once or twice.
    """
    listed = shards.orderBy("part").collect()
    paths = [r.path for r in listed]
    starts = np.cumsum([0, *(r.n_tokens for r in listed)])
    last = np.array([-(1 << 63) if r.last_id is None else r.last_id for r in listed], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            at = np.searchsorted(last, ids.fill_null(-(1 << 63)).to_numpy())
            yield pa.RecordBatch.from_arrays([ids, pa.array(at, pa.int64())], ["doc_id", "shard"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, shard = -1, None
        for batch in batches:
            ids, of = batch.column("doc_id").to_pylist(), batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(of[1:] != of[:-1]) + 1), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b or of[a] >= len(paths):
                    continue
                if of[a] != now:
                    now, shard = of[a], Shard(paths[of[a]])
                for low in range(a, b, 1000):
                    found = [(i, int(starts[now]) + s, len(x) // 4, x) for i, own in zip(ids[low : min(b, low + 1000)], shard.get(ids[low : min(b, low + 1000)])) for s, x in own]
                    if found:
                        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    placed = wanted.mapInArrow(place, "doc_id long, shard long").repartition("shard").sortWithinPartitions("shard", "doc_id")
    return placed.mapInArrow(look_up, "doc_id long, start long, n_tokens long, ids binary")


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id shards and read each back by its key."""
    docs = read_table(spark, root, "documents")
    shards = write_shards(docs, fresh_dir(spark, "token-ids"), tokenizer_file("word_bpe_49k.json"))
    return read_documents(docs, shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
