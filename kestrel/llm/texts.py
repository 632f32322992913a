"""Shared helpers for operators over documents: input columns, folds and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are hashed in pieces of about this many bytes, so a huge document needs no more memory.
PIECE_BYTES = 1 << 20
_SPACE = b" \t\n\r\x0b\x0c"
#: Texts that a Python worker turns into results at once: a few MB.
SLICE_ROWS = 500


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as an empty one; other columns are not read."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, so that only their results are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_held: dict[tuple, Any] = {}


def held(make: Callable[[str], Any], path: str) -> Any:
    """``make(path)``, kept by this process for its next tasks until ``release`` or another call of
    this function asks for something else."""
    if (make, path) not in _held:
        release()
        _held[make, path] = make(path)
    return _held[make, path]


def release() -> None:
    """Let go of what ``held`` keeps. Python workers outlive a job, so steps that need memory of their own
    begin with this."""
    _held.clear()


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds`` (a null id counts as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut only at white space."""
    start = 0
    while len(data) - start > size:
        end = start + size
        while end < len(data) and data[end] not in _SPACE:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A random 64-bit code per byte value, the same in every process; 0 for white space."""
    codes = np.random.Generator(np.random.PCG64(20_24)).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes = codes * np.uint64(2) + np.uint64(1)
    codes[list(_SPACE)] = 0
    return codes


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, 1 << 14)
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                for b in (_BASE, _INVERSE)
            )
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_piece(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    codes = _byte_codes()[values]
    inside = np.concatenate([[False], codes != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[: len(values)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words of ``text``, in order: runs without ASCII white space, with
    A-Z in lower case. One pass of array operations, a polynomial hash per word."""
    data = text.encode("utf-8", "surrogatepass").lower()
    if len(data) <= PIECE_BYTES:
        return _hash_piece(data)
    return np.concatenate([_hash_piece(p) for p in pieces(data)])
