"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to integers and indexed in blocks. Per dimension, a block's components
are cut into segments of falling value. A query takes segments in order of the most they can
add to a score: components in segments taken count exactly, all others as the most that
their segment allows. That gives every vector a ceiling. Vectors whose ceiling is below the
k-th best score seen are out, which is the proof needed to stop; the others are scored exactly.

Queries are packed in blocks too, and their ceilings come from one matrix product per look.
Every query block meets every index block once, so no task holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Vectors in an index block and queries in a query block.
INDEX_ROWS = 4096
QUERY_ROWS = 512
#: Components are scaled by this and rounded down.
SCALE = 1024
#: Segments per dimension and block.
SEGMENTS = 4
#: Shares of all segments that are taken before each look at what can still win.
LOOKS = (0.5, 0.75, 0.9)
#: Share of a block that is sooner scored exactly than narrowed down further.
CHEAP_SHARE = 0.3
#: Integers up to this are exact in floating point, whose matrix products are much faster.
EXACT = 1 << 53
#: Groups that index blocks are dealt to; each gets a copy of every query block.
SLOTS = 64


def _packed(size: int):
    """Pack (``vec_id``, ``embedding``) rows into rows of up to ``size`` vectors of one dimension."""

    def record(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids, vectors = np.array([i for i, _ in rows], np.int64), np.stack([v for _, v in rows])
        small = np.abs(vectors).max(initial=0) < 1 << 31
        data = vectors.astype(np.int32 if small else np.int64).tobytes()
        return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "vectors": [data], "bytes": [4 if small else 8]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                values = np.floor(SCALE * np.array(vector.as_py(), np.float64)).astype(np.int64)
                rows = held.setdefault(len(values), [])
                rows.append((vec_id, values))
                if len(rows) == size:
                    yield record(held.pop(len(values)))
        for rows in held.values():
            yield record(rows)

    return pack


def _unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    of = np.frombuffer(ids, np.int64)
    return of, np.frombuffer(vectors, f"<i{width}").reshape(len(of), -1).astype(np.int64)


class ImpactIndex:
    """One block of vectors: per dimension, its components by falling value, in segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        order = np.argsort(-vectors, axis=0, kind="stable")
        ordered = np.take_along_axis(vectors, order, axis=0)
        cuts = np.linspace(0, len(ids), min(SEGMENTS, len(ids)) + 1).astype(int)
        self.high, self.low = ordered[cuts[:-1]], ordered[cuts[1:] - 1]
        member = np.zeros((len(cuts) - 1, *vectors.shape))
        for segment, (a, b) in enumerate(zip(cuts, cuts[1:])):
            np.put_along_axis(member[segment], order[a:b], 1, axis=0)
        # per vector, its components by segment, then which segments it is in
        self.postings = np.concatenate([member * vectors, member]).transpose(1, 0, 2).reshape(len(ids), -1)

    def _best(self, possible: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, ids and exact scores of the ``k`` best vectors but its own, ties to the smaller id."""
        largest = int(np.abs(self.vectors).max()) * int(np.abs(queries).max(initial=0))
        if 2 * largest * queries.shape[1] >= EXACT:
            return [self._best(np.flatnonzero(self.ids != own), q, k) for q, own in zip(queries, own_ids)]
        each = queries[:, None, :]
        impact = np.maximum(each * self.high, each * self.low)
        rank = np.argsort(np.argsort(-impact.reshape(len(queries), -1), axis=1), axis=1).reshape(impact.shape)
        found: list = [None] * len(queries)
        waiting = np.arange(len(queries))
        for look in LOOKS:
            taken = rank[waiting] < look * rank[0].size
            weights = np.concatenate([np.where(taken, each[waiting], 0), np.where(taken, 0, impact[waiting])], axis=1)
            ceilings = weights.reshape(len(waiting), -1).astype(np.float64) @ self.postings.T
            ceilings[self.ids == own_ids[waiting, None]] = -np.inf
            later = []
            for i, ceiling in zip(waiting, ceilings):
                possible = np.flatnonzero(ceiling > -np.inf)
                if len(possible) > k:
                    likely = np.argpartition(-ceiling, k - 1)[:k]
                    possible = np.flatnonzero(ceiling >= (self.vectors[likely] @ queries[i]).min())
                if look == LOOKS[-1] or len(possible) <= max(4 * k, CHEAP_SHARE * len(self.ids)):
                    found[i] = self._best(possible, queries[i], k)
                else:
                    later.append(i)
            if not later:
                break
            waiting = np.array(later)
        return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows that meet ``is_query`` are the queries
    and every row but those with the query's own id is a candidate. Ties go to the smaller id.
    Null and empty vectors and those with null or non-finite components take no part, and only
    vectors of equal dimension are compared. A query id that repeats is answered once, with one
    of its vectors; a repeated candidate can take several ranks.
    """
    usable = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    packed = "ids binary, vectors binary, bytes long"
    index = usable.mapInArrow(_packed(INDEX_ROWS), packed).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(SLOTS)))
    queries = usable.where(is_query).dropDuplicates(["vec_id"]).mapInArrow(_packed(QUERY_ROWS), packed)
    queries = queries.select(*[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "bytes")], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS - 1).cast("long"))).alias("slot"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                block = ImpactIndex(*_unpacked(value["ids"], value["vectors"], value["bytes"]))
                query_ids, queries = _unpacked(value["query_ids"], value["query_vectors"], value["query_bytes"])
                if queries.shape[1] != block.vectors.shape[1]:
                    continue
                found = [(np.full(len(ids), i), ids, scores) for i, (ids, scores) in zip(query_ids, block.search(queries, query_ids, k))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    best = index.join(queries, "slot").drop("slot").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
