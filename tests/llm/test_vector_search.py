import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import vector_search as vs


def brute_force(rows, queries):
    good = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, query in dict((i, v) for i, v in good if i in queries).items():
        scores = sorted((-int(v @ query), i) for i, v in good if i != q and len(v) == len(query))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 1 << 20])
@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_blocks_find_what_a_full_scan_finds(spread, scale):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 200, (5, 24))
    vectors = (centres[rng.integers(0, 5, 3000)] + rng.normal(0, 200 * spread, (3000, 24))).astype(np.int64)
    vectors[100:900] = vectors[99]
    vectors *= scale
    ids = rng.permutation(3000)
    block = vs.ImpactIndex(ids, vectors)
    queries = np.arange(0, 3000, 150)
    for q, (found, scores) in zip(queries, block.search(vectors[queries], ids[queries], 10), strict=True):
        true = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -true)) if i != q][:10]
        assert found.tolist() == ids[best].tolist() and scores.tolist() == true[best].tolist()


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, -0.1]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, []), (6, [2.0]), (7, [0.5, -0.1]), (7, [0.5, -0.1]), (100, [float("inf"), 0.0]), (200, [-1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS score", "2 AS ids")
    got = sorted(map(tuple, vs.nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect()))
    assert got == brute_force(rows, {0, 100, 200})
    assert vs.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_table(spark, tables):
    root = os.path.join(tables, "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vs.embedding_neighbours(spark, root).collect())) == brute_force(rows, {i for i, _ in rows if i % 100 == 0})
