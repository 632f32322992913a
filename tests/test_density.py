"""Density clusters against comparing every two points."""

import os

import numpy as np
import pytest

from kestrel.ml.density import density_clusters


def plain(rows, radius, parts):
    ids, at = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], float)
    near = ((at[:, None] - at[None]) ** 2).sum(axis=2) <= radius**2
    dense = near.sum(axis=1) * parts >= len(rows)
    group = np.arange(len(rows))
    while True:
        least = np.where(near & dense, group[None], len(rows)).min(axis=1)
        least = np.where(dense, np.minimum(group, least), group)
        if (least == group).all():
            break
        group = least
    return sorted((ids[m].min(), m.sum(), *at[m].mean(axis=0)) for m in (dense & (group == g) for g in set(group[dense])))


def same(got, want):
    got = sorted(map(tuple, got))
    assert len(got) == len(want)
    assert np.allclose(np.array(got, float).reshape(-1, 4), np.array(want, float).reshape(-1, 4))


@pytest.mark.parametrize("radius,parts", [(10, 50), (3, 100), (1, 1000)])
def test_against_every_pair(spark, radius, parts):
    random = np.random.default_rng(radius)
    ring = [(60 * np.cos(t), 60 * np.sin(t)) for t in random.uniform(0, 2 * np.pi, 500)]
    at = np.concatenate([random.normal(0, 6, (400, 2)), ring, random.uniform(-150, 150, (300, 2)), np.tile([[99, -99]], (40, 1))]).astype(int)
    rows = [(i, int(x), int(y)) for i, (x, y) in enumerate(at)]
    same(density_clusters(spark.createDataFrame(rows, "id long, x long, y long").repartition(5), "id", radius, parts).collect(), plain(rows, radius, parts))


def test_few_and_far_points(spark):
    far = 2**63 - 1
    rows = [(5, far, -far), (4, far - 10, -far), (3, far - 21, -far), (9, 0, 0)]
    got = density_clusters(spark.createDataFrame(rows, "id long, x long, y long"), "id", 10, 200)
    assert sorted((r.first, r.n_points) for r in got.select("first", "n_points").collect()) == [(3, 1), (4, 2), (9, 1)]
    assert density_clusters(spark.createDataFrame([], "id long, x long, y long"), "id", 10, 200).count() == 0
