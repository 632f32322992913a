import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import lexical_search as ls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain(docs, items, k=10):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_words = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item_id, text in items:
        asked = terms(text)
        scores = []
        for (doc_id, c), n in zip(counts, sizes):
            m = 25 + 75 * n * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in asked if c[w])
            scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_bytes", [60, 1 << 24])
def test_against_all_scores(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ls, "QUERY_BYTES", query_bytes)
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Über", "日本", "K9"]
    chance = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(random.choice(vocabulary, random.integers(0, 40), p=chance / chance.sum())) for _ in range(400)]
    texts += [None, "", "...", "w3 w3 w50", "w3 w3 w50", "w3 w3 w50", "word " * 300_000 + "W50"] + ["w7,w8"] * 50
    docs = [*enumerate(texts)]
    items = [(i, " ".join(random.choice(vocabulary, random.integers(1, 12)))) for i in range(25)] + [(90, None), (91, ""), (92, "unheard of"), (93, "w8 W7"), (94, "w0")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "'a' AS terms").repartition(5)
    got = ls.ranked_documents(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == plain(docs, items)


def test_reading_stops_early():
    random = np.random.default_rng(1)
    n = 20_000
    rows, impacts = np.tile(np.arange(n), 3), np.concatenate([random.pareto(1, n) * 100 for _ in range(3)]).astype(np.int64)
    lists = ls.ImpactLists(rows, np.repeat([0, 1, 2], n), impacts, n, 3)
    found, scores = lists.best(np.arange(3), np.ones(3, np.int64), 10)
    every = impacts.reshape(3, n).sum(axis=0)
    best = np.lexsort((np.arange(n), -every))[:10]
    assert np.array_equal(found, best) and np.array_equal(scores, every[best])
    assert lists.looked_up < 1000


def test_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b"), ("x", "a"), ("x", "a")], "item_id string, text string")
    got = ls.ranked_documents(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in got] == [("x", 1, None), ("x", 2, 1), ("x", 3, 1)]
    assert ls.ranked_documents(docs.limit(0), items).count() == 0
    assert ls.ranked_documents(docs, items.limit(0)).count() == 0


def test_documents(spark, tables):
    root = os.path.join(tables, "sf0.01")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ls.benchmark_matches(spark, root).collect())) == plain(docs, items)
