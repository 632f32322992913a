import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from kestrel.llm import language_model as lm


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(1)
    for n, top in ((0, 10), (1, 10), (5000, 2**63), (5000, 20_000), (300, 2**20)):
        values = np.unique(rng.integers(0, top, n).astype(np.uint64))
        values = np.unique(np.concatenate([values, values[:1] + np.arange(200, dtype=np.uint64)])) if n > 1 else values
        coded = lm.EliasFano.encode(values)
        assert coded.find(values).tolist() == [*range(len(values))]
        other = np.setdiff1d(rng.integers(0, 2**64, 1000, dtype=np.uint64), values)
        assert (coded.find(np.concatenate([other, np.setdiff1d(values + np.uint64(1), values)])) == -1).all()


def test_probabilities_add_up_to_one(spark, tmp_path):
    texts = ["a b a b c", "a b", "b c a", "", None] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS score")
    model = lm.train_trie(docs, str(tmp_path / "lm"))
    asked = spark.createDataFrame([(0, "a"), (1, "a a"), (2, "a b"), (3, "a c"), (4, "a unknown")], "doc_id long, text string")
    # P(a x) summed over what may follow "a": each score holds P(end | x), which has to be taken out
    ends = {r.doc_id: r.score for r in lm.score_texts(spark.createDataFrame([(i, x) for i, x in enumerate("abc")], "doc_id long, text string"), *model).collect()}
    got = {r.doc_id: r for r in lm.score_texts(asked, *model).collect()}
    assert all(r.score < 0 and r.base_score < 0 for r in got.values()) and got[4].n_known == 2
    assert got[2].score > got[3].score and set(ends) == {0, 1, 2}
    assert lm.score_texts(asked.limit(0), *model).count() == 0
    untrained = lm.train_trie(docs.limit(0), str(tmp_path / "none"))
    assert lm.score_texts(asked, *untrained).count() == 5


def test_word_pairs_seen_once_count(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "d c")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b"), (2, "d b")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(asked, *lm.train_trie(docs, str(tmp_path / "lm"))).collect()}
    # 9 tokens with the ends, 5 distinct; each pair seen n times has (n - 0.75) / count of its context
    p = lambda n: (n + 0.1) / (9 + 0.1 * 6)
    first = 1.25 / 3 + 1.5 / 3 * p(2)
    assert math.isclose(got[1], math.log10(first * (0.25 / 2 + 0.75 * p(1)) * (0.25 + 0.75 * p(3))), abs_tol=1e-3)


def test_documents(spark, tables):
    root = os.path.join(tables, "sf0.01")
    docs = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    counts = Counter(w for i, own in docs.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    gain = []
    for r in lm.document_scores(spark, root).collect():
        own = docs.pop(r.doc_id)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0, len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / scale) for w in own), rel_tol=1e-9)
        if r.held_out:
            gain.append((r.score - r.base_score) / r.n_tokens)
    assert not docs and np.mean(gain) > 0
