import os
from collections import Counter

from kestrel.llm import token_rollup as tr
from kestrel.llm.bpe import tokenizer_file

COUNTS = "source string, lang string, tokenizer string, tokens long"


def test_deltas_equal_a_recount(spark, tmp_path):
    path = str(tmp_path / "rollup")
    counts = lambda *rows: spark.createDataFrame([(*r[:2], "v1", r[2]) for r in rows], COUNTS)
    tr.commit_batch(tr.inserts(counts(("a", "en", 5), ("a", "en", 7), ("b", None, 3), (None, "de", 0))), path, "1")
    second = tr.revisions(counts(("a", "en", 5)), counts(("a", "de", 6))).union(tr.deletes(counts(("b", None, 3))))
    for _ in range(3):  # delivered three times
        tr.commit_batch(second, path, "2")
    tr.commit_batch(tr.inserts(counts().limit(0)), path, "3")
    assert {tuple(r) for r in tr.totals(spark, path).collect()} == {("a", "en", "v1", 1, 7), ("a", "de", "v1", 1, 6), (None, "de", "v1", 1, 0)}


def test_an_attempt_that_stopped_halfway_does_not_count(spark, tmp_path):
    path = str(tmp_path / "rollup")
    rows = spark.createDataFrame([(f"s{i}", "en", "v1", i) for i in range(40)], COUNTS)
    # what an earlier attempt left behind: some of its rows and no mark
    partial = tr.inserts(rows.where("tokens < 20")).selectExpr("*", "'1' AS batch", "'0' AS attempt")
    partial.write.parquet(f"{path}/deltas")
    tr.commit_batch(tr.inserts(rows), path, "1")
    assert tr.totals(spark, path).count() == 40


def test_long_texts_are_counted_as_a_whole(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    text = ("It's  a test,\n  of   parts. " * 9000) + "x" * 1000
    docs = spark.createDataFrame([("s", "en", text), ("s", "en", None), ("s", "en", "")], "source string, lang string, text string").selectExpr("*", "1 AS tokens")
    assert sorted(r.tokens for r in tr.with_token_counts(docs, ranks, "v").collect()) == [0, 0, len(tr._encoding(ranks).encode_ordinary(text))]


def test_corpus_totals(spark, tables):
    root = os.path.join(tables, "sf0.001")
    encode = tr._encoding(tokenizer_file("byte_bpe_50k.tiktoken")).encode_ordinary
    documents, tokens = Counter(), Counter()
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        documents[r.source, r.lang] += 1
        tokens[r.source, r.lang] += len(encode(r.text or ""))
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in tr.corpus_token_totals(spark, root).collect()}
    assert got == {k: (n, tokens[k]) for k, n in documents.items()}
