import os

import corpus_pipeline as cp


def test_stages_drop_what_they_should(spark, tables):
    """Texts, addresses and benchmark items are made up for the test."""
    root = os.path.join(tables, "sf0.001")
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 100").first().text
    long = "alpha beta gamma delta epsilon zeta eta theta iota kappa " * 3
    rows = [(1, long, "en"), (2, long + "lambda", "en"), (3, None, "en"), (4, "12 -- 34", "en"), (5, f"well {item} end", "en"), (6, "Mail ann@example.com today", "en"), (6, "Mail ann@example.com today", "en"), (None, "Ohne Nummer bleibt es auch", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' AS source", "length(text) AS n_chars", "1 AS score", "2 AS kept_id")
    kept = []
    for name, stage in cp.STAGES:
        columns = docs.columns
        docs = cp.pinned(stage(spark, docs, root), name)
        assert name == "encoding" or docs.columns == columns
        kept.append(sorted((r.doc_id or 0 for r in docs.collect())))
    assert kept == [[0, 1, 2, 5, 6, 6], [0, 1, 5, 6], [0, 1, 6], [0, 1, 6], [0, 1, 6]]
    assert "email" in docs.where("doc_id = 6").first().decoded


def test_tables(spark, tables):
    assert 0 < cp.run(spark, os.path.join(tables, "sf0.001")).count() <= 200
