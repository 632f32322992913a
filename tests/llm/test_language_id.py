import os

import pytest
from pyspark.sql import functions as F

from kestrel.llm import language_id as li

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, x) for i, (t, x) in enumerate([("the weather is good today", "en"), ("das wetter ist heute gut", "de")] * 5)]
    return li.train_languages(spark.createDataFrame(rows + [(99, None, "fr"), (98, "x", None)], SCHEMA))


def test_odd_texts_have_defined_results(spark, model):
    rows = [(1, None), (2, ""), (3, "123 -- !"), (4, "the good day"), (4, "the good day"), (5, "heute das wetter " * 60_000), (None, "weather")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own")).withColumn("lang_pred", F.lit(1))
    got = [(r.doc_id, r.lang_pred) for r in li.identify_languages(docs, model).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de"), (None, "en")], key=str
    )


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = li.train_languages(empty)
    assert li.identify_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "hello", None)], SCHEMA)
    assert li.identify_languages(one, model).collect()[0][1:] == ("und", 0.0)


def test_score_does_not_depend_on_blocks(model, monkeypatch):
    texts = ["the weather " * 40, "heute", "gut das"]
    whole = li.score_texts(model, texts)
    monkeypatch.setattr(li, "BLOCK_CHARS", 10_000)
    assert li.score_texts(model, texts) == whole


def test_held_out_accuracy(spark, tables):
    root = os.path.join(tables, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    got = li.document_languages(spark, root).where("held_out").join(docs, "doc_id").where("n >= 40").toPandas()
    assert len(got) > 200
    assert (got["lang_pred"] == got["lang"]).mean() > 0.97
    assert got["score"].between(0, 1).all()
