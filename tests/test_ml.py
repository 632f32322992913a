"""Model invariants on small planted data made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.ml.calibrate import calibrate_sigmoid, predict_probability
from kestrel.ml.classify import text_classifier
from kestrel.ml.metrics import binary_report, classification_report, confusion_matrix, threshold_sweep
from kestrel.operators.profiling import describe_percentiles
from kestrel.plans.mail import spam_classifier


def test_threshold_sweep_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(float(s), int(y)) for s, y in zip(rng.random(300), rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "score double, label int")
    thresholds = [i / 20 for i in range(21)]
    got = {r.threshold: r for r in threshold_sweep(df, "score", "label", thresholds).collect()}
    for t in thresholds:
        tp = sum(1 for s, y in rows if s > t and y == 1)
        fp = sum(1 for s, y in rows if s > t and y == 0)
        tn = sum(1 for s, y in rows if not s > t and y == 0)
        assert (got[t].tp, got[t].fp, got[t].tn) == (tp, fp, tn)
        assert math.isclose(got[t].accuracy, (tp + tn) / len(rows))


def test_reports_and_confusion_matrix(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    cm = {(r.label, r.prediction): r["count"] for r in confusion_matrix(df, "label", "prediction").collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    rep = {r["class"]: r for r in classification_report(df, "label", "prediction").collect()}
    assert math.isclose(rep["1"].precision, 0.5) and math.isclose(rep["0"].recall, 2 / 3)
    assert math.isclose(rep["accuracy"].f1, 0.6) and rep["accuracy"].precision is None
    assert rep["weighted avg"].support == 5
    assert binary_report(df.where("label = 2"), "label", "prediction").where("precision <> 0").count() == 0


def test_platt_calibration_is_a_proper_probability(spark):
    rng = np.random.default_rng(11)
    s = rng.random(2000)
    y = (rng.random(2000) < s * 0.3).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int")
    slope, intercept = calibrate_sigmoid(df, "score", "label")
    assert slope > 0
    probs = df.select(predict_probability("score", slope, intercept).alias("p"))
    lo, hi, mean = probs.agg(F.min("p"), F.max("p"), F.avg("p")).first()
    assert 0 <= lo <= hi <= 1
    assert abs(mean - y.mean()) < 0.01


def test_text_classifier_separates_planted_classes(spark):
    spam = [f"win cash prize now {i}" for i in range(200)]
    ham = [f"meeting notes for project {i}" for i in range(200)]
    rows = [(i, t, 1) for i, t in enumerate(spam)] + [(1000 + i, t, 0) for i, t in enumerate(ham)]
    df = spark.createDataFrame(rows, "line_id long, body string, label int")
    _, scored = text_classifier(df, "body", "label", "line_id")
    acc = scored.where("split = 'test'").agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95


def test_spam_filter_is_right_on_nine_of_ten_held_out_messages(spark, tables):
    split = {r.split: r for r in spam_classifier(spark, f"{tables}/sf0.1").collect()}
    assert split["test"].n_rows >= 2000 and split["test"].accuracy >= 0.9


def test_summaries_keep_their_rows_without_any_value(spark):
    empty = spark.createDataFrame([(None, None)], "a double, b int")
    deciles = describe_percentiles(empty, ["a", "b"], deciles=True).collect()
    assert [tuple(r) for r in deciles] == [(f"{p}%", None, None) for p in range(0, 101, 10)]
    summary = [r.summary for r in describe_percentiles(empty, ["a", "b"]).collect()]
    assert summary == ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
