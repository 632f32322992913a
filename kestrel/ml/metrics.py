"""Classification metrics as DataFrame aggregates: one pass over the scored rows.

Undefined ratios (no predicted or no actual positives) are reported as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def thresholds_grid(steps: int = 20) -> list[float]:
    """``i / steps`` for ``i = 0 .. steps``."""
    return [i / steps for i in range(steps + 1)]


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def apply_threshold(score: Column | str, threshold: float | Column) -> Column:
    """1 when the score is strictly greater than the threshold, else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > threshold, 1).otherwise(0)


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def threshold_sweep(df: DataFrame, score: str, label: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 at every threshold.

    All thresholds are evaluated in a single aggregate (conditional counts), so the scored
    rows are read once and never replicated per threshold.
    """
    s, y = F.col(score), F.col(label)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, t in enumerate(thresholds):
        aggs += [
            F.count(F.when((s > t) & (y == 1), 1)).alias(f"tp{i}"),
            F.count(F.when((s > t) & (y != 1), 1)).alias(f"fp{i}"),
            F.count(F.when(~(s > t) & (y != 1), 1)).alias(f"tn{i}"),
            F.count(F.when(~(s > t) & (y == 1), 1)).alias(f"fn{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"tn{i}").alias("tn"),
                F.col(f"fn{i}").alias("fn"),
                F.col("_n").alias("n"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return long.select(
        "threshold",
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        tn.cast("bigint").alias("tn"),
        fn.cast("bigint").alias("fn"),
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def best_threshold(sweep: DataFrame, metric: str = "accuracy") -> DataFrame:
    """The sweep row with the best ``metric``; the lowest threshold wins ties."""
    return sweep.orderBy(F.col(metric).desc(), F.col("threshold").asc()).limit(1)


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts per (label, prediction) over the class grid, zero cells included."""
    y, p = F.col(label), F.col(prediction)
    cells = [(a, b) for a in classes for b in classes]
    wide = df.agg(*[F.count(F.when((y == a) & (p == b), 1)).alias(f"c{a}_{b}") for a, b in cells])
    entries = F.array(
        *[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}_{b}").alias("count")) for a, b in cells]
    )
    return wide.select(F.explode(entries).alias("e")).select(
        F.col("e.label").cast("int").alias("label"),
        F.col("e.prediction").cast("int").alias("prediction"),
        F.col("e.count").cast("bigint").alias("count"),
    )


def binary_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class 0 and 1: precision, recall, f1 and support, plus overall accuracy, from one
    aggregate of the confusion counts. Columns: label, precision, recall, f1, support, accuracy."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    acc = _ratio(tp + tn, n)
    entries = F.array(
        F.struct(F.lit(0).alias("label"), p0.alias("precision"), r0.alias("recall"), _f1(p0, r0).alias("f1"), (tn + fp).alias("support")),
        F.struct(F.lit(1).alias("label"), p1.alias("precision"), r1.alias("recall"), _f1(p1, r1).alias("f1"), (tp + fn).alias("support")),
    )
    return c.select(F.explode(entries).alias("e"), acc.alias("accuracy")).select(
        F.col("e.label").cast("int").alias("label"),
        "e.precision",
        "e.recall",
        "e.f1",
        F.col("e.support").cast("bigint").alias("support"),
        "accuracy",
    )


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision, recall, f1 and
    support, in the layout of the usual text report. The accuracy row carries accuracy in
    f1 and NULL precision and recall."""
    per = binary_report(df, label, prediction)
    pivot = per.agg(
        *[
            F.max(F.when(F.col("label") == k, F.col(m))).alias(f"{m}{k}")
            for k in (0, 1)
            for m in ("precision", "recall", "f1", "support")
        ],
        F.max("accuracy").alias("acc"),
    )
    s0, s1 = F.col("support0"), F.col("support1")
    total = s0 + s1

    def weighted(m: str) -> Column:
        return _ratio(F.col(f"{m}0") * s0 + F.col(f"{m}1") * s1, total)

    def macro(m: str) -> Column:
        return (F.col(f"{m}0") + F.col(f"{m}1")) / 2.0

    null = F.lit(None).cast("double")
    def row(name: str, p: Column, r: Column, f: Column, sup: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), sup.alias("support")
        )

    entries = F.array(
        row("0", F.col("precision0"), F.col("recall0"), F.col("f10"), s0),
        row("1", F.col("precision1"), F.col("recall1"), F.col("f11"), s1),
        row("accuracy", null, null, F.col("acc"), total),
        row("macro avg", macro("precision"), macro("recall"), macro("f1"), total),
        row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"), total),
    )
    return pivot.select(F.explode(entries).alias("e")).select(
        "e.class", "e.precision", "e.recall", "e.f1", F.col("e.support").cast("bigint").alias("support")
    )
