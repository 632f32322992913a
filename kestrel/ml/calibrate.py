"""Boosted trees, sigmoid (Platt) calibration and calibrated probabilities."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, GBTClassificationModel, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_boosted_trees(
    df: DataFrame, features: str, label: str, iterations: int = 100, seed: int = 42, max_depth: int = 3
) -> GBTClassificationModel:
    """Gradient-boosted binary classifier (logistic loss), ``iterations`` rounds."""
    gbt = GBTClassifier(
        featuresCol=features, labelCol=label, maxIter=iterations, maxDepth=max_depth, seed=seed, stepSize=0.1
    )
    return gbt.fit(df.withColumn(label, F.col(label).cast("double")))


def positive_score(model, df: DataFrame, out: str = "score") -> DataFrame:
    """Model probability of class 1 as a double column ``out``."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col(model.getProbabilityCol()))[1]).drop(
        model.getProbabilityCol(), model.getRawPredictionCol(), model.getPredictionCol()
    )


def calibrate_sigmoid(df: DataFrame, score: str, label: str, max_iter: int = 500) -> tuple[float, float]:
    """Platt scaling: slope and intercept of ``1 / (1 + exp(-(a * score + b)))``.

    With P positives and Q negatives the targets are ``(P + 1) / (P + 2)`` for positives
    and ``1 / (Q + 2)`` for negatives. Soft targets are expressed as two weighted rows per
    example (label 1 with weight t, label 0 with weight 1 - t), and an unregularised
    logistic regression minimises the summed cross-entropy; its optimum is unique.
    """
    counts = df.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("p"), F.count(F.when(F.col(label) != 1, 1)).alias("q")
    )
    pq = counts.select(F.struct("p", "q")).scalar()
    t = F.when(F.col(label) == 1, (pq["p"] + 1.0) / (pq["p"] + 2.0)).otherwise(1.0 / (pq["q"] + 2.0))
    base = df.select(F.col(score).cast("double").alias("_s"), t.alias("_t"))
    rows = base.select(
        "_s",
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("y"), F.col("_t").alias("w")),
                F.struct(F.lit(0.0).alias("y"), (1.0 - F.col("_t")).alias("w")),
            )
        ).alias("_r"),
    ).select("_s", "_r.y", "_r.w")
    vec = VectorAssembler(inputCols=["_s"], outputCol="_x").transform(rows)
    lr = LogisticRegression(
        featuresCol="_x", labelCol="y", weightCol="w", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False, maxIter=max_iter, tol=1e-12,
    )
    model = lr.fit(vec)
    return float(model.coefficients[0]), float(model.intercept)


def predict_probability(score: Column | str, slope: float | Column, intercept: float | Column) -> Column:
    """Calibrated probability of the positive class."""
    s = F.col(score) if isinstance(score, str) else score
    return 1.0 / (1.0 + F.exp(-(s * slope + intercept)))


def calibrated_classifier(
    df: DataFrame,
    features: str,
    label: str,
    key: str,
    iterations: int = 100,
    seed: int = 42,
    train_share: float = 0.6,
    calibration_share: float = 0.2,
    metric: str = "accuracy",
) -> tuple[DataFrame, float]:
    """Split by md5 bucket of ``key``, fit boosted trees on train, calibrate a sigmoid on
    held-out calibration rows, pick the threshold (``metric``, lowest on ties) among
    0, 0.05, ..., 1 on calibration rows and predict on test rows.

    Returns the scored test rows (``probability``, ``prediction``) and the threshold.
    """
    from kestrel.ml.features import split_bucket
    from kestrel.ml.metrics import apply_threshold, best_threshold, threshold_sweep, thresholds_grid

    b = split_bucket(key, seed)
    cut1, cut2 = int(train_share * 10_000), int((train_share + calibration_share) * 10_000)
    role = F.when(b < cut1, "train").when(b < cut2, "calibration").otherwise("test")
    rows = df.withColumn("role", role)
    model = fit_boosted_trees(rows.where(F.col("role") == "train"), features, label, iterations=iterations, seed=seed)
    scored = positive_score(model, rows.where(F.col("role") != "train"), out="score")
    slope, intercept = calibrate_sigmoid(scored.where(F.col("role") == "calibration"), "score", label)
    scored = scored.withColumn("probability", predict_probability("score", slope, intercept))
    sweep = threshold_sweep(scored.where(F.col("role") == "calibration"), "probability", label, thresholds_grid(20))
    threshold = float(best_threshold(sweep, metric).first()["threshold"])
    test = scored.where(F.col("role") == "test").withColumn("prediction", apply_threshold("probability", threshold))
    return test, threshold
