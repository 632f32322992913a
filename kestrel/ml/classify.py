"""Logistic regression text classification with hashed term counts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.ml.features import hashing_tf, train_test_split


def fit_logistic(
    df: DataFrame, features: str, label: str, fit_intercept: bool = False, max_iter: int = 100, reg: float = 0.0
) -> LogisticRegressionModel:
    """Binary logistic regression by L-BFGS. Defaults: no intercept, no regularisation,
    100 iterations."""
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, fitIntercept=fit_intercept, maxIter=max_iter, regParam=reg,
        standardization=False,
    )
    return lr.fit(df.withColumn(label, F.col(label).cast("double")))


def predict_labels(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1, double) and ``prediction`` (int) beside the input."""
    scored = model.transform(df)
    return scored.withColumn("probability", vector_to_array(F.col(model.getProbabilityCol()))[1]).withColumn(
        "prediction", F.col(model.getPredictionCol()).cast("int")
    ).drop("rawPrediction", model.getProbabilityCol() if model.getProbabilityCol() != "probability" else "_none")


def text_classifier(
    df: DataFrame, text: str, label: str, key: str, num_features: int = 200, train_share: float = 0.8, seed: int = 42
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Hash, split, fit on train, score every row.

    Returns the model and the scored rows with ``split``, ``probability`` and ``prediction``.
    """
    feats = hashing_tf(train_test_split(df, key, train_share, seed), text, num_features)
    model = fit_logistic(feats.where(F.col("split") == "train"), "features", label)
    return model, predict_labels(model, feats)
