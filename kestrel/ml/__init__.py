"""Machine learning on Spark: feature hashing, deterministic splits, model fitting through
``pyspark.ml``, calibration and evaluation metrics as DataFrame aggregates."""
