"""Correlations of hundreds of columns in one pass.

Each task turns its rows into a matrix and adds up the products of all pairs of columns with one
matrix multiplication per batch. Spark then adds up one number per pair and task, so neither the
plan nor the shuffle grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers of a matrix that are held at once.
MATRIX_NUMBERS = 1 << 22


def plain_matrix(columns: Sequence[str], around: Sequence[float] | None = None) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Rows of numeric columns as a matrix. Rows with a NULL or NaN are left out. ``around`` holds a number
    near each column's mean, which keeps sums accurate where a column varies little around a large value."""

    def convert(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns], axis=1)
        return rows[~np.isnan(rows).any(axis=1)] - (0.0 if around is None else np.asarray(around))

    return convert


def counted_matrix(column: str, size: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    """How often each number below ``size`` occurs in an array column, as a matrix."""

    def convert(batch: pa.RecordBatch) -> np.ndarray:
        values = batch.column(column)
        row = np.repeat(np.arange(len(values)), values.value_lengths().fill_null(0).to_numpy())
        return np.bincount(row * size + values.flatten().to_numpy(), minlength=len(values) * size).reshape(-1, size)

    return convert


def column_correlations(df: DataFrame, size: int, matrix: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Pearson correlation of every two of ``size`` columns: ``a`` < ``b``, numbered from 0, and ``correlation``.

    ``matrix`` turns a batch of ``df`` into rows of ``size`` numbers. Every pair has a row; the correlation is
    NULL if a column is the same in all rows. Sums of whole numbers are exact.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        step = max(1, MATRIX_NUMBERS // (size + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                # a column of ones gives sums and the number of rows as further products
                rows = matrix(batch.slice(start, step))
                rows = np.concatenate([rows, np.ones((len(rows), 1))], axis=1)
                total += rows.T @ rows
        a, b = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[a, b])], ["a", "b", "product"])

    # a few numbers per pair of columns, whatever the number of rows
    sums = df.mapInArrow(products, "a int, b int, product double").groupBy("a", "b").agg(F.sum("product").alias("product")).toArrow()
    total = np.zeros((size + 1, size + 1))
    total[sums["a"].to_numpy(), sums["b"].to_numpy()] = sums["product"].to_numpy()
    n, s = total[size, size], total[:size, size]
    spread = np.sqrt(np.maximum(n * np.diag(total)[:size] - s * s, 0))
    a, b = np.triu_indices(size, 1)
    together, apart = n * total[a, b] - s[a] * s[b], spread[a] * spread[b]
    defined = apart > 0
    values = np.clip(together / np.where(defined, apart, 1), -1, 1)
    found = pa.table({"a": a.astype(np.int32), "b": b.astype(np.int32), "correlation": pa.array(values, mask=~defined)})
    return df.sparkSession.createDataFrame(found)
