"""Running a caller's Python function on columns.

Built-in functions are always preferred; when a computation cannot be written with them,
Arrow-batched execution keeps the cost per batch instead of per row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_udf(fn: Callable[..., Any], return_type: Any, *cols: str | Column, vectorized: bool = False) -> Column:
    """Apply ``fn`` to one or more columns with a declared result type.

    ``vectorized=False``: ``fn`` takes scalars and runs through an Arrow-optimised UDF.
    ``vectorized=True``: ``fn`` takes and returns pandas Series (a pandas UDF).
    """
    if vectorized:
        return F.pandas_udf(fn, return_type)(*cols)
    return F.udf(fn, return_type, useArrow=True)(*cols)
