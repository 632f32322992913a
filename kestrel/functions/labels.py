"""Rating descriptions as a native CASE expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star rating to description: 1 Poor, 2 Fair, 3 Average, 4 Good; anything else is Excellent.
RATING_LABELS = {1: "Poor", 2: "Fair", 3: "Average", 4: "Good"}
RATING_DEFAULT = "Excellent"


def rating_label(col: str | Column, default: str = RATING_DEFAULT) -> Column:
    """Describe a star rating in words. Every other value, NULL included, gets ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for stars, label in RATING_LABELS.items():
        expr = F.when(c == stars, label) if expr is None else expr.when(c == stars, label)
    return expr.otherwise(default)
