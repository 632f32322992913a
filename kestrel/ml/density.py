"""Clusters of any shape and number, found by density.

A place is dense when a given share of all points lies around it, so only a bounded number of grid
cells can hold dense places, however many points there are. Points are counted per place once;
cells without enough points around them drop out, and what is left is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.range_joins import grid_cell, join_near
from kestrel.runtime import pinned


def _cell(column: str, width: int) -> Column:
    return grid_cell(F.col(column), width, whole=True)


def _near(a: DataFrame, b: DataFrame, radius: int, condition: Column | None = None) -> DataFrame:
    """Pairs of places (``ax``, ``ay``) and (``bx``, ``by``) within ``radius`` of each other that meet ``condition``."""
    dx, dy = F.col("ax") - F.col("bx"), F.col("ay") - F.col("by")
    within = (F.abs(dx) <= radius) & (F.abs(dy) <= radius) & (dx * dx + dy * dy <= radius * radius)
    within = within if condition is None else condition & within
    return join_near(a, b, [("ax", "bx", radius), ("ay", "by", radius)], within, cell_width=1)


def crowded_cells(places: DataFrame, radius: int, parts: int, total: int) -> DataFrame:
    """Cells (``cx``, ``cy``) of width ``radius`` that have one in ``parts`` of all points in and around them. Each
    point counts for nine cells, so there are at most nine times ``parts``."""
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    cells = places.groupBy(_cell("x", radius).alias("cx"), _cell("y", radius).alias("cy")).agg(F.sum("n").alias("n"))
    spread = cells.select(F.explode(F.transform(around, lambda d: F.col("cx") + d)).alias("cx"), "cy", "n")
    spread = spread.select("cx", F.explode(F.transform(around, lambda d: F.col("cy") + d)).alias("cy"), "n")
    return spread.groupBy("cx", "cy").agg(F.sum("n").alias("n")).where(F.col("n") * parts >= total).select("cx", "cy")


def dense_places(places: DataFrame, radius: int, parts: int, total: int) -> DataFrame:
    """The rows of ``places`` (distinct ``x`` and ``y`` with ``n`` points each) with one in ``parts`` of all points within ``radius``."""
    cells = crowded_cells(places, radius, parts, total)
    possible = places.withColumns({"cx": _cell("x", radius), "cy": _cell("y", radius)}).join(cells, ["cx", "cy"], "left_semi").select("x", "y")
    a, b = possible.toDF("ax", "ay"), places.select("x", "y", "n").toDF("bx", "by", "n")
    counts = _near(a, b, radius).groupBy("ax", "ay").agg(F.sum("n").alias("near"))
    return places.join(counts.where(F.col("near") * parts >= total).select(F.col("ax").alias("x"), F.col("ay").alias("y")), ["x", "y"], "left_semi")


def linked_groups(links: list[tuple[tuple, tuple]]) -> dict[tuple, int]:
    """A group number for each item, the same for all that are linked directly or by others."""
    group: dict[tuple, tuple] = {}

    def root(item: tuple) -> tuple:
        while group.setdefault(item, item) != item:
            group[item] = item = group[group[item]]
        return item

    for a, b in links:
        group[root(a)] = root(b)
    numbers: dict[tuple, int] = {}
    return {item: numbers.setdefault(root(item), len(numbers)) for item in group}


def density_clusters(points: DataFrame, key: str, radius: int, parts: int) -> DataFrame:
    """Find clusters of whole-number points ``x``, ``y``, without naming their number.

    A point is dense when one in ``parts`` of all points, itself included, lies within ``radius`` of it. Dense points
    within ``radius`` of each other share a cluster, as do those linked by a chain of such steps; others have
    none. Columns: ``first`` (least ``key``), ``n_points``, and ``cx`` and ``cy``, the mean of its points.
    """
    counted = pinned(points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first")), "places")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    dense = pinned(dense_places(counted, radius, parts, total), "dense-places")

    # all places of such a cell lie within the radius of each other, so cells stand for their places
    width = max(1, int(radius / 2**0.5))
    celled = dense.select("x", "y", _cell("x", width).alias("cell_x"), _cell("y", width).alias("cell_y"))
    a, b = celled.toDF("ax", "ay", "acx", "acy"), celled.toDF("bx", "by", "bcx", "bcy")
    apart = (F.col("acx") < F.col("bcx")) | ((F.col("acx") == F.col("bcx")) & (F.col("acy") < F.col("bcy")))
    pairs = _near(a, b, radius, apart).select("acx", "acy", "bcx", "bcy").distinct()
    cells = celled.select("cell_x", "cell_y", "cell_x", "cell_y").distinct()
    # about 25 cells for every share of the points, each with about 25 neighbours
    groups = linked_groups([((r[0], r[1]), (r[2], r[3])) for r in cells.union(pairs).collect()])
    numbered = points.sparkSession.createDataFrame([(cx, cy, g) for (cx, cy), g in groups.items()], "cell_x long, cell_y long, cluster int")
    members = dense.withColumns({"cell_x": _cell("x", width), "cell_y": _cell("y", width)}).join(numbered, ["cell_x", "cell_y"])
    means = [(F.sum(F.col(c).cast("double") * F.col("n")) / F.sum("n")).alias(f"c{c}") for c in "xy"]
    return members.groupBy("cluster").agg(F.min("first").alias("first"), F.sum("n").alias("n_points"), *means).drop("cluster")
