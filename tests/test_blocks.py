"""Windows over blocks of a key equal windows over the whole key."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.sequences import in_blocks


@pytest.mark.parametrize("size", [3, 7, 1000])
def test_blocks_equal_a_whole_window(spark, size):
    rows = spark.range(200).select(F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias("k"), (F.col("id") * 7 % 31).alias("v"), "id")
    key = Window.partitionBy("k").orderBy("seq")
    rows = rows.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("id")))

    def figures(w):
        return [F.sum("v").over(w.rowsBetween(-3, 0)).alias("s"), F.lag("v", 3).over(w).alias("p"), F.lead("v", 2).over(w).alias("q")]

    want = rows.select("id", *figures(key)).collect()
    blocks = in_blocks(rows, "seq", before=3, after=2, size=size)
    got = blocks.select("id", "own", *figures(Window.partitionBy("k", "block").orderBy("seq"))).where("own").drop("own").collect()
    assert sorted(got) == sorted(want)
