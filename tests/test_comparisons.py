"""Comparing tables by digests: what differs is found, and equal tables are not shuffled."""

from pyspark.sql import functions as F

from kestrel.operators.relational import bucket_digests, differing_rows, except_all, frames_compare, frames_equal


def rows_of(spark, n=20_000):
    base = spark.range(n).select("id", (F.col("id") % 7 * 0.5).alias("v"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("n"), "id")).alias("name"))
    return base.unionByName(base.where("id % 50 = 0"))


def test_one_changed_row_is_found(spark):
    a = rows_of(spark)
    b = a.repartition(5).withColumn("v", F.when(F.col("id") == 777, F.lit(9.5)).otherwise(F.col("v")))
    assert frames_equal(a, a.repartition(3)) and not frames_equal(a, b)
    assert tuple(frames_compare(a, b).first()) == (1, 1, False)
    assert [r.id for r in except_all(a, b, mostly_equal=True).collect()] == [777]
    left, right = differing_rows(a, b)
    assert 0 < left.count() < 200 and 0 < right.count() < 200


def test_copies_and_nulls_are_told_apart(spark):
    def frame(*rows):
        return spark.createDataFrame(rows, "a int, b int, c double")

    row = (1, 2, 0.0)
    assert frames_equal(frame(row, row, (None, 5, None)), frame((None, 5, None), row, row))
    for a, b in [((row, row), (row,)), ((row, row, (3, 3, 3.0)), (row, (3, 3, 3.0), (3, 3, 3.0))), (((None, 5, 1.0),), ((5, None, 1.0),)), ((row,), ())]:
        a, b = frame(*a), frame(*b)
        assert not frames_equal(a, b)
        assert frames_compare(a, b).first()["only_left"] == a.exceptAll(b).count()
        assert except_all(a, b, mostly_equal=True).count() == a.exceptAll(b).count()
    assert frames_equal(frame((1, 1, -0.0)), frame((1, 1, 0.0)))


def test_digests_ignore_order_and_partitions(spark):
    a = rows_of(spark, 3000)
    assert {tuple(r) for r in bucket_digests(a).collect()} == {tuple(r) for r in bucket_digests(a.orderBy(F.desc("id")).repartition(7)).collect()}
