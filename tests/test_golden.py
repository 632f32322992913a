"""Small worked examples with known answers: joins, ranks, text, outliers, ratings, arrays,
JSON, time since an event, item similarity and reshaping. All inputs here are made up
for the tests."""

from __future__ import annotations

import datetime
import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.functions.arrays import array_mean, columns_to_map, explode_map
from kestrel.functions.columns import concat_columns, share_of_total, text
from kestrel.functions.json import json_fields, json_path
from kestrel.functions.labels import rating_label
from kestrel.functions.text import md5_bucket, split_text, translate_chars, regex_replace
from kestrel.ml.features import hashed_term_counts, train_test_split
from kestrel.operators.profiling import flag_outliers, histogram, missing_fraction
from kestrel.operators.projection import head, rename_columns
from kestrel.operators.relational import frames_compare, frames_equal, join_full, join_inner, join_left, join_right, union_all
from kestrel.operators.timeseries import pad_dates, time_since_event
from kestrel.operators.windows import average_rank_pct, backward_fill, dense_rank, forward_fill, percent_rank, rank


def test_join_kinds(spark):
    boats = spark.createDataFrame([("tern", 12), ("skua", 7), ("knot", 30)], "boat string, crew int")
    berths = spark.createDataFrame([("skua", "north"), ("wren", "south"), ("dunlin", "east"), ("ruff", "east")], "boat string, pier string")
    assert join_inner(boats, berths, "boat").count() == 1
    assert join_left(boats, berths, "boat").count() == 3
    assert join_right(boats, berths, "boat").count() == 4
    full = join_full(boats, berths, "boat")
    assert full.count() == 6 and full.where("boat IS NULL").count() == 0


def test_null_keys_never_match(spark):
    a = spark.createDataFrame([(None, 1), ("k", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 3), ("k", 4)], "k string, b int")
    assert join_inner(a, b, "k").count() == 1


def test_rank_and_dense_rank_with_ties(spark):
    scores = spark.createDataFrame(
        [(1, 71.0), (2, 88.5), (3, 71.0), (4, 93.0), (5, 71.0), (6, 12.25), (7, 88.5)], "player long, points double"
    ).withColumn("g", F.lit(1))
    out = dense_rank(rank(scores, F.col("points").desc(), "g"), F.col("points").desc(), "g").orderBy("player").collect()
    assert [r["rank"] for r in out] == [4, 2, 4, 1, 4, 7, 2]
    assert [r["dense_rank"] for r in out] == [3, 2, 3, 1, 3, 4, 2]


def test_percent_rank_and_average_rank(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 40.0), (5, None)], "id int, v double").withColumn("g", F.lit(0))
    pr = {r["id"]: r["percent_rank"] for r in percent_rank(df, "v", "g").collect()}
    ar = {r["id"]: r["pct"] for r in average_rank_pct(df, "v", "g").collect()}
    assert [pr[i] for i in (1, 2, 3, 4)] == [0.0, 1 / 3, 1 / 3, 1.0] and pr[5] is None
    assert [ar[i] for i in (1, 2, 3, 4)] == [0.25, 0.625, 0.625, 1.0] and ar[5] is None


def test_translate_and_remove_symbols(spark):
    df = spark.createDataFrame([("7%;8",), ("~tilde",), ("50% off; ~2 days",)], "A string")
    out = df.select(translate_chars("A", "%;~", "pst").alias("t"), translate_chars("A", "%;~", "").alias("r")).collect()
    assert [r.t for r in out] == ["7ps8", "ttilde", "50p offs t2 days"]
    assert [r.r for r in out] == ["78", "tilde", "50 off 2 days"]
    assert df.select(regex_replace("A", "[%;~]", "").alias("x")).first().x == "78"


def test_outlier_fences_flag_only_the_extreme_row(spark):
    rows = [
        (i, 20.0 + i % 4, 1000 - i, 3.0) for i in range(1, 10)
    ] + [(10, -75.0, 995, 3.0), (11, 21.0, 4000, 3.0)]
    df = spark.createDataFrame(rows, "id long, celsius double, pressure long, depth double")
    flags = flag_outliers(df, ["celsius", "pressure", "depth"], relative_error=0.01).orderBy("id").collect()
    assert [r.id for r in flags if r.celsius_o] == [10]
    assert [r.id for r in flags if r.pressure_o] == [11]
    assert not any(r.depth_o for r in flags)


def test_rating_labels(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 6, 0, None]], "s int")
    assert [r.d for r in df.select(rating_label("s").alias("d")).collect()] == [
        "Poor", "Fair", "Average", "Good", "Excellent", "Excellent", "Excellent", "Excellent",
    ]


def test_array_mean(spark):
    df = spark.createDataFrame([([-80.9, -82.9],), ([-82.93, -82.93],), ([],), ([1.0, None],)], "a array<double>")
    got = [r.m for r in df.select(array_mean("a").alias("m")).collect()]
    assert math.isclose(got[0], -81.9) and math.isclose(got[1], -82.93) and got[2] is None and got[3] is None


def test_json_fields_and_path(spark):
    doc = '{"depth":31,"kind":"reef","name":"Long Bank"}'
    bad = ["{not json", "{'depth':31}", doc + " junk", doc + ", null", doc + ', "kind":"x"', ""]
    df = spark.createDataFrame([(1, doc), (2, '{"name":"X"}'), (3, None), *enumerate(bad, 4)], "id int, value string")
    out = json_fields(df, "value", ["depth", "kind", "name"]).withColumn("p", json_path("value", "$.kind"))
    rows = {r.id: r for r in out.collect()}
    assert (rows[1].depth, rows[1].kind, rows[1].name, rows[1].p) == ("31", "reef", "Long Bank", "reef")
    assert rows[2].kind is None and rows[2].name == "X"
    for i in range(3, 4 + len(bad)):
        assert (rows[i].depth, rows[i].kind, rows[i].name, rows[i].p) == (None,) * 4, rows[i]


def test_time_since_event_measures_to_previous_event(spark):
    d = datetime.date
    rows = [(d(2026, 1, 10), 1), (d(2026, 2, 1), 0), (d(2026, 3, 1), 1), (d(2026, 3, 5), 0)]
    df = spark.createDataFrame([("u", a, b) for a, b in rows], "u string, date date, purchase int")
    out = time_since_event(df, "date", F.col("purchase") == 1, "u").orderBy("date").collect()
    assert [r.days_since for r in out] == [None, 22, 50, 4]
    assert [r.label for r in out] == ["NA days", "22 days", "50 days", "4 days"]


def test_forward_and_backward_fill(spark):
    rows = [("a", 1, None), ("a", 2, 5.0), ("a", 3, None), ("a", 4, 7.0), ("a", 5, None), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    ff = {(r.k, r.t): r.v_ffill for r in forward_fill(df, "v", "k", "t").collect()}
    bf = {(r.k, r.t): r.v_bfill for r in backward_fill(df, "v", "k", [("t", True)]).collect()}
    assert [ff[("a", t)] for t in range(1, 6)] == [None, 5.0, 5.0, 7.0, 7.0] and ff[("b", 1)] is None
    assert [bf[("a", t)] for t in range(1, 6)] == [5.0, 5.0, 7.0, 7.0, None] and bf[("b", 1)] is None


def test_pad_dates(spark):
    d = datetime.date
    rows = [
        (1, d(2026, 1, 1), d(2026, 1, 2), 3), (1, d(2026, 1, 4), d(2026, 1, 2), 1),
        (2, d(2026, 1, 3), None, 2), (3, d(2026, 1, 2), d(2026, 1, 9), 5),
    ]
    df = spark.createDataFrame(rows, "user_id long, date date, first_login date, sessions int")
    out = pad_dates(df, "user_id", "date", "first_login", ["sessions"]).orderBy("user_id", "date").collect()
    assert [(r.user_id, r.date.day, r.sessions) for r in out] == [(1, 2, 0), (1, 3, 0), (1, 4, 1)]


def test_frames_equal_and_compare(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "i int, s string")
    shuffled = spark.createDataFrame([(2, "x"), (1, None), (2, "x")], "i int, s string")
    assert frames_equal(a, shuffled)
    r = frames_compare(a, a.distinct()).first()
    assert (r.only_left, r.only_right, r.equal) == (1, 0, False)


def test_union_all_keeps_duplicates_and_rejects_empty(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert union_all([a, a, a]).count() == 3
    try:
        union_all([])
    except ValueError:
        pass
    else:
        raise AssertionError("empty list accepted")


def test_missing_fraction_counts_only_null(spark):
    df = spark.createDataFrame([("", 1.0), (None, float("nan")), (" ", None)], "s string, x double")
    r = missing_fraction(df).first()
    assert math.isclose(r.s_missing, 1 / 3) and math.isclose(r.x_missing, 1 / 3)
    assert math.isclose(missing_fraction(df, ["x"], nan_is_missing=True).first().x_missing, 2 / 3)


def test_histogram_last_bin_closed_and_outside_values_in_denominator(spark):
    df = spark.createDataFrame([(v,) for v in [0, 4, 5, 95, -1, 150, None]], "a int")
    h = {r.bin: (r["count"], r.percent) for r in histogram(df, "a", list(range(0, 100, 5))).collect()}
    assert h[0] == (2, 100 * 2 / 6) and h[1][0] == 1 and h[18][0] == 1 and len(h) == 19


def test_md5_bucket_matches_hashlib(spark):
    words = ["spam", "Ünïcødé", "", "42:17", "emoji 👍"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.b for r in df.select(md5_bucket(F.col("w"), 200).alias("b")).collect()]
    assert got == [int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 200 for w in words]


def test_hashed_counts_sum_to_token_count(spark):
    df = spark.createDataFrame([(1, "a b  a c "), (2, "x")], "id long, body string")
    counts = hashed_term_counts(df, "id", "body", 200).groupBy("id").agg(F.sum("count").alias("n"))
    assert {r.id: r.n for r in counts.collect()} == {1: 4, 2: 1}


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(2000).withColumnRenamed("id", "line_id")
    a = train_test_split(df, "line_id").select("line_id", "split")
    b = train_test_split(df.repartition(7), "line_id").select("line_id", "split")
    assert a.count() == 2000 and a.exceptAll(b).count() == 0
    share = a.where("split = 'train'").count() / 2000
    assert 0.75 < share < 0.85


def test_split_text_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a||b",)], "s string")
    assert df.select(split_text("s", "|").alias("t")).first().t == ["a", "", "b"]


def test_share_concat_maps_and_rename(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, 3.0, None)], "id int, a double, b double")
    shares = [r.s for r in share_of_total(df, "a", "s").orderBy("id").collect()]
    assert shares == [0.25, 0.75]
    assert df.select(concat_columns("id", text("-"), "b").alias("c")).orderBy("id").collect()[1].c is None
    m = explode_map(df.select("id", columns_to_map(["a", "b"]).alias("m")), "m")
    assert m.count() == 4
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["id", "b", "a"]
    assert [r.id for r in head(df, 1, ["a"], False).collect()] == [2]


def test_ordered_work_on_hot_and_null_keys_equals_plain_windows(spark):
    from pyspark.sql import Window

    from kestrel.operators.sequences import ordered_fill, ordered_sequence

    rng = np.random.default_rng(11)
    keys = ["hot"] * 300 + [None] * 60 + ["a", "b"] * 10
    rows = [(i, k, int(rng.integers(0, 90)), float(i) if rng.random() < 0.3 else None, None if rng.random() < 0.6 else i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id int, k string, t int, v double, u int")
    order = [("t", True), ("id", True)]
    for reverse in (False, True):
        w = Window.partitionBy("k").orderBy(*[F.col(c).desc() if reverse else F.col(c) for c, _ in order]).rowsBetween(Window.unboundedPreceding, 0)
        plain = df.select("id", F.last("v", True).over(w), F.last("u", True).over(w))
        got = ordered_fill(df, {"v": "fv", "u": "fu"}, ["k"], order, reverse=reverse, buckets=7).select("id", "fv", "fu")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select("id", F.row_number().over(w), F.lag("v").over(w), F.lead("v").over(w))
    got = ordered_sequence(df, ["k"], order, ["v"], buckets=7).select("id", "seq", "prev_v", "next_v")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
