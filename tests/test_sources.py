"""Readers: every file form written from a Parquet table reads back to the same rows."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from kestrel.runtime import fresh_dir
from kestrel.sources import (
    SCHEMAS,
    from_columns,
    from_pandas,
    from_rows,
    read_csv,
    read_json,
    read_points,
    read_table,
    read_text,
    write_json_lines,
)
from tests.conftest import data_dir


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_with_header_and_schema_round_trip(spark):
    root = os.path.join(data_dir(), "odd")
    ads = read_table(spark, root, "ad_spend")
    path = fresh_dir(spark, "csv_test")
    ads.write.option("header", True).csv(path)
    back = read_csv(spark, path, header=True, schema=SCHEMAS["ad_spend"])
    assert back.schema == ads.schema and _same(back, ads)


def test_json_lines_with_explicit_schema_round_trip(spark):
    root = os.path.join(data_dir(), "odd")
    installs = read_table(spark, root, "installs")
    path = fresh_dir(spark, "json_test")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    write_json_lines(installs, path, timestamp_format=fmt)
    first = spark.read.text(path).first().value
    assert first.startswith("{") and "null" not in first
    back = read_json(spark, path, schema=SCHEMAS["installs"], timestampNTZFormat=fmt)
    assert _same(back, installs)


def test_text_lines_and_points(spark):
    root = os.path.join(data_dir(), "sf0.001")
    lines = read_table(spark, root, "point_lines")
    path = fresh_dir(spark, "text_test")
    lines.select("line").write.text(path)
    back = read_text(spark, path, with_source=True)
    assert back.count() == lines.count() and back.where(F.col("source").isNull()).count() == 0
    points = read_points(spark, path)
    # the delimited reader skips empty lines; every other line is one row
    non_empty = lines.where(F.col("line") != "").count()
    assert points.columns == ["x", "y"] and points.count() == non_empty
    assert points.where("x IS NOT NULL AND y IS NOT NULL").count() > 0.9 * lines.count()


def test_in_memory_constructors(spark):
    # small literal tables made up for the test
    assert from_rows(spark, [(1, 2), (3, 4)], "a long, b long").count() == 2
    mixed = from_columns(spark, {"A": ["x", "y", "z"], "B": [1, 2, 3]})
    assert dict(mixed.dtypes) == {"A": "string", "B": "bigint"}
    pdf = pd.DataFrame({"k": [1, 2]}, index=[10, 20])
    assert from_pandas(spark, pdf).columns == ["k"]
