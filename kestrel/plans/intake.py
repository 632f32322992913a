"""Intake of raw text files: mail (``spam.txt``, ``ham.txt``) and points (``points.txt``).

Only a line feed ends a line. Good lines become typed tables; the others are kept in a
quarantine with the name of their file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import is_blank
from kestrel.ml.features import label_and_union
from kestrel.operators.cleaning import split_by
from kestrel.plans.mail import HAM_FILE, SPAM_FILE
from kestrel.plans.points import parse_points
from kestrel.sources.files import from_columns, read_text

POINT_FILE = "points.txt"


def take_in_text_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read the three files below ``folder`` and write the tables ``messages`` (``body``,
    ``label``: 1 for spam), ``points`` (``x``, ``y``) and ``quarantine`` (``file``, ``line``) below
    ``out_dir``. Returns per file its lines, good and bad ones, and characters."""
    lines = {name: read_text(spark, f"{folder}/{name}", line_sep="\n") for name in (SPAM_FILE, HAM_FILE, POINT_FILE)}
    mail = {name: split_by(lines[name].withColumnRenamed("value", "body"), ~is_blank("body")) for name in (SPAM_FILE, HAM_FILE)}
    points, bad_points = parse_points(lines[POINT_FILE].select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line")))
    bad = {name: rows.toDF("line") for name, (_, rows) in mail.items()} | {POINT_FILE: bad_points.select("line")}

    label_and_union(mail[SPAM_FILE][0], mail[HAM_FILE][0]).write.mode("errorifexists").parquet(f"{out_dir}/messages")
    points.select("x", "y").write.mode("errorifexists").parquet(f"{out_dir}/points")
    quarantine = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("file"), "line") for name, rows in bad.items()])
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")

    sizes = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("file"), F.length("value").alias("chars")) for name, rows in lines.items()])
    sizes = sizes.groupBy("file").agg(F.count("*").alias("n_lines"), F.sum("chars").alias("n_chars"))
    set_aside = spark.read.schema("file string, line string").parquet(f"{out_dir}/quarantine").groupBy("file").agg(F.count("*").alias("n_bad"))
    counted = from_columns(spark, {"file": list(lines)}).join(sizes, "file", "left").join(set_aside, "file", "left").fillna(0)
    return counted.select("file", "n_lines", (F.col("n_lines") - F.col("n_bad")).alias("n_good"), "n_bad", "n_chars")
