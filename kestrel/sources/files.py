"""File and in-memory sources.

Every file reader accepts an explicit schema; inference is available but costs an extra
pass over the data and can change types between runs, so production jobs pass a schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Any = None) -> DataFrame:
    """Table from tuples or lists; ``schema`` is a DDL string, StructType or column names."""
    return spark.createDataFrame(list(rows), schema)


def from_columns(spark: SparkSession, mapping: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Table from a dict of equal-length columns; each column keeps its own type."""
    names = list(mapping)
    lengths = {len(mapping[n]) for n in names}
    if len(lengths) > 1:
        raise ValueError(f"columns differ in length: {sorted(lengths)}")
    return spark.createDataFrame(list(zip(*(mapping[n] for n in names))), names)


def from_pandas(spark: SparkSession, pdf: Any, schema: Any = None) -> DataFrame:
    """Table from a pandas frame (Arrow transfer); the pandas index is dropped."""
    return spark.createDataFrame(pdf.reset_index(drop=True), schema)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    header: bool = True,
    infer_schema: bool = False,
    schema: T.StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Delimited text scan. With ``schema`` given, no inference pass runs."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multiline: bool = False,
    **options: Any,
) -> DataFrame:
    """JSON Lines scan (``multiline`` for whole-file documents); absent fields read as NULL."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str, timestamp_format: str | None = None) -> None:
    """Write ``df`` as JSON Lines; NULL fields are omitted, as JSON writers usually do."""
    writer = df.write.mode("errorifexists")
    if timestamp_format:
        writer = writer.option("timestampNTZFormat", timestamp_format).option(
            "timestampFormat", timestamp_format
        )
    writer.json(path)


def read_text(spark: SparkSession, path: str | list[str], with_source: bool = False, line_sep: str | None = None) -> DataFrame:
    """One row per line in column ``value``; ``with_source`` adds the file path as ``source``.
    Lines end with LF, CR or both unless ``line_sep`` names one separator."""
    df = spark.read.schema("value string").text(path, lineSep=line_sep)
    if with_source:
        from pyspark.sql import functions as F

        df = df.withColumn("source", F.col("_metadata.file_path"))
    return df


def read_points(
    spark: SparkSession, path: str | list[str], columns: Sequence[str] = ("x", "y"), sep: str = "\t"
) -> DataFrame:
    """Separated integer columns; malformed fields become NULL and empty lines are skipped
    (use ``parse_points`` from ``kestrel.plans.points`` to quarantine bad lines instead)."""
    schema = ", ".join(f"`{c}` bigint" for c in columns)
    return spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)
