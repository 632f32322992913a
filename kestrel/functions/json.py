"""JSON text extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_json(col: Column) -> Column:
    """``col`` where it is exactly one valid JSON value, else NULL.

    The JSON functions read a leading value and ignore what follows it. Text that is valid
    both as an array's only element and as a field's value has nothing before or after it.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), col)


def json_fields(df: DataFrame, col: str, fields: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Top-level fields of a JSON text column as string columns (one parse per row).

    Absent fields and malformed text give NULL. Numbers keep their JSON text.
    """
    names = list(names or fields)
    if len(names) != len(fields):
        raise ValueError("names and fields differ in length")
    tup = F.json_tuple(valid_json(F.col(col)), *fields).alias(*names)
    others = [F.col(c) for c in df.columns]
    return df.select(*others, tup)


def _kind(value: Column) -> Column:
    """The JSON type of a parsed value; 'invalid' for text that could not be parsed."""
    stored = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.when(value.isNull(), "invalid")
    for name, json_name in named.items():
        kind = kind.when(stored == name, json_name)
    return kind.otherwise("number")


def json_inventory(df: DataFrame, key: str, text: str) -> DataFrame:
    """Every path in the JSON texts with its types: ``path``, ``type``, ``n_texts`` (distinct ``key`` values with
    that type there) and ``n_values``.

    No field needs to be known beforehand. '$' is the whole text, a member adds '.' and its name, and
    any array element adds '[*]'. Text that isn't valid JSON counts as '$' with type 'invalid'. One level
    of nesting is taken apart at a time, until no text has a deeper one.
    """
    level = df.select(F.col(key).alias("key"), F.lit("$").alias("path"), F.try_parse_json(valid_json(F.col(text))).alias("value"))
    level = level.withColumn("type", _kind(F.col("value")))
    found = level.select("key", "path", "type")
    inside = df.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("place", "name", "inner")
    while not (nested := level.where(F.col("type").isin("object", "array"))).isEmpty():
        step = F.when(F.col("name").isNull(), "[*]").otherwise(F.concat(F.lit("."), "name"))
        level = nested.lateralJoin(inside).select("key", F.concat("path", step).alias("path"), F.col("inner").alias("value"))
        level = level.withColumn("type", _kind(F.col("value")))
        found = found.unionByName(level.select("key", "path", "type"))
    per_text = found.groupBy("path", "type", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("path", "type").agg(F.count(F.lit(1)).alias("n_texts"), F.sum("n").alias("n_values"))


def json_path(col: str | Column, path: str) -> Column:
    """One value by JSON path as a string; NULL for a missing path or malformed JSON."""
    return F.get_json_object(valid_json(F.col(col) if isinstance(col, str) else col), path)
