"""Profiles of data whose columns or fields are many or unknown."""

import json
import os
from collections import Counter

import numpy as np

from kestrel.functions.json import json_inventory
from kestrel.operators.correlation import column_correlations, plain_matrix
from kestrel.plans.quality import table_quality_report


def plain_inventory(texts):
    values, holders = Counter(), {}

    def walk(key, path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        values[path, kind] += 1
        holders.setdefault((path, kind), set()).add(key)
        for name, inner in value.items() if isinstance(value, dict) else []:
            walk(key, f"{path}.{name}", inner)
        for inner in value if isinstance(value, list) else []:
            walk(key, f"{path}[*]", inner)

    for key, text in texts:
        try:
            walk(key, "$", json.loads(text))
        except (ValueError, TypeError):
            values["$", "invalid"] += 1
            holders.setdefault(("$", "invalid"), set()).add(key)
    return sorted((path, kind, len(holders[path, kind]), n) for (path, kind), n in values.items())


def test_json_inventory_at_any_depth(spark):
    documents = [
        {"a": 1, "b": {"c": [1, 2.5, "x", None, {"d": [[True]]}]}}, {"a": "1", "B": {}}, {"a": None, "with space.and dot": -1e300}, [], [[], [{}]],
        "text", 7, None, True, {"a": {"a": {"a": {"a": {"a": 12345678901234567890123}}}}}, {"": [0, 1]},
    ]
    texts = [*enumerate(map(json.dumps, documents))] + [(90, None), (91, ""), (92, "{"), (93, '{"a":1} x'), (94, "{'a':1}")]
    got = json_inventory(spark.createDataFrame(texts, "id int, t string"), "id", "t").collect()
    assert sorted(map(tuple, got)) == plain_inventory(texts)
    assert json_inventory(spark.createDataFrame([], "id int, t string"), "id", "t").count() == 0


def test_correlations_of_many_columns(spark):
    random = np.random.default_rng(8)
    rows = random.normal(size=(500, 60)) @ random.normal(size=(60, 60)) + 1e6
    rows[:, 7] = 3.0
    columns = [f"c{i}" for i in range(60)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in rows] + [(None,) * 60], ", ".join(f"{c} double" for c in columns)).repartition(7)
    around = [1e6 if i != 7 else 3.0 for i in range(60)]
    got = {(r.a, r.b): r.correlation for r in column_correlations(df, 60, plain_matrix(columns, around)).collect()}
    with np.errstate(invalid="ignore"):
        want = np.corrcoef(rows, rowvar=False)
    assert len(got) == 60 * 59 // 2
    for (a, b), value in got.items():
        assert value is None if 7 in (a, b) else abs(value - want[a, b]) < 1e-9
    assert {r.correlation for r in column_correlations(df.limit(0), 60, plain_matrix(columns)).collect()} == {None}


def test_quality_report_covers_twelve_tables(spark, tables):
    report = table_quality_report(spark, os.path.join(tables, "sf0.001")).select("table_name", "column_name").collect()
    assert len({r.table_name for r in report}) == 12 and "vessel_tracks" not in {r.table_name for r in report}
    assert len(report) == len(set(report)) == 72
