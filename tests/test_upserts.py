"""The table of latest positions doesn't depend on how reports are dealt to batches."""

from datetime import datetime, timedelta

import numpy as np

from kestrel.plans.positions import upsert_latest


def test_batches_in_any_order_give_the_same_table(spark):
    random = np.random.default_rng(6)
    start = datetime(2026, 1, 1)
    rows = [
        (int(v), f"n{i}" if i % 3 else None, start + timedelta(hours=int(h)), float(i) if i % 2 else None, None if i % 5 else 1.0, float(i))
        for i, (v, h) in enumerate(zip(random.integers(0, 9, 300), random.integers(0, 50, 300)))
    ]
    df = spark.createDataFrame(rows, "mmsi long, name string, timestamplast timestamp_ntz, longitude double, latitude double, speed double")

    def table(parts):
        found = None
        for part in parts:
            found = upsert_latest(found, df.where(f"speed % 3 = {part}"))
        return sorted(map(str, found.collect()))

    whole = sorted(map(str, upsert_latest(None, df).collect()))
    assert table([0, 1, 2]) == table([2, 0, 1]) == whole
