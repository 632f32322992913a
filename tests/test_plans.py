"""Physical-plan checks: jobs stay inside the JVM (no Python evaluation) and windows are
always partitioned by a key (an unpartitioned window sorts the whole input in one task;
single-partition exchanges that only merge one partial aggregate row per task are fine)."""

from __future__ import annotations

import os
import re

import pytest

from kestrel.plans import activity, credit, installs, positions, prices
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        installs.item_similarity, installs.daily_app_installs, installs.user_install_sequence,
        prices.price_window_metrics, positions.vessel_position_fill, activity.activity_padding,
        credit.credit_profile_report, credit.credit_amount_density,
        installs.similar_apps_top10, installs.app_category_monthly, positions.vessel_report_gaps,
        prices.price_yearly_summary,
    ],
)
def test_no_python_and_no_single_partition_window(spark, fn):
    root = os.path.join(data_dir(), "sf0.001")
    plan = _plan(fn(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"windowspecdefinition\(([^,()]+ (ASC|DESC) NULLS|specifiedwindowframe)", line):
            raise AssertionError(f"unpartitioned window in {fn.__name__}: {line}")


def test_check_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    plan = _plan(spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    assert re.search(r"windowspecdefinition\(([^,()]+ (ASC|DESC) NULLS|specifiedwindowframe)", plan)


def test_scan_prunes_columns_and_pushes_filters(spark):
    root = os.path.join(data_dir(), "sf0.001")
    plan = _plan(installs.country_lookup_join(spark, root))
    assert "PushedFilters: [In(country" in plan or "PushedFilters: [IsNotNull(country), In(country" in plan
    assert "ReadSchema: struct<install_id:bigint,userid:string,country:string>" in plan
