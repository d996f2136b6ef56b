"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from airlake.operators.summary import trailing_window
from airlake.plans import layers, summaries


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_gold_plan_stays_in_the_jvm(spark, small_root):
    gold = layers.gold(spark, small_root)
    gold.collect()
    text = plan_text(gold)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text
    assert "isFinalPlan=true" in text and "codegen id" in text


def test_hourly_means_aggregate_before_the_shuffle(spark, small_root):
    text = plan_text(layers.hourly(spark, small_root))
    partial = text.index("partial_sum")
    exchange = text.index("hashpartitioning(location_name")
    assert partial < exchange or "Functions [6]: [partial_count" in text


def test_gas_side_of_the_join_is_broadcast(spark, small_root):
    text = plan_text(layers.gold(spark, small_root))
    assert "BroadcastHashJoin LeftOuter" in text


def test_scan_reads_only_needed_columns(spark, small_root):
    text = plan_text(summaries.daily_location_aqi(spark, small_root))
    sensor_scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<time_nano")]
    assert sensor_scan and "bmp280" not in sensor_scan[0] and "dht11" not in sensor_scan[0]


def test_summary_has_no_window_over_sites(spark, small_root):
    text = plan_text(summaries.location_summary(spark, small_root))
    assert "Window" not in text
