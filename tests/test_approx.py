"""Approximate dashboards checked against brute-force exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from airlake.plans import layers, summaries


def test_percentiles_fall_within_rank_tolerance(spark, odd_root):
    gold = layers.gold(spark, odd_root).select("location_name", "final_aqi").collect()
    by_site: dict[str, list[float]] = {}
    for r in gold:
        by_site.setdefault(r.location_name, []).append(r.final_aqi)
    got = {r.location_name: r for r in summaries.aqi_percentiles_approx(spark, odd_root).collect()}
    assert set(got) == set(by_site)
    for site, values in by_site.items():
        values.sort()
        n = len(values)
        assert got[site].rows == n
        for q, v in ((0.5, got[site].p50_final_aqi), (0.95, got[site].p95_final_aqi)):
            # The value's ranks run from the count below it to the count up to it.
            below, upto = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert v in values
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_distinct_devices_close_to_exact(spark, odd_root):
    approx = summaries.distinct_devices_approx(spark, odd_root)
    exact = layers.silver_sensor(spark, odd_root).groupBy("location_name", "date").agg(
        F.countDistinct("name").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, ["location_name", "date"], "full").collect()
    errors = [abs(r.devices_approx - r.exact) / r.exact for r in rows]
    assert all(r.readings == r.n for r in rows)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
