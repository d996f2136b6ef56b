"""Reports, outage and exceedance jobs on small made-up gold tables."""

from __future__ import annotations

import datetime as dt

from airlake.operators import quality, report
from airlake.plans import  summaries
from airlake.session import new_work_dir
from airlake.sources.lake import overwrite_partitions

T = dt.datetime(2025, 3, 30, 22, tzinfo=dt.timezone.utc)


def _summary(spark, **values):
    row = {"location_name": "Ærø", "dominant_pollutant": "O3", "start_date": T, "end_date": T + dt.timedelta(hours=1),
           **{m: 10.0 for m in report.MEASURES}, **values}
    return spark.createDataFrame([row], "location_name string, dominant_pollutant string, start_date timestamp, "
                                 "end_date timestamp, " + ", ".join(f"{m} double" for m in report.MEASURES))


def test_report_text(spark):
    text = report.render_report(_summary(spark, avg_final_aqi=120.5, avg_ozone_index=120.5, avg_co_index=None)).first().text
    assert text == (
        "Time period\n\nFrom Sunday, 30 March 2025, 22:00 UTC to Sunday, 30 March 2025, 23:00 UTC.\n\n\n"
        "Warnings\n\n- overall AQI: average 120.5, Unhealthy for Sensitive Groups.\n"
        "- O3 index: average 120.5, Unhealthy for Sensitive Groups.\n\n\n"
        "Summary\n\nÆrø: average AQI 120.5 (Unhealthy for Sensitive Groups), dominant pollutant O3. Average sub-indices: "
        "PM2.5 10.0, PM10 10.0, NO2 10.0, SO2 10.0, O3 120.5, CO n/a.\n\n\n"
        "Health tips\n\n" + report.HEALTH_TIPS["Unhealthy for Sensitive Groups"] + " " + report.POLLUTANT_TIPS["O3"]
    )
    calm = report.render_report(_summary(spark)).first().text
    assert "All clear." in calm and calm.endswith(report.HEALTH_TIPS["Good"])


def test_gaps_cross_midnight_and_whole_days(spark):
    lk = new_work_dir(spark, "test-lake")
    hours = [T, T + dt.timedelta(hours=3), T + dt.timedelta(hours=4), T + dt.timedelta(hours=60)]
    rows = [("A", "d", h, h.date(), 20.0, 201.0) for h in hours]
    gold = spark.createDataFrame(rows, "location_name string, name string, hour_timestamp timestamp, date date, "
                                 "avg_pm2_5 double, final_aqi double")
    overwrite_partitions(gold.selectExpr("*", "60D pm25_index", "201D ozone_index"), f"{lk}/gold_aqi")
    gaps = sorted(summaries.gold_coverage_gaps(spark, "", lake=lk).collect())
    assert [g.hours_missing for g in gaps] == [2, 55]
    days = {r.date: r for r in summaries.site_daily_exceedance_hours(spark, "", lake=lk).collect()}
    first = days[T.date()]
    assert (first.hours, first.hours_without_gas, first.hours_above_50, first.hours_above_100) == (1, 1, 1, 0)


def test_clocks_and_missing_fixes(spark):
    files = spark.createDataFrame([(1, "bronze/sensor/30-03-2025/d/22-00_a.csv"), (2, "other.csv")],
                                  "file_id long, object_key string")
    rows = [(1, "d", T + dt.timedelta(hours=h)) for h in (0.5, -3, 5)] + [(2, "d", T)]
    drift = {r.date: r for r in quality.clock_drift(
        spark.createDataFrame(rows, "file_id long, name string, reading_time timestamp"), files).collect()}
    day = drift[T.date()]
    assert (day.readings, day.max_slow_hours, day.max_fast_hours) == (3, 3.0, 4.0) and drift[None].readings == 1
    places = [("still", 46.0, 18.0), ("still", 0.0, 0.0), ("moved", 46.0, 18.0), ("moved", 46.1, 18.0), ("moved", 0.0, 18.0)]
    silver = spark.createDataFrame([(n, T.date(), "A", a, b) for n, a, b in places],
                                   "name string, date date, location_name string, location_latitude double, location_longitude double")
    moved = quality.location_moves(silver).collect()
    assert [(r.name, r.readings, r.no_fix_readings, r.lat_min) for r in moved] == [("moved", 3, 1, 46.0)]
