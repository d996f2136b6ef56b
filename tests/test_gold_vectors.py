"""Hand-worked bronze-to-gold and summary cases, plus invariants of the gold build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake.operators import summary
from airlake.operators.gold import build_gold
from airlake.operators.silver import conform_sensor, normalize_gas, sensor_to_silver
from airlake.plans import layers
from airlake.schemas import BRONZE_GAS, GOLD_COLUMNS

UTC = dt.timezone.utc


def _bronze_sensor(spark, rows):
    cols = "time_nano string, location_latitude string, location_longitude string, location_name string, name string, " \
           "pms7003Measurement_pm10Atmo string, pms7003Measurement_pm25Atmo string, pms7003Measurement_pm100Atmo string"
    return spark.createDataFrame(rows, cols)


@pytest.fixture
def one_site(spark):
    # Made-up readings of one site on 2024-01-01 UTC; the device-less line is dropped.
    sensor = _bronze_sensor(spark, [
        ("1704103500000000000", "45.1", "19.1", "Site", "s1", "4", "18", "25"),
        ("1704105300000000000", "45.1", "19.1", "Site", "s1", "6", "22", "29"),
        ("1704105300000000000", "45.1", "19.1", "Site", None, "9", "99", "99"),
        ("1704107400000000000", "45.1", "19.1", "Site", "s1", "2", "6", "27"),
    ])
    gas = spark.createDataFrame(
        [("2024-01-01T10:00:30+00:00", 45.0, 19.0, "2024-01-01T10:00", 264.0, 20.0, 10.0, 60.0)], BRONZE_GAS
    )
    return sensor_to_silver(sensor), normalize_gas(gas)


@pytest.mark.parametrize(
    "missing, eleven",
    [
        ("cap", (2.0, 6.0, 27.0, 25.0, 25.0, 150.0, 200.0, 201.0, 150.0, 201.0, "Unhealthy", "O3")),
        ("null", (2.0, 6.0, 27.0, 25.0, 25.0, None, None, None, None, 25.0, "Good", "PM2.5")),
    ],
)
def test_bronze_to_gold(spark, one_site, missing, eleven):
    silver_sensor, silver_gas = one_site
    gold = build_gold(silver_sensor, silver_gas, missing=missing).orderBy("hour_timestamp")
    cols = ["avg_pm1_0", "avg_pm2_5", "avg_pm10_0", "pm25_index", "pm10_index", "no2_index", "so2_index",
            "ozone_index", "co_index", "final_aqi", "aqi_health_category", "dominant_pollutant"]
    rows = [tuple(r) for r in gold.select(*cols).collect()]
    assert rows[0] == (5.0, 20.0, 27.0, 68.0, 25.0, 10.0, 5.0, 28.0, 3.0, 68.0, "Moderate", "PM2.5")
    assert rows[1] == eleven
    assert gold.columns == GOLD_COLUMNS


def _gold_rows(spark, rows):
    schema = ("location_name string, name string, hour_timestamp timestamp, final_aqi double, dominant_pollutant string, "
              "pm25_index double, pm10_index double, no2_index double, so2_index double, ozone_index double, "
              "co_index double, date date")
    return spark.createDataFrame(rows, schema)


def test_summary_grouped_and_mode(spark):
    # Made-up gold rows: three PM10 hours and one hour in which two devices report identical O3 rows.
    def t(h):
        return dt.datetime(2025, 3, 30, h, tzinfo=UTC)

    def row(dev, h, aqi, pollutant):
        idx = (10.0, aqi, 5.0, 5.0, 5.0, 5.0) if pollutant == "PM10" else (10.0, 5.0, 5.0, 5.0, aqi, 5.0)
        return ("A", dev, t(h), aqi, pollutant, *idx, dt.date(2025, 3, 30))

    gold = _gold_rows(spark, [row("d1", 1, 40.0, "PM10"), row("d1", 2, 60.0, "PM10"), row("d1", 3, 80.0, "PM10"),
                              row("d1", 4, 100.0, "O3"), row("d2", 4, 100.0, "O3")])
    as_of = dt.datetime(2025, 3, 31, tzinfo=UTC)
    grouped = summary.location_summary(gold, as_of).first()
    assert (grouped.dominant_pollutant, grouped.avg_final_aqi) == ("O3", 70.0)
    mode = summary.location_summary_mode(gold, as_of).first()
    assert (mode.dominant_pollutant, mode.avg_final_aqi, mode.occurrence_count) == ("PM10", 76.0, 3)


def test_window_bound_is_inclusive_and_open_ended(spark):
    as_of = dt.datetime(2025, 3, 31, tzinfo=UTC)
    hours = [as_of - dt.timedelta(hours=25), as_of - dt.timedelta(hours=24), as_of + dt.timedelta(hours=5)]
    gold = _gold_rows(spark, [("A", "d", h, 1.0, "PM2.5", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, h.date()) for h in hours])
    kept = sorted(r.hour_timestamp for r in summary.trailing_window(gold, as_of).collect())
    assert [k.replace(tzinfo=None) for k in kept] == [h.replace(tzinfo=None) for h in hours[1:]]


def test_top_pollutant_ties_follow_priority(spark):
    t = dt.datetime(2025, 3, 30, 5, tzinfo=UTC)
    gold = _gold_rows(spark, [("A", "d1", t, 50.0, "CO", 1.0, 1.0, 1.0, 1.0, 1.0, 50.0, t.date()),
                              ("A", "d2", t, 50.0, "NO2", 1.0, 1.0, 50.0, 1.0, 1.0, 1.0, t.date())])
    top = summary.top_pollutant(summary.pollutant_occurrences(gold)).first()
    assert (top.dominant_pollutant, top.occurrence_count) == ("NO2", 1)


def test_gold_invariants(spark, odd_root):
    gold = layers.gold(spark, odd_root)
    hourly = layers.hourly(spark, odd_root)
    assert gold.count() == hourly.count()
    assert gold.groupBy("location_name", "name", "hour_timestamp").count().where("count > 1").count() == 0
    assert gold.where(F.col("final_aqi") > 201).count() == 0
    gaps = gold.where(F.col("carbon_monoxide").isNull() & F.col("nitrogen_dioxide").isNull()
                      & F.col("ozone").isNull() & F.col("sulphur_dioxide").isNull())
    assert gaps.where((F.col("final_aqi") != 201) | (F.col("dominant_pollutant") != "O3")).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in layers.gold(spark, small_root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in layers.gold(spark, small_root).repartition(7).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_partial_rebuild_matches_full(spark, small_root):
    silver_sensor = layers.silver_sensor(spark, small_root)
    silver_gas = layers.silver_gas(spark, small_root)
    full = build_gold(silver_sensor, silver_gas)
    dates = sorted(r[0] for r in full.select("date").distinct().collect())[:3]
    part = build_gold(silver_sensor, silver_gas, dates=dates)
    want = sorted(tuple(r) for r in full.where(F.col("date").isin(dates)).collect())
    assert sorted(tuple(r) for r in part.collect()) == want


def test_conform_keeps_text_and_types_by_name(spark):
    # Made-up bronze line: reordered columns, an extra column, no weather columns.
    df = spark.createDataFrame(
        [("x", " Site ", "1", "", "nan")], "firmware string, location_name string, time_nano string, name string, pms7003Measurement_pm25Atmo string"
    )
    r = conform_sensor(df).first()
    assert r.location_name == " Site " and r.time_nano == 1 and r.name is None
    assert r.pms7003Measurement_pm25Atmo is None and r.bmp280Measurement_pressure is None
    assert "firmware" not in conform_sensor(df).columns
