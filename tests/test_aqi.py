"""Sub-index scales, labels and the exact number helpers against hand-worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from airlake.functions import aqi
from airlake.functions.numbers import exact_mean, exact_sum, merged_sum, parse_decimal, parse_whole, rounded_mean
from airlake.functions.times import hour_start, nanos_to_timestamp, parse_minute_timestamp

# Concentration in ug/m3 -> expected index (missing="cap"); None is a null input.
VECTORS = {
    "pm25": (aqi.pm25_index, [(-6, -25), (0, 0), (6, 25), (12, 50), (12.05, 51), (20, 68), (35.4, 100),
                              (35.5, 101), (55.4, 150), (55.41, 200), (None, 200)]),
    "pm10": (aqi.pm10_index, [(27, 25), (54, 50), (54.01, 51), (100, 73), (154, 100), (155, 101), (254, 150),
                              (254.01, 200), (None, 200)]),
    "no2": (aqi.no2_index, [(20, 10), (99, 50), (100, 50), (150, 78), (188, 100), (189, 150), (None, 150)]),
    "o3": (aqi.ozone_index, [(60, 28), (106, 50), (106.1, 48), (120, 71), (150, 120), (200, 192), (207, 201),
                             (None, 201)]),
    "co": (aqi.co_index, [(264, 3), (4400, 50), (4450, 51), (7000, 76), (9400, 100), (9401, 150), (None, 150)]),
    "so2": (aqi.so2_index, [(10, 5), (91, 50), (92, 50), (150, 78), (300, 118), (484, 150), (485, 200),
                            (None, 200)]),
}


@pytest.mark.parametrize("name", sorted(VECTORS))
@pytest.mark.parametrize("missing", ["cap", "null"])
def test_sub_index_vectors(spark, name, missing):
    fn, cases = VECTORS[name]
    df = spark.createDataFrame([(None if x is None else float(x),) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(fn("x", missing)).collect()]
    want = [None if (x is None and missing == "null") else float(y) for x, y in cases]
    assert got == want


def test_labels(spark):
    rows = [(40.0, 40.0, 10.0, 0.0, 0.0, 0.0, 0.0), (100.0, 90.0, 100.0, 0.0, 0.0, 0.0, 0.0),
            (151.0, 0.0, 0.0, 0.0, 151.0, 0.0, 151.0), (201.0, 0.0, 0.0, 0.0, 201.0, 0.0, 0.0)]
    cols = "final_aqi double, pm25_index double, pm10_index double, no2_index double, ozone_index double, so2_index double, co_index double"
    df = spark.createDataFrame(rows, cols)
    out = df.select(aqi.health_category("final_aqi"), aqi.dominant_pollutant("final_aqi")).collect()
    assert [tuple(r) for r in out] == [
        ("Good", "PM2.5"),
        ("Moderate", "PM10"),
        ("Unhealthy", "O3"),
        ("Unhealthy", "O3"),
    ]
    band = spark.createDataFrame([(51.0,), (100.0,), (150.0,), (150.5,), (None,)], "v double")
    assert [r[0] for r in band.select(aqi.warning_band("v")).collect()] == [
        "Moderate", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", None
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=2000, allow_nan=False), min_size=6, max_size=6))
def test_final_aqi_never_exceeds_201(spark, xs):
    df = spark.createDataFrame([tuple(xs)], "avg_pm2_5 double, avg_pm10_0 double, nitrogen_dioxide double, ozone double, carbon_monoxide double, sulphur_dioxide double")
    r = aqi.score_indices(df).first()
    assert r.final_aqi <= 201
    assert r.dominant_pollutant in aqi.POLLUTANT_LABELS


def test_parsing_odd_text(spark):
    # Made-up raw values of the kinds sensors send.
    raw = ["12", " 7 ", "-1", "65535", "", "nan", "NaN", "ERR", "1.74e+18", "3.5", None, "+4", "Infinity"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [tuple(r) for r in df.select(parse_decimal("v"), parse_whole("v")).collect()]
    assert got == [
        (12.0, 12), (7.0, 7), (-1.0, -1), (65535.0, 65535), (None, None), (None, None), (None, None),
        (None, None), (None, None), (3.5, None), (None, None), (4.0, 4), (None, None),
    ]


def test_whole_number_overflow_is_null(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "v string")
    assert [r[0] for r in df.select(parse_whole("v")).collect()] == [9223372036854775807, None]


def test_nanos_stay_in_their_hour(spark):
    # 1704067200 s is 2024-01-01 00:00:00 UTC; the first value is 00:59:59.999999999.
    df = spark.createDataFrame([(1704070799999999999,), (0,), (-1,)], "n long")
    ts = nanos_to_timestamp("n")
    got = [tuple(r) for r in df.select(ts.cast("string"), hour_start(ts).cast("string")).collect()]
    assert got == [
        ("2024-01-01 00:59:59.999999", "2024-01-01 00:00:00"),
        ("1970-01-01 00:00:00", "1970-01-01 00:00:00"),
        ("1969-12-31 23:59:59.999999", "1969-12-31 23:00:00"),
    ]


def test_minute_timestamp_is_strict(spark):
    df = spark.createDataFrame([("2025-03-01T10:15",), ("2025-03-01T10:15:00",), ("2025-3-1T10:15",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_minute_timestamp("t").cast("string")).collect()]
    assert got == ["2025-03-01 10:15:00", None, None, None]


def _half_up(values):
    """Mean of the values' decimal forms, rounded half away from zero to 2 places."""
    mean = sum(Fraction(Decimal(repr(v))) for v in values) / len(values)
    q = abs(mean) * 100
    whole = q.numerator // q.denominator
    if (q - whole) * 2 >= 1:
        whole += 1
    return float(Fraction(whole if mean >= 0 else -whole, 100))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-300, max_value=70000).map(lambda i: i / 8), min_size=1, max_size=12))
def test_exact_mean_matches_fractions(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.agg(exact_mean("x")).first()[0]
    assert got == _half_up(xs)


def test_exact_mean_ties_and_empty(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.01), (2, -0.005), (2, 0.0), (3, None)], "k int, x double")
    got = dict((r[0], r[1]) for r in df.groupBy("k").agg(exact_mean("x")).collect())
    # 1.005 rounds up (a double mean would give 1.0), -0.0025 rounds to zero; no values gives null.
    assert got == {1: 1.01, 2: 0.0, 3: None}
    assert str(got[2]) == "0.0"


def test_exact_mean_of_many_decimals_and_impossible_readings(spark):
    rows = [(1, 0.00499996), (2, 1e30), (2, 10.0), (3, 1e-12), (3, 0.01), (4, 123456.785), (5, 9999999999.125), (5, 0.0),
            (6, 0.0049999999999999), (7, -1e300), (7, None), (8, 0.1), (8, 0.2), (8, 65535.0)]
    df = spark.createDataFrame(rows, "k int, x double").repartition(3)
    parts = df.groupBy("k", F.spark_partition_id()).agg(exact_sum("x").alias("s"), F.count("x").alias("n"))
    merged = parts.groupBy("k").agg(merged_sum("s").alias("s"), F.sum("n").alias("n")).select("k", rounded_mean("s", "n"))
    for got in (df.groupBy("k").agg(exact_mean("x")), merged):
        assert dict(map(tuple, got.collect())) == {
            1: 0.0, 2: 5e29, 3: 0.01, 4: 123456.79, 5: 4999999999.56, 6: 0.0, 7: -1e300, 8: 21845.1}


def test_as_instant_default_is_utc():
    from airlake.operators.summary import as_instant

    assert as_instant("2025-03-31T00:00:00Z") == dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)
