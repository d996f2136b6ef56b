"""Site jobs on made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from airlake.operators import nearest, sites
from airlake.plans import sites as plans
from airlake.schemas import GOLD, PM25, PM10, SILVER_GAS, SILVER_SENSOR

UTC = dt.timezone.utc
DAY = dt.datetime(2025, 3, 1, tzinfo=UTC)


def sensor(spark, rows):
    """Silver rows from (site, device, hours after midnight, PM2.5, PM10, latitude, longitude)."""
    blank = {f.name: None for f in SILVER_SENSOR.fields}
    out = []
    for site, name, hours, pm25, pm10, lat, lon in rows:
        at = DAY + dt.timedelta(hours=hours)
        out.append(blank | {"location_name": site, "name": name, "reading_time": at, "date": at.date(), PM25: pm25, PM10: pm10,
                            "location_latitude": float(lat), "location_longitude": float(lon)})
    return spark.createDataFrame(out, SILVER_SENSOR)


def gas(spark, rows):
    """Silver gas rows from (hours after midnight, latitude, longitude, CO, NO2, SO2, ozone)."""
    out = []
    for hours, lat, lon, co, no2, so2, ozone in rows:
        at = DAY + dt.timedelta(hours=hours)
        out.append((lat, lon, co, no2, so2, ozone, at, at.date()))
    return spark.createDataFrame(out, SILVER_GAS)


def test_nearest_gas_all_over_the_earth(spark):
    rng = random.Random(3)
    place = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    stations = [(h, *place(), float(i), 1.0, 1.0, 1.0) for h in range(3) for i in range(40)]
    stations += [(0, 47.0 + i / 50, 19.0, 100.0 + i, 1.0, 1.0, 1.0) for i in range(10)] + [(3, None, 5.0, 7.0, 1.0, 1.0, 1.0)]
    devices = [("S", f"d{i}", h, 5.0, 5.0, *place()) for h in range(4) for i in range(60)]
    devices += [("S", f"b{i}", 0, 5.0, 5.0, 47.0 + i / 70, 19.0) for i in range(10)]
    devices += [("S", "date line", 0, 5.0, 5.0, 10.0, 179.99), ("S", "pole", 1, 5.0, 5.0, 90.0, 0.0), ("S", "no fix", 2, 5.0, 5.0, 0, 0)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    got = {(r.name, r.hour_timestamp.hour): r for r in nearest.nearest_gas_gold(sensor(spark, devices), gas(spark, stations)).collect()}
    assert len(got) == len(devices)
    for _, name, hour, _, _, lat, lon in devices:
        row = got[name, hour]
        near = [(km(lat, lon, s[1], s[2]), s[3]) for s in stations if s[0] == hour and s[1] is not None]
        if name == "no fix" or not near:
            assert row.distance_km is None and row.carbon_monoxide == max(s[3] for s in stations if s[0] == hour)
        else:
            assert abs(row.distance_km - min(near)[0]) < 0.001 and row.carbon_monoxide == min(near)[1]


def test_nearest_gas_sends_no_cells_through_the_driver(spark):
    devices = sensor(spark, [("S", "d", 0, 5.0, 5.0, 47, 19)]).selectExpr(
        "date_trunc('hour', reading_time) AS hour_timestamp", "location_latitude AS latitude", "location_longitude AS longitude")
    near = nearest.nearest_readings(devices, gas(spark, [(0, 47.0, 19.0, 1.0, 1.0, 1.0, 1.0)]))
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 2 and near.count() == 1


def test_episodes_across_midnight_and_gaps(spark):
    blank = {f.name: None for f in GOLD.fields}

    def row(hour, aqi, main="PM2.5", site="S"):
        return blank | {"location_name": site, "name": "d", "hour_timestamp": DAY + dt.timedelta(hours=hour), "final_aqi": aqi, "dominant_pollutant": main}

    rows = [row(22, 101.0), row(23, 150.0, "O3"), row(24, 151.0, "O3"), row(24, 150.0), row(25, 150.5, "PM10"), row(26, 100.0),
            row(27, 120.0, "CO"), row(29, 130.0), row(30, None, None), row(31, 99.0), row(31, 101.0), row(5, 200.0, "O3", "T")]
    got = sites.pollution_episodes(spark.createDataFrame(rows, GOLD)).orderBy("location_name", "start_hour").collect()
    hour = lambda t: round((t.replace(tzinfo=UTC) - DAY).total_seconds() / 3600)
    assert [(r.location_name, hour(r.start_hour), hour(r.end_hour), r.hours, r.peak_aqi, hour(r.peak_hour), r.dominant_pollutant) for r in got] == [
        ("S", 22, 25, 4, 150.5, 24, "PM2.5"), ("S", 27, 27, 1, 120.0, 27, "CO"), ("S", 29, 29, 1, 130.0, 29, "PM2.5"), ("T", 5, 5, 1, 200.0, 5, "O3")]


def test_daily_averages_by_hand(spark):
    readings = [("S", "d", 1, 10.0, None, 1, 1), ("S", "e", 1, 20.0, -1.0, 1, 1), ("S", "d", 2, 1.005, 65535.0, 1, 1), ("S", "d", 30, None, 7.0, 1, 1)]
    hourly = [(h, 1.0, 1.0, 1000.0 if h < 6 else None, float(h), 5.005, 80.0 if h >= 12 else 20.0) for h in range(24)]
    hourly += [(24 + h, 1.0, 1.0, None, None, None, 9.0) for h in range(5)]
    from airlake.operators.gold import one_reading_per_hour

    got = {r.date.day: r for r in sites.daily_averaged_aqi(sensor(spark, readings), one_reading_per_hour(gas(spark, hourly))).collect()}
    first, second = got[1], got[2]
    # hour 1 has mean 15, hour 2 has 1.005: together 8.0025; only six hours of one window have CO
    assert (first.pm25_24h, first.pm10_24h, first.no2_1h, first.so2_1h, first.ozone_8h, first.co_8h) == (8.0, None, 23.0, 5.01, 80.0, 1000.0)
    assert (first.final_aqi, first.dominant_pollutant) == (38.0, "O3")
    # five hours of ozone are too few for a window
    assert (second.pm25_24h, second.pm10_24h, second.ozone_8h, second.final_aqi, second.dominant_pollutant) == (None, 7.0, None, 6.0, "PM10")


def test_peers_leave_the_device_out(spark):
    rng = random.Random(8)
    values = {(h, f"d{i}"): rng.choice([1.0, 2.5, 3.01, 3.02, 9.0]) for h in range(9) for i in range(h % 6 + 1)}
    rows = [(" Site" if i % 2 else "site", name, h, v, None, 1, 1) for i, ((h, name), v) in enumerate(values.items())]
    want = {}
    for (h, name), v in values.items():
        others = [w for (g, other), w in values.items() if g == h and other != name]
        if others:
            want.setdefault(name, []).append(v - statistics.median(others))
    got = {r.name: r for r in sites.peer_deviations(sensor(spark, rows + [("alone", "x", 1, 5.0, None, 1, 1)])).collect()}
    assert set(got) == set(want)
    for name, gaps in want.items():
        assert (got[name].site, got[name].hours) == ("site", len(gaps))
        assert got[name].median_deviation == pytest.approx(statistics.median(gaps), abs=1e-9)
        assert got[name].median_abs_deviation == pytest.approx(statistics.median(map(abs, gaps)), abs=1e-9)


def test_forecast_beats_the_median_and_does_not_look_ahead(spark, mid_root):
    rows = [r for r in plans.site_pm25_forecast(spark, mid_root).collect()]
    assert len(rows) % 168 == 0 and all(r.predicted_pm25 >= 0 for r in rows)
    course = [20 + 10 * math.sin(h * math.pi / 12) for h in range(24)]
    past = [(s, "d", 24 * d + h, k * course[h] + d % 3, None, 1, 1) for s, k in (("a", 1), ("b", 3)) for d in range(10) for h in range(0, 24, 1 + k)]
    split = DAY + dt.timedelta(days=10)
    later = [("a", "d", 240 + h, course[h], None, 1, 1) for h in range(24)]
    forecast = lambda rows: {(r.site, r.hour_timestamp): r for r in sites.pm25_forecast(sensor(spark, rows), split, 24).collect()}
    got, other = forecast(past + later), forecast(past + [(*r[:3], 900.0, *r[4:]) for r in later] + [("new", "d", 241, 5.0, None, 1, 1)])
    assert {k: r.predicted_pm25 for k, r in got.items()} == {k: r.predicted_pm25 for k, r in other.items()} and len(got) == 48
    known = [r for r in got.values() if r.readings]
    flat = statistics.median(r[3] for r in past if r[0] == "a")
    assert len(known) == 24
    assert sum(abs(r.predicted_pm25 - r.actual_pm25) for r in known) < 0.4 * sum(abs(flat - r.actual_pm25) for r in known)
