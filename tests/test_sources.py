"""Files, listings, API answers and ad-hoc SQL at the edges of the lake."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from airlake.functions.numbers import exact_mean
from airlake.sources import gas_api, lake, objects

UTC = dt.timezone.utc


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_means_of_huge_readings_are_exact(spark):
    rows = [("a", 99999999999999.0), ("b", 99999999999999.0), ("b", 99999999999999.0), ("c", 1.005), ("c", None), ("d", None)]
    means = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean("v").alias("m"))
    assert dict(means.collect()) == {"a": 99999999999999.0, "b": 99999999999999.0, "c": 1.01, "d": None}


@pytest.mark.parametrize(
    "raw, want",
    [(None, ""), (" \t\n", ""), ("bronze", "bronze/"), ("//bronze/sensor", "bronze/sensor/"),
     ("uploads/sensors/", "uploads/sensors/"), ("\n uploads/Ärzte haus \t", "uploads/Ärzte haus/"), ("x" * 899, "x" * 899 + "/")],
)
def test_prefix_normalization(raw, want):
    assert objects.normalize_prefix(raw) == want


def test_prefix_too_long():
    with pytest.raises(ValueError):
        objects.normalize_prefix("day/" * 226)


def _listing(spark, keys):
    now = dt.datetime(2025, 3, 2, tzinfo=UTC)
    return spark.createDataFrame([(k, 3, now, "0" * 32) for k in keys], "object_key string, size_bytes long, last_modified timestamp, etag string")


def test_day_selection_and_rebase(spark):
    # Made-up bucket listing with the awkward keys uploads produce.
    keys = ["uploads/sensors/01-03-2025/a.csv", "uploads/sensors/01-03-2025/", "/uploads/sensors/01-03-2025/b.csv",
            "uploads/sensors/2025-03-01/c.csv", "Uploads/sensors/01-03-2025/d.csv", "uploads/sensors/02-03-2025/x/e f.csv",
            "uploads/sensors/31-03-2025/g.csv", "uploads/tmp/h.csv"]
    src = _listing(spark, keys)
    sel = objects.select_day_objects(src, "uploads/sensors", objects.default_days())
    got = sorted((r.day.isoformat(), r.object_key) for r in sel.collect())
    assert got == [("2025-03-01", "uploads/sensors/01-03-2025/a.csv"), ("2025-03-02", "uploads/sensors/02-03-2025/x/e f.csv")]
    rebased = dict((r[0], r[1]) for r in objects.rebase_keys(src, "uploads/sensors/", "bronze/sensor/").collect())
    assert rebased["uploads/tmp/h.csv"] == "bronze/sensor/uploads/tmp/h.csv"
    assert rebased["uploads/sensors/01-03-2025/"] == "bronze/sensor/01-03-2025/"


def test_sync_copies_once_and_never_overwrites(spark):
    # Made-up upload bucket and lake folder on local disk.
    src_root, dst_root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dst-")
    for k in ["uploads/sensors/01-03-2025/a.csv", "uploads/sensors/01-03-2025/b.csv"]:
        _write(f"{src_root}/{k}", "new")
    _write(f"{dst_root}/bronze/sensor/01-03-2025/b.csv", "old")
    source = _listing(spark, ["uploads/sensors/01-03-2025/a.csv", "uploads/sensors/01-03-2025/b.csv"])
    landed = _listing(spark, [])
    plan = objects.plan_sync(source, landed, "uploads/sensors/", "bronze/sensor/", [dt.date(2025, 3, 1)])
    result = objects.copy_objects(plan, src_root, dst_root).checkpoint(eager=True)
    done = dict((r.object_key, r.status) for r in result.collect())
    assert done == {"uploads/sensors/01-03-2025/a.csv": "copied", "uploads/sensors/01-03-2025/b.csv": "exists"}
    assert [tuple(r) for r in objects.copies_per_day(result).collect()] == [(dt.date(2025, 3, 1), 1)]
    assert open(f"{dst_root}/bronze/sensor/01-03-2025/b.csv").read() == "old"
    assert open(f"{dst_root}/bronze/sensor/01-03-2025/a.csv").read() == "new"
    again = objects.copy_objects(plan, src_root, dst_root).where("status = 'copied'").count()
    assert again == 0


def test_gas_answers(spark):
    # Made-up API answers: good, indented, without current, truncated, an error page, an array, trailing text.
    good = json.dumps({"latitude": 46.0, "longitude": 18.2, "current_units": {"ozone": "μg/m³"},
                       "current": {"time": "2025-03-01T10:15", "carbon_monoxide": 200.5, "ozone": None}})
    rows = [(1, 200, good), (2, 200, json.dumps(json.loads(good), indent=4)), (3, 200, '{"latitude": 1.0}'),
            (4, 200, good[:40]), (5, 502, "<html>bad gateway</html>"), (6, 200, "[1, 2]"), (7, 200, good + " tail"),
            (8, 429, '{"error": true}'), (9, 200, None)]
    t = dt.datetime(2025, 3, 1, 10, 16, 5, 123456, tzinfo=UTC)
    df = spark.createDataFrame([(i, t, 46.0, 18.2, s, b) for i, s, b in rows],
                               "response_id long, requested_at timestamp, latitude_requested double, longitude_requested double, status_code int, body string")
    flat = {r.response_id: r for r in gas_api.flatten_gas_response(df).collect()}
    assert sorted(flat) == [1, 2, 3]
    assert flat[1].carbon_monoxide == 200.5 and flat[1].ozone is None and flat[1].time == "2025-03-01T10:15"
    assert flat[3].time is None and flat[3].latitude == 1.0
    outcomes = {(r.status_code, r.outcome): r.responses for r in gas_api.response_outcomes(df).collect()}
    assert outcomes == {(200, "stored"): 2, (200, "no_current"): 1, (200, "rejected"): 4, (502, "rejected"): 1,
                        (429, "rejected"): 1}
    # Made-up bodies: two objects, text before a closing brace, an array closed early, values of other types.
    bodies = ['{"latitude":1.0}{"latitude":2.0}', '{"latitude":1.0} x }', '{"latitude":1.0}],[{"latitude":2.0}',
              '{"latitude":1.0},{"latitude":2.0}', '{"latitude":5.0,"current":{"ozone":"n/a","time":"t"}}',
              '{"current":{"ozone":"12.5"},"latitude":6.0}', '{"current":[],"latitude":7.0}', "", "{}"]
    odd = spark.createDataFrame([(i, t, 200, b) for i, b in enumerate(bodies)],
                                "response_id long, requested_at timestamp, status_code int, body string")
    got = {r.response_id: (r.latitude, r.time, r.ozone) for r in gas_api.flatten_gas_response(odd).collect()}
    assert got == {4: (5.0, "t", None), 5: (6.0, None, 12.5), 6: (7.0, None, None), 8: (None, None, None)}
    keyed = gas_api.with_landing_keys(gas_api.flatten_gas_response(df)).first()
    assert keyed.object_key == "bronze/open_meteo/01-03-2025/weather_10-16.json"


def test_csv_result_round_trip(spark):
    # Made-up text with commas, quotes, spaces, newlines and non-ASCII.
    texts = ["plain", " lead and trail ", 'quote "inside"', "comma, here", "Ærø Søndre", "two\nlines", ""]
    df = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)], "location_name string, avg_final_aqi string")
    out = f"{tempfile.mkdtemp(prefix='csv-')}/result"
    lake.export_result_csv(df, out)
    back = lake.read_result_csv(spark, out, ["location_name", "avg_final_aqi"])
    assert sorted(tuple(r) for r in back.collect()) == sorted((t, str(i)) for i, t in enumerate(texts))


def test_report_write_refuses_empty_text(spark):
    out = f"{tempfile.mkdtemp(prefix='report-')}/report"
    lake.write_report(spark.createDataFrame([("Ærø: good air",)], "text string"), out)
    assert lake.read_report(spark, out).first().text == "Ærø: good air"
    raw = open(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".json")), encoding="utf-8").read()
    assert "Ærø" in raw
    with pytest.raises(Exception):
        lake.write_report(spark.createDataFrame([("",)], "text string"), out)


def test_read_gas_json_indented_files(spark):
    # Made-up stored snapshots: one indented object per file, one without gases.
    root = tempfile.mkdtemp(prefix="gasjson-")
    _write(f"{root}/stn/01-03-2025/weather_10-00.json", json.dumps(
        {"ingested_at": "2025-03-01T10:00:01.000001+00:00", "latitude": 46.0, "longitude": 18.2,
         "time": "2025-03-01T10:00", "carbon_monoxide": 200.0, "nitrogen_dioxide": 10.0,
         "sulphur_dioxide": 2.0, "ozone": 60.0}, indent=4))
    _write(f"{root}/stn/01-03-2025/weather_11-00.json", json.dumps(
        {"ingested_at": "2025-03-01T11:00:01+00:00", "latitude": 46.0, "longitude": 18.2, "time": None}, indent=2))
    rows = sorted(gas_api.read_gas_json(spark, root).collect(), key=lambda r: r.ingested_at)
    assert [r.carbon_monoxide for r in rows] == [200.0, None] and rows[0].time == "2025-03-01T10:00"


def test_batches_compaction_and_layer_projection(spark):
    # Made-up rows for two dates, one of them holding most rows.
    from airlake.schemas import SILVER_GAS

    rows = [(46.0, 18.0, float(i), 1.0, 1.0, 1.0, dt.datetime(2025, 3, 1 + (i % 5 == 0), 10, tzinfo=UTC)) for i in range(50)]
    df = spark.createDataFrame(rows, "latitude double, longitude double, carbon_monoxide double, nitrogen_dioxide double, "
                                     "sulphur_dioxide double, ozone double, timestamp timestamp")
    df = df.withColumn("date", F.to_date("timestamp")).withColumn("extra", F.lit("x"))
    projected = lake.project_layer(df, SILVER_GAS)
    assert projected.columns == SILVER_GAS.fieldNames()
    out = f"{tempfile.mkdtemp(prefix='compact-')}/gas"
    lake.write_batch(projected, out, 0)
    lake.write_batch(projected, out, 1)
    lake.write_batch(projected, out, 1)  # the same batch again, as after a failure
    for _ in range(2):
        back = lake.read_layer(spark, out, SILVER_GAS)
        assert back.count() == 100
        assert {r.date.isoformat(): r[1] for r in back.groupBy("date").count().collect()} == {"2025-03-01": 80, "2025-03-02": 20}
        files = lake.compact(spark, out, lake.with_batch(SILVER_GAS)).collect()
        assert {(r.row_count, r.files_after) for r in files} == {(80, 1), (20, 1)}


def test_compaction_of_large_and_undated_partitions(spark):
    # Made-up readings: a date of several targets, a small one, and rows without a date.
    schema = "v long, date date"
    rows = spark.range(60_000).selectExpr("xxhash64(id) v", "CASE WHEN id < 50000 THEN DATE'2025-03-01' WHEN id < 55000 THEN DATE'2025-03-02' END date")
    path = f"{tempfile.mkdtemp(prefix='compact-')}/t"
    rows.repartition(12).write.partitionBy("date").parquet(path)
    stored = lambda: sorted(map(repr, spark.read.schema(schema).parquet(path).collect()))
    full, names = stored(), lambda: set(spark.read.parquet(path).inputFiles())
    type_of = spark.createDataFrame([], schema).schema
    first = {r.date and r.date.day: r for r in lake.compact(spark, path, type_of, target_bytes=100_000).collect()}
    kept = names()
    second = {r.date and r.date.day: r for r in lake.compact(spark, path, type_of, target_bytes=100_000).collect()}
    assert stored() == full and names() == kept
    assert {d: (r.row_count, r.files_before) for d, r in first.items()} == {1: (50_000, 12), 2: (5_000, 12), None: (5_000, 12)}
    assert first[2].files_after == first[None].files_after == 1 and 1 < first[1].files_after <= 5
    assert all(r.files_before == r.files_after == first[d].files_after for d, r in second.items())


def test_a_batch_of_one_date_is_written_by_several_tasks(spark):
    path = f"{tempfile.mkdtemp(prefix='batch-')}/t"
    rows = spark.range(0, 600_000, 1, 2).selectExpr("xxhash64(id) v", "DATE'2025-03-01' date")
    lake.write_batch(rows, path, 0)
    assert len(spark.read.parquet(path).inputFiles()) > 1
    assert spark.read.parquet(path).select("v").distinct().count() == 600_000


def test_overwriting_empties_dates_without_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='empty-')}/t"
    days = [dt.date(2025, 3, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)] + [(9, None)], "v int, date date")
    lake.overwrite_partitions(df, path)
    lake.overwrite_partitions(df.where("v = 0").withColumn("v", F.lit(7)), path, [*days[:2], None])
    assert sorted(tuple(r) for r in spark.read.schema(df.schema).parquet(path).collect()) == [(2, days[2]), (7, days[0])]
