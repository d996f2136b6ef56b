"""Incremental ingest, reruns and restarts, the catalog, and the streaming tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from airlake.sources.lake import  write_batch

UTC = dt.timezone.utc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land_csv(root, name, header, lines, mtime):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n" + "".join(",".join(x) + "\n" for x in lines))
    os.utime(path, (mtime, mtime))


def _nanos(h, m=0):
    return str(int(dt.datetime(2025, 3, 1, h, m, tzinfo=UTC).timestamp()) * 1_000_000_000)


HEADER = ["time_nano", "location_latitude", "location_longitude", "location_name", "name", "pms7003Measurement_pm25Atmo"]


def test_file_sink_ingest_is_exactly_once(spark):
    # Made-up sensor files ingested through the streaming file sink twice.
    from airlake.streaming.ingest import ingest_sensor_csv

    work = tempfile.mkdtemp(prefix="sink-")
    landing = f"{work}/landing"
    _land_csv(landing, "a/10.csv", HEADER, [[_nanos(10, 5), "1", "2", "S", "d", "10"], [_nanos(10, 5), "1", "2", "S", "d", "10"]], 1_000)
    _land_csv(landing, "a/11.csv", HEADER, [[_nanos(11, 5), "", "2", "S", "d", "7"]], 2_000)
    assert ingest_sensor_csv(spark, landing, f"{work}/silver", f"{work}/ckpt") == 2
    assert ingest_sensor_csv(spark, landing, f"{work}/silver", f"{work}/ckpt") == 0
    _land_csv(landing, "b/12.csv", HEADER, [[_nanos(12, 5), "1", "2", "S", "d", "3"]], 3_000)
    assert ingest_sensor_csv(spark, landing, f"{work}/silver", f"{work}/ckpt") == 1
    silver = spark.read.parquet(f"{work}/silver")
    assert silver.count() == 3 and silver.where("pms7003Measurement_pm25Atmo = 10").count() == 2
