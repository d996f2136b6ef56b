"""Jobs that type and profile the raw feeds and watch their quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.times import parse_instant
from airlake.operators import quality
from airlake.operators.silver import conform_sensor, normalize_gas
from airlake.operators.summary import as_instant
from airlake.plans import layers
from airlake.session import new_work_dir
from airlake.sources.ingest import quarantine_sensor

DEFAULT_SINCE = dt.datetime(2025, 3, 25, tzinfo=dt.timezone.utc)


def sensor_schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sensor line typed to the eleven bronze fields by name; none dropped."""
    return conform_sensor(layers.sensor_readings(spark, root))


def sensor_incomplete_drop(spark: SparkSession, root: str) -> DataFrame:
    """Typed sensor rows kept and dropped by the completeness rule, per reading date."""
    return quality.incomplete_counts(conform_sensor(layers.sensor_readings(spark, root)))


def sensor_reading_time(spark: SparkSession, root: str) -> DataFrame:
    """Reading time, hour, date and hour of day for every row with a valid time."""
    return quality.reading_times(conform_sensor(layers.sensor_readings(spark, root)))


def sensor_rejected_rows(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Quarantine: the raw lines silver drops, with their file's key and the first
    failing field, written beside silver (``<lake>/rejected_sensor``) once per file."""
    lake = lake or new_work_dir(spark, "lake")
    return quarantine_sensor(spark, layers.sensor_files(spark, root), layers.sensor_readings(spark, root), lake)


def gas_snapshot_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each gas snapshot typed; nothing filtered or merged."""
    return normalize_gas(layers.gas_snapshots(spark, root))


def gas_snapshot_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalized readings with the number of snapshots behind each."""
    return quality.snapshot_copies(normalize_gas(layers.gas_snapshots(spark, root)))


def sensor_header_profile(spark: SparkSession, root: str) -> DataFrame:
    """CSV header layouts that arrive: files, lines, missing and extra fields."""
    return quality.header_profile(layers.sensor_files(spark, root), layers.sensor_readings(spark, root))


def sensor_late_files(spark: SparkSession, root: str, lag_hours: float = 24) -> DataFrame:
    """Files that landed more than ``lag_hours`` after their newest valid reading."""
    return quality.late_files(layers.silver_sensor(spark, root, keep=("file_id",)), layers.sensor_files(spark, root), lag_hours)


def gas_hour_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Hours for which the gas feed holds several different readings."""
    return quality.gas_hour_conflicts(layers.silver_gas(spark, root))


def sensor_site_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Site names that differ only in case, surrounding spaces or Unicode form."""
    return quality.site_name_variants(layers.silver_sensor(spark, root))


def sensor_duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Repeated sensor lines per device and day."""
    return quality.duplicate_readings(layers.silver_sensor(spark, root))


def device_reading_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day: readings, hours, rows lacking PM2.5 and site spellings."""
    return quality.reading_coverage(layers.silver_sensor(spark, root))


def new_sensor_rows(spark: SparkSession, root: str, since: dt.datetime | str) -> DataFrame:
    """Silver sensor rows from files that arrived after ``since``."""
    files = layers.sensor_files(spark, root).where(F.col("arrived_at") > F.lit(as_instant(since))).select("file_id")
    return layers.silver_sensor(spark, root, keep=("file_id",)).join(files, "file_id", "left_semi")


def new_gas_rows(spark: SparkSession, root: str, since: dt.datetime | str) -> DataFrame:
    """Normalized gas rows ingested after ``since``."""
    snaps = layers.gas_snapshots(spark, root).where(parse_instant("ingested_at") > F.lit(as_instant(since)))
    return normalize_gas(snaps)


def refresh_dates_from_arrivals(spark: SparkSession, root: str, since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """Dates whose gold rows must be recomputed after arrivals later than ``since``."""
    return quality.refresh_dates(new_sensor_rows(spark, root, since), new_gas_rows(spark, root, since))


def sensor_clock_drift(spark: SparkSession, root: str, tolerance_hours: float = 1) -> DataFrame:
    """Readings stamped long before or after the hour of the file that carried them, per device and day."""
    return quality.clock_drift(
        layers.silver_sensor(spark, root, keep=("file_id",)), layers.sensor_files(spark, root), tolerance_hours
    )


def gas_station_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far the gas readings of different stations and grid cells disagree per hour."""
    snaps = quality.with_station(layers.gas_snapshots(spark, root))
    return quality.station_agreement(normalize_gas(snaps, keep=("station",)))


def pm_ratio_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Devices and days with particle readings in an impossible size order."""
    return quality.pm_ratio_anomalies(layers.silver_sensor(spark, root))


def device_location_moves(spark: SparkSession, root: str, min_km: float = 1.0) -> DataFrame:
    """Devices whose reported positions spread more than ``min_km`` within a day."""
    return quality.location_moves(layers.silver_sensor(spark, root), min_km)
