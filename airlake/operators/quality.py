"""Data-quality views of the feeds: what silver drops, header drift, late files,
repeated lines, device coverage, split site names and conflicting gas hours.

All are aggregates keyed by something small (a file, a device-day, a header,
an hour) and use partial aggregation, so a device or site that sends a large
share of the rows is combined map-side before any shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airlake.functions.times import hour_start, nanos_to_timestamp, utc_date
from airlake.operators.silver import SILVER_SENSOR_COLUMNS
from airlake.schemas import GAS_FIELDS, REQUIRED_SENSOR_FIELDS, SENSOR_FIELD_NAMES


def is_complete() -> F.Column:
    """The silver completeness rule over typed fields."""
    cond = F.lit(True)
    for name in REQUIRED_SENSOR_FIELDS:
        cond = cond & F.col(name).isNotNull()
    for name in ("location_latitude", "location_longitude"):
        cond = cond & ~F.isnan(name)
    return F.coalesce(cond, F.lit(False))


def incomplete_counts(typed: DataFrame) -> DataFrame:
    """Typed rows kept and dropped by the completeness rule, per reading date."""
    dated = typed.withColumn("date", utc_date(nanos_to_timestamp("time_nano")))
    ok = is_complete()
    return dated.groupBy("date").agg(
        F.count(F.when(ok, 1)).alias("kept_rows"), F.count(F.when(~ok, 1)).alias("dropped_rows")
    )


def reading_times(typed: DataFrame) -> DataFrame:
    """Reading time and its UTC keys for every row with a typed time."""
    ts = nanos_to_timestamp("time_nano")
    return (
        typed.where(F.col("time_nano").isNotNull())
        .select("time_nano", ts.alias("reading_time"))
        .select(
            "time_nano",
            "reading_time",
            hour_start("reading_time").alias("hour_timestamp"),
            utc_date("reading_time").alias("date"),
            F.hour("reading_time").alias("hour_of_day"),
        )
    )


def snapshot_copies(normalized_gas: DataFrame) -> DataFrame:
    """How many normalized snapshots collapse into each distinct reading."""
    cols = normalized_gas.columns
    return normalized_gas.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def header_profile(files: DataFrame, readings: DataFrame) -> DataFrame:
    """Per distinct header text: files, data lines, missing and extra field names.

    Lines are counted per file first (a partial aggregate over the largest
    table), then joined to the file list, which has one row per file.
    """
    lines = readings.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    per_file = files.select("file_id", "header").join(lines, "file_id", "left")
    bronze = F.array(*[F.lit(n) for n in SENSOR_FIELD_NAMES])
    names = F.coalesce(F.split(F.col("header"), ","), F.array().cast("array<string>"))
    return (
        per_file.groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"))
        .withColumn("names", names)
        .select(
            "header",
            "files",
            "lines",
            F.filter(bronze, lambda x: ~F.array_contains(F.col("names"), x)).alias("missing"),
            F.filter(F.col("names"), lambda x: ~F.array_contains(bronze, x)).alias("extra"),
        )
    )


def late_files(silver_with_file: DataFrame, files: DataFrame, lag_hours: float = 24) -> DataFrame:
    """Files that landed more than ``lag_hours`` after their newest valid reading."""
    per_file = silver_with_file.groupBy("file_id").agg(
        F.max("reading_time").alias("last_reading"), F.countDistinct("date").alias("dates")
    )
    lag_micros = F.unix_micros("arrived_at") - F.unix_micros("last_reading")
    return (
        files.select("file_id", "object_key", "arrived_at")
        .join(per_file, "file_id")
        .withColumn("lag_micros", lag_micros)
        .where(F.col("lag_micros") > F.lit(int(lag_hours * 3600 * 1_000_000)))
        .select(
            "file_id",
            "object_key",
            "arrived_at",
            "last_reading",
            (F.col("lag_micros") / F.lit(3600.0 * 1_000_000)).alias("lag_hours"),
            "dates",
        )
    )


def gas_hour_conflicts(silver_gas: DataFrame) -> DataFrame:
    """Hours whose silver gas rows hold more than one distinct gas combination."""
    per_combo = (
        silver_gas.where(F.col("timestamp").isNotNull())
        .withColumn("hour_timestamp", hour_start("timestamp"))
        .groupBy("hour_timestamp", *GAS_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_combo.groupBy("hour_timestamp")
        .agg(
            F.sum("n").cast("long").alias("readings"),
            F.count(F.lit(1)).alias("variants"),
            F.min("carbon_monoxide").alias("co_min"),
            F.max("carbon_monoxide").alias("co_max"),
        )
        .where(F.col("variants") > 1)
    )


def duplicate_readings(silver: DataFrame) -> DataFrame:
    """Per device and day with repeats: rows and rows beyond the first of each repeat set."""
    per_row = silver.groupBy(*SILVER_SENSOR_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("name", "date")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("duplicate_rows") > 0)
        .select("name", "date", "rows", "duplicate_rows")
    )


def reading_coverage(silver: DataFrame) -> DataFrame:
    """Per device and day: readings, distinct hours, rows lacking PM2.5, distinct site spellings.

    The distinct counts run as a first aggregate per device, day, hour and site
    (partial, so a busy device is combined map-side), then a second per device
    and day.
    """
    first = silver.groupBy("name", "date", hour_start("reading_time").alias("hour"), "location_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("pms7003Measurement_pm25Atmo").isNull(), 1)).alias("pm25_missing"),
    )
    return first.groupBy("name", "date").agg(
        F.sum("n").cast("long").alias("readings"),
        F.countDistinct("hour").alias("hours"),
        F.sum("pm25_missing").cast("long").alias("pm25_missing"),
        F.countDistinct("location_name").alias("locations"),
    )


def _canonical(name: str | None) -> str | None:
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(StringType())
def canonical_site_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case."""
    return names.map(_canonical)


def site_name_variants(silver: DataFrame) -> DataFrame:
    """Exact site names whose canonical form is shared with another exact name.

    Rows are first counted per exact name (partial aggregate), so the Python
    normalization runs once per distinct name, never per reading.
    """
    per_name = silver.groupBy("location_name").agg(F.count(F.lit(1)).alias("readings"))
    canon = per_name.withColumn("canonical_name", canonical_site_name("location_name"))
    variants = canon.groupBy("canonical_name").agg(F.count(F.lit(1)).alias("variants"))
    return (
        canon.join(variants, "canonical_name")
        .where(F.col("variants") > 1)
        .select("location_name", "canonical_name", "variants", "readings")
    )


def refresh_dates(new_sensor: DataFrame, new_gas: DataFrame) -> DataFrame:
    """Dates with new rows of either feed, with the count of each (0 if none)."""
    s = new_sensor.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("sensor_rows"))
    g = new_gas.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("gas_rows"))
    return s.join(g, "date", "full").select(
        "date",
        F.coalesce("sensor_rows", F.lit(0)).cast("long").alias("sensor_rows"),
        F.coalesce("gas_rows", F.lit(0)).cast("long").alias("gas_rows"),
    )


# Folder and file-name pattern of a bronze sensor key: .../dd-MM-yyyy/<device>/HH-mm_<tag>.csv
FILE_HOUR_PATTERN = r"(\d{2}-\d{2}-\d{4})/[^/]+/(\d{2})-(\d{2})_[^/]*$"


def file_hour(key: F.Column | str = "object_key") -> F.Column:
    """The hour a sensor file starts, read from its key; null for other key shapes."""
    key = F.col(key) if isinstance(key, str) else key
    day = F.regexp_extract(key, FILE_HOUR_PATTERN, 1)
    hour = F.regexp_extract(key, FILE_HOUR_PATTERN, 2)
    return F.when(day != "", F.try_to_timestamp(F.concat(day, F.lit(" "), hour), F.lit("dd-MM-yyyy HH")))


def clock_drift(silver_with_file: DataFrame, files: DataFrame, tolerance_hours: float = 1) -> DataFrame:
    """Per device and day of the file hour: readings, readings stamped more than
    ``tolerance_hours`` before their file's hour began (slow clocks) or after it ended
    (fast clocks), and the largest such gaps.

    Readings of files whose key names no hour cannot be judged; they are counted with
    a null date.
    """
    hours = files.select("file_id", file_hour("object_key").alias("file_hour"))
    ahead = (F.unix_micros("reading_time") - F.unix_micros("file_hour")) / F.lit(3600.0 * 1_000_000)
    joined = (
        silver_with_file.select("file_id", "name", "reading_time")
        .join(hours, "file_id")
        .withColumns({"slow_by": -ahead, "fast_by": ahead - 1})
    )
    slow, fast = (F.col(c) > F.lit(float(tolerance_hours)) for c in ("slow_by", "fast_by"))
    return joined.groupBy("name", utc_date("file_hour").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(slow, 1)).alias("slow_readings"),
        F.max(F.when(slow, F.col("slow_by"))).alias("max_slow_hours"),
        F.count(F.when(fast, 1)).alias("fast_readings"),
        F.max(F.when(fast, F.col("fast_by"))).alias("max_fast_hours"),
    )


# Station folder in a gas snapshot key: bronze/open_meteo/<fetcher>/<station>/dd-MM-yyyy/weather_HH-mm.json
STATION_PATTERN = r"([^/]+)/\d{2}-\d{2}-\d{4}/weather_[^/]*$"


def station_agreement(normalized: DataFrame) -> DataFrame:
    """Per UTC hour: snapshots, reporting stations and grid cells, and the spread
    (largest minus smallest value) of each gas across them.

    ``normalized`` holds typed snapshots with a ``station`` column; null
    coordinates or gases are ignored by the counts and spreads.
    """
    rows = normalized.where(F.col("timestamp").isNotNull()).withColumn("hour_timestamp", hour_start("timestamp"))
    spreads = [(F.max(g) - F.min(g)).alias(f"{g}_spread") for g in GAS_FIELDS]
    return rows.groupBy("hour_timestamp").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("station").alias("stations"),
        F.countDistinct("latitude", "longitude").alias("cells"),
        *spreads,
    )


def with_station(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the station id cut from their key (empty key shapes give null)."""
    station = F.regexp_extract("object_key", STATION_PATTERN, 1)
    return snapshots.withColumn("station", F.when(station != "", station))


def pm_ratio_anomalies(silver: DataFrame) -> DataFrame:
    """Per device and day with implausible readings: rows whose PM2.5 exceeds
    their PM10, rows whose PM1.0 exceeds their PM2.5, out of all rows.

    Particles below 1 um are also below 2.5 um and 10 um, so a healthy sensor
    never reports these orderings; readings with a missing value are not judged.
    """
    pm25_over_pm10 = F.col("pms7003Measurement_pm25Atmo") > F.col("pms7003Measurement_pm100Atmo")
    pm1_over_pm25 = F.col("pms7003Measurement_pm10Atmo") > F.col("pms7003Measurement_pm25Atmo")
    return (
        silver.groupBy("name", "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(pm25_over_pm10, 1)).alias("pm25_above_pm10"),
            F.count(F.when(pm1_over_pm25, 1)).alias("pm1_above_pm25"),
        )
        .where((F.col("pm25_above_pm10") > 0) | (F.col("pm1_above_pm25") > 0))
    )


# Kilometres per degree of latitude (and of longitude at the equator).
KM_PER_DEGREE = 111.32


def location_moves(silver: DataFrame, min_km: float = 1.0) -> DataFrame:
    """Per device and day, how far apart its reported positions lie.

    ``spread_km`` is the diagonal of the box around the day's coordinates, on an
    equirectangular approximation at the box's middle latitude, in metres
    precision. Only device-days spreading more than ``min_km`` are returned. A
    coordinate of 0.0 means that the device had no position fix: such readings are
    counted in ``no_fix_readings`` and stay out of the box.
    """
    fix = (F.col("location_latitude") != 0) & (F.col("location_longitude") != 0)
    per_day = silver.groupBy("name", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("location_name").alias("sites"),
        F.count(F.when(~fix, 1)).alias("no_fix_readings"),
        F.min(F.when(fix, F.col("location_latitude"))).alias("lat_min"),
        F.max(F.when(fix, F.col("location_latitude"))).alias("lat_max"),
        F.min(F.when(fix, F.col("location_longitude"))).alias("lon_min"),
        F.max(F.when(fix, F.col("location_longitude"))).alias("lon_max"),
    )
    dy = (F.col("lat_max") - F.col("lat_min")) * F.lit(KM_PER_DEGREE)
    dx = (F.col("lon_max") - F.col("lon_min")) * F.lit(KM_PER_DEGREE) * F.cos(
        F.radians((F.col("lat_max") + F.col("lat_min")) / F.lit(2.0))
    )
    return (
        per_day.withColumn("spread_km", F.round(F.sqrt(dx * dx + dy * dy), 3))
        .where(F.col("spread_km") > F.lit(float(min_km)))
        .select("name", "date", "readings", "no_fix_readings", "sites", "lat_min", "lat_max", "lon_min", "lon_max", "spread_km")
    )
