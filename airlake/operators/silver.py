"""Bronze to silver: typing, time keys and the completeness rule.

Sensor readings are kept with all their repeats (identical lines weight the
hourly means, as the devices send them). Gas snapshots are normalized and full
repeats removed. Neither step shuffles except the gas ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from airlake.functions.numbers import empty_as_null, parse_decimal, parse_whole
from airlake.functions.times import nanos_to_timestamp, parse_minute_timestamp, utc_date
from airlake.schemas import (
    GAS_FIELDS,
    REQUIRED_SENSOR_FIELDS,
    SENSOR_FIELDS,
    SILVER_GAS,
    SILVER_SENSOR,
)

SILVER_SENSOR_COLUMNS = [f.name for f in SILVER_SENSOR.fields]
SILVER_GAS_COLUMNS = [f.name for f in SILVER_GAS.fields]


def _typed_field(df: DataFrame, name: str, dtype) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(dtype)
    raw = F.col(name)
    if isinstance(dtype, LongType):
        return parse_whole(raw)
    if isinstance(dtype, StringType):
        return empty_as_null(raw)
    return parse_decimal(raw)


def conform_sensor(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the eleven bronze sensor fields by name.

    A field missing from ``bronze`` becomes a typed null; extra columns are
    dropped except those named in ``keep`` (lineage such as ``file_id``), which
    lead the output. Nothing is filtered.
    """
    typed = [_typed_field(bronze, n, t).alias(n) for n, t in SENSOR_FIELDS]
    kept = [F.col(k) for k in keep if k in bronze.columns]
    return bronze.select(*kept, *typed)


def with_reading_time(typed: DataFrame) -> DataFrame:
    """Add ``reading_time`` (nanoseconds divided by 1000, rounded down) and its UTC ``date``."""
    return typed.withColumn("reading_time", nanos_to_timestamp("time_nano")).withColumn(
        "date", utc_date("reading_time")
    )


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows lacking any required field; NaN coordinates count as missing."""
    return df.dropna(subset=required or REQUIRED_SENSOR_FIELDS)


def sensor_to_silver(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw sensor lines into silver rows (repeats kept, weather dropped)."""
    typed = with_reading_time(conform_sensor(bronze, keep))
    return drop_incomplete(typed).select(*keep, *SILVER_SENSOR_COLUMNS)


def rejection_reason() -> Column:
    """First required field whose typed value is null, or null for a kept row."""
    expr = None
    for name in REQUIRED_SENSOR_FIELDS:
        cond = F.col(name).isNull() | F.isnan(name) if name.startswith("location_l") else F.col(name).isNull()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def rejected_sensor_rows(bronze: DataFrame) -> DataFrame:
    """Raw lines that silver drops, with the first failing field.

    ``bronze`` carries ``file_id`` and the raw fields; the raw time and device
    name are returned as sent.
    """
    raw_time = F.col("time_nano") if "time_nano" in bronze.columns else F.lit(None).cast("string")
    raw_name = F.col("name") if "name" in bronze.columns else F.lit(None).cast("string")
    staged = bronze.select(
        "file_id",
        raw_time.alias("raw_time_nano"),
        raw_name.alias("raw_name"),
        *[_typed_field(bronze, n, t).alias(n) for n, t in SENSOR_FIELDS if n in REQUIRED_SENSOR_FIELDS],
    )
    return (
        staged.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("file_id", "raw_time_nano", "raw_name", "reason")
    )


def normalize_gas(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type a gas snapshot: doubles, model time parsed to the minute, UTC date.

    Nothing is filtered; the ingest time and object key are dropped, and the
    columns named in ``keep`` follow the typed ones.
    """
    ts = parse_minute_timestamp("time")
    return bronze.select(
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        *[F.col(g).cast("double").alias(g) for g in GAS_FIELDS],
        ts.alias("timestamp"),
        *keep,
    ).withColumn("date", utc_date("timestamp")).select(*SILVER_GAS_COLUMNS, *keep)


def distinct_readings(df: DataFrame) -> DataFrame:
    """Remove full-row repeats (nulls equal to nulls)."""
    return df.distinct()


def gas_to_silver(bronze: DataFrame) -> DataFrame:
    """Normalized, de-duplicated gas readings in silver column order."""
    return distinct_readings(normalize_gas(bronze)).select(*SILVER_GAS_COLUMNS)
