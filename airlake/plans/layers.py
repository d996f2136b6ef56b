"""Lazy silver and gold layers derived from the raw tables.

The raw tables hold what the lake receives: ``sensor_readings`` (one row per
CSV data line, values as raw text already mapped to columns by each file's
header), ``sensor_files`` (one row per uploaded file) and ``gas_snapshots``
(one row per stored gas JSON). These functions give the silver and gold rows a
full run over all of them produces, without writing anything; the jobs in
:mod:`airlake.plans.lake` write and register the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.operators.gold import build_gold, hourly_means, one_reading_per_hour
from airlake.operators.silver import gas_to_silver, normalize_gas, sensor_to_silver
from airlake.schemas import GOLD
from airlake.session import read_table, spread, use_utc
from airlake.sources.lake import read_layer


def sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw sensor lines, the largest table; see :func:`airlake.session.spread`."""
    return spread(read_table(use_utc(spark), root, "sensor_readings"))


def sensor_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "sensor_files")


def gas_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "gas_snapshots")


def silver_sensor(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver sensor rows of all readings; ``keep=("file_id",)`` keeps lineage."""
    return sensor_to_silver(sensor_readings(spark, root), keep)


def silver_gas(spark: SparkSession, root: str) -> DataFrame:
    return gas_to_silver(gas_snapshots(spark, root))


def hourly(spark: SparkSession, root: str) -> DataFrame:
    return hourly_means(silver_sensor(spark, root))


def gas_hours(spark: SparkSession, root: str) -> DataFrame:
    """One gas reading per hour. Full repeats cannot change the per-hour pick,
    so the normalized rows feed it directly and the ``distinct`` shuffle of
    silver is skipped."""
    return one_reading_per_hour(normalize_gas(gas_snapshots(spark, root)))


def gold(spark: SparkSession, root: str, missing: str = "cap", lake: str | None = None) -> DataFrame:
    """Gold rows of a full run; see :func:`gas_hours` for the gas side.

    With ``lake``, the gold table stored there is read instead, so date filters prune
    its partitions and no raw text is parsed.
    """
    if lake:
        return read_layer(use_utc(spark), f"{lake}/gold_aqi", GOLD)
    return build_gold(silver_sensor(spark, root), normalize_gas(gas_snapshots(spark, root)), missing=missing)
