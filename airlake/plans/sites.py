"""Jobs that follow sites and devices over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airlake.operators import nearest, sites
from airlake.operators.summary import as_instant
from airlake.plans import layers

DEFAULT_SPLIT = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)


def gold_nearest_gas(spark: SparkSession, root: str) -> DataFrame:
    """Gold in which each device is scored with the gas reading nearest to it."""
    return nearest.nearest_gas_gold(layers.silver_sensor(spark, root), layers.silver_gas(spark, root))


def site_pollution_episodes(spark: SparkSession, root: str, threshold: float = 100) -> DataFrame:
    """Each site's unbroken spells of unhealthy air, with length, peak and main pollutant."""
    return sites.pollution_episodes(layers.gold(spark, root, missing="null"), threshold)


def site_daily_averaged_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Daily AQI per site with each pollutant averaged over its customary period."""
    return sites.daily_averaged_aqi(layers.silver_sensor(spark, root), layers.gas_hours(spark, root))


def device_peer_deviation(spark: SparkSession, root: str) -> DataFrame:
    """How far each device's PM2.5 lies from that of the other devices at its site."""
    return sites.peer_deviations(layers.silver_sensor(spark, root))


def site_pm25_forecast(
    spark: SparkSession, root: str, split: dt.datetime | str = DEFAULT_SPLIT, horizon: int = 168
) -> DataFrame:
    """Hourly PM2.5 forecast of each site from ``split`` on, beside what was measured."""
    return sites.pm25_forecast(layers.silver_sensor(spark, root), as_instant(split), horizon)
