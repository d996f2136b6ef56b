"""Silver to gold: hourly particle means, one gas reading per hour, the hourly
join and the AQI scores.

Plan shape: the particle means are one hash aggregate (partial, then final)
keyed by site, device and hour, so a device that sends a large share of all
readings is combined map-side before the shuffle. The gas side collapses to at
most one row per hour, a few thousand rows a year; the left join on the hour
lets adaptive execution broadcast it once its real size is known, and falls
back to a sort-merge join if it is ever larger than the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.aqi import score_indices
from airlake.functions.numbers import exact_mean
from airlake.functions.times import hour_start, utc_date
from airlake.schemas import GAS_FIELDS, GOLD_COLUMNS, PM1, PM10, PM25

MEAN_COLUMNS = ["avg_pm1_0", "avg_pm2_5", "avg_pm10_0"]
HOUR_KEY = ["location_name", "name", "hour_timestamp"]


def only_dates(df: DataFrame, dates: Iterable[dt.date] | DataFrame | None) -> DataFrame:
    """Keep rows whose ``date`` is one of ``dates`` (a list or a one-column DataFrame)."""
    if dates is None:
        return df
    if isinstance(dates, DataFrame):
        return df.join(dates.select("date").distinct(), "date", "left_semi")
    return df.where(F.col("date").isin(list(dates)))


def hourly_means(silver_sensor: DataFrame, **more: Column) -> DataFrame:
    """Exact two-place means of PM1.0, PM2.5 and PM10 per site, device and UTC hour.

    ``more`` names further aggregates to take along in the same pass.
    """
    return (
        silver_sensor.withColumn("hour_timestamp", hour_start("reading_time"))
        .groupBy(*HOUR_KEY)
        .agg(
            exact_mean(PM1).alias("avg_pm1_0"),
            exact_mean(PM25).alias("avg_pm2_5"),
            exact_mean(PM10).alias("avg_pm10_0"),
            *[value.alias(name) for name, value in more.items()],
        )
        .withColumn("date", utc_date("hour_timestamp"))
        .select(*HOUR_KEY, "date", *MEAN_COLUMNS, *more)
    )


def one_reading_per_hour(silver_gas: DataFrame) -> DataFrame:
    """The gas reading gold uses for each UTC hour.

    The newest timestamp wins; ties go to the larger CO, then NO2, O3 and SO2,
    nulls losing. A ``max`` over a struct does this as a mergeable aggregate, so
    the choice needs no sort and does not depend on row order.
    """
    order = ["carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide"]
    best = F.max(F.struct(F.col("timestamp").alias("ts"), *[F.col(c).alias(c) for c in order]))
    return (
        silver_gas.where(F.col("timestamp").isNotNull())
        .withColumn("hour_timestamp", hour_start("timestamp"))
        .groupBy("hour_timestamp")
        .agg(best.alias("pick"))
        .select(
            "hour_timestamp",
            utc_date("hour_timestamp").alias("date"),
            *[F.col(f"pick.{c}").alias(c) for c in ["carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide"]],
        )
    )


def enrich_hourly(means: DataFrame, gas_hours: DataFrame) -> DataFrame:
    """Attach the hour's gas reading to every sensor hour (left join on the hour).

    Location plays no part in the match, so every sensor of an hour gets the
    same gas values; hours without gas keep null gases.
    """
    gas = gas_hours.select("hour_timestamp", *GAS_FIELDS)
    return means.join(gas, "hour_timestamp", "left").select(
        *HOUR_KEY, "date", *MEAN_COLUMNS, "carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide"
    )


def build_gold(
    silver_sensor: DataFrame,
    silver_gas: DataFrame,
    dates: Iterable[dt.date] | DataFrame | None = None,
    missing: str = "cap",
) -> DataFrame:
    """Hourly gold AQI rows from silver; ``dates`` limits the rebuild to those dates.

    A date's gold rows depend only on that date's silver rows of both feeds, so
    a partial rebuild gives the same rows as a full one.
    """
    sensor = only_dates(silver_sensor, dates)
    gas = only_dates(silver_gas, dates)
    enriched = enrich_hourly(hourly_means(sensor), one_reading_per_hour(gas))
    return score_indices(enriched, missing).select(*GOLD_COLUMNS)
