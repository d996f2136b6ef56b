"""Jobs over the hourly layers: means, gas per hour, the join, sub-indices,
labels and the latest-value lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import aqi
from airlake.operators import summary
from airlake.operators.gold import enrich_hourly
from airlake.plans import layers
from airlake.sources.lake import partition_dates


def hourly_particle_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM1.0, PM2.5 and PM10 per site, device and UTC hour, exact to 2 places."""
    return layers.hourly(spark, root)


def gas_reading_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The one gas reading per UTC hour that gold joins to the sensor hours."""
    return layers.gas_hours(spark, root)


def hourly_gas_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor hour with the gas reading of the same hour (location ignored)."""
    return enrich_hourly(layers.hourly(spark, root), layers.gas_hours(spark, root))


def gas_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sensor hours without any gas reading, with the number of sensor rows in each.

    These are the hours gold scores at the worst value.
    """
    hours = layers.hourly(spark, root).groupBy("hour_timestamp").agg(F.count(F.lit(1)).alias("sensor_hours"))
    gas = layers.gas_hours(spark, root).select("hour_timestamp")
    return hours.join(gas, "hour_timestamp", "left_anti")


def _particle_index(spark, root, mean_col, index_col, fn):
    return layers.hourly(spark, root).select(
        "location_name", "name", "hour_timestamp", mean_col, fn(mean_col).alias(index_col)
    )


def _gas_index(spark, root, gas_col, index_col, fn):
    return layers.gas_hours(spark, root).select("hour_timestamp", gas_col, fn(gas_col).alias(index_col))


def pm25_sub_index(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 sub-index of each sensor hour."""
    return _particle_index(spark, root, "avg_pm2_5", "pm25_index", aqi.pm25_index)


def pm10_sub_index(spark: SparkSession, root: str) -> DataFrame:
    """PM10 sub-index of each sensor hour."""
    return _particle_index(spark, root, "avg_pm10_0", "pm10_index", aqi.pm10_index)


def no2_sub_index(spark: SparkSession, root: str) -> DataFrame:
    """NO2 sub-index of each gas hour."""
    return _gas_index(spark, root, "nitrogen_dioxide", "no2_index", aqi.no2_index)


def ozone_sub_index(spark: SparkSession, root: str) -> DataFrame:
    """O3 sub-index of each gas hour."""
    return _gas_index(spark, root, "ozone", "ozone_index", aqi.ozone_index)


def co_sub_index(spark: SparkSession, root: str) -> DataFrame:
    """CO sub-index of each gas hour."""
    return _gas_index(spark, root, "carbon_monoxide", "co_index", aqi.co_index)


def so2_sub_index(spark: SparkSession, root: str) -> DataFrame:
    """SO2 sub-index of each gas hour."""
    return _gas_index(spark, root, "sulphur_dioxide", "so2_index", aqi.so2_index)


def gas_unit_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Each gas hour in the units the scales use: CO in mg/m3, the rest in ppb."""
    return layers.gas_hours(spark, root).select("hour_timestamp", *[v.alias(k) for k, v in aqi.convert_units().items()])


def aqi_final_category_dominant(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Gold hours counted by final AQI, health category and dominant pollutant."""
    return (
        layers.gold(spark, root, lake=lake)
        .groupBy("final_aqi", "aqi_health_category", "dominant_pollutant")
        .agg(F.count(F.lit(1)).alias("hours"))
    )


def gold_missing_as_null(spark: SparkSession, root: str) -> DataFrame:
    """Gold scored with missing concentrations giving no sub-index."""
    return layers.gold(spark, root, missing="null").select(
        "location_name",
        "name",
        "hour_timestamp",
        "pm25_index",
        "pm10_index",
        "no2_index",
        "so2_index",
        "ozone_index",
        "co_index",
        "final_aqi",
        "aqi_health_category",
        "dominant_pollutant",
        "date",
    )


def latest_aqi(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """'What is the air like now': the newest gold row's AQI, category and pollutant.

    Of stored gold only the newest date that has rows is read.
    """
    gold = layers.gold(spark, root, lake=lake)
    for date in partition_dates(spark, f"{lake}/gold_aqi") if lake else []:
        newest = gold.where(F.col("date") == F.lit(date))
        if not newest.isEmpty():
            return summary.latest_aqi(newest)
    return summary.latest_aqi(gold)


def latest_gases(spark: SparkSession, root: str) -> DataFrame:
    """'Current gas levels': the four gases of the newest silver gas reading."""
    return summary.latest_gases(layers.silver_gas(spark, root))


def latest_aqi_per_location(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Current AQI per site: each site's newest gold hour."""
    return summary.latest_aqi_per_location(layers.gold(spark, root, lake=lake))
