"""The 24-hour location summary and the latest-value lookups.

Everything per site is a hash aggregate with partial aggregation: the top
group of a site is a ``max`` over a struct and the per-site averages are exact
integer sums, so a site holding a large share of the rows never lands whole in
one task, and the result never depends on row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.aqi import pollutant_rank
from airlake.functions.numbers import whole_mean
from airlake.schemas import SUMMARY_COLUMNS

DEFAULT_AS_OF = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)

OCCURRENCE_KEY = [
    "location_name",
    "dominant_pollutant",
    "final_aqi",
    "hour_timestamp",
    "pm25_index",
    "pm10_index",
    "no2_index",
    "so2_index",
    "ozone_index",
    "co_index",
]
# Summary average name for each averaged gold column, in summary order.
AVERAGED = [
    ("final_aqi", "avg_final_aqi"),
    ("pm25_index", "avg_pm25_index"),
    ("pm10_index", "avg_pm10_index"),
    ("no2_index", "avg_no2_index"),
    ("so2_index", "avg_so2_index"),
    ("ozone_index", "avg_ozone_index"),
    ("co_index", "avg_co_index"),
]


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware instant; naive values and ``...Z`` text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def trailing_window(gold: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Gold rows with ``hour_timestamp >= as_of - hours``; bound included, no upper bound.

    A ``date`` bound derived from the same instant lets the scan skip whole
    date partitions; the timestamp filter alone would not prune them.
    """
    start = as_instant(as_of) - dt.timedelta(hours=hours)
    start_date = start.astimezone(dt.timezone.utc).date()
    return gold.where((F.col("date") >= F.lit(start_date)) & (F.col("hour_timestamp") >= F.lit(start)))


def pollutant_occurrences(window: DataFrame) -> DataFrame:
    """Count identical rows by site, pollutant, hour, AQI and all six indices."""
    return window.groupBy(*OCCURRENCE_KEY).agg(F.count(F.lit(1)).alias("occurrence_count"))


def _average_parts():
    """Sums and counts of the seven averaged columns, all whole numbers."""
    parts = []
    for col, name in AVERAGED:
        parts += [F.sum(col).alias(f"{name}__sum"), F.count(col).alias(f"{name}__n")]
    return parts


def _finish_averages():
    return {name: whole_mean(f"{name}__sum", f"{name}__n") for _, name in AVERAGED}


def location_averages(occurrences: DataFrame) -> DataFrame:
    """Per site, the seven averages over its groups, each group counted once."""
    return (
        occurrences.groupBy("location_name")
        .agg(*_average_parts())
        .withColumns(_finish_averages())
        .select("location_name", *[n for _, n in AVERAGED])
    )


def location_period(window: DataFrame) -> DataFrame:
    """Per site, the first and last hour present in the window."""
    return window.groupBy("location_name").agg(
        F.min("hour_timestamp").alias("start_date"), F.max("hour_timestamp").alias("end_date")
    )


def _top_pick(count_col: str):
    """Struct whose ``max`` is the largest count, ties to the higher-priority pollutant."""
    return F.struct(
        F.col(count_col).alias("n"),
        (-pollutant_rank("dominant_pollutant")).alias("priority"),
        F.col("dominant_pollutant").alias("pollutant"),
    )


def top_pollutant(occurrences: DataFrame) -> DataFrame:
    """Per site, the pollutant of its most frequent group; ties by pollutant priority."""
    return (
        occurrences.groupBy("location_name")
        .agg(F.max(_top_pick("occurrence_count")).alias("top"))
        .select(
            "location_name",
            F.col("top.pollutant").alias("dominant_pollutant"),
            F.col("top.n").alias("occurrence_count"),
        )
    )


def location_summary(gold: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """One row per site of the trailing window: averages over identical-row groups,
    the period covered and the pollutant of the most frequent group."""
    occ = pollutant_occurrences(trailing_window(gold, as_of, hours))
    return (
        occ.groupBy("location_name")
        .agg(
            *_average_parts(),
            F.min("hour_timestamp").alias("start_date"),
            F.max("hour_timestamp").alias("end_date"),
            F.max(_top_pick("occurrence_count")).alias("top"),
        )
        .withColumns(_finish_averages())
        .withColumn("dominant_pollutant", F.col("top.pollutant"))
        .select(*SUMMARY_COLUMNS)
    )


def location_summary_mode(gold: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Corrected summary: row-weighted averages and the truly most frequent pollutant.

    Two aggregates: per site and pollutant (row counts and partial sums), then
    per site, which merges those partial sums and picks the top pollutant.
    """
    window = trailing_window(gold, as_of, hours)
    per_pollutant = window.groupBy("location_name", "dominant_pollutant").agg(
        F.count(F.lit(1)).alias("rows"),
        *_average_parts(),
        F.min("hour_timestamp").alias("first_hour"),
        F.max("hour_timestamp").alias("last_hour"),
    )
    merged = [F.sum(f"{n}__sum").alias(f"{n}__sum") for _, n in AVERAGED] + [
        F.sum(f"{n}__n").alias(f"{n}__n") for _, n in AVERAGED
    ]
    return (
        per_pollutant.groupBy("location_name")
        .agg(
            *merged,
            F.min("first_hour").alias("start_date"),
            F.max("last_hour").alias("end_date"),
            F.max(_top_pick("rows")).alias("top"),
        )
        .withColumns(_finish_averages())
        .select(
            "location_name",
            "avg_final_aqi",
            F.col("top.pollutant").alias("dominant_pollutant"),
            F.col("top.n").alias("occurrence_count"),
            "start_date",
            "end_date",
            *[n for _, n in AVERAGED[1:]],
        )
    )


def latest_aqi(gold: DataFrame) -> DataFrame:
    """The newest gold row: latest date, then hour; ties to the smallest site, then device."""
    return gold.orderBy(
        F.col("date").desc_nulls_last(),
        F.col("hour_timestamp").desc_nulls_last(),
        F.col("location_name").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ).select(
        "location_name", "name", "hour_timestamp", "final_aqi", "aqi_health_category", "dominant_pollutant"
    ).limit(1)


def latest_gases(silver_gas: DataFrame) -> DataFrame:
    """The newest silver gas reading; ties to larger CO, NO2, O3, SO2 (nulls last),
    then smaller latitude and longitude."""
    return (
        silver_gas.where(F.col("timestamp").isNotNull())
        .orderBy(
            F.col("timestamp").desc(),
            F.col("carbon_monoxide").desc_nulls_last(),
            F.col("nitrogen_dioxide").desc_nulls_last(),
            F.col("ozone").desc_nulls_last(),
            F.col("sulphur_dioxide").desc_nulls_last(),
            F.col("latitude").asc_nulls_last(),
            F.col("longitude").asc_nulls_last(),
        )
        .select("timestamp", "carbon_monoxide", "ozone", "sulphur_dioxide", "nitrogen_dioxide")
        .limit(1)
    )


def latest_aqi_per_location(gold: DataFrame) -> DataFrame:
    """Per site, its newest gold hour; ties to the smallest device name.

    ``min`` over a struct led by the negated hour picks the latest hour, then
    the smallest name, as a mergeable aggregate.
    """
    pick = F.struct(
        (-F.unix_micros("hour_timestamp")).alias("neg_hour"),
        F.col("name").alias("name"),
        F.col("hour_timestamp").alias("hour_timestamp"),
        F.col("final_aqi").alias("final_aqi"),
        F.col("aqi_health_category").alias("aqi_health_category"),
        F.col("dominant_pollutant").alias("dominant_pollutant"),
    )
    return gold.groupBy("location_name").agg(F.min(pick).alias("p")).select(
        "location_name",
        *[F.col(f"p.{c}").alias(c) for c in ["name", "hour_timestamp", "final_aqi", "aqi_health_category", "dominant_pollutant"]],
    )


__all__ = [
    "AVERAGED",
    "DEFAULT_AS_OF",
    "as_instant",
    "latest_aqi",
    "latest_aqi_per_location",
    "latest_gases",
    "location_averages",
    "location_period",
    "location_summary",
    "location_summary_mode",
    "pollutant_occurrences",
    "top_pollutant",
    "trailing_window",
]
