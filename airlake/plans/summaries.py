"""Jobs over gold: the 24-hour summary family, dashboards, warnings and the
report payloads.

Each job scores the raw tables in ``root``, or reads the gold table stored in
``lake`` when that is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions.aqi import POLLUTANT_PRIORITY, warning_band
from airlake.functions.numbers import whole_mean
from airlake.operators import report, summary
from airlake.operators.summary import DEFAULT_AS_OF
from airlake.plans import layers
from airlake.schemas import GAS_FIELDS

# Accuracy of the approximate percentiles: rank error at most rows / accuracy.
PERCENTILE_ACCURACY = 1000
# Relative standard deviation of the approximate distinct count.
DISTINCT_RSD = 0.01


# The measurement behind each sub-index.
MEASURED_BY = {
    "pm25_index": "avg_pm2_5",
    "pm10_index": "avg_pm10_0",
    "no2_index": "nitrogen_dioxide",
    "ozone_index": "ozone",
    "so2_index": "sulphur_dioxide",
    "co_index": "carbon_monoxide",
}


def measured_indices(gold: DataFrame) -> DataFrame:
    """Gold with the sub-indices of missing measurements null instead of the cap."""
    return gold.withColumns({index: F.when(F.col(v).isNotNull(), F.col(index)) for index, v in MEASURED_BY.items()})


def gold_trailing_window(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """Gold rows of the 24 hours before ``as_of`` (bound included, no upper bound)."""
    return summary.trailing_window(layers.gold(spark, root, lake=lake), as_of).select(
        "location_name", "name", "hour_timestamp", "final_aqi", "aqi_health_category", "dominant_pollutant", "date"
    )


def pollutant_occurrences(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """Identical window rows counted by site, pollutant, hour, AQI and the six indices."""
    return summary.pollutant_occurrences(summary.trailing_window(layers.gold(spark, root, lake=lake), as_of))


def location_index_averages(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """Per site, the seven averages over identical-row groups, each group once."""
    return summary.location_averages(pollutant_occurrences(spark, root, as_of, lake))


def location_period(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """Per site, the first and last hour in the trailing window."""
    return summary.location_period(summary.trailing_window(layers.gold(spark, root, lake=lake), as_of))


def location_top_pollutant(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """Per site, the pollutant of the most frequent identical-row group."""
    return summary.top_pollutant(pollutant_occurrences(spark, root, as_of, lake))


def location_summary(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """The daily 24-hour summary per site; identical rows of one hour form one group."""
    return summary.location_summary(layers.gold(spark, root, lake=lake), as_of)


def location_summary_mode(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """Corrected summary: most frequent pollutant, its count and row-weighted averages."""
    return summary.location_summary_mode(layers.gold(spark, root, lake=lake), as_of)


def hourly_category_counts(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Device-hours per site, date and health category over all of gold."""
    return category_counts(layers.gold(spark, root, lake=lake))


def category_counts(gold: DataFrame) -> DataFrame:
    """Gold rows per site, date and health category."""
    return gold.groupBy("location_name", "date", "aqi_health_category").agg(F.count(F.lit(1)).alias("device_hours"))


def daily_location_aqi(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Per site and date: exact mean and worst final AQI, device-hours and devices."""
    return daily_aqi(layers.gold(spark, root, lake=lake))


def daily_aqi(gold: DataFrame) -> DataFrame:
    """Mean and worst final AQI of gold rows per site and date."""
    return gold.groupBy("location_name", "date").agg(
        whole_mean(F.sum("final_aqi"), F.count("final_aqi")).alias("avg_final_aqi"),
        F.max("final_aqi").alias("max_final_aqi"),
        F.count(F.lit(1)).alias("device_hours"),
        F.countDistinct("name").alias("devices"),
    )


def aqi_percentiles_approx(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Approximate median and 95th percentile of hourly final AQI per site.

    ``percentile_approx`` keeps a mergeable sketch per site, so the aggregate is
    partial before the shuffle and a busy site costs no more than a quiet one.
    """
    q = F.percentile_approx("final_aqi", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        layers.gold(spark, root, lake=lake)
        .groupBy("location_name")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("location_name", "rows", F.col("q")[0].alias("p50_final_aqi"), F.col("q")[1].alias("p95_final_aqi"))
    )


def distinct_devices_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per site and day (HyperLogLog++), exact row count."""
    return (
        layers.silver_sensor(spark, root)
        .groupBy("location_name", "date")
        .agg(
            F.approx_count_distinct("name", DISTINCT_RSD).alias("devices_approx"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def hourly_threshold_warnings(
    spark: SparkSession, root: str, threshold: float = 50, lake: str | None = None
) -> DataFrame:
    """Every gold device-hour and pollutant whose sub-index is above ``threshold``."""
    return threshold_warnings(layers.gold(spark, root, lake=lake), threshold)


def threshold_warnings(gold: DataFrame, threshold: float = 50) -> DataFrame:
    """Sub-indices of gold rows above ``threshold``, each with its band."""
    stacked = gold.select(
        "location_name",
        "name",
        "hour_timestamp",
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(c).alias("index_value")) for p, c in POLLUTANT_PRIORITY])
        ).alias("s"),
    ).select("location_name", "name", "hour_timestamp", "s.pollutant", "s.index_value")
    return stacked.where(F.col("index_value") > F.lit(float(threshold))).withColumn(
        "band", warning_band("index_value")
    )


def report_warnings(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, threshold: float = 50, lake: str | None = None
) -> DataFrame:
    """Each site and measure whose 24-hour average is above ``threshold``."""
    return report.report_warnings(location_summary(spark, root, as_of, lake), threshold)


def report_payload(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """The summary as one JSON array of string-valued objects, with its size."""
    return report.report_payload(location_summary(spark, root, as_of, lake))


def report_payload_by_location(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, lake: str | None = None
) -> DataFrame:
    """One single-object JSON payload per site, so reports can be built in parallel."""
    return report.report_payload_by_location(location_summary(spark, root, as_of, lake))


def report_render(
    spark: SparkSession, root: str, as_of: dt.datetime | str = DEFAULT_AS_OF, threshold: float = 50, lake: str | None = None
) -> DataFrame:
    """One templated four-section report per site."""
    return report.render_report(location_summary(spark, root, as_of, lake), threshold)


def site_hour_of_day_profile(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Per site and UTC hour of day: device-hours, exact mean and worst final AQI."""
    return (
        layers.gold(spark, root, lake=lake)
        .groupBy("location_name", F.hour("hour_timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("device_hours"),
            whole_mean(F.sum("final_aqi"), F.count("final_aqi")).alias("avg_final_aqi"),
            F.max("final_aqi").alias("max_final_aqi"),
        )
    )


def gold_coverage_gaps(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Upload outages: runs of hours without a gold row between two hours that a site
    has, across midnight and over whole days.

    One row per run with its first and last missing hour. The window sees one row per
    site and hour, whatever the number of devices and readings.
    """
    hours = layers.gold(spark, root, lake=lake).select("location_name", "hour_timestamp").distinct()
    following = F.lead("hour_timestamp").over(Window.partitionBy("location_name").orderBy("hour_timestamp"))
    step = (F.unix_micros("following") - F.unix_micros("hour_timestamp")) / F.lit(3_600_000_000)
    return (
        hours.withColumn("following", following)
        .withColumn("hours_missing", step.cast("long") - 1)
        .where(F.col("hours_missing") > 0)
        .select(
            "location_name",
            (F.col("hour_timestamp") + F.expr("INTERVAL 1 HOUR")).alias("first_missing_hour"),
            (F.col("following") - F.expr("INTERVAL 1 HOUR")).alias("last_missing_hour"),
            "hours_missing",
        )
    )


def site_daily_exceedance_hours(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Per site and day: hours with gold rows, hours without any gas reading, and hours
    whose worst measured sub-index exceeded 50, 100 and 150 (the upper bounds of Good,
    Moderate and Unhealthy for Sensitive Groups).

    A missing measurement exceeds nothing. The worst value per site-hour is a partial
    aggregate first, so a busy site is combined map-side before the per-day counts.
    """
    gold = measured_indices(layers.gold(spark, root, lake=lake))
    gases = F.coalesce(*[F.col(c) for c in GAS_FIELDS])
    per_hour = gold.groupBy("location_name", "date", "hour_timestamp").agg(
        F.max(F.greatest(*MEASURED_BY)).alias("worst"), F.count(gases).alias("with_gas")
    )
    return per_hour.groupBy("location_name", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("with_gas") == 0, 1)).alias("hours_without_gas"),
        F.count(F.when(F.col("worst") > 50, 1)).alias("hours_above_50"),
        F.count(F.when(F.col("worst") > 100, 1)).alias("hours_above_100"),
        F.count(F.when(F.col("worst") > 150, 1)).alias("hours_above_150"),
    )


def site_pollutant_trend(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Per site, pollutant and date, the exact mean sub-index and its change from the
    calendar day before, for trend alerts.

    Only measured values count, so an hour without gas data raises no alert. Without a
    value on the day before there is no change; an older day does not stand in.
    """
    pairs = [F.struct(F.lit(p).alias("pollutant"), F.col(c).alias("value")) for p, c in POLLUTANT_PRIORITY]
    daily = (
        measured_indices(layers.gold(spark, root, lake=lake))
        .select("location_name", "date", F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull())
        .groupBy("location_name", "pollutant", "date")
        .agg(whole_mean(F.sum("value"), F.count("value")).alias("mean_index"), F.count("value").alias("device_hours"))
    )
    days = Window.partitionBy("location_name", "pollutant").orderBy("date")
    day_before = F.lag("date").over(days) == F.date_sub("date", 1)
    return daily.withColumn("previous_mean_index", F.when(day_before, F.lag("mean_index").over(days))).select(
        "location_name",
        "pollutant",
        "date",
        "mean_index",
        "previous_mean_index",
        F.round(F.col("mean_index") - F.col("previous_mean_index"), 2).alias("change"),
        "device_hours",
    )
