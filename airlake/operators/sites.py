"""What happens at a site over hours and days: spells of unhealthy air, daily averages
over customary periods, devices that differ from their neighbours, and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.aqi import POLLUTANT_LABELS, score_indices
from airlake.functions.numbers import exact_sum, merged_sum, rounded_mean, steady_mean, whole_mean
from airlake.functions.times import hour_start, utc_date
from airlake.operators.quality import canonical_site_name
from airlake.schemas import PM10, PM25

OVERFLOW = 65535  # what a particle sensor reports when it cannot measure
WINDOW_HOURS, LEAST_HOURS = 8, 6  # ozone and CO are averaged over 8 hours, at least 6 of them with a value
OWN_DAYS = 10  # days of readings after which a site's own daily course counts as much as the common one


def half_up(value: Column) -> Column:
    """A mean of exact parts, rounded half up to 2 places; the first rounding undoes the error of doubles."""
    return F.round(F.round(value, 9), 2)


def pollution_episodes(gold: DataFrame, threshold: float = 100) -> DataFrame:
    """Unbroken runs of hours in which a site's mean AQI is above ``threshold``.

    ``gold`` holds null for what was not measured, so missing gas data makes no episode. The
    window sees one row per site and hour, whatever the number of devices.
    """
    shares = {f"n{i}": F.count_if(F.col("dominant_pollutant") == p) for i, p in enumerate(POLLUTANT_LABELS)}
    hours = gold.where("final_aqi IS NOT NULL").groupBy("location_name", "hour_timestamp").agg(
        F.sum("final_aqi").alias("total"), F.count("*").alias("rows"), *[n.alias(name) for name, n in shares.items()]
    )
    hours = hours.where(F.col("total") > F.lit(float(threshold)) * F.col("rows"))
    number = F.unix_seconds("hour_timestamp") / 3600
    hours = hours.withColumn("run", number - F.row_number().over(Window.partitionBy("location_name").orderBy("hour_timestamp")))
    value = F.col("total") / F.col("rows")
    peak = F.min(F.struct((-value).alias("low"), "hour_timestamp", "total", "rows"))
    found = hours.groupBy("location_name", "run").agg(
        F.min("hour_timestamp").alias("start_hour"), F.max("hour_timestamp").alias("end_hour"), F.count("*").alias("hours"),
        peak.alias("peak"), *[F.sum(name).alias(name) for name in shares],
    )
    ranked = F.array(*[F.struct(F.col(f"n{i}").alias("n"), F.lit(-i).alias("rank"), F.lit(p).alias("name")) for i, p in enumerate(POLLUTANT_LABELS)])
    return found.select(
        "location_name", "start_hour", "end_hour", "hours", whole_mean("peak.total", "peak.rows").alias("peak_aqi"),
        F.col("peak.hour_timestamp").alias("peak_hour"), F.array_max(ranked)["name"].alias("dominant_pollutant"),
    )


def longest_mean(hours: Column) -> Column:
    """Largest mean of a day's hourly values (an array of 24) over windows of 8 hours with enough values."""
    windows = F.transform(F.sequence(F.lit(1), F.lit(25 - WINDOW_HOURS)), lambda i: F.filter(F.slice(hours, i, WINDOW_HOURS), lambda v: v.isNotNull()))
    full = F.filter(windows, lambda w: F.size(w) >= LEAST_HOURS)
    return F.array_max(F.transform(full, lambda w: F.aggregate(w, F.lit(0.0), lambda a, v: a + v) / F.size(w)))


def daily_averaged_aqi(silver_sensor: DataFrame, gas_hours: DataFrame) -> DataFrame:
    """AQI per site and day with particles averaged over 24 hours, ozone and CO over the worst 8, NO2 and SO2 over the worst one.

    ``gas_hours`` has one reading per hour, which all sites share. Impossible particle values
    (negative, or the sensor's overflow) do not count; a pollutant without values scores nothing.
    """
    real = lambda c: F.when((F.col(c) >= 0) & (F.col(c) < OVERFLOW), F.col(c))
    per_hour = silver_sensor.groupBy("location_name", hour_start("reading_time").alias("hour_timestamp")).agg(
        steady_mean(real(PM25)).alias("pm25"), steady_mean(real(PM10)).alias("pm10")
    )
    days = per_hour.groupBy("location_name", utc_date("hour_timestamp").alias("date")).agg(
        half_up(F.avg("pm25")).alias("pm25_24h"), half_up(F.avg("pm10")).alias("pm10_24h")
    )
    by_hour = lambda c: F.array(*[F.max(F.when(F.hour("hour_timestamp") == h, F.col(c))) for h in range(24)])
    gas = gas_hours.groupBy("date").agg(
        half_up(F.max("nitrogen_dioxide")).alias("no2_1h"), half_up(F.max("sulphur_dioxide")).alias("so2_1h"),
        by_hour("ozone").alias("ozone"), by_hour("carbon_monoxide").alias("co"),
    ).select("date", "no2_1h", "so2_1h", half_up(longest_mean(F.col("ozone"))).alias("ozone_8h"), half_up(longest_mean(F.col("co"))).alias("co_8h"))
    measured = {"avg_pm2_5": "pm25_24h", "avg_pm10_0": "pm10_24h", "nitrogen_dioxide": "no2_1h", "sulphur_dioxide": "so2_1h",
                "ozone": "ozone_8h", "carbon_monoxide": "co_8h"}
    scored = score_indices(days.join(gas, "date", "left").withColumns({c: F.col(v) for c, v in measured.items()}), "null")
    return scored.select("location_name", "date", *measured.values(), "final_aqi", "aqi_health_category", "dominant_pollutant")


def with_site(rows: DataFrame) -> DataFrame:
    """``rows`` with ``site``, the one name of all spellings of a ``location_name``; each spelling is looked at once."""
    names = rows.select("location_name").distinct().select(F.col("location_name").alias("spelling"), canonical_site_name("location_name").alias("site"))
    return rows.join(names, F.col("location_name") == F.col("spelling")).drop("spelling")


def peer_deviations(silver_sensor: DataFrame) -> DataFrame:
    """How far each device's hourly PM2.5 lies from the median of the other devices at its site.

    Devices are ranked within a site and hour. Whichever device is left out, the median of
    the others is among three values in the middle, so no pairs are made. All steps count
    in half hundredths, which keeps the medians exact.
    """
    hours = silver_sensor.where(F.col(PM25).isNotNull()).groupBy("location_name", "name", hour_start("reading_time").alias("hour_timestamp"))
    hours = with_site(hours.agg(exact_sum(PM25).alias("total"), F.count("*").alias("n")))
    hours = hours.groupBy("site", "name", "hour_timestamp").agg(merged_sum("total").alias("total"), F.sum("n").alias("n"))
    hours = hours.withColumn("value", F.round(rounded_mean("total", "n") * 100).cast("long"))
    group = Window.partitionBy("site", "hour_timestamp")
    hours = hours.withColumn("place", F.row_number().over(group.orderBy("value", "name"))).withColumn("others", F.count("*").over(group) - 1)
    hours = hours.where("others > 0").withColumn("low", F.expr("(others + 1) div 2"))  # the lower middle place among the others
    at = lambda step: F.max(F.when(F.col("place") == F.col("low") + step, F.col("value"))).over(group)
    hours = hours.withColumns({"v0": at(0), "v1": at(1), "v2": at(2)})
    lower = F.when(F.col("low") < F.col("place"), F.col("v0")).otherwise(F.col("v1"))
    upper = F.when(F.col("low") + 1 < F.col("place"), F.col("v1")).otherwise(F.col("v2"))
    gap = 2 * F.col("value") - F.when(F.col("others") % 2 == 1, 2 * lower).otherwise(lower + upper)
    median = lambda c: F.round(F.median(c) / 200, 4)
    return hours.withColumn("gap", gap).groupBy("site", "name").agg(
        F.count("*").alias("hours"), median(F.col("gap")).alias("median_deviation"), median(F.abs("gap")).alias("median_abs_deviation")
    )


def pm25_forecast(silver_sensor: DataFrame, split: dt.datetime, horizon: int = 168) -> DataFrame:
    """Hourly PM2.5 of each site for ``horizon`` hours from ``split`` on, beside what was measured.

    The forecast is the site's usual level times the usual course of a day. That course is
    learned from all sites, as ratios to each site's median, the hours before and after each
    hour included, and leans to the site's own as its days of readings grow. Medians keep single impossible readings out. Only readings
    before ``split`` are learned from.
    """
    readings = with_site(silver_sensor.where(F.col(PM25).isNotNull()))
    hours = readings.groupBy("site", hour_start("reading_time").alias("hour_timestamp")).agg(F.median(PM25).alias("pm25"), F.count("*").alias("readings"))
    start, hour = F.lit(split), F.hour("hour_timestamp").alias("hour")
    past = hours.where(F.col("hour_timestamp") < start).select("site", hour, "pm25")
    usual = past.groupBy("site").agg(F.median("pm25").alias("usual"))
    ratios = past.join(usual, "site").withColumn("ratio", F.when(F.col("usual") > 0, F.col("pm25") / F.col("usual")))
    around = F.explode(F.array(*[F.pmod(F.col("hour") + step, F.lit(24)) for step in (-1, 0, 1)])).alias("hour")
    common = ratios.select(around, "ratio").groupBy("hour").agg(F.median("ratio").alias("common"))
    own = ratios.groupBy("site", "hour").agg(F.median("ratio").alias("own"), F.count("ratio").alias("days"))
    level = ratios.join(common, "hour").groupBy("site").agg(F.median(F.when(F.col("common") > 0, F.col("pm25") / F.col("common"))).alias("level"))

    coming = F.explode(F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda i: F.timestamp_seconds(F.unix_seconds(start) + i * 3600)))
    grid = usual.join(level, "site").select("site", "usual", "level", coming.alias("hour_timestamp")).withColumn("hour", hour)
    grid = grid.join(common, "hour", "left").join(own, ["site", "hour"], "left")
    days, shared = F.coalesce("days", F.lit(0)), F.coalesce("common", F.lit(1.0))
    course = (F.coalesce("own", F.lit(0.0)) * days + shared * OWN_DAYS) / (days + OWN_DAYS)
    predicted = F.greatest(F.coalesce(F.col("level") * course, "usual"), F.lit(0.0))
    measured = hours.where(F.col("hour_timestamp") >= start).select("site", "hour_timestamp", F.col("pm25").alias("actual_pm25"), "readings")
    return grid.join(measured, ["site", "hour_timestamp"], "left").select(
        "site", "hour_timestamp", predicted.alias("predicted_pm25"), "actual_pm25", F.coalesce("readings", F.lit(0)).alias("readings")
    )
