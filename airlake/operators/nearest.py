"""The gas reading nearest to each device, hour by hour.

Positions are taken as points on a sphere and put into cubic cells of several sizes. Each
gas reading enters its own cell and the neighbouring ones, so a device finds the readings
around it by an equi-join on hour and cell. The smallest size with a reading near the
device tells how far the nearest one can be; the next size surely holds it. So a device
is compared with the few readings around it, not with every station of the hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.aqi import score_indices
from airlake.functions.numbers import steady_mean
from airlake.functions.times import hour_start
from airlake.operators.gold import hourly_means, one_reading_per_hour
from airlake.schemas import GAS_FIELDS, GOLD_COLUMNS

EARTH_KM = 6371.0
# Edges of the cells in earth radii, each four times the last: a reading in a neighbouring cell is at most
# 2 * sqrt(3) edges away, so all that are as near lie in neighbouring cells of the next size. The last is the whole earth.
EDGES = [0.01, 0.04, 0.16, 0.64, 4.0]
PICK = ["carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide"]


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance, rounded to metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_KM), 3)


def with_cells(rows: DataFrame, latitude: str, longitude: str, neighbours: bool) -> DataFrame:
    """``rows`` once for each ``size`` of cell, with the ``cell`` of the position, and once for each neighbouring one if asked."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    at = [F.struct(F.lit(i).alias("size"), *[F.floor((F.col(c) + 2) / edge).alias(f"{c}_at") for c in point]) for i, edge in enumerate(EDGES)]
    sized = rows.withColumns(point).select(*rows.columns, F.inline(F.array(*at)))
    own = F.array(F.lit(13))  # of the 27 cells around a position, the one in the middle
    around = F.when(F.col("size") < len(EDGES) - 1, F.sequence(F.lit(0), F.lit(26))).otherwise(own)
    stepped = sized.withColumn("step", F.explode(around if neighbours else own))
    cell = F.expr("((x_at + step div 9 - 1) * 1000 + y_at + step div 3 % 3 - 1) * 1000 + z_at + step % 3 - 1")
    return stepped.select(*rows.columns, "size", cell.alias("cell"))


def nearest_readings(spots: DataFrame, silver_gas: DataFrame) -> DataFrame:
    """For each ``hour_timestamp``, ``latitude`` and ``longitude`` of ``spots``, the nearest reading of that hour.

    Equally near readings are told apart like those of one hour: the newest, then the
    larger CO, NO2, O3 and SO2. Spots in hours without a placed reading are left out.
    """
    order = F.struct("timestamp", *PICK)
    placed = silver_gas.where("timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    gas = placed.groupBy(hour_start("timestamp").alias("hour_timestamp"), "latitude", "longitude").agg(F.max(order).alias("pick"))
    gas = gas.select("hour_timestamp", F.col("latitude").alias("gas_lat"), F.col("longitude").alias("gas_lon"), "pick")
    gas = with_cells(gas, "gas_lat", "gas_lon", neighbours=True)
    # A reading stands in a hundred cells, but Spark takes these rows to be as few as the readings. The hints
    # keep it from sending them whole to every executor by way of the driver.
    occupied = gas.select("hour_timestamp", "size", "cell").distinct().hint("merge")
    spot = ["hour_timestamp", "latitude", "longitude"]
    levels = with_cells(spots.select(*spot), "latitude", "longitude", neighbours=False)
    reach = levels.join(occupied, ["hour_timestamp", "size", "cell"], "left_semi").groupBy(*spot).agg(F.min("size").alias("least"))
    wanted = levels.join(reach, spot).where(F.col("size") == F.least(F.col("least") + 1, F.lit(len(EDGES) - 1)))
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("gas_lat"), F.col("gas_lon"))
    near = wanted.join(gas.hint("merge"), ["hour_timestamp", "size", "cell"])
    best = near.groupBy(*spot).agg(F.max(F.struct((-away).alias("near"), F.col("pick"))).alias("best"))
    return best.select(*spot, F.abs("best.near").alias("distance_km"), *[F.col(f"best.pick.{c}").alias(f"near_{c}") for c in PICK])


def nearest_gas_gold(silver_sensor: DataFrame, silver_gas: DataFrame) -> DataFrame:
    """Gold rows scored with the gas reading nearest to each device, and its distance.

    A device's position in an hour is its mean position, rows without a GPS fix (0, 0) left
    out. Without a position, or without a placed reading in the hour, the reading that gold
    uses for the whole hour stands in, and the distance is null.
    """
    fixed = ~((F.col("location_latitude") == 0) & (F.col("location_longitude") == 0))
    rows = hourly_means(
        silver_sensor,
        latitude=steady_mean(F.when(fixed, F.col("location_latitude"))),
        longitude=steady_mean(F.when(fixed, F.col("location_longitude"))),
    )
    spot = ["hour_timestamp", "latitude", "longitude"]
    near = nearest_readings(rows.where("latitude IS NOT NULL").select(*spot).distinct(), silver_gas)
    hours = one_reading_per_hour(silver_gas).drop("date")
    rows = rows.join(near, spot, "left").join(hours, "hour_timestamp", "left")
    chosen = {c: F.when(F.col("distance_km").isNotNull(), F.col(f"near_{c}")).otherwise(F.col(c)) for c in GAS_FIELDS}
    return score_indices(rows.withColumns(chosen)).select(*GOLD_COLUMNS, "distance_km")
