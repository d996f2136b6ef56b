"""Fixed schemas of the lake's layers.

Every field is nullable. Bronze sensor fields are raw CSV text; silver and gold
are typed. The column called ``pms7003Measurement_pm10Atmo`` holds PM1.0 and
``pms7003Measurement_pm100Atmo`` holds PM10, as the sensor firmware names them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven bronze sensor fields, in bronze order, with their typed form.
SENSOR_FIELDS: list[tuple[str, object]] = [
    ("time_nano", LongType()),
    ("location_latitude", DoubleType()),
    ("location_longitude", DoubleType()),
    ("location_name", StringType()),
    ("name", StringType()),
    ("pms7003Measurement_pm10Atmo", DoubleType()),
    ("pms7003Measurement_pm25Atmo", DoubleType()),
    ("pms7003Measurement_pm100Atmo", DoubleType()),
    ("bmp280Measurement_temperature", DoubleType()),
    ("bmp280Measurement_pressure", DoubleType()),
    ("dht11Measurement_humidity", DoubleType()),
]
SENSOR_FIELD_NAMES = [n for n, _ in SENSOR_FIELDS]
WEATHER_FIELDS = [
    "bmp280Measurement_temperature",
    "bmp280Measurement_pressure",
    "dht11Measurement_humidity",
]
# Fields a reading must have to enter silver.
REQUIRED_SENSOR_FIELDS = [
    "time_nano",
    "location_latitude",
    "location_longitude",
    "location_name",
    "name",
]

PM1 = "pms7003Measurement_pm10Atmo"
PM25 = "pms7003Measurement_pm25Atmo"
PM10 = "pms7003Measurement_pm100Atmo"

BRONZE_SENSOR = StructType([StructField(n, StringType()) for n in SENSOR_FIELD_NAMES])

TYPED_SENSOR = StructType([StructField(n, t) for n, t in SENSOR_FIELDS])

SILVER_SENSOR = StructType(
    [StructField(n, t) for n, t in SENSOR_FIELDS if n not in WEATHER_FIELDS]
    + [StructField("reading_time", TimestampType()), StructField("date", DateType())]
)

GAS_FIELDS = ["carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]

BRONZE_GAS = StructType(
    [
        StructField("ingested_at", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("time", StringType()),
    ]
    + [StructField(g, DoubleType()) for g in GAS_FIELDS]
)

SILVER_GAS = StructType(
    [StructField("latitude", DoubleType()), StructField("longitude", DoubleType())]
    + [StructField(g, DoubleType()) for g in GAS_FIELDS]
    + [StructField("timestamp", TimestampType()), StructField("date", DateType())]
)

INDEX_COLUMNS = [
    "pm25_index",
    "pm10_index",
    "no2_index",
    "so2_index",
    "ozone_index",
    "co_index",
]

GOLD = StructType(
    [
        StructField("location_name", StringType()),
        StructField("name", StringType()),
        StructField("hour_timestamp", TimestampType()),
        StructField("avg_pm1_0", DoubleType()),
        StructField("avg_pm2_5", DoubleType()),
        StructField("avg_pm10_0", DoubleType()),
        StructField("carbon_monoxide", DoubleType()),
        StructField("nitrogen_dioxide", DoubleType()),
        StructField("ozone", DoubleType()),
        StructField("sulphur_dioxide", DoubleType()),
    ]
    + [StructField(c, DoubleType()) for c in INDEX_COLUMNS]
    + [
        StructField("final_aqi", DoubleType()),
        StructField("aqi_health_category", StringType()),
        StructField("dominant_pollutant", StringType()),
        StructField("date", DateType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

SUMMARY_COLUMNS = [
    "location_name",
    "avg_final_aqi",
    "dominant_pollutant",
    "start_date",
    "end_date",
    "avg_pm25_index",
    "avg_pm10_index",
    "avg_no2_index",
    "avg_so2_index",
    "avg_ozone_index",
    "avg_co_index",
]
