"""Raw gas API answers: flattening, landing as bronze JSON and fetcher health.

An answer is usable when its HTTP status is 200 and its body is one complete
JSON object; truncated bodies, arrays, scalars, HTML error pages and objects
followed by more text are not. A value that is no number gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from airlake.functions.times import landing_key, utc_date
from airlake.schemas import BRONZE_GAS, GAS_FIELDS

LANDING_PREFIX = "bronze/open_meteo/"
# Timestamps in landed JSON keep their microseconds and offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# All values are read as text, so that one of an unexpected type gives null and keeps its record.
RESPONSE_SCHEMA = StructType(
    [
        StructField("latitude", StringType()),
        StructField("longitude", StringType()),
        StructField("current", StructType([StructField(n, StringType()) for n in ("time", *GAS_FIELDS)])),
    ]
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FLAT_COLUMNS = [
    "response_id",
    "ingested_at",
    "latitude",
    "longitude",
    "time",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
]


def _one_object(body: Column) -> Column:
    """``body`` if it is exactly one complete JSON object, else null.

    The body is parsed as the first of two array elements. The second is the body's
    own hash, which the body cannot contain, so text that closes the array early or
    adds elements is noticed.
    """
    end = F.md5(body)
    items = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')), "array<string>", STRICT_JSON)
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)) == end) & body.rlike(r"^[ \t\r\n]*\{")
    return F.when(whole, body)


def _parsed(responses: DataFrame) -> DataFrame:
    body = F.when(F.col("status_code") == 200, _one_object(F.col("body")))
    return responses.withColumn("j", F.from_json(body, RESPONSE_SCHEMA, STRICT_JSON)).withColumn(
        "usable", body.isNotNull()
    )


def flatten_gas_response(responses: DataFrame) -> DataFrame:
    """One snapshot record per usable answer: top-level coordinates beside the
    ``current`` values, stamped with the request time. Missing keys give null."""
    return (
        _parsed(responses)
        .where("usable")
        .select(
            "response_id",
            F.col("requested_at").alias("ingested_at"),
            F.col("j.latitude").try_cast("double").alias("latitude"),
            F.col("j.longitude").try_cast("double").alias("longitude"),
            F.col("j.current.time").alias("time"),
            *[F.col(f"j.current.{g}").try_cast("double").alias(g) for g in ["carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]],
        )
    )


def with_landing_keys(flat: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Add the bronze key ``<prefix>dd-MM-yyyy/weather_HH-mm.json`` and the UTC ingest day."""
    return flat.select(
        "response_id",
        landing_key(prefix, "ingested_at").alias("object_key"),
        utc_date("ingested_at").alias("ingest_day"),
        *FLAT_COLUMNS[1:],
    )


def land_snapshots(records: DataFrame, path: str) -> None:
    """Append records as JSON Lines, one folder per ingest day, nulls written out.
    A day too large for one task is written by several."""
    (
        records.hint("rebalance", "ingest_day")
        .write.mode("append")
        .partitionBy("ingest_day")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


# Schema of landed records; the ingest day comes back as the partition column.
LANDED_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("object_key", StringType()),
        StructField("ingested_at", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("time", StringType()),
    ]
    + [StructField(g, DoubleType()) for g in ["carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]]
)


def read_landed(spark, path: str) -> DataFrame:
    """Landed records as stored, with ``ingest_day`` from the folder names."""
    return spark.read.schema(LANDED_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_gas_json(spark, path: str, multi_line: bool = True) -> DataFrame:
    """Read stored gas snapshots below ``path`` with the bronze gas schema.

    Files written by the fetcher hold one indented object each
    (``multi_line=True``); landed JSON Lines folders take ``multi_line=False``.
    Without the fixed schema an indented file would read as a corrupt record.
    """
    return (
        spark.read.schema(BRONZE_GAS)
        .option("multiLine", str(multi_line).lower())
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Answers per UTC request date, status and outcome (stored, no_current, rejected)."""
    p = _parsed(responses)
    outcome = (
        F.when(~F.col("usable"), F.lit("rejected"))
        .when(F.col("j.current.time").isNull(), F.lit("no_current"))
        .otherwise(F.lit("stored"))
    )
    return (
        p.select(utc_date("requested_at").alias("date"), "status_code", outcome.alias("outcome"))
        .groupBy("date", "status_code", "outcome")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
