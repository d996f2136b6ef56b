"""Reading and writing the lake's layers, the SQL catalog over them, CSV
results and the report document.

Tables are partitioned by ``date``. Rows of the silver tables also carry
``ingest_batch``, the id of the ingest run that wrote them. A run appends its rows
and records its progress afterwards; if it fails in between, it is repeated under
the same id, and what it had written is taken out first, so nothing is doubled.
Readers select the layer's fixed columns and never see ``ingest_batch``.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from airlake.schemas import GOLD, SILVER_GAS, SILVER_SENSOR

BATCH_COLUMN = "ingest_batch"
LAYERS = {
    "silver_sensor": SILVER_SENSOR,
    "silver_gas": SILVER_GAS,
    "gold_aqi": GOLD,
}
# Alias views the chat tool knows, and the table each one shows.
ALIASES = {"sensor": "silver_sensor", "open_meteo": "silver_gas", "aqi": "gold_aqi"}
DEFAULT_DATABASE = "air_quality_lake"


def with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BATCH_COLUMN, LongType())])


def read_layer(spark: SparkSession, path: str, schema: StructType, batched: bool = False) -> DataFrame:
    """Read a partitioned Parquet layer with its fixed schema.

    A layer that has not been written yet reads as an empty DataFrame.
    """
    full = with_batch(schema) if batched else schema
    return read_or_empty(spark, path, full).select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parquet at ``path`` with ``schema``; an empty DataFrame if nothing was written yet."""
    files, folder = _hadoop(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(folder) else spark.createDataFrame([], schema)


def observed(metrics: Observation) -> dict:
    """What an observation saw; nothing if Spark found out that its plan has no rows."""
    try:
        return metrics.get
    except Py4JJavaError:
        return {}


def read_batched(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A batched layer with its ``ingest_batch`` column, empty if not written yet."""
    return read_or_empty(spark, path, with_batch(schema))


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows of one ingest batch, in place of what an earlier attempt at it wrote.

    A folder per batch, made before its rows are written, tells that there was an attempt.
    Most rows of a batch may be of one date, so each date is dealt to as many tasks as the
    cluster runs at once, by runs of rows, as neighbours compress well together; the rebalance
    hint lets adaptive execution merge tasks with few rows.
    """
    spark = df.sparkSession
    files, started = _hadoop(spark, f"{path}/_started/{batch_id}")
    if files.exists(started):
        _withdraw_batch(spark, path, df.schema, batch_id)
    files.mkdirs(started)
    share = F.shiftright(F.monotonically_increasing_id(), 12) % spark.sparkContext.defaultParallelism
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).withColumn("_share", share)
    rows.hint("rebalance", "date", "_share").drop("_share").write.mode("append").partitionBy("date").parquet(path)


def _withdraw_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> None:
    """Rewrite the dates that hold rows of a batch without these rows."""
    rows = read_batched(spark, path, schema)
    dates = [r["date"] for r in rows.where(F.col(BATCH_COLUMN) == batch_id).select("date").distinct().collect()]
    if dates:
        overwrite_partitions(rows.where(of_dates(dates) & (F.col(BATCH_COLUMN) != batch_id)), path, dates)


def of_dates(dates: list) -> Column:
    """Whether ``date`` is one of ``dates``; null counts as a date."""
    known = F.col("date").isin([d for d in dates if d is not None])
    return F.coalesce(known, F.lit(None in dates))


def project_layer(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly the layer's columns, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_partitions(df: DataFrame, path: str, dates: list | None = None) -> None:
    """Replace only the ``date`` partitions present in ``df``; others stay untouched.

    Those of ``dates`` for which ``df`` has no rows are emptied. ``df`` may read from ``path``:
    files are replaced when all new ones are written.
    """
    spark = df.sparkSession

    def stored() -> set[tuple]:
        files = partition_files(spark, path, df.schema).where(of_dates(dates))
        return {(r["date"], r["file"]) for r in files.collect()}

    before = stored() if dates else set()
    (
        df.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    for date in {date for date, _ in before & stored()} if before else ():
        name = "__HIVE_DEFAULT_PARTITION__" if date is None else date
        df.drop("date").limit(0).write.mode("overwrite").parquet(f"{path}/date={name}")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_lake(spark: SparkSession, lake: str, database: str = DEFAULT_DATABASE) -> list[str]:
    """Expose silver and gold as partitioned SQL tables plus the alias views.

    The tables are external (dropping one never deletes data). A table that is registered
    for this lake already stays readable while the partitions of new dates are added to it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake}/_catalog'")
    registered = []
    for table, schema in LAYERS.items():
        full = with_batch(schema) if table.startswith("silver") else schema
        name = f"`{database}`.`{table}`"
        if not _registered_at(spark, database, table, f"{lake}/{table}", full):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} ({_ddl(full)}) USING parquet PARTITIONED BY (`date`) LOCATION '{lake}/{table}'")
        spark.catalog.recoverPartitions(f"{database}.{table}")
        spark.catalog.refreshTable(f"{database}.{table}")
        registered.append(table)
    for alias, table in ALIASES.items():
        cols = ", ".join(f"`{c}`" for c in LAYERS[table].fieldNames())
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{alias}` AS SELECT {cols} FROM `{database}`.`{table}`")
    return registered


def _registered_at(spark: SparkSession, database: str, table: str, path: str, schema: StructType) -> bool:
    """Whether the catalog has the table at this place, with these columns."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return False
    if set(spark.table(f"`{database}`.`{table}`").columns) != set(schema.fieldNames()):
        return False
    facts = spark.sql(f"DESCRIBE EXTENDED `{database}`.`{table}`").where("col_name = 'Location'").first()
    place = lambda text: spark._jvm.org.apache.hadoop.fs.Path(text).toUri().getPath()
    return facts is not None and place(facts["data_type"]) == place(path)


def last_number(spark: SparkSession, path: str, column: str) -> int:
    """The highest number among the ``column=<number>`` folders below ``path``, or -1."""
    files, folder = _hadoop(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(name.removeprefix(f"{column}=")) for name in names if name.startswith(f"{column}=")), default=-1)


def partition_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """The dates a stored table has folders for, newest first. Opens no data file."""
    files, folder = _hadoop(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    dated = [name.removeprefix("date=") for name in names if name.startswith("date=") and not name.endswith("__")]
    return sorted(map(dt.date.fromisoformat, dated), reverse=True)


def partition_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The data files of a stored table with their date, ``size`` and ``n`` rows. Reads no column."""
    files, folder = _hadoop(spark, path)
    if not files.exists(folder):
        return spark.createDataFrame([], "date date, file string, size long, n long")
    rows = spark.read.schema(schema).parquet(path)
    rows = rows.select("date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return rows.groupBy("date", "file", "size").agg(F.count("*").alias("n"))


def compact(spark: SparkSession, path: str, schema: StructType, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of a table's dates, without changing a row.

    A date below ``target_bytes`` ends as one file. A larger one is rewritten only if several of
    its files are below half of that, as files of about that size, so a second run finds nothing
    to do. Returns one row per date: ``row_count``, ``files_before`` and ``files_after``.
    """

    def listing(name: str) -> DataFrame:
        per_date = partition_files(spark, path, schema).groupBy("date")
        return per_date.agg(
            F.count("*").alias(name), F.sum("n").alias("row_count"), F.sum("size").alias("bytes"),
            F.count_if(F.col("size") < target_bytes / 2).alias("small"),
        )

    before = listing("files_before").collect()  # one row per date
    merge = {r["date"]: max(1, r["bytes"] // target_bytes) for r in before
             if r["files_before"] > 1 and (r["bytes"] < target_bytes or r["small"] > 1)}
    if merge:
        rows = spark.read.schema(schema).parquet(path).where(of_dates(list(merge)))
        firsts = accumulate(merge.values(), initial=0)  # each file gets a task of its own
        parts = [(date, n, first) for (date, n), first in zip(merge.items(), firsts)]
        parts = spark.createDataFrame(parts, "of_date date, parts long, first long")
        rows = rows.join(F.broadcast(parts), F.col("date").eqNullSafe(F.col("of_date")))
        part = F.col("first") + F.pmod(F.xxhash64(*schema.fieldNames()), F.col("parts"))
        rows = rows.repartitionById(sum(merge.values()), part.cast("int")).select(*schema.fieldNames())
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    counts = spark.createDataFrame([(r["date"], r["files_before"]) for r in before], "of_date date, files_before long")
    after = listing("files_after").join(F.broadcast(counts), F.col("date").eqNullSafe(F.col("of_date")))
    return after.select("date", "row_count", "files_before", "files_after")


def partition_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Rows per registered table and partition date, counted through SQL."""
    parts = [
        spark.sql(f"SELECT '{t}' AS table_name, `date`, count(*) AS row_count FROM `{database}`.`{t}` GROUP BY `date`")
        for t in LAYERS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_result_csv(df: DataFrame, path: str) -> None:
    """Save a query result as header CSV; quotes inside text are doubled."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_result_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a header CSV result back with every field as text, blanks as ``""``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", "UTF-8")
        .csv(path)
        .na.fill("")
    )


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite the stored reports, one JSON object ``{"text": ...}`` each, non-ASCII kept.

    Empty or null text fails the write instead of storing a blank report.
    """
    guarded = report.select(
        F.when(F.coalesce(F.length("text"), F.lit(0)) > 0, F.col("text"))
        .otherwise(F.raise_error(F.lit("report text is empty")))
        .cast("string")
        .alias("text")
    )
    guarded.hint("rebalance").write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("text string").json(path)
