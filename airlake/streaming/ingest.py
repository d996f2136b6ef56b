"""Exactly-once file ingest with Structured Streaming.

``ingest_new_files`` runs a file stream through a transform into a Parquet
sink partitioned by ``date`` and stops when every file present at start has
been processed (``availableNow``). The file sink commits each micro-batch's
files and the checkpoint records which source files were read, so a rerun
reads only unseen files, a restart after a failure neither loses nor repeats
rows, and a run with nothing new writes nothing.

Readers must read the sink folder with ``spark.read.parquet(path)``, which
honours the sink's commit log; rows written into the same folder by batch
jobs would be invisible to them, so the folder is written only by the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airlake.operators.silver import sensor_to_silver
from airlake.sources.sensor_csv import stream_sensor_csv


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_batches(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Call ``each_batch`` for every micro-batch of the files that are there, then stop.

    Spark looks up the files of each micro-batch in one task per file by default, which takes
    longer than reading them; here one task per core does it.
    """
    spark = stream.sparkSession
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)


def ingest_new_files(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    dst: str,
    checkpoint: str,
    partition_by: str = "date",
) -> int:
    """Append the transformed rows of every unseen file to ``dst``.

    Returns the number of input records read (one per file for whole-file
    sources; the file sink reports no output count); 0 means nothing was new.
    """
    query = (
        stream.transform(transform)
        .writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(dst)
    )
    query.awaitTermination()
    return sum(int(p.get("numInputRows", 0) or 0) for p in query.recentProgress)


def ingest_sensor_csv(spark: SparkSession, landing: str, dst: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> int:
    """Silver sensor rows from every unseen bronze CSV below ``landing``."""
    stream = stream_sensor_csv(spark, landing, max_files_per_trigger)
    return ingest_new_files(stream, lambda df: sensor_to_silver(df), dst, checkpoint)
