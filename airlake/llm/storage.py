"""Intermediate tables of jobs with several passes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airlake.session import new_work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that a job writes below the cluster's shared checkpoint folder.

    A written table cuts the lineage, so a lost executor costs the tasks of one
    pass only. Shuffle files go as soon as their pass is written, and ``drop``
    removes a table that this object wrote once no later pass reads it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root = spark, new_work_dir(spark, label)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and return it as read back; ``name`` must be unused."""
        with finished_shuffles_removed(self.spark):
            df.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that ``write`` made."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def finished_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files are removed when it ends."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)
