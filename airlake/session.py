"""Session settings and shared storage locations used by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; every time key in the lake is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables, streaming checkpoints or a lake of
    their own put them below this folder, never in a machine-local temp dir.
    A local-mode session without the setting (a test or a laptop run) gets a
    fresh folder of its own; any other master must name one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
                "and lake writes"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airlake-checkpoints-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/airlake-{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Most partitions a narrow scan is spread over; an unsplittable input is at most
# a few row groups, so more would only add tiny tasks on a large cluster.
SPREAD_LIMIT = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A Parquet file with a single row group cannot be split, so all the parsing
    fused into its scan would run in one task. Large inputs come as many files
    and row groups and are returned unchanged; only a narrow scan pays one
    round-robin shuffle, which is cheap at that size.
    """
    want = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_LIMIT)
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
