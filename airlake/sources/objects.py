"""Copying upload files into the lake's bronze sensor folder.

Object listings (the upload bucket and the lake's bronze folder) are
DataFrames with ``object_key``, ``size_bytes``, ``last_modified`` and ``etag``,
as storage inventories deliver them. The plan of a sync is a pair of joins;
the copies run on executors, one object per row, through ``pyarrow.fs`` so the
same code serves local, HDFS and object-store paths. Existing keys are never
overwritten: an object already listed in the lake, or found at copy time, is
reported as ``exists``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PREFIX_LENGTH = 900
DAY_FOLDER_FORMAT = "%d-%m-%Y"
# Default prefixes of the upload bucket and of the lake's bronze sensor folder.
SRC_PREFIX = "uploads/sensors/"
DST_PREFIX = "bronze/sensor/"


def default_days() -> list[dt.date]:
    """Every date from 2025-03-01 to 2025-03-30, the default sync window."""
    return [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(30)]


def normalize_prefix(prefix: str | None) -> str:
    """Trim white space (tabs and newlines too), drop leading ``/``, end with ``/``.

    An empty or blank prefix stays empty; more than 900 characters is an error.
    """
    p = (prefix or "").strip()
    if p:
        p = p.lstrip("/")
        if not p.endswith("/"):
            p += "/"
    if len(p) > MAX_PREFIX_LENGTH:
        raise ValueError(f"prefix longer than {MAX_PREFIX_LENGTH} characters")
    return p


def rebase_key(key: Column | str, src_prefix: str, dst_prefix: str) -> Column:
    """Swap the source prefix for the destination prefix; a key without the
    source prefix (case-sensitive) is appended whole."""
    key = F.col(key) if isinstance(key, str) else key
    src, dst = normalize_prefix(src_prefix), normalize_prefix(dst_prefix)
    rest = F.when(key.startswith(src), F.substring(key, len(src) + 1, 1 << 30)).otherwise(key)
    return F.concat(F.lit(dst), rest)


def rebase_keys(objects: DataFrame, src_prefix: str, dst_prefix: str) -> DataFrame:
    """Every listed key with its lake key."""
    return objects.select("object_key", rebase_key("object_key", src_prefix, dst_prefix).alias("dest_key"))


def day_folder(day: dt.date) -> str:
    return day.strftime(DAY_FOLDER_FORMAT)


def select_day_objects(objects: DataFrame, src_prefix: str, days: Iterable[dt.date]) -> DataFrame:
    """Keys under ``<src_prefix><dd-MM-yyyy>/`` for one of ``days``, folder markers skipped.

    The candidate folder is cut from the key and matched against the (small,
    parameter-sized) set of day folders, so one pass classifies every key.
    """
    src = normalize_prefix(src_prefix)
    folders = [day_folder(d) + "/" for d in days]
    key = F.col("object_key")
    folder = F.when(key.startswith(src), F.substring(key, len(src) + 1, 11))
    return (
        objects.withColumn("_folder", folder)
        .where(F.col("_folder").isin(folders) & ~key.endswith("/"))
        .select(F.to_date(F.substring("_folder", 1, 10), "dd-MM-yyyy").alias("day"), "object_key", *[
            c for c in objects.columns if c != "object_key"
        ])
    )


def missing_objects(source: DataFrame, landed: DataFrame, src_prefix: str, dst_prefix: str) -> DataFrame:
    """Upload files (not folder markers) whose lake key is not listed in the lake."""
    rebased = source.where(~F.col("object_key").endswith("/")).select(
        "object_key", rebase_key("object_key", src_prefix, dst_prefix).alias("dest_key"), "size_bytes"
    )
    present = landed.select(F.col("object_key").alias("dest_key"))
    return rebased.join(present, "dest_key", "left_anti").select("object_key", "dest_key", "size_bytes")


def plan_sync(
    source: DataFrame, landed: DataFrame, src_prefix: str, dst_prefix: str, days: Iterable[dt.date]
) -> DataFrame:
    """One row per candidate of the days: its lake key and whether it must be copied.

    ``status`` is ``exists`` when the lake key is listed (whatever its size or
    etag), else ``copied``.
    """
    candidates = select_day_objects(source, src_prefix, days).select(
        "day", "object_key", rebase_key("object_key", src_prefix, dst_prefix).alias("dest_key"), "size_bytes"
    )
    present = landed.select(F.col("object_key").alias("dest_key"), F.lit(True).alias("_present"))
    return candidates.join(present, "dest_key", "left").select(
        "day",
        "object_key",
        "dest_key",
        F.when(F.col("_present"), F.lit("exists")).otherwise(F.lit("copied")).alias("status"),
        "size_bytes",
    )


def _copy_partition(source_root: str, dest_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        src_fs, src_base = fs.FileSystem.from_uri(source_root)
        dst_fs, dst_base = fs.FileSystem.from_uri(dest_root)
        for pdf in batches:
            outcomes = []
            for key, dest in zip(pdf["object_key"], pdf["dest_key"]):
                target = f"{dst_base.rstrip('/')}/{dest}"
                if dst_fs.get_file_info(target).type != fs.FileType.NotFound:
                    outcomes.append("exists")
                    continue
                parent = target.rsplit("/", 1)[0]
                dst_fs.create_dir(parent, recursive=True)
                # Copy under a name of our own, then move it into place, so an
                # interrupted copy never leaves a partial object at the key.
                partial = f"{parent}/.copying-{uuid.uuid4().hex}"
                with src_fs.open_input_stream(f"{src_base.rstrip('/')}/{key}") as r, dst_fs.open_output_stream(partial) as w:
                    while chunk := r.read(1 << 20):
                        w.write(chunk)
                dst_fs.move(partial, target)
                outcomes.append("copied")
            yield pdf.assign(status=outcomes)

    return run


def copy_objects(plan: DataFrame, source_root: str, dest_root: str) -> DataFrame:
    """Copy the planned ``copied`` objects from ``source_root`` to ``dest_root``.

    Runs on executors, the objects hashed over tasks by destination key, one
    object at a time within a task. A destination that exists
    at copy time is left alone and reported as ``exists``; any other storage
    error fails the task and so the run. A copy is written under a temporary
    name and moved into place, so a task lost mid-copy leaves no partial object
    at the key and its retry copies again. Returns the plan with the final
    status.
    """
    to_copy = plan.where(F.col("status") == "copied").repartition("dest_key")
    kept = plan.where(F.col("status") != "copied")
    copied = to_copy.mapInPandas(_copy_partition(source_root, dest_root), plan.schema)
    return copied.unionByName(kept)


def copies_per_day(result: DataFrame) -> DataFrame:
    """Objects copied per day."""
    return result.groupBy("day").agg(F.count(F.when(F.col("status") == "copied", 1)).alias("copied"))
