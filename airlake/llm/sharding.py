"""Shards of equal size by sampled splitters.

Documents are ordered by the hash of their text, then of their key, so copies
stand together. Keys drawn in proportion to size give the boundaries of many
small ranges, ranges that turn out too full are drawn from again, and the exact
sizes of all ranges say where in the whole order each document stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.llm.storage import Scratch

DRAWS = 20  # keys drawn for each range
LOWEST = -(1 << 63)


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", together: float = 1 / 64) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal size.

    A document's size is its UTF-8 bytes plus 1. Returns one row per document:
    its key, ``size``, ``text_crc32`` (0 without text), ``shard`` from 0 and
    ``slot``, its place in the shard, from 0 without gaps. Copies of a text share
    a shard unless they take more than ``together`` of one, so shard sizes differ
    by no more than that and one document. Null texts and keys are values like any
    others. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    blank = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("id"),
        (F.octet_length(blank) + 1).cast("long").alias("size"),
        F.crc32(blank.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col(text)).alias("text_hash"),
        F.xxhash64(F.col(key), F.lit("key")).alias("key_hash"),
    )
    rows = scratch.write("rows", rows)
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = 16 * shards
    splitters = draw(rows, ranges, total)
    for _ in range(4):
        placed = rows.withColumn("range", range_of(splitters))
        found = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("range").collect()
        full = [row for row in found if row["size"] > 2 * total / ranges]
        more = draw(placed.where(F.col("range").isin([row["range"] for row in full])), 4 * len(full), sum(r["size"] for r in full)) if full else []
        if not set(more) - set(splitters):
            break
        splitters = sorted({*splitters, *more})

    sizes = {row["range"]: (row["size"], row["n"]) for row in found}
    before = [(0, 0)]
    for i in range(max(sizes, default=0)):
        size, n = sizes.get(i, (0, 0))
        before.append((before[-1][0] + size, before[-1][1] + n))
    bytes_before, rows_before = (F.element_at(F.lit([b[i] for b in before]), F.col("range") + 1) for i in (0, 1))

    order = Window.partitionBy("range").orderBy("text_hash", "key_hash", "id", "size")
    copies = Window.partitionBy("range", "text_hash")
    start = bytes_before + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = placed.withColumn("start", start).withColumn("place", rows_before + F.row_number().over(order) - 1)
    small = F.sum("size").over(copies) <= F.lit(together * total / shards)
    at = F.when(small, F.min("start").over(copies)).otherwise(F.col("start"))
    placed = placed.withColumn("shard", F.floor(at * shards / F.lit(total)).cast("int"))
    placed = scratch.write("placed", placed.select("id", "size", "text_crc32", "shard", "place"))
    firsts = {row["shard"]: row["first"] for row in placed.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    first = F.element_at(F.lit([firsts.get(i, 0) for i in range(shards)]), F.col("shard") + 1)
    return placed.select(F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"))


def draw(rows: DataFrame, ranges: int, total: int) -> list[tuple[int, int]]:
    """Boundaries of ``ranges`` ranges from about ``DRAWS * ranges`` keys, drawn by size.

    The draw depends on a row's hashes only, so a repeated task draws the same. A
    text drawn across several boundaries is divided by key; any other one stays whole.
    """
    chance = F.col("size") * (DRAWS * ranges / total)
    dice = F.pmod(F.xxhash64("text_hash", "key_hash", F.lit(ranges)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.where(dice < chance).select("text_hash", "key_hash", F.greatest(chance, F.lit(1.0)).alias("weight"))
    keys = sorted(tuple(row) for row in drawn.collect())
    step, at, picked = sum(key[2] for key in keys) / max(ranges, 1), 0.0, []
    for text_hash, key_hash, weight in keys:
        if int(at / step) != int((at + weight) / step):
            picked.append((text_hash, key_hash))
        at += weight
    texts = [text_hash for text_hash, _ in picked]
    return sorted({(t, k if texts.count(t) > 1 else LOWEST) for t, k in picked})


def range_of(splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters up to a row's key, by binary search."""
    levels = len(splitters).bit_length()
    padded = splitters + [((1 << 63) - 1, (1 << 63) - 1)] * ((1 << levels) - 1 - len(splitters))
    if not padded:
        return F.lit(0)
    texts, keys = F.lit([t for t, _ in padded]), F.lit([k for _, k in padded])

    def step(at: Column, size: Column) -> Column:
        text, key = F.element_at(texts, at + size), F.element_at(keys, at + size)
        reached = (text < F.col("text_hash")) | ((text == F.col("text_hash")) & (key <= F.col("key_hash")))
        return at + F.when(reached, size).otherwise(F.lit(0))

    return F.aggregate(F.lit([1 << i for i in range(levels - 1, -1, -1)]), F.lit(0), step)
