"""Merkle manifest of a table: proofs that its rows are still what they were.

Every row becomes a leaf. The leaves of a group, in the order of their keys, form a
tree of runs of three, and the roots of all groups form one more tree, so a single
digest stands for the whole table. The levels are stored as rows that name their
parent. A recursive query then climbs from every leaf to the top: it collects the
siblings on the way, which are the row's proof, and folds the row's present digest
with them. Only a row that was not altered leads to the stored root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.llm.storage import Scratch

FAN = 3
PLACES = 1 << 44  # a node's number is its level times this, plus its place in the level
GROUPS_LEVEL = 64  # levels from here on join the roots of groups; no group has that many levels of its own
TOP = 128 * PLACES
SMALL = 100_000  # nodes; the top of the trees, up to this size, goes to all tasks
JOINED = 3  # levels at the bottom that are joined by key whatever their size
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


@dataclass
class Manifest:
    """``leaves``: one row per input row; ``nodes``: all nodes below the root; ``root``: its digest."""

    leaves: DataFrame
    nodes: DataFrame
    root: bytes | None
    key: str
    fields: list[str]
    scratch: Scratch


def digest(*parts: Column) -> Column:
    """SHA-256 of digests written one after the other as lowercase hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*parts))), 256))


def leaf_digest(fields: list[str]) -> Column:
    """SHA-256 of a row: each field as its UTF-8 length, ``:`` and its text, or ``-`` if null."""
    texts = [F.col(f"`{name}`").cast("string") for name in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def ranked(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with their place in ``order`` as ``rank``, from 0; no task sees them all."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    spread = scratch.write(name, spread.withColumn("at", F.monotonically_increasing_id()))
    block = F.shiftright("at", 33)  # the number of the partition, by the function's definition
    sizes = spread.groupBy(block.alias("block")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("block", F.coalesce(earlier, F.lit(0)).alias("before"))
    joined = spread.join(F.broadcast(before), block == F.col("block"))  # one row per partition
    return joined.withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at", "block", "before")


def grow(leaves: DataFrame, level: int, largest: int, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """Build all levels over the leaves of several trees, the largest of ``largest`` leaves.

    ``leaves`` has ``start``, which tells trees apart, the leaf's ``place`` in its tree,
    the tree's ``size``, the number ``top`` of its root, and ``hash``. Returns one table of
    nodes per level, and the root of each tree.
    """
    levels, roots = [], [leaves.where("size = 1")]
    while largest > 1:
        above = F.ceil(F.col("size") / FAN)
        runs = leaves.where("size > 1").groupBy("start", "size", "top", F.floor(F.col("place") / FAN).alias("up"))
        runs = runs.agg(F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("run"))
        joined = lambda part: F.aggregate(part, F.lit(b""), lambda all_, node: F.concat(all_, node["hash"]))
        nodes = F.transform("run", lambda node, i: F.struct(
            node["place"].alias("place"), node["hash"].alias("hash"),
            joined(F.slice("run", F.lit(1), i)).alias("before"), joined(F.slice("run", i + 2, F.lit(FAN))).alias("after"),
        ))
        nodes = runs.select("start", "size", "top", "up", F.inline(nodes)).withColumns({
            "id": F.lit(level * PLACES) + F.col("start") + F.col("place"),
            "parent": F.when(above == 1, F.col("top")).otherwise(F.lit((level + 1) * PLACES) + F.col("start") + F.col("up")),
        })
        nodes = scratch.write(f"level-{level}", nodes)
        levels.append(nodes.select("id", "parent", "before", "after"))
        leaves = nodes.where(F.col("place") % FAN == 0).select(
            "start", F.col("up").alias("place"), above.alias("size"), "top", digest(F.col("hash"), F.col("after")).alias("hash")
        )
        roots.append(leaves.where("size = 1"))
        level, largest = level + 1, -(-largest // FAN)
    every = roots[0]
    for more in roots[1:]:
        every = every.union(more)
    return levels, every


def build_manifest(docs: DataFrame, fields: list[str] | None = None, key: str = "doc_id", group: str = "source") -> Manifest:
    """Make the manifest of a table from the given ``fields`` of its rows (all columns by default).

    Groups are ordered by code point, the null group first, and rows by key, null keys
    first, then by digest. Repeated rows are leaves of their own. An empty table has no root.
    """
    scratch = Scratch(docs.sparkSession, "merkle")
    fields = fields or docs.columns
    rows = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(fields).alias("hash"))
    rows = ranked(scratch.write("digests", rows), ["group", "key", "hash"], scratch, "leaves")
    groups = rows.groupBy("group").agg(F.min("rank").alias("start"), F.count("*").alias("size"))
    groups = ranked(scratch.write("sizes", groups), ["start"], scratch, "groups")
    n_groups, largest = groups.agg(F.count("*"), F.max("size")).first()
    groups = groups.select(F.col("group").alias("in_group"), "start", "size", (F.lit(GROUPS_LEVEL * PLACES) + F.col("rank")).alias("top"))
    rows = rows.join(groups, F.col("group").eqNullSafe(F.col("in_group"))).withColumn("place", F.col("rank") - F.col("start"))
    levels, subroots = grow(rows.select("start", "place", "size", "top", "hash"), 0, largest or 0, scratch)
    subroots = scratch.write("subroots", subroots.select("top", F.col("hash").alias("subroot")))
    crown = subroots.select(
        F.lit(0).cast("long").alias("start"), (F.col("top") - GROUPS_LEVEL * PLACES).alias("place"),
        F.lit(n_groups).cast("long").alias("size"), F.lit(TOP).alias("top"), F.col("subroot").alias("hash"),
    )
    more, roots = grow(crown, GROUPS_LEVEL, n_groups, scratch)
    root = roots.first()
    leaves = rows.join(subroots, "top").select(
        F.col("rank").alias("leaf_id"), "key", "hash", "subroot",
        F.when(F.col("size") == 1, F.col("top")).otherwise(F.col("rank")).alias("node"),
    )
    nodes = docs.sparkSession.createDataFrame([], "id long, parent long, before binary, after binary")
    for level in levels + more:
        nodes = nodes.union(level)
    return Manifest(leaves, nodes, root and bytes(root["hash"]), key, fields, scratch)


def climb(paths: DataFrame, nodes: DataFrame, small: bool, scratch: Scratch, name: str) -> DataFrame:
    """Follow ``paths`` upwards as far as ``nodes`` reach; one row per leaf and level, the first included."""
    spark = paths.sparkSession
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")  # all rows of the table climb
    try:
        return scratch.write(name, spark.sql(
            f"""
            WITH RECURSIVE path (leaf_id, node, step, folded, siblings) AS (
                SELECT leaf_id, node, step, folded, siblings FROM {{paths}}
                UNION ALL
                SELECT {'/*+ BROADCAST(n) */' if small else ''}
                    path.leaf_id, n.parent, path.step + 1,
                    unhex(sha2(lower(hex(concat(n.before, path.folded, n.after))), 256)),
                    concat(n.before, n.after)
                FROM path JOIN {{nodes}} AS n ON path.node = n.id
            )
            SELECT * FROM path
            """,
            paths=paths, nodes=nodes,
        ))
    finally:
        if before is None:
            spark.conf.unset(ROW_LIMIT)
        else:
            spark.conf.set(ROW_LIMIT, before)


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Compare the rows of ``docs``, as they are now, with a manifest made earlier.

    Returns one row per leaf of the manifest: its key, ``leaf`` and ``subroot`` (digests),
    ``root``, ``proof`` (the siblings' digests in a row, from the leaf upwards),
    ``folded_root`` and ``verified``. A leaf is compared with a row of the same key; if
    several rows have that key, with an unaltered one if there is any. Without such a
    row ``folded_root`` is null. Rows under new keys are in no leaf, so they do not count.
    """
    scratch, leaves = manifest.scratch, manifest.leaves
    now = docs.select(F.col(manifest.key).alias("now_key"), leaf_digest(manifest.fields).alias("now"))
    now = scratch.write("now", now.groupBy("now_key", "now").agg(F.lit(1).alias("found")))
    least = now.groupBy("now_key").agg(F.min("now").alias("other"))
    same = leaves.join(now, F.col("key").eqNullSafe(F.col("now_key")) & (F.col("hash") == F.col("now")), "left").drop("now_key")
    start = same.join(least, F.col("key").eqNullSafe(F.col("now_key")), "left").select(
        "leaf_id", "node", F.lit(0).alias("step"), F.coalesce("now", "other").alias("folded"), F.lit(b"").alias("siblings")
    )

    # the few nodes near the top are on everyone's way, so they are sent to all tasks instead of joined by key
    nodes, level = manifest.nodes, F.floor(F.col("id") / PLACES)
    counts = nodes.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect()
    cut, held = TOP // PLACES, 0
    for row in counts:
        held += row["n"]
        if held <= SMALL:
            cut = max(row["level"], JOINED)
    near_top = F.col("node") >= cut * PLACES
    low = climb(start, nodes.where(F.col("id") < cut * PLACES), False, scratch, "low")
    high = climb(low.where(near_top), nodes.where(F.col("id") >= cut * PLACES), True, scratch, "high")
    paths = low.where(~near_top).union(high)

    steps = F.sort_array(F.collect_list(F.struct("step", "siblings")))
    proofs = paths.groupBy("leaf_id").agg(steps.alias("steps"), F.max_by("folded", "step").alias("folded_root"))
    proof = F.aggregate("steps", F.lit(b""), lambda all_, s: F.concat(all_, s["siblings"]))
    root = F.lit(manifest.root).cast("binary")
    return leaves.join(proofs, "leaf_id").select(
        F.col("key").alias(manifest.key), F.col("hash").alias("leaf"), "subroot", root.alias("root"), proof.alias("proof"),
        "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )
