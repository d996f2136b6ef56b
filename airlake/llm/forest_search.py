"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits a sample of the vectors by random hyperplanes at the median until
its leaves are small. A query descends all trees through one priority queue and
opens the leaves nearest to it first; the vectors in them are then ranked exactly.
Vectors get one more coordinate so that all have the same length, which makes the
largest inner product the nearest neighbour.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.llm import textarrays as ta
from airlake.llm.storage import Scratch

ROWS = "part int, leaves binary, ids binary, vectors binary, queries boolean"


@dataclass
class Forest:
    """Inner nodes of all trees: child ``2 * node`` lies below the threshold; leaves are ``-1 - leaf``."""

    normals: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    roots: list[int]
    shares: np.ndarray  # of the sample, in each leaf
    length: float

    @classmethod
    def grow(cls, sample: np.ndarray, length: float, trees: int, leaf: int) -> Forest:
        rng = np.random.default_rng(7)
        points = lifted(sample, length)
        normals, thresholds, children, shares, roots = [], [], [], [], []

        def split(rows: np.ndarray) -> int:
            if len(rows) > leaf:
                a, b = points[rng.choice(rows, 2, replace=False)]
                side = points[rows] @ (a - b)
                middle = np.median(side)
                if (side <= middle).all():
                    middle = side.min() if side.min() < side.max() else None
                if middle is not None:
                    node = len(normals)
                    normals.append(a - b)
                    thresholds.append(middle)
                    children.append([0, 0])
                    children[node] = [split(rows[side <= middle]), split(rows[side > middle])]
                    return node
            shares.append(len(rows) / max(len(sample), 1))
            return -len(shares)

        for _ in range(trees):
            roots.append(split(np.arange(len(sample))))
        wide = points.shape[1]
        return cls(np.array(normals).reshape(-1, wide), np.array(thresholds), np.array(children).reshape(-1, 2), roots,
                   np.array(shares), length)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        at = np.tile(np.array(self.roots), (len(vectors), 1))
        points = lifted(vectors, self.length)
        while len(open_ := np.argwhere(at >= 0)):
            rows, trees = open_.T
            nodes = at[rows, trees]
            above = np.einsum("ij,ij->i", points[rows], self.normals[nodes]) > self.thresholds[nodes]
            at[rows, trees] = self.children[nodes, above.astype(int)]
        return -1 - at

    def search(self, query: np.ndarray, effort: float) -> list[int]:
        """Leaves by their distance from a query, until they hold ``effort`` times all vectors."""
        point = np.append(query / np.linalg.norm(query), 0.0)
        margins = self.normals @ point - self.thresholds if len(self.normals) else []
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        opened, held = [], 0.0
        while queue and held < effort:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, far = self.children[node][[1, 0] if margin > 0 else [0, 1]]
                heapq.heappush(queue, (max(distance, abs(margin)), int(far)))
                node = int(near)
            opened.append(-1 - node)
            held += self.shares[-1 - node]
        return opened


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors scaled into the unit ball, with a last coordinate that puts them on its surface."""
    vectors = vectors / length
    return np.column_stack((vectors, np.sqrt(np.maximum(0.0, 1 - (vectors**2).sum(1)))))


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
    trees: int = 24, leaf_rows: int = 64, effort: float = 1.0, fit_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    All other rows are candidates. Trees are fitted on about ``fit_rows`` vectors at
    most; every vector is indexed. Each query opens leaves that hold ``effort`` times
    the number of vectors, counted over all trees; more gives better recall. Equal
    vectors are indexed once. Returns ``query_id``, ``rank`` from 1, the key and
    ``score`` in double precision; ties go to the smaller key. Vectors that are null,
    zero, of another dimension than most, or that hold nulls or non-finite numbers
    take no part.
    """
    scratch = Scratch(vectors.sparkSession, "forest")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("same", F.struct(F.xxhash64("vector"), F.xxhash64("vector", F.lit(1))))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    dimension = usual[0]["size"] if usual else 1
    rows = rows.where(F.size("vector") == dimension)

    # the smallest keys of equal vectors are all that any query can return
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    least = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    groups = least.groupBy("same").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    # numbered in the order of their smallest keys, so that the smaller number settles ties
    groups = scratch.write("groups", groups.orderBy(F.element_at("ids", 1)).withColumn("group", F.monotonically_increasing_id()))
    queries = rows.where("is_query").select("id", "same").join(groups.select("same", "group"), "same")
    queries = scratch.write("queries", queries.select(F.col("id").alias("query_id"), F.col("group").alias("query_group")))
    asked = queries.select(F.col("query_group").alias("group")).distinct().join(groups.select("group", "vector"), "group")

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = groups.agg(F.count("*"), F.max(F.sqrt(square))).first()
    chosen = groups.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < F.lit((1 << 20) * fit_rows / max(count, 1)))
    sample = np.array([row.vector for row in chosen.select("vector").limit(2 * fit_rows).collect()]).reshape(-1, dimension)
    leaf = max(8, int(leaf_rows * len(sample) / max(count, 1)))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest.grow(sample, longest or 1.0, trees, leaf))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                some = batch.slice(begin, 2000)
                data, ids = vectors_of(some.column("vector")), some.column("group").to_numpy()
                leaves = forest.value.leaves(data)
                yield from packed(leaves.ravel(), np.repeat(np.arange(len(data)), leaves.shape[1]), ids, data, False)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                some = batch.slice(begin, 500)
                data, ids = vectors_of(some.column("vector")), some.column("group").to_numpy()
                opened = [forest.value.search(query, effort) for query in data]
                of = np.repeat(np.arange(len(data)), [len(leaves) for leaves in opened])
                yield from packed(np.concatenate([np.array(leaves) for leaves in opened]), of, ids, data, True)

    def packed(leaves: np.ndarray, of: np.ndarray, ids: np.ndarray, data: np.ndarray, asks: bool) -> Iterator[pa.RecordBatch]:
        """One row for each part of the leaves; vectors go to a part once, with a list of leaf and vector."""
        for part in np.unique(leaves % parts):
            here = leaves % parts == part
            used, own = np.unique(of[here], return_inverse=True)
            pairs = np.stack((leaves[here], own), 1).astype(np.int64)
            values = [pairs.tobytes(), ids[used].tobytes(), data[used].tobytes()]
            columns = [pa.array([part], pa.int32()), *(pa.array([v], pa.binary()) for v in values), pa.array([asks])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "leaves", "ids", "vectors", "queries"])

    def best(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, group, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((-score, group, query))  # a vector is found in several trees
        order = order[np.concatenate(([True], (np.diff(query[order]) != 0) | (np.diff(group[order]) != 0)))]
        order = order[np.lexsort((group[order], -score[order], query[order]))]
        query, group, score = query[order], group[order], score[order]
        heads = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1])))
        keep = np.arange(len(query)) - np.repeat(heads, np.diff(np.append(heads, len(query)))) <= k
        return query[keep], group[keep], score[keep]

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact inner products within each leaf; the best ``k + 1`` of each query in this task."""
        sides = {True: ([], [], []), False: ([], [], [])}
        for batch in batches:
            for row in batch.to_pylist():
                leaves, ids, data = sides[row["queries"]]
                pairs = np.frombuffer(row["leaves"], np.int64).reshape(-1, 2).copy()
                pairs[:, 1] += sum(map(len, ids))
                leaves.append(pairs)
                ids.append(np.frombuffer(row["ids"], np.int64))
                data.append(np.frombuffer(row["vectors"], np.float64).reshape(-1, dimension))
        if not sides[True][0] or not sides[False][0]:
            return
        (q_leaves, q_ids, q_data), (leaves, ids, data) = ([np.concatenate(x) for x in sides[s]] for s in (True, False))
        sides.clear()
        order, q_order = np.argsort(leaves[:, 0], kind="stable"), np.argsort(q_leaves[:, 0], kind="stable")
        leaves, q_leaves = leaves[order], q_leaves[q_order]
        q_ids, q_names = np.unique(q_ids, return_inverse=True)
        bars = np.full(len(q_ids), -np.inf)  # the score that a vector needs to be among the best of each query
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        fresh = 0

        for leaf in np.unique(q_leaves[:, 0]):
            a, b = np.searchsorted(leaves[:, 0], [leaf, leaf + 1])
            c, d = np.searchsorted(q_leaves[:, 0], [leaf, leaf + 1])
            for begin in range(a, b, 4096):  # a leaf may grow with the table
                members = leaves[begin : min(b, begin + 4096), 1]
                for first in range(c, d, 1024):
                    asks = q_leaves[first : min(d, first + 1024), 1]
                    names = q_names[asks]
                    scores = q_data[asks] @ data[members].T
                    of, picks = np.nonzero(scores >= bars[names][:, None])  # with all ties
                    found.append((names[of], ids[members[picks]], scores[of, picks]))
                    fresh += len(of)
                    if fresh > max(200_000, (k + 1) * len(q_ids)):
                        found, fresh = [best(found)], 0
                        full = np.flatnonzero(np.bincount(found[0][0], minlength=len(q_ids)) > k)
                        bars[full] = found[0][2][np.searchsorted(found[0][0], full, "right") - 1]
        query, group, score = best(found)
        query = q_ids[query]
        heads = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1])))
        hits = [ta.binary_column(values, np.append(heads, len(query))) for values in (group, score)]
        yield pa.RecordBatch.from_arrays([pa.array(query[heads]), *hits], ["query_group", "groups", "scores"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of each query over all parts."""
        found = []
        for batch in batches:
            (groups, bounds), (scores, _) = (ta.text_bytes(batch.column(name)) for name in ("groups", "scores"))
            query = np.repeat(batch.column("query_group").to_numpy(), np.diff(bounds) // 8)
            found.append((query, np.frombuffer(groups.tobytes(), np.int64), np.frombuffer(scores.tobytes(), np.float64)))
        if found:
            columns = [pa.array(values) for values in best(found)]
            yield pa.RecordBatch.from_arrays(columns, ["query_group", "group", "score"])

    dealt = groups.select("group", "vector").mapInArrow(index, ROWS).union(asked.select("group", "vector").mapInArrow(ask, ROWS))
    near = dealt.repartition("part").mapInArrow(rank, "query_group long, groups binary, scores binary")
    near = near.repartition("query_group").mapInArrow(merge, "query_group long, group long, score double")
    near = near.groupBy("query_group", "group").agg(F.max("score").alias("score"))
    # with ties, as the smallest keys that settle them are looked up next
    near = near.withColumn("level", F.rank().over(Window.partitionBy("query_group").orderBy(F.desc("score")))).where(F.col("level") <= k + 1)
    names = groups.select("group", "ids")
    near = near.join(names, "group").withColumn("least", F.element_at("ids", 1))
    top = Window.partitionBy("query_group").orderBy(F.desc("score"), "least")
    near = near.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k + 1)

    hits = queries.withColumn("row", F.monotonically_increasing_id()).join(near, "query_group")
    hits = hits.select("row", "query_id", "score", F.when(F.col("group") == F.col("query_group"), F.array_position("ids", F.col("query_id"))).otherwise(0).alias("own"), F.posexplode("ids"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "col")
    hits = hits.where("pos + 1 <> own").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return hits.select("query_id", "rank", F.col("col").alias(key), "score")
