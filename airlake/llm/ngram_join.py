"""Near-duplicate texts by an exact Jaccard join on their word n-grams.

All texts order their n-grams alike, rare ones first. Two texts that are similar
enough then share one of the first few, so only texts with a common n-gram in
their prefixes are compared. Length, position and the counts of their n-grams in
classes rule most pairs out before the texts themselves are compared, once per
pair.

A group of many near copies would still give all its pairs. So each text is first
compared with the least edited text of every list it is in; what is connected after that needs
no further comparison, and only pairs across groups remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import textarrays as ta
from airlake.llm.components import components
from airlake.llm.covers import text_hash
from airlake.llm.storage import Scratch

CELLS = 1 << 20  # counters for the frequency of n-grams; their size does not depend on the corpus
BLOCKS = 16
CLASSES = 64
PAIRS = 1 << 21  # pairs looked at together
PARTS = {"tokens": np.uint32, "texts": np.int64, "sizes": np.uint32, "places": np.uint32, "groups": np.int64}
PACKED = "bucket int, " + ", ".join(f"{name} binary" for name in PARTS)


def ngrams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of lower-cased words, and the row of each; short texts have one."""
    text, bounds = ta.text_bytes(column)
    starts, ends, first = ta.word_ranges(text, bounds)
    words = ta.range_hashes(text, starts, ends, ta.LOWER_VALUES)
    sizes = np.diff(first)
    counts = np.where(sizes >= n, sizes - n + 1, sizes > 0)
    of = np.repeat(np.arange(len(sizes)), counts)
    begins = np.arange(len(of)) + (first[:-1] - np.concatenate(([0], np.cumsum(counts)))[:-1])[of]
    return ta.range_hashes(words, begins, begins + np.minimum(sizes, n)[of]), of


def distinct(hashes: np.ndarray, of: np.ndarray, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram of a row once, by row, then by rank if given, then by hash."""
    order = np.lexsort((hashes, of) if rank is None else (hashes, rank, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], of[new]


def _facts(n: int):
    """Size and class counts of each text's set; at the end of a task, its counts of all n-grams."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CELLS, np.int64)
        names = ["text_id", "n_shingles", "classes", "block", "counts"]
        for batch in ta.slices(batches, "text"):
            hashes, of = distinct(*ngrams(batch.column("text"), n))
            seen += np.bincount(hashes % np.uint64(CELLS), minlength=CELLS)
            rows = batch.num_rows
            classes = np.bincount(of * CLASSES + (hashes >> np.uint64(58)).astype(np.int64), minlength=rows * CLASSES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id"), pa.array(np.bincount(of, minlength=rows)),
                 ta.binary_column(classes.astype(np.uint32), np.arange(rows + 1) * CLASSES),
                 pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names)
        if seen.any():
            bounds = np.arange(BLOCKS + 1) * (CELLS // BLOCKS)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(BLOCKS, pa.int64()), pa.nulls(BLOCKS, pa.int64()), pa.nulls(BLOCKS, pa.binary()),
                 pa.array(np.arange(BLOCKS, dtype=np.int32)), ta.binary_column(seen, bounds)], names)

    return run


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()])], ["block", "counts"])


def _prefixes(n: int, percent: int, buckets: int, frequency):
    """The first n-grams of every set, in packed rows for each bucket of n-grams."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            hashes, of = ngrams(batch.column("text"), n)
            hashes, of = distinct(hashes, of, frequency.value[hashes % np.uint64(CELLS)])
            sizes = np.bincount(of, minlength=batch.num_rows)
            places = np.arange(len(of)) - np.concatenate(([0], np.cumsum(sizes)))[of]
            early = places < sizes[of] - -(-percent * sizes[of] // 100) + 1
            hashes, of, places = hashes[early], of[early], places[early]
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, of = bucket[order], of[order]
            begins = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))[: len(bucket)])
            ids, groups = (batch.column(name).to_numpy() for name in ("text_id", "group"))
            values = [hashes[order] >> np.uint64(32), ids[of], sizes[of], places[order], groups[of]]
            columns = [ta.binary_column(v.astype(kind), np.append(begins, len(of))) for v, kind in zip(values, PARTS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[begins]), *columns], ["bucket", *PARTS])

    return run


def _candidates(percent: int, across: bool):
    """Pairs of texts with a common prefix n-gram that length and position allow.

    First each text with one of its list only, the one with the fewest rarer n-grams:
    edits make rare n-grams, so that is likely what the others were copied from. Then,
    ``across`` groups, all pairs whose groups differ.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            part = [np.frombuffer(ta.text_bytes(batch.column(name))[0].tobytes(), kind) for name, kind in PARTS.items()]
            bucket = np.repeat(batch.column("bucket").to_numpy(), np.diff(ta.text_bytes(batch.column("tokens"))[1]) // 4)
            held.append([part[0].astype(np.int64) + (bucket.astype(np.int64) << 32), *part[1:]])
        if not held:
            return
        tokens, texts, sizes, places, groups = (np.concatenate(values) for values in zip(*held, strict=True))
        held.clear()
        order = np.lexsort((texts, places, tokens))
        near = tokens[order[1:]] == tokens[order[:-1]]
        some = np.zeros(len(order), bool)
        some[1:] |= near
        some[:-1] |= near
        order = order[some]
        if across:  # by size, so that the partners that length and position allow stand together
            order = order[np.lexsort((texts[order], sizes[order], tokens[order]))]
        if not len(order):
            return
        tokens, texts, groups = tokens[order], texts[order], groups[order]
        sizes, places = sizes[order].astype(np.int64), places[order].astype(np.int64)
        heads = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1]))[: len(tokens)])
        ends = np.append(heads[1:], len(tokens))
        head = np.repeat(heads, ends - heads)
        end = np.repeat(ends, ends - heads)

        def pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            need = -(-percent * (sizes[left] + sizes[right]) // (100 + percent))  # least common n-grams
            # holds at the first n-gram that two similar texts share, where the pair is found
            most = np.minimum(sizes[left] - places[left], sizes[right] - places[right])
            fits = (texts[left] != texts[right]) & (most >= need)
            fits &= 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
            if across:
                fits &= groups[left] != groups[right]
            found = np.stack((texts[left[fits]], texts[right[fits]]), 1)
            return np.unique(np.sort(found, 1), axis=0)

        def batch_of(found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        every = np.arange(len(tokens))
        if not across:
            yield batch_of(pairs(head, every))
            return
        # lists within one group have nothing left to compare
        apart = np.maximum.reduceat(groups, heads) != np.minimum.reduceat(groups, heads)
        left = every[np.repeat(apart, ends - heads)]
        # the largest partner with which a text still shares enough from this place on
        most = np.minimum((sizes - places) * (100 + percent) // percent - sizes, 100 * sizes // percent)[left]
        span = int(sizes.max()) + 1
        lists = np.repeat(np.arange(len(heads)), ends - heads)
        upto = np.searchsorted(lists * span + sizes, lists[left] * span + np.clip(most, 0, span - 1), "right")
        counts = np.maximum(upto - left - 1, 0)
        left, counts = left[counts > 0], counts[counts > 0]
        total = np.cumsum(counts)
        part = 0
        while part < len(left):
            done = total[part - 1] if part else 0
            last = max(part + 1, int(np.searchsorted(total, done + PAIRS, "right")))
            some = np.repeat(left[part:last], counts[part:last])
            gap = np.arange(len(some)) - np.repeat(total[part:last] - counts[part:last] - done, counts[part:last])
            yield batch_of(pairs(some, some + 1 + gap))
            part = last

    return run


def _allowed(percent: int):
    """Keep pairs whose n-gram counts by class leave room for enough common ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(ta.text_bytes(batch.column(c))[0].tobytes(), np.uint32).reshape(-1, CLASSES).astype(np.int64) for c in ("left", "right"))
            common = np.minimum(left, right).sum(1)
            keep = (100 + percent) * common >= percent * (left.sum(1) + right.sum(1))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _similar(n: int, percent: int):
    """Keep pairs of texts whose n-gram sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "left"):
            (left, a), (right, b) = (distinct(*ngrams(batch.column(c), n)) for c in ("left", "right"))
            _, both = distinct(np.concatenate((left, right)), np.concatenate((a, b)))
            count = lambda of, rows=batch.num_rows: np.bincount(of, minlength=rows)
            union = count(both)
            keep = 100 * (count(a) + count(b) - union) >= percent * union
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``n`` lower-cased words in a row are alike.

    Two documents are linked when at least ``percent`` % of their united sets is
    common. Returns one row per document: its key, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest key that links lead to, its own included. Texts
    with fewer than ``n`` words have one n-gram; null texts and texts without words
    have none and are linked with nothing. Null keys are never the smallest while
    there are others. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near")
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    texts = texts.groupBy(text_hash("text").alias("text_hash")).agg(F.first("text").alias("text"), F.min("id").alias("least"))
    texts = scratch.write("texts", texts.withColumn("text_id", F.monotonically_increasing_id()))
    plain = texts.select("text_id", "text")

    facts = scratch.write("facts", plain.mapInArrow(_facts(n), "text_id long, n_shingles long, classes binary, block int, counts binary"))
    counts = facts.where("block is not null").select("block", "counts").repartition("block").mapInArrow(_add_counts, "block int, counts binary")
    total = np.zeros(CELLS, np.int64)
    for row in counts.collect():  # a table of CELLS counters, whatever the corpus
        total[row.block * (CELLS // BLOCKS) :][: CELLS // BLOCKS] = np.frombuffer(row.counts, np.int64)
    frequency = spark.sparkContext.broadcast(np.minimum(total, (1 << 32) - 1).astype(np.uint32))
    facts = facts.where("block is null").select("text_id", "n_shingles", "classes")

    def candidates(rows: DataFrame, across: bool) -> DataFrame:
        packed = rows.mapInArrow(_prefixes(n, percent, buckets, frequency), PACKED)
        return packed.repartition("bucket").mapInArrow(_candidates(percent, across), "a long, b long").distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = (facts.select(F.col("text_id").alias(k), F.col("classes").alias(c)) for k, c in (("a", "left"), ("b", "right")))
        pairs = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_allowed(percent), "a long, b long")
        left, right = (plain.select(F.col("text_id").alias(k), F.col("text").alias(c)) for k, c in (("a", "left"), ("b", "right")))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_similar(n, percent), "a long, b long")

    first = scratch.write("first", candidates(plain.withColumn("group", F.lit(0).cast("long")), across=False))
    links = scratch.write("links", verified(first))
    groups = components(links, scratch, "groups").withColumnRenamed("node", "text_id")
    grouped = plain.join(groups, "text_id", "left").select("text_id", "text", F.coalesce("label", "text_id").alias("group"))
    rest = candidates(grouped, across=True).join(first, ["a", "b"], "left_anti")
    more = scratch.write("more", verified(scratch.write("rest", rest)))
    labels = components(links.union(more), scratch, "labels").withColumnRenamed("node", "text_id")

    found = texts.select("text_id", "text_hash", "least").join(labels, "text_id", "left").join(facts.select("text_id", "n_shingles"), "text_id")
    found = found.withColumn("label", F.coalesce("label", "text_id"))
    least = found.groupBy("label").agg(F.min("least").alias("component_id"))
    found = found.join(least, "label").select("text_hash", "n_shingles", "component_id")
    rows = docs.select(F.col(key).alias("id"), text_hash(text).alias("text_hash")).join(found, "text_hash", "left")
    size = F.coalesce("n_shingles", F.lit(0))
    return rows.select(F.col("id").alias(key), size.alias("n_shingles"), F.when(size > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one of each group of near duplicates.

    Rows are numbered for this, so repeated keys do no harm, and columns may have any
    names. Rows with null texts or texts without words stay; repeated rows are copies.
    """
    scratch = Scratch(docs.sparkSession, "kept")
    numbered = scratch.write("documents", docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")))
    groups = near_duplicates(numbered.select("id", F.col("row")[text].alias("text")), n, percent, "id", "text")
    return numbered.join(groups.where("id = component_id").select("id"), "id", "left_semi").select("row.*")
