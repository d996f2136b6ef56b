"""Scores of texts by a language model of word n-grams, by deleted interpolation.

The model mixes the relative frequencies of n-grams of each length, down to a uniform
share. How much a length counts depends on how often its context was seen: contexts fall
into buckets by frequency, and each bucket has a weight. The weights are learned by
expectation-maximisation on part of the training texts, while only the others are
counted; afterwards all of them are.

Texts are taken in slices of some megabytes. Each slice asks for the counts of its
distinct n-grams only, once each, so that a frequent one costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm import textarrays as ta
from airlake.llm.storage import Scratch

ORDER = 3  # words in the longest n-grams
BEGIN, END = np.uint64(1), np.uint64(2)  # stand for the place before a text, and for its end
BUCKETS = 64  # by powers of two, so that any count has one
ENOUGH = 1e-4  # gain in log-likelihood per word below which learning ends
TURNS = 2  # questions are asked in so many turns, as they take the most disk
APART = 8  # one in so many training texts is kept apart to learn the weights

SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def planes(values: np.ndarray) -> bytes:
    """The bytes of all values, those of equal weight together, after the number of bytes kept of each value.

    High bytes that are zero in all values are left out; others are mostly zero and compress well.
    """
    rows = values.view(np.uint8).reshape(len(values), values.itemsize).T
    kept = max((i + 1 for i, row in enumerate(rows) if row.any()), default=1)
    return bytes([kept]) + rows[:kept].tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((rows.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, : len(rows)] = rows.T
    return values.view(kind).ravel()


def _slices(order: int):
    """Texts as numbers of words; ``names`` holds the hash of each word of the slice.

    A slice holds texts of one part: to be scored only (0), counted (1) or kept apart (2).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts = ((part, batch.filter(pc.equal(batch.column("part"), part))) for batch in batches for part in range(3))
        for part, batch in ((part, piece) for part, rows in parts for piece in ta.slices([rows], "text")):
            data, bounds = ta.text_bytes(batch.column("text"))
            starts, ends, first = ta.word_ranges(data, bounds)
            sizes = np.diff(first) + order  # BEGIN before the words, END behind them
            at = np.concatenate(([0], np.cumsum(sizes)))
            tokens = np.full(at[-1], BEGIN, np.uint64)
            tokens[at[1:] - 1] = END
            shift = np.repeat(at[:-1] + order - 1 - first[:-1], np.diff(first))
            tokens[np.arange(len(starts)) + shift] = ta.range_hashes(data, starts, ends, ta.LOWER_VALUES)
            names, tokens = np.unique(tokens, return_inverse=True)
            packed = [names.tobytes(), planes(tokens.astype(np.uint32)), planes(sizes.astype(np.int64))]
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([part], pa.int32()), ids, *(pa.array([p], pa.binary()) for p in packed)],
                ["slice", "part", "ids", "names", "tokens", "sizes"],
            )
            number += 1

    return run


class Slice:
    """The n-grams of a slice: ``grams[k - 1]`` numbers the ``k``-gram that ends at each place."""

    def __init__(self, row: dict, order: int):
        names, tokens = np.frombuffer(row["names"], np.uint64), from_planes(row["tokens"], np.uint32)
        self.sizes = from_planes(row["sizes"], np.int64)
        heads = np.cumsum(self.sizes) - self.sizes
        self.is_token = np.ones(len(tokens), bool)
        for k in range(order - 1):
            self.is_token[heads + k] = False
        self.grams, keys = [tokens.astype(np.int64)], [names & ~np.uint64(3) | np.uint64(1)]
        keys[0][np.searchsorted(names, BEGIN)] = 0
        while len(self.grams) < order:
            codes = self.grams[-1] * len(names)
            codes[1:], codes[0] = codes[:-1] + self.grams[0][1:], self.grams[0][0]
            codes, grams = np.unique(codes, return_inverse=True)
            longer = ta.mix(keys[-1][codes // len(names)] * np.uint64(ta.BASE) + names[codes % len(names)])
            self.grams.append(grams)
            keys.append(longer & ~np.uint64(3) | np.uint64(len(self.grams) & 3))  # the last bits tell the length
        self.firsts = np.concatenate(([0], np.cumsum([len(k) for k in keys])))
        self.keys = np.concatenate(keys)
        self.order = np.argsort(self.keys)

    def questions(self, buckets: int, some: range, counted: bool) -> tuple[list[bytes], list[bytes]]:
        """For ``some`` of the buckets of keys, the gaps between them and how often each occurs here.

        The place before a text counts as context, too.
        """
        here = self.is_token.copy()
        here[:-1] |= self.is_token[1:]
        counts = [np.bincount(g[here], minlength=b - a) for g, a, b in zip(self.grams, self.firsts, self.firsts[1:])]
        keys, counts = self.keys[self.order], np.concatenate(counts).astype(np.uint32)[self.order] * np.uint32(counted)
        edges = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(buckets)], np.uint64))
        edges = np.append(edges, len(keys))
        gaps = [planes(np.diff(keys[edges[i] : edges[i + 1]], prepend=np.uint64(0))) for i in some]
        return gaps, [planes(counts[edges[i] : edges[i + 1]]) for i in some]

    def counts(self, row: dict, name: str) -> np.ndarray:
        """The answers to the questions, for each key."""
        out = np.empty(len(self.keys), np.int64)
        answers = sorted(row["answers"], key=lambda answer: answer["bucket"])
        out[self.order] = np.concatenate([from_planes(answer[name], np.int64) for answer in answers])
        return out

    def frequencies(self, counts: np.ndarray, total: int, where: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """At the places ``where``, for each length: relative frequency, and bucket of the context."""
        shares, buckets = [], []
        for k, grams in enumerate(self.grams):
            own = counts[self.firsts[k] + grams[where]]
            context = counts[self.firsts[k - 1] + self.grams[k - 1][where - 1]] if k else np.full(len(where), total)
            shares.append(own / np.maximum(context, 1))
            buckets.append(np.frexp(context.astype(float))[1].astype(np.uint8))
        return shares, buckets


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as a dictionary, with the list ``ids`` left as an array."""
    for batch in batches:
        for i in range(batch.num_rows):
            cells = zip(batch.schema.names, (column[i] for column in batch.columns), strict=True)
            yield {name: cell.values if name == "ids" else cell.as_py() for name, cell in cells}


def _ask(order: int, buckets: int, some: range):
    """The questions of every slice, one row for each of ``some`` buckets of keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            asked = Slice(row, order).questions(buckets, some, row["part"] > 0)
            same = [pa.array(np.full(len(some), row["slice"])), pa.array(np.full(len(some), row["part"], np.int32))]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(some, pa.int32()), *(pa.array(a, pa.binary()) for a in asked)],
                ["slice", "part", "bucket", "gaps", "counts"],
            )

    return run


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts over all slices of every key asked for, in the order of the question.

    Texts kept apart also learn the counts without them. The last row has no slice: it
    tells the number of different words here, and of words counted and kept apart.
    """
    slices, keys, counts = [], [], []
    for row in rows_of(batches):
        slices.append((row["slice"], row["part"], row["bucket"]))
        keys.append(np.cumsum(from_planes(row["gaps"], np.uint64), dtype=np.uint64))
        counts.append(from_planes(row["counts"], np.uint32))
    if not slices:
        return
    bounds = np.cumsum([len(k) for k in keys])
    apart = np.repeat([part == 2 for _, part, _ in slices], np.diff(bounds, prepend=0))
    distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
    keys, counts = None, np.concatenate(counts)
    total = np.bincount(of, counts, len(distinct)).astype(np.int64)
    counted = total - np.bincount(of[apart], counts[apart], len(distinct)).astype(np.int64)
    names = ["slice", "bucket", "total", "counted", "types", "n_total", "n_counted"]
    begin = 0
    for (number, part, bucket), end in zip(slices, bounds.tolist(), strict=True):
        found = [planes(total[of[begin:end]]), planes(counted[of[begin:end]]) if part == 2 else None]
        begin = end
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([bucket], pa.int32()), *(pa.array([f], pa.binary()) for f in found), *[pa.nulls(1, pa.int64())] * 3], names)
    words = (distinct & np.uint64(3) == 1) & (total > 0)
    sums = [int(words.sum()), int(total[words].sum()), int(counted[words].sum())]
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), *[pa.nulls(1, pa.binary())] * 2, *(pa.array([n]) for n in sums)], names)


def _events(order: int, total: int):
    """For each word of the texts kept apart: frequencies and context buckets under the counted texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            part = Slice(row, order)
            shares, kinds = part.frequencies(part.counts(row, "counted"), total, np.flatnonzero(part.is_token))
            yield pa.RecordBatch.from_arrays(
                [pa.array([planes(np.stack(shares).astype(np.float32).ravel())], pa.binary()), pa.array([np.stack(kinds).tobytes()], pa.binary())],
                ["shares", "kinds"],
            )

    return run


def mixed(shares, kinds, weights: np.ndarray, types: int) -> list[np.ndarray]:
    """Probability of each word when n-grams up to each length are mixed, from length 0."""
    out = [np.full(len(shares[0]), 1 / (types + 1))]
    for share, kind, weight in zip(shares, kinds, weights, strict=True):
        out.append(weight[kind] * share + (1 - weight[kind]) * out[-1])
    return out


def _expect(order: int, weights: np.ndarray, types: int):
    """How many words reach each length and bucket, and how many are drawn from it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, drawn, gain, n = np.zeros((order, BUCKETS)), np.zeros((order, BUCKETS)), 0.0, 0
        for row in rows_of(batches):
            shares = from_planes(row["shares"], np.float32).reshape(order, -1).astype(float)
            kinds = np.frombuffer(row["kinds"], np.uint8).reshape(order, -1)
            chances = mixed(shares, kinds, weights, types)
            gain, n = gain + float(np.log(chances[-1]).sum()), n + shares.shape[1]
            left = np.ones(shares.shape[1])
            for k in range(order - 1, -1, -1):
                here = left * weights[k][kinds[k]] * shares[k] / chances[k + 1]
                reached[k] += np.bincount(kinds[k], left, BUCKETS)
                drawn[k] += np.bincount(kinds[k], here, BUCKETS)
                left = left - here
        cells = np.arange(order * BUCKETS + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(np.append(reached, n)), pa.array(np.append(drawn, gain))], ["cell", "reached", "drawn"])

    return run


def learn_weights(events: DataFrame, order: int, types: int) -> np.ndarray:
    """Weight of each length and context bucket, by expectation-maximisation until it gains little.

    A bucket without words takes the weight of the one below it. No weight is ever 1, so
    that unknown words keep a chance.
    """
    weights = np.full((order, BUCKETS), 0.5)
    weights[:, 0] = 0  # contexts never seen
    before = -np.inf
    while True:
        sums = events.mapInArrow(_expect(order, weights, types), "cell long, reached double, drawn double")
        rows = sorted(sums.groupBy("cell").agg(F.sum("reached"), F.sum("drawn")).collect())  # one row per bucket
        if not rows or not rows[-1][1]:
            return weights
        (_, n, gain), cells = rows[-1], np.array([r[1:] for r in rows[:-1]]).reshape(order, BUCKETS, 2)
        weights = cells[..., 1] / (cells[..., 0] + 1)
        for bucket in range(1, BUCKETS):
            empty = cells[:, bucket, 0] == 0
            weights[empty, bucket] = weights[empty, bucket - 1]
        if gain / n - before < ENOUGH:
            return weights
        before = gain / n


def _score(order: int, total: int, types: int, weights: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            part = Slice(row, order)
            counts = part.counts(row, "total")
            n, where = len(part.sizes), np.flatnonzero(part.is_token)
            text = np.repeat(np.arange(n), part.sizes)[where]
            own = counts[part.grams[0][where]]
            chances = mixed(*part.frequencies(counts, total, where), weights, types)[-1]
            known = np.bincount(text, own > 0, n).astype(np.int64)
            base = np.bincount(text, np.log10((own + 1) / (total + types + 1)), n)
            columns = [np.bincount(text, minlength=n), known, np.full(n, total), base, np.bincount(text, np.log10(chances), n)]
            yield pa.RecordBatch.from_arrays([row["ids"], *map(pa.array, columns)], ["id", *(c.split()[0] for c in SCORES.split(", "))])

    return run


def language_scores(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score every whole text by a model of the texts for which ``train`` holds.

    Words are lower-cased (A to Z) and parted by ASCII white space; each text ends with one
    more token. Returns one row per document: its key, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens`` (all of them), ``base_score`` (log10 probability by
    word counts plus one) and ``score`` (by the model). Null and empty texts have the end
    only. Repeated rows count and are scored each time. Without training texts every token
    is equally unlikely. A text needs about 150 bytes of memory a word. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # tasks that add up the counts
    part = F.when(~F.coalesce(train, F.lit(False)), 0).when(F.pmod(F.xxhash64(key), F.lit(APART)) == 0, 2).otherwise(1)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), part.alias("part"))
    kind = docs.schema[key].dataType.simpleString()
    slices = f"slice long, part int, ids array<{kind}>, names binary, tokens binary, sizes binary"
    slices = scratch.write("slices", rows.mapInArrow(_slices(order), slices))

    def answers_to(turn: int) -> DataFrame:
        some = range(turn * buckets // TURNS, (turn + 1) * buckets // TURNS)
        asked = slices.drop("ids").mapInArrow(_ask(order, buckets, some), "slice long, part int, bucket int, gaps binary, counts binary")
        dealt = asked.repartitionById(len(some), F.col("bucket") - some.start)
        answers = "slice long, bucket int, total binary, counted binary, types long, n_total long, n_counted long"
        return scratch.write(f"answers{turn}", dealt.mapInArrow(_answer, answers))

    answers = reduce(DataFrame.union, map(answers_to, range(TURNS)))
    types, total, counted = (n or 0 for n in answers.agg(F.sum("types"), F.sum("n_total"), F.sum("n_counted")).first())

    def answered(slices: DataFrame, name: str) -> DataFrame:
        told = answers.where(F.col(name).isNotNull()).groupBy("slice")
        return slices.join(told.agg(F.collect_list(F.struct("bucket", name)).alias("answers")), "slice")

    apart = answered(slices.where("part = 2").drop("ids"), "counted")
    events = scratch.write("events", apart.mapInArrow(_events(order, counted), "shares binary, kinds binary"))
    weights = learn_weights(events, order, types)
    scratch.drop("events")
    scored = answered(slices, "total").mapInArrow(_score(order, total, types, weights), f"id {kind}, {SCORES}")
    return scored.withColumnRenamed("id", key)
