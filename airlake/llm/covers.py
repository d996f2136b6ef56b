"""Find every passage of a fixed length that starts at two or more places of a corpus.

A difference cover modulo ``v`` is a small set of residues in which any two
places have a common offset below ``v``. Hence two equal passages share an
anchor, a place in the cover for both, and only anchors need to be compared:

1. Each anchor gets the fingerprint of its core, the symbols that every passage
   across it holds, and of its surroundings, all passages across it together.
   Sorting puts anchors with equal cores side by side. An anchor alone with its
   core lies in no repeated passage; anchors with equal surroundings lie in
   repeated ones only.
2. In between, at the edges of longer repeats, one anchor for each distinct
   surrounding names its passages one by one; these are sorted and compared with
   their neighbours in turn.

Fingerprints have 64 bits. They travel packed, a few hundred in a row, and equal
ones from one batch of texts travel once, so a passage that a third of all
documents share does not flood a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import textarrays as ta
from airlake.llm.storage import Scratch

# Numbers are split in parts of 16 and 32 bits, as the upper parts, mostly zero, compress well on their own.
PARTS = {"text_low": np.uint16, "text_mid": np.uint16, "text_high": np.uint32, "place_low": np.uint16,
         "place_high": np.uint16, "core": np.uint32, "whole": np.uint64, "many": np.uint8}
PACKED = "bucket int, known boolean, base long, " + ", ".join(f"{name} binary" for name in PARTS)
FOUND = "home int, texts binary, marks binary"
MARKS = "text_id long, marks binary"
SURE, OPEN = 1, 2  # marks: all passages across this anchor repeat; they need to be compared one by one


@dataclass(frozen=True)
class Cover:
    """``residues`` modulo ``period``; passages have ``length`` symbols."""

    length: int
    period: int
    residues: tuple[int, ...]

    @property
    def core(self) -> int:
        return self.length - self.period + 1


# Symbols of a column of texts: the array, the value of each symbol if they are bytes, and each text's bounds.
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray | None, np.ndarray]]


def byte_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    text, bounds = ta.text_bytes(column)
    return text, ta.BYTE_VALUES, bounds


def word_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    text, bounds = ta.text_bytes(column)
    starts, ends, first = ta.word_ranges(text, bounds)
    return ta.range_hashes(text, starts, ends, ta.BYTE_VALUES), None, first


def _pack(buckets: int, ids: np.ndarray, places: np.ndarray, cores: np.ndarray, wholes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for each bucket of cores; of equal wholes one travels on, the others are known to repeat."""
    order = np.argsort(wholes, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = wholes[order[1:]] != wholes[order[:-1]]
    many = np.zeros(len(order), np.uint8)
    many[order[:-1][~fresh[1:]]] = 1
    one = np.sort(order[fresh])
    base = ids[:1].sum()
    shift = ids - base
    parts = [shift, shift >> 16, shift >> 32, places, places >> 16, cores >> np.uint64(32), wholes, many]
    for known, picks, by in ((False, one, cores[one]), (True, np.sort(order[~fresh]), None)):
        if by is None:
            by = ta.mix(ids[picks].astype(np.uint64))
        bucket = (by % np.uint64(buckets)).astype(np.int32)
        turn = np.argsort(bucket, kind="stable")
        picks, bucket = picks[turn], bucket[turn]
        begins = _begins(bucket)
        bounds = np.append(begins, len(bucket))
        none = np.zeros(len(bounds), np.int64)
        columns = [pa.array(bucket[begins]), pa.array(np.full(len(begins), known)), pa.array(np.full(len(begins), base))]
        for (name, kind), values in zip(PARTS.items(), parts, strict=True):
            unused = known and name in ("core", "whole", "many")
            columns.append(ta.binary_column(values[picks].astype(kind), none if unused else bounds))
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "known", "base", *PARTS])


def _anchors(symbols: Symbols, cover: Cover, buckets: int):
    residue = np.zeros(cover.period, bool)
    residue[list(cover.residues)] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            data, values, bounds = symbols(batch.column("text"))
            sizes = np.diff(bounds)
            of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            places = np.arange(len(data), dtype=np.int64)
            here = residue[(places - bounds[of]) % cover.period] & (places + cover.core <= bounds[of + 1])
            places = places[here & (sizes[of] >= cover.length)]
            of = of[places]
            cores = ta.range_hashes(data, places, places + cover.core, values)
            begins = np.maximum(places - cover.period + 1, bounds[of])
            ends = np.minimum(places + cover.length, bounds[of + 1])
            wholes = ta.range_hashes(data, begins, ends, values)
            wholes = ta.mix(wholes + ((places - begins) * cover.length + ends - places).astype(np.uint64))
            ids = batch.column("text_id").to_numpy()[of]
            yield from _pack(buckets, ids, places - bounds[of], cores, wholes)

    return run


def _compare(batches: Iterable[pa.RecordBatch], homes: int) -> Iterator[pa.RecordBatch]:
    """Sort the fingerprints of some buckets and mark those with an equal neighbour."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for known in (True, False):
            rows = batch.filter(pc.equal(batch.column("known"), known))
            part = {name: np.frombuffer(ta.text_bytes(rows.column(name))[0].tobytes(), kind) for name, kind in PARTS.items()}
            sizes = np.diff(ta.text_bytes(rows.column("text_low"))[1]) // 2
            wide = lambda name, by, part=part: part[name].astype(np.int64) << by
            texts = wide("text_low", 0) + wide("text_mid", 16) + wide("text_high", 32)
            texts += np.repeat(rows.column("base").to_numpy(), sizes)
            places = wide("place_low", 0) + wide("place_high", 16)
            if known:
                yield _found(texts, places, np.full(len(texts), SURE), homes)
            else:
                cores = wide("core", 0) + (np.repeat(rows.column("bucket").to_numpy(), sizes).astype(np.int64) << 32)
                held.append((texts, places, cores, part["whole"], part["many"]))
    if not held:
        return
    texts, places, cores, wholes, many = (np.concatenate(values) for values in zip(*held, strict=True))
    held.clear()
    order = np.argsort(cores)
    near = cores[order[1:]] == cores[order[:-1]]
    some = np.zeros(len(order), bool)  # those not alone with their core
    some[1:] |= near
    some[:-1] |= near
    order = order[some | (many[order] > 0)]
    order = order[np.lexsort((wholes[order], cores[order]))]
    new_core = np.concatenate(([True], cores[order[1:]] != cores[order[:-1]]))[: len(order)]
    new_whole = new_core | np.concatenate(([True], wholes[order[1:]] != wholes[order[:-1]]))[: len(order)]
    of_whole, of_core = np.cumsum(new_whole) - 1, np.cumsum(new_core) - 1
    repeats = (np.bincount(of_whole) > 1) | (np.bincount(of_whole, many[order]) > 0)
    mixed = np.bincount(of_core[new_whole]) > 1
    marks = SURE * repeats[of_whole] + OPEN * (new_whole & mixed[of_core])
    yield _found(texts[order], places[order], marks, homes)


def _found(texts: np.ndarray, places: np.ndarray, marks: np.ndarray, homes: int) -> pa.RecordBatch:
    """Places and their marks, packed as ``place * 4 + mark``, for the task that gathers those of a text."""
    keep = np.flatnonzero(marks)
    home = (ta.mix(texts[keep].astype(np.uint64)) % np.uint64(homes)).astype(np.int32)
    turn = np.argsort(home, kind="stable")
    keep, home = keep[turn], home[turn]
    begins = _begins(home)
    bounds = np.append(begins, len(home))
    packed = ta.binary_column(places[keep] * 4 + marks[keep], bounds)
    return pa.RecordBatch.from_arrays(
        [pa.array(home[begins]), ta.binary_column(texts[keep], bounds), packed], ["home", "texts", "marks"]
    )


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text with all its marks."""
    get = lambda batch, name: np.frombuffer(ta.text_bytes(batch.column(name))[0].tobytes(), np.int64)
    if held := [(get(batch, "texts"), get(batch, "marks")) for batch in batches]:
        texts, marks = (np.concatenate(values) for values in zip(*held, strict=True))
        order = np.argsort(texts, kind="stable")
        begins = _begins(texts[order])
        column = ta.binary_column(marks[order], np.append(begins, len(order)))
        yield pa.RecordBatch.from_arrays([pa.array(texts[order][begins]), column], ["text_id", "marks"])


def _begins(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])


def _unpack(column: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (within all symbols of the batch), marks and texts of a column of packed marks."""
    data, cuts = ta.text_bytes(column)
    packed = np.frombuffer(data.tobytes(), np.int64)
    of = np.repeat(np.arange(len(column)), np.diff(cuts) // 8)
    return (packed >> 2) + bounds[of], packed & 3, of


def _across(places: np.ndarray, of: np.ndarray, bounds: np.ndarray, cover: Cover) -> np.ndarray:
    """Which places start a passage across one of these anchors."""
    begins = np.maximum(places - cover.period + 1, bounds[of])
    ends = np.minimum(places, bounds[of + 1] - cover.length) + 1
    return ta.covered(begins, np.maximum(ends - begins, 0), int(bounds[-1]))


def _passages(symbols: Symbols, cover: Cover, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            data, values, bounds = symbols(batch.column("text"))
            places, marks, of = _unpack(batch.column("marks"), bounds)
            opened = (marks & OPEN) > 0
            starts = np.flatnonzero(_across(places[opened], of[opened], bounds, cover))
            of = np.searchsorted(bounds, starts, "right") - 1
            wholes = ta.range_hashes(data, starts, starts + cover.length, values)
            yield from _pack(buckets, batch.column("text_id").to_numpy()[of], starts - bounds[of], wholes, wholes)

    return run


def repeated(batch: pa.RecordBatch, symbols: Symbols, cover: Cover) -> tuple[np.ndarray, np.ndarray]:
    """Which symbols of a batch lie in a repeated passage, and the bounds of its texts."""
    _, _, bounds = symbols(batch.column("text"))
    places, marks, of = _unpack(batch.column("marks"), bounds)
    sure = (marks & SURE) > 0
    starts = _across(places[sure], of[sure], bounds, cover)
    places, marks, _ = _unpack(batch.column("passages"), bounds)
    starts[places[(marks & SURE) > 0]] = True
    copied = (batch.column("copies").to_numpy() > 1) & (np.diff(bounds) >= cover.length)
    inside = ta.covered(np.flatnonzero(starts), cover.length, int(bounds[-1]))
    return inside | np.repeat(copied, np.diff(bounds)), bounds


def mark_repeats(texts: DataFrame, symbols: Symbols, cover: Cover, scratch: Scratch) -> DataFrame:
    """Mark the repeated passages of distinct texts.

    ``texts`` holds ``text_hash``, ``text`` and ``copies``. Returns those that may
    hold repeats, with what ``repeated`` needs to find them.
    """
    spark = texts.sparkSession
    homes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 8 * homes
    texts = scratch.write("texts", texts.withColumn("text_id", F.monotonically_increasing_id()))

    def compared(rows: DataFrame, run) -> DataFrame:
        packed = rows.mapInArrow(run, PACKED)
        found = packed.repartition("bucket").mapInArrow(lambda batches: _compare(batches, homes), FOUND)
        return found.repartition("home").mapInArrow(_gather, MARKS)

    marks = scratch.write("marks", compared(texts.select("text_id", "text"), _anchors(symbols, cover, buckets)))
    some = texts.join(marks, "text_id", "left").where("marks is not null or copies > 1")
    some = scratch.write("some", some)
    scratch.drop("texts", "marks")
    opened = some.where("marks is not null").select("text_id", "text", "marks")
    passages = compared(opened, _passages(symbols, cover, buckets)).withColumnRenamed("marks", "passages")
    return some.join(scratch.write("passages", passages), "text_id", "left")


def distinct_texts(docs: DataFrame, text: str, least_bytes: int) -> DataFrame:
    """Each different text once, with its hash and the number of its copies; shorter ones are left out."""
    long_enough = docs.where(F.octet_length(text) >= least_bytes).select(F.col(text).alias("text"))
    grouped = long_enough.groupBy(text_hash("text").alias("text_hash"))
    return grouped.agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))


def text_hash(text: str):
    """128-bit hash that stands for a whole text."""
    return F.unhex(F.md5(F.col(text).cast("binary")))
