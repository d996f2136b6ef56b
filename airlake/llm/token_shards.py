"""Token ids in binary shards that can be searched without unpacking them.

A shard is a wavelet matrix: one bit-plane for each bit of an id, highest first,
where each plane is ordered by the bit above it. With the number of ones before
every block it reads single ids, counts an id and finds its occurrences, at two
bytes per token for 16-bit vocabularies. Shards are rows of zstd-compressed
Parquet files, so Spark's own writer commits them and any storage can hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm import textarrays as ta
from airlake.llm.storage import finished_shuffles_removed

SHARD_TOKENS = 1 << 21
BLOCK = 512  # bits between two entries of the rank directory

# Kinds of bytes: white space, letters, digits, signs, and those that bind to what stands beside them
# (apostrophes, as in "don't", and all parts of non-ASCII characters, which may combine).
SPACE, LETTER, DIGIT, SIGN, BOUND = range(5)
KINDS = np.full(256, SIGN, np.uint8)
KINDS[ta.IS_SPACE] = SPACE
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[48:58] = DIGIT
KINDS[[ord("'"), *range(128, 256)]] = BOUND
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

SHARD = (
    "part long, before long, bits long, n_tokens long, n_docs long, zeros array<long>, planes binary, ranks binary, "
    "ends binary"
)


class WaveletMatrix:
    """A sequence of ids below ``2 ** bits`` with access, count and lookup."""

    def __init__(self, size: int, zeros: list[int], planes: np.ndarray, ranks: np.ndarray):
        self.size, self.zeros, self.planes, self.ranks = size, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            plane = np.zeros(-(-(len(ids) + 1) // BLOCK) * BLOCK // 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            plane[: len(packed)] = packed
            counts = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            ranks.append(np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.uint32))
            planes.append(plane)
            zeros.append(len(ids) - int(ones.sum()))
            ids = np.concatenate((ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))))
        return cls(len(ids), zeros, np.array(planes), np.array(ranks))

    def _ones(self, level: int, at: int) -> int:
        """Ones before ``at`` in a plane."""
        block, plane = at // BLOCK, self.planes[level]
        rest = np.unpackbits(plane[block * BLOCK // 8 : -(-at // 8)], bitorder="little")[: at % BLOCK]
        return int(self.ranks[level][block]) + int(rest.sum())

    def access(self, at: int) -> int:
        """The id at a place."""
        out = 0
        for level, zeros in enumerate(self.zeros):
            one = int(self.planes[level][at // 8]) >> at % 8 & 1
            ones = self._ones(level, at)
            at = zeros + ones if one else at - ones
            out = out << 1 | one
        return out

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, begin), self._ones(level, end)
            one = token >> len(self.zeros) - 1 - level & 1
            begin, end = (zeros + a, zeros + b) if one else (begin - a, end - b)
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``begin`` up to ``end``."""
        a, b = self._range(token, begin, self.size if end is None else end)
        return b - a

    def find(self, token: int) -> list[int]:
        """All places of an id, in order."""
        begin, end = self._range(token, 0, self.size)
        places = np.arange(begin, end)
        for level in range(len(self.zeros) - 1, -1, -1):  # select: back up through the planes
            bits = np.unpackbits(self.planes[level], bitorder="little", count=self.size).astype(bool)
            one = token >> len(self.zeros) - 1 - level & 1
            places = np.flatnonzero(bits)[places - self.zeros[level]] if one else np.flatnonzero(~bits)[places]
        return places.tolist()

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], bitorder="little", count=self.size).astype(bool)
            back = np.empty_like(out)
            back[np.flatnonzero(~ones)] = out[: self.zeros[level]]
            back[np.flatnonzero(ones)] = out[self.zeros[level] :]
            out = back | ones.astype(kind) << kind(len(self.zeros) - 1 - level)
        return out.astype(np.uint32)


def pieces(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased text, start and end of every piece of a word, and each text's first piece.

    Words are cut where letters, digits and signs meet, and between digits. There are far
    fewer different pieces than words. A letter before a non-ASCII byte keeps its case, as
    it may form one character with an accent that follows.
    """
    kinds = KINDS[text]
    lower = LOWER[text]
    accented = np.flatnonzero(text[1:] > 127)
    lower[accented] = text[accented]
    begins = np.ones(len(text) + 1, bool)
    before, after = kinds[:-1], kinds[1:]
    begins[1:-1] = ((before != after) & (before != BOUND) & (after != BOUND)) | ((before == DIGIT) & (after == DIGIT))
    begins[1:-1] |= (before == SPACE) | (after == SPACE)
    begins[bounds] = True
    solid = kinds != SPACE
    starts = np.flatnonzero(begins[:-1] & solid)
    return lower, starts, np.flatnonzero(begins[1:] & solid) + 1, np.searchsorted(starts, bounds)


def check_pieces(tokenizer: Tokenizer) -> None:
    """Raise an error if a tokenizer joins what ``pieces`` cuts."""
    sample = "It's A1b22,c! (x)  D"
    data, bounds = ta.text_bytes(pa.array([sample]))
    lower, starts, ends, _ = pieces(data, bounds)
    parts = [lower[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if encode(sample) != [i for part in parts for i in encode(part)]:
        raise ValueError("the tokenizer must ignore case and white space and keep letters, digits and signs apart")


@lru_cache(2)
def encoder(vocabulary: str) -> ta.ChunkCache:
    """The tokenizer of a worker process, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(chunks: list[bytes]) -> list[bytes]:
        # one call for all words: calls cost more than words do, and offsets tell whose the ids are
        texts = [chunk.decode("utf-8", "replace") for chunk in chunks]
        found = tokenizer.encode(" ".join(texts), add_special_tokens=False)
        begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found.ids))
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        cuts = (4 * np.searchsorted(begins, bounds)).tolist()
        ids = np.array(found.ids, np.uint32).tobytes()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    return ta.ChunkCache(encode)


def write_token_shards(
    docs: DataFrame, path: str, vocabulary_file: str, end_id: int, key: str = "doc_id", text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every whole text, in the order of its key, into shards below ``path``.

    The tokenizer must ignore case and white space and keep letters, single digits and
    signs apart, as each distinct piece of a word is encoded once; others raise an error.
    ``end_id`` follows each document. Null texts count as empty; null keys come
    first; rows with the same key are ordered by their text. A document is never
    split, so a very long one makes a shard of its own size.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB
    tokenizer = Tokenizer.from_str(vocabulary.value)
    check_pieces(tokenizer)
    bits = int(max(tokenizer.get_vocab_size() - 1, end_id)).bit_length()
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, before = encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def pack() -> pa.RecordBatch:
            ids = np.concatenate([ids for ids, _, _ in held])
            ends = np.cumsum(np.concatenate([sizes for _, sizes, _ in held]))
            made = WaveletMatrix.build(ids, bits)
            row = {
                "part": part, "before": before, "bits": bits, "n_tokens": len(ids), "n_docs": len(ends),
                "zeros": made.zeros, "planes": made.planes.tobytes(), "ranks": made.ranks.tobytes(),
                "ends": ends.astype(np.int64).tobytes(),
            }
            columns = [pa.array([value]) for value in row.values()]
            keys = pa.concat_arrays([keys for _, _, keys in held])
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys))
            return pa.RecordBatch.from_arrays(columns, [*row, "keys"])

        for batch in ta.slices(batches, "text"):
            data, bounds = ta.text_bytes(batch.column("text"))
            lower, starts, ends, first = pieces(data, bounds)
            ids, at = cache.ids(lower, starts, ends)
            sizes = np.diff(at[first]) + 1
            closed = np.full(sizes.sum(), end_id, np.uint32)
            body = np.ones(len(closed), bool)
            body[np.cumsum(sizes) - 1] = False
            closed[body] = ids
            held.append((closed, sizes, batch.column("id")))
            if sum(len(ids) for ids, _, _ in held) >= shard_tokens:
                yield pack()
                before += sum(len(ids) for ids, _, _ in held)
                held = []
        if held:
            yield pack()

    ordered = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    with finished_shuffles_removed(docs.sparkSession):
        ordered.mapInArrow(run, f"{SHARD}, keys array<{kind}>").write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read the documents back from shards.

    Returns one row per document: its key, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers),
    both with the end id, and ``ids_crc32`` of those bytes.
    """
    shards = spark.read.parquet(path)
    # one row for each task that wrote shards, so small enough to broadcast at any size of the table
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                value = lambda name: row[name].as_py()
                array = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
                planes = array("planes", np.uint8).reshape(value("bits"), -1)
                ranks = array("ranks", np.uint32).reshape(value("bits"), -1)
                ids = WaveletMatrix(value("n_tokens"), value("zeros"), planes, ranks).ids()
                bounds = np.concatenate(([0], array("ends", np.int64)))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(bounds[:-1] + value("part_start") + value("before")), pa.array(np.diff(bounds)),
                     ta.binary_column(ids, bounds), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids", "ids_crc32"],
                )

    kind = shards.schema["keys"].dataType.elementType.simpleString()
    found = shards.join(F.broadcast(parts), "part").mapInArrow(
        run, f"id {kind}, start long, n_tokens long, ids binary, ids_crc32 long"
    )
    return found.withColumnRenamed("id", key)
