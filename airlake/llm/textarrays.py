"""Columns of texts as flat NumPy arrays, with hashes of any of their ranges.

A column of an Arrow batch is one run of UTF-8 bytes plus document bounds, so
words, windows and lines of many documents are found and hashed by a few array
operations instead of a Python loop over documents. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

STEP = 1 << 20  # symbols hashed at once; bounds the memory that one long text needs
BASE = 0x2545F4914F6CDD1D
MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(BASE, STEP)
INVERSES = _powers(pow(BASE, -1, 1 << 64), STEP)
BYTE_VALUES = np.random.default_rng(20250301).integers(0, 1 << 64, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text; longer texts come alone."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (and the last one ends)."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_ranges(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without ASCII white space), and each text's first word."""
    starts, ends = runs(~IS_SPACE[text], bounds)
    return starts, ends, np.searchsorted(starts, bounds)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values; runs end where a text does."""
    cuts = bounds[(bounds > 0) & (bounds < len(inside))]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _prefix_sums(symbols: np.ndarray, values: np.ndarray | None, points: np.ndarray) -> np.ndarray:
    """Polynomial prefix hash of ``symbols`` before each of the ascending ``points``."""
    out = np.empty(len(points), np.uint64)
    total, high, done = 0, 1, 0
    for begin in range(0, len(symbols), STEP):
        part = symbols[begin : begin + STEP]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        terms = (part if values is None else values[part]) * POWERS[: len(part)]
        if high != 1:
            terms *= np.uint64(high)
        np.cumsum(terms, out=sums[1:])
        if total:
            sums += np.uint64(total)
        upto = int(np.searchsorted(points, begin + len(part), "left"))
        out[done:upto] = sums[points[done:upto] - begin]
        done, total = upto, int(sums[-1])
        high = high * pow(BASE, STEP, 1 << 64) & MASK
    out[done:] = total
    return out


def range_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None
) -> np.ndarray:
    """64-bit hash of every range ``symbols[start:end]``; starts and ends ascend.

    ``values`` gives the number that stands for each byte; without it, symbols
    are 64-bit numbers themselves.
    """
    out = _prefix_sums(symbols, values, ends) - _prefix_sums(symbols, values, starts)
    out *= INVERSES[starts & (STEP - 1)]
    if len(symbols) > STEP:
        out *= _powers(pow(BASE, -STEP, 1 << 64), len(symbols) // STEP + 1)[starts // STEP]
    out += (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(out)


def gather(flat: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the lists ``picks`` of a flat array of lists in a row; also where each one starts."""
    sizes = (bounds[1:] - bounds[:-1])[picks]
    at = np.concatenate(([0], np.cumsum(sizes)))
    return flat[np.repeat(bounds[:-1][picks] - at[:-1], sizes) + np.arange(at[-1])], at


def covered(spans: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a span that starts at ``spans`` and has these ``lengths``."""
    edge = np.bincount(spans, minlength=size + 1)[: size + 1].astype(np.int64)
    edge -= np.bincount(spans + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(edge)[:size] > 0


class ChunkCache:
    """Encodes chunks of text to ids, each distinct chunk once.

    ``encode`` takes a list of byte strings and returns the ids of each as the bytes of
    unsigned 32-bit integers.
    Once more than ``most`` chunks are held, the next batch starts afresh, so
    memory stays bounded however many distinct chunks there are.
    """

    def __init__(self, encode, most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.names = np.zeros(0, np.uint64)  # sorted hashes of the chunks held
        self.places = np.zeros(0, np.int64)  # where the ids of each one are
        self.flat, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def ids(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks in a row, and where those of each chunk start."""
        if len(self.names) > self.most:
            self.clear()
        hashes = range_hashes(text, starts, ends, BYTE_VALUES)
        distinct, first, picks = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.names, distinct)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == distinct[known]
        new = np.flatnonzero(~known)
        if len(new):
            raw = text.tobytes()
            chunks = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            found = self.encode(chunks)
            self.names = np.insert(self.names, at[new], distinct[new])
            self.places = np.insert(self.places, at[new], len(self.places) + np.arange(len(new)))
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self.flat = np.concatenate((self.flat, np.frombuffer(b"".join(found), np.uint32)))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes)))
        return gather(self.flat, self.bounds, self.places[np.searchsorted(self.names, distinct)][picks])


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ranges of an array as a column of byte strings; ``bounds`` counts items."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())
