"""Runs: stretches of words that repeat with a fixed period, such as looping output.

A run of period ``q`` equals itself shifted by ``q`` words, over at least as many words
as the overlap of its two copies. So words in a row as long as the least overlap are
looked up in an index, and every pair of equal ones in a document, ``q`` words apart,
is a seed on the diagonal of lag ``q``. Seeds in a row belong to one match. Each match
is extended once, to the full run, and pairs inside a run already found are skipped.

Lags are taken in classes that double. Longer lags overlap for longer, so their seeds
are longer and start at fewer places; together that bounds the seeds by the length of a
text times the number of classes, however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import textarrays as ta
from airlake.llm.passage_dedup import join_words

LEAST = 12  # words in a run
SEED = 6  # least overlap of a run with its shifted self: the smaller of q and 12 - q is never above 6
PAIRS = 1 << 22  # seeds looked at together
RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Ranges:
    """Compares any two ranges of words by their hashes."""

    def __init__(self, words: np.ndarray):
        powers = ta._powers(ta.BASE, len(words) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(words) * powers[:-1])))
        self.powers = powers

    def equal(self, a: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ranges from ``a`` and from ``a + lag`` on are equal over ``length`` words."""
        first = self.sums[a + length] - self.sums[a]
        return first * self.powers[lag] == self.sums[a + lag + length] - self.sums[a + lag]


def reach(ranges: Ranges, at: np.ndarray, lag: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``at`` on (or before it) equal those ``lag`` later, ``room`` at most."""
    done = np.zeros(len(at), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step:
        some = np.flatnonzero(done + step <= room)
        start = at[some] - done[some] - step if back else at[some] + done[some]
        done[some[ranges.equal(start, lag[some], np.full(len(some), step))]] += step
        step >>= 1
    return done


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows of start, end and period, by start, then period.

    ``words`` holds the hashes of all words, ``first`` where each text begins. Starts and
    ends count from the first word of all.
    """
    n = len(words)
    found = np.zeros((0, 3), np.int64)
    if n < LEAST:
        return found
    ends = np.repeat(first[1:], np.diff(first))
    texts = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    begins = first[:-1]

    whole = np.flatnonzero(np.arange(n) + SEED <= ends)
    grams = ta.mix(ta.range_hashes(words, whole, whole + SEED) + texts[whole] * np.uint64(ta.BASE))
    ordered = np.sort(grams)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return found
    repeated = np.zeros(n + 1, bool)  # places whose next SEED words occur again in their text
    repeated[whole] = again[np.minimum(np.searchsorted(again, grams), len(again) - 1)] == grams
    breaks = np.flatnonzero(~repeated)
    ranges = Ranges(words)
    low, longest = 1, int(np.diff(first).max())
    while 2 * low <= longest:
        high = 2 * low  # lags of this class: low to high - 1
        overlap = max(low, SEED, LEAST - high + 1)
        size = max(SEED, low // 2)
        stride = min(size, overlap - size + 1)
        places = np.flatnonzero(repeated)
        places = places[breaks[np.searchsorted(breaks, places)] - places >= size - SEED + 1]
        if not len(places):
            break
        names = ta.range_hashes(words, places, places + size) + texts[places] * np.uint64(ta.BASE)
        names = np.unique(names, return_inverse=True)[1].astype(np.int64)
        order = np.lexsort((places, names))
        index = names[order] * (n + 1) + places[order]
        anchors = np.flatnonzero(places % stride == 0)
        base, anchors = names[anchors] * (n + 1), places[anchors]

        # equal words farther apart within a run of a period up to their own length belong to that run
        far = np.zeros(n + 1, np.int64)
        short = found[found[:, 2] <= size]
        np.maximum.at(far, short[:, 0], short[:, 1])
        far = np.maximum.accumulate(far)[anchors]
        from_ = np.searchsorted(index, base + np.maximum(anchors + low, far - size + 1))
        counts = np.maximum(np.searchsorted(index, base + np.minimum(anchors + high, n)) - from_, 0)
        total = np.cumsum(counts)
        part = 0
        while part < len(anchors):
            upto = max(part + 1, int(np.searchsorted(total, (total[part - 1] if part else 0) + PAIRS, "right")))
            many = counts[part:upto]
            a = np.repeat(anchors[part:upto], many)
            within = np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
            lag = places[order[np.repeat(from_[part:upto], many) + within]] - a
            found = np.concatenate((found, matches(ranges, a, lag, size, stride, begins, ends, texts)))
            part = upto
        # the same stretch also repeats with multiples of its period
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        found = found[new]
        low = high
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def matches(ranges, a, lag, size, stride, begins, ends, texts) -> np.ndarray:
    """The runs that seeds of ``size`` words at ``a`` and ``a + lag`` belong to."""
    order = np.lexsort((a, lag))
    a, lag = a[order], lag[order]
    new = np.ones(len(a), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (a[1:] != a[:-1] + stride)
    heads = np.flatnonzero(new)
    last = a[np.append(heads[1:], len(a))[: len(heads)] - 1] + size  # each diagonal is covered up to here
    a, lag = a[heads], lag[heads]
    left = a - reach(ranges, a, lag, a - begins[texts[a].astype(np.int64)], back=True)
    right = last + reach(ranges, last, lag, ends[a] - lag - last, back=False) + lag
    length = right - left
    keep = (length >= 2 * lag) & (length >= LEAST)
    return np.stack((left[keep], right[keep], lag[keep]), 1)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the runs of every whole text, and the text with each run cut to its first period.

    Words are runs of characters without ASCII white space, numbered from 0. A run has at
    least 12 words and two periods; it is as long as its period lasts, and that period is
    its smallest. Returns one row per document: its key, ``n_words``, ``runs`` (by start,
    then period) and ``collapsed``: the words outside runs and in the first period of one,
    unless another run drops them, joined by one space. Null and empty texts have no words
    and no runs. Repeated rows give repeated results. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            data, bounds = ta.text_bytes(batch.column("text"))
            starts, ends, first = ta.word_ranges(data, bounds)
            found = find_runs(ta.range_hashes(data, starts, ends, ta.BYTE_VALUES), first)
            edge = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edge, found[:, 0] + found[:, 2], 1)
            np.add.at(edge, found[:, 1], -1)
            drop = np.cumsum(edge)[:-1] > 0
            kept, at = join_words(data, bounds, ~drop)
            of = np.searchsorted(first, found[:, 0], "right") - 1
            offsets = np.searchsorted(of, np.arange(batch.num_rows + 1))
            parts = [pa.array(found[:, 0] - first[of]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])]
            runs = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"])
            )
            collapsed = ta.binary_column(kept, at).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first)), runs, collapsed], ["id", "n_words", "runs", "collapsed"]
            )

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, {RESULT}")
    return found.withColumnRenamed("id", key)
