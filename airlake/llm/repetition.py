"""Quality rules: documents that repeat themselves.

A suffix array over the words of a document puts equal phrases side by side.
The common prefixes of neighbours are its maximal repeated phrases; their spans,
taken together, say how much of the document is repetition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import textarrays as ta

WINDOW = 8  # words; a phrase counts as repeated from this length on
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_COVERED = 0.2  # many short repeats
MAX_LONGEST = 0.15  # one long repeat

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_share double, longest_repeat long, base_failed boolean, kept boolean"
)


def suffix_order(words: np.ndarray, texts: np.ndarray, longest: int) -> np.ndarray:
    """Suffix arrays of several texts, one after the other, by prefix doubling.

    ``texts`` numbers the text of each word and ``longest`` is the size of the
    largest one; suffixes end with their text. Words are ordered by their hash,
    which puts equal prefixes together as any other order would.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.full(len(words), -1, np.int64)
        same = np.flatnonzero(texts[:-length] == texts[length:]) if length < len(words) else []
        after[same] = rank[length:][same]
        order = np.lexsort((after, rank, texts))
        new = (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0) | (np.diff(texts[order]) != 0)
        rank[order] = np.concatenate(([0], np.cumsum(new)))
        length *= 2
        if length >= longest:
            return order


def common_prefixes(words: np.ndarray, ends: np.ndarray, order: np.ndarray, longest: int) -> np.ndarray:
    """Words that each suffix shares with the one before it in ``order`` (0 for the first)."""
    left, right = order[:-1].copy(), order[1:].copy()
    left_end, right_end = ends[left], ends[right]
    shared = np.zeros(len(left), np.int64)
    levels, length = [words], 1
    while length * 2 <= longest:  # hashes of 1, 2, 4, ... words from each place on
        levels.append(ta.mix(levels[-1][:-length] * np.uint64(ta.BASE) + levels[-1][length:]))
        length *= 2
    for level in reversed(levels):
        at = np.flatnonzero((left + length <= left_end) & (right + length <= right_end))
        at = at[level[left[at]] == level[right[at]]]
        for place in (shared, left, right):
            place[at] += length
        length //= 2
    shared[left_end != right_end] = 0
    return np.concatenate(([0], shared))


def repeated_phrases(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest phrase from it on that its text holds twice."""
    sizes = np.diff(first)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    order = suffix_order(words, texts, int(sizes.max()))
    shared = common_prefixes(words, first[1:][texts], order, int(sizes.max()))
    out = np.empty(len(words), np.int64)
    out[order] = np.maximum(shared, np.append(shared[1:], 0))
    return out


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The figures of every text of a column, as arrays named like the columns of the result."""
    text, bounds = ta.text_bytes(column)
    starts, ends, first = ta.word_ranges(text, bounds)
    n_words = np.diff(first)
    sums = lambda marks, cuts: np.diff(np.concatenate(([0], np.cumsum(marks)))[cuts])
    letters = ((text & 0xC0) != 0x80) & ~ta.IS_SPACE[text]
    out = {"n_words": n_words, "word_chars": sums(letters, bounds), "n_symbols": sums(IS_SYMBOL[text], bounds)}

    line_starts, line_ends = ta.runs(text != 10, bounds)
    has_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    of = np.searchsorted(bounds, line_starts, "right") - 1
    lines = ta.range_hashes(text, line_starts, line_ends, ta.BYTE_VALUES)
    lines = ta.mix(lines + of.astype(np.uint64) * np.uint64(ta.BASE))
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(of[again], minlength=len(n_words))

    words = ta.range_hashes(text, starts, ends, ta.BYTE_VALUES)
    places = np.arange(len(words))
    texts = np.repeat(np.arange(len(n_words)), n_words)
    whole = np.flatnonzero(places + WINDOW <= first[1:][texts])
    windows = ta.range_hashes(words, whole, whole + WINDOW)
    windows = ta.mix(windows + texts[whole].astype(np.uint64) * np.uint64(ta.BASE))
    ordered = np.sort(windows)
    # only texts that hold some window twice have phrases long enough to look for
    out["n_repeat_words"] = np.zeros(len(n_words), np.int64)
    out["longest_repeat"] = np.zeros(len(n_words), np.int64)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        some = np.unique(texts[whole[np.isin(windows, twice)]])
        picked, begins = ta.gather(words, first, some)
        phrase = repeated_phrases(picked, begins)
        phrase[phrase < WINDOW] = 0
        at = np.flatnonzero(phrase)
        out["n_repeat_words"][some] = sums(ta.covered(at, phrase[at], len(picked)), begins)
        out["longest_repeat"][some] = np.maximum.reduceat(phrase, begins[:-1])
    return out


def verdicts(column: pa.Array, max_covered: float, max_longest: float) -> dict[str, np.ndarray]:
    """``measure`` with the verdict on every text."""
    got = measure(column)
    n, repeats = got["n_words"], got["n_repeat_words"]
    got["covered_share"] = repeats / np.maximum(n, 1)
    got["base_failed"] = (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n)
    fits = (got["covered_share"] <= max_covered) & (got["longest_repeat"] <= max_longest * n)
    got["kept"] = ~got["base_failed"] & fits
    return got


def drop_repetitive(
    docs: DataFrame, text: str = "text", max_covered: float = MAX_COVERED, max_longest: float = MAX_LONGEST
) -> DataFrame:
    """The rows of ``docs`` that ``repetition_quality`` keeps, without a shuffle.

    Null, empty and short texts go; repeated rows are judged one by one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text):
            yield batch.filter(pa.array(verdicts(batch.column(text), max_covered, max_longest)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def repetition_quality(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_covered: float = MAX_COVERED,
    max_longest: float = MAX_LONGEST,
) -> DataFrame:
    """Measure every whole text and tell which ones to keep.

    Returns one row per document with its key and the columns of ``RESULT``.
    ``base_failed``: fewer than 20 words, or over 30 % of the words in phrases
    of 8 words that the text holds twice or more. ``kept`` also asks that maximal
    repeated phrases cover at most ``max_covered`` of the words and that the
    longest is at most ``max_longest`` of them. Null and empty texts have no
    words, so they fail. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            got = verdicts(batch.column("text"), max_covered, max_longest)
            names = [part.split()[0] for part in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(got[n]) for n in names)], ["id", *names])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, {RESULT}")
    return found.withColumnRenamed("id", key)
