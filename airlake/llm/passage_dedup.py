"""Substring deduplication of words: passages that documents share.

Windows of words are hashed at the places of a difference cover only; any two
equal passages share an aligned anchor there, from which the match is extended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import covers
from airlake.llm import textarrays as ta
from airlake.llm.storage import Scratch

WORDS = 35
# A perfect difference set: every residue modulo 21 is the difference of two of these.
COVER = covers.Cover(WORDS, 21, (0, 1, 4, 14, 16))


def repeated_words(docs: DataFrame, text: str = "text", cover: covers.Cover = COVER) -> DataFrame:
    """Take every word out of the texts that lies in a repeated window of ``cover.length`` words.

    A window is repeated if its words also start anywhere else, in the same text
    or in another, copies of a text included. Returns one row for each different
    text that loses words: ``text_hash`` (see ``covers.text_hash``), ``n_removed``
    and ``kept`` (the remaining words, joined by one space). Null, empty and shorter
    texts lose nothing and have no row. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = covers.distinct_texts(docs, text, 2 * cover.length - 1)
    marked = covers.mark_repeats(texts, covers.word_symbols, cover, scratch)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            inside, first = covers.repeated(batch, covers.word_symbols, cover)
            data, bounds = ta.text_bytes(batch.column("text"))
            kept, at = join_words(data, bounds, ~inside)
            removed = np.diff(np.concatenate(([0], np.cumsum(inside)))[first])
            columns = [batch.column("text_hash"), pa.array(removed), ta.binary_column(kept, at)]
            yield pa.RecordBatch.from_arrays(columns, ["text_hash", "n_removed", "kept"])

    found = marked.mapInArrow(run, "text_hash binary, n_removed long, kept binary")
    return found.where("n_removed > 0").withColumn("kept", F.col("kept").cast("string"))


def join_words(data: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words to keep of each text, joined by one space, and where each text starts."""
    starts, ends, first = ta.word_ranges(data, bounds)
    spaced = np.append(data, np.uint8(32))
    ends = ends + 1  # each word takes along the white space after it ...
    pairs = np.stack((starts[keep], ends[keep]))
    sizes = pairs[1] - pairs[0]
    at = np.concatenate(([0], np.cumsum(sizes)))
    out = spaced[np.repeat(pairs[0] - at[:-1], sizes) + np.arange(at[-1])]
    out[at[1:] - 1] = 32  # ... which becomes a space, or goes at the end of a text
    kept_first = np.concatenate(([0], np.cumsum(keep)))[first]
    tails = at[kept_first[1:]][np.diff(kept_first) > 0] - 1
    left = np.ones(len(out), bool)
    left[tails] = False
    return out[left], np.concatenate(([0], np.cumsum(left)))[at[kept_first]]


def remove_repeated_words(docs: DataFrame, text: str = "text", cover: covers.Cover = COVER) -> DataFrame:
    """``docs`` with repeated passages taken out of its texts; other texts stay as they are.

    Null, empty and shorter texts stay, and so do rows of which nothing is left. Repeated
    rows lose what they share. Columns may have any names.
    """
    found = repeated_words(docs, text, cover).select("text_hash", "kept")
    joined = docs.select(F.struct("*").alias("row"), covers.text_hash(text).alias("text_hash")).join(found, "text_hash", "left")
    changed = F.when(F.col("kept").isNotNull(), F.col("kept")).otherwise(F.col("row")[text])
    return joined.select(*(changed.alias(name) if name == text else F.col("row")[name].alias(name) for name in docs.columns))
