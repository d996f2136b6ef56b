"""Substring deduplication of bytes: strings that texts share or repeat.

Any two equal strings of ``length`` bytes hold the same places of a difference cover
at some common offset. The fingerprints around those places are brought together,
first of what all strings across a place share, then, where these are equal, of the
whole strings. Strings with equal fingerprints are repeats. No order of suffixes is built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airlake.llm import covers
from airlake.llm import textarrays as ta
from airlake.llm.storage import Scratch

LENGTH = 200
# A perfect difference set: every residue modulo 133 is the difference of two of these.
COVER = covers.Cover(LENGTH, 133, (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109))


def repeated_bytes(docs: DataFrame, text: str = "text", cover: covers.Cover = COVER) -> DataFrame:
    """Take every byte out of the texts that lies in a repeated string of ``cover.length`` bytes.

    A string is repeated if it also starts anywhere else, in the same text or in
    another, copies of a text included; strings never cross texts. Returns one row
    for each different text that loses bytes: ``text_hash`` (see
    ``covers.text_hash``), ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, which may no longer be valid UTF-8). Null, empty
    and shorter texts lose nothing and have no row. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "suffixes")
    texts = covers.distinct_texts(docs, text, cover.length)
    marked = covers.mark_repeats(texts, covers.byte_symbols, cover, scratch)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            inside, bounds = covers.repeated(batch, covers.byte_symbols, cover)
            data, _ = ta.text_bytes(batch.column("text"))
            removed = np.diff(np.concatenate(([0], np.cumsum(inside)))[bounds])
            spans = np.diff(np.searchsorted(ta.runs(inside, bounds)[0], bounds))
            kept = ta.binary_column(data[~inside], bounds - np.concatenate(([0], np.cumsum(removed))))
            columns = [batch.column("text_hash"), pa.array(removed), pa.array(spans), kept]
            yield pa.RecordBatch.from_arrays(columns, ["text_hash", "n_removed", "n_spans", "kept"])

    found = marked.mapInArrow(run, "text_hash binary, n_removed long, n_spans long, kept binary")
    return found.where("n_removed > 0")
