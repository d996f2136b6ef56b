"""Byte-level BPE encoding and decoding.

A sequence of tokens is what the merge rules give exactly when each two
neighbours are: when merging their joined bytes gives the same two tokens. So a
piece is encoded from left to right with the longest token that suits the one
before it, stepping back where nothing does. At most one such path leads to any
place, so no option is tried twice and the time is linear in the piece.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm import textarrays as ta

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """An encoder for one rank file (lines of a base64 token and its rank)."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # \s here is Unicode white space, without the separators that Python adds to it
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                                   .replace(r"\S", r"\P{White_Space}")).findall
        self.automaton = ahocorasick.Automaton()
        usable = {token: (rank, len(token)) for token, rank in self.ranks.items() if self.merge(token) == [rank]}
        for token, entry in usable.items():
            self.automaton.add_word(token.decode("latin-1"), entry)
        self.automaton.make_automaton()
        # for each token, the longest shorter one that it begins with
        self.shorter = {
            rank: next((usable[token[:k]] for k in range(size - 1, 0, -1) if token[:k] in usable), None)
            for token, (rank, size) in usable.items()
        }
        self.suits = lru_cache(1 << 19)(self._suits)
        sizes = [len(self.tokens.get(i, b"")) for i in range(max(self.tokens) + 1)]
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        self.bytes = np.frombuffer(b"".join(self.tokens.get(i, b"") for i in range(len(sizes))), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merge rules one by one; only for short pieces."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) * 2), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= len(self.ranks) * 2:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _suits(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        text = piece.decode("latin-1")
        path: list[tuple[int, int]] = []
        left: dict[int, tuple[int, int] | None] = {}  # the next token to try at each place
        at = 0
        while at < len(piece):
            token = left[at] if at in left else next(self.automaton.iter_long(text, at))[1]
            if token is None:
                at -= path.pop()[1]
                continue
            left[at] = self.shorter[token[0]]
            if not path or self.suits(path[-1][0], token[0]):
                path.append(token)
                at += token[1]
        return [rank for rank, _ in path]

    def encode(self, text: str) -> list[int]:
        return [rank for piece in self.split(text) for rank in self.encode_piece(piece.encode())]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of many lists of ids in a row, and where those of each list start."""
        data, at = ta.gather(self.bytes, self.bounds, ids)
        return data, at[bounds]


@lru_cache(2)
def encoder(rank_file: bytes, pattern: str) -> tuple[ByteBpe, ta.ChunkCache]:
    """One encoder for each worker process, kept between its tasks."""
    bpe = ByteBpe(rank_file, pattern)
    return bpe, ta.ChunkCache(lambda chunks: [array("I", bpe.encode(chunk.decode("utf-8", "replace"))).tobytes() for chunk in chunks])


def chunk_starts(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where the split pattern starts a new piece whatever stands before.

    These are single spaces between two characters that are no white space. A
    neighbour whose first byte also begins wide white space counts as such.
    """
    solid = (text > 32) & (text != 127)
    wide = np.isin(text, [0xC2, 0xE1, 0xE2, 0xE3])
    after = solid & ~wide
    before = solid.copy()
    before[1:] &= ~wide[:-1]
    before[2:] &= ~wide[:-2]
    cut = np.zeros(len(text), bool)
    cut[1:-1] = (text[1:-1] == 32) & before[:-2] & after[2:]
    cut[bounds[:-1][bounds[:-1] < len(text)]] = True
    return np.flatnonzero(cut)


def byte_bpe(docs: DataFrame, rank_file: str, pattern: str = PATTERN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns one row per document: its key, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded`` (bytes). Pieces that are a token
    as a whole become that token. Strings of special tokens are ordinary text.
    Null texts count as empty and have no ids. Other columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, under 1 MB

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, cache = encoder(ranks.value, pattern)
        for batch in ta.slices(batches, "text"):
            data, bounds = ta.text_bytes(batch.column("text"))
            starts = chunk_starts(data, bounds)
            ids, at = cache.ids(data, starts, np.append(starts[1:], len(data))) if len(starts) else (np.zeros(0, np.uint32), np.zeros(1, np.int64))
            cuts = at[np.searchsorted(starts, bounds)]
            decoded, ends = bpe.decode(ids, cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(cuts)), ta.binary_column(ids, cuts), ta.binary_column(decoded, ends)],
                ["id", "n_tokens", "ids", "decoded"],
            )

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, ids binary, decoded binary"
    )
    return found.withColumnRenamed("id", key)
