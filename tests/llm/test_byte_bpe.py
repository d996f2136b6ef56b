import os
import random
import sys

import numpy as np
import pytest
import tiktoken

from airlake.llm.byte_bpe import PATTERN, ByteBpe, byte_bpe
from tests.llm.text_cases import texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe():
    with open(RANKS, "rb") as file:
        return ByteBpe(file.read())


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_pieces_match_the_library(bpe, library):
    rng = random.Random(3)
    tokens = list(bpe.ranks)
    for _ in range(5000):
        joined = b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 6))).decode("utf-8", "replace")
        assert bpe.encode(joined) == library.encode_ordinary(joined), repr(joined)
    for letters in ("a", "ab", "aeiou", "  \n", "0#é"):
        text = "".join(rng.choice(letters) for _ in range(3000))
        assert bpe.encode(text) == library.encode_ordinary(text)


def test_every_character_is_split_as_in_the_library(bpe, library):
    known = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for begin in range(0, len(known), 50000):
        text = "".join(f"a{c}1{c} {c}." for c in known[begin : begin + 50000])
        if bpe.encode(text) != library.encode_ordinary(text):
            wrong = [c for c in known[begin : begin + 50000] if bpe.encode(f"a{c}1{c} {c}.") != library.encode_ordinary(f"a{c}1{c} {c}.")]
            assert not wrong, [hex(ord(c)) for c in wrong]


def test_table_round_trip(spark, library):
    rows = [(i if i % 9 else None, text, i) for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    got = byte_bpe(docs, RANKS).collect()
    assert len(got) == len(rows)
    for row, (doc_id, text, _) in zip(got, rows, strict=True):
        assert row.doc_id == doc_id
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
        assert row.n_tokens * 4 == len(row.ids)
    assert byte_bpe(docs.limit(0), RANKS).count() == 0
