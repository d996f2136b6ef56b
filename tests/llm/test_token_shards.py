import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from airlake.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards
from tests.llm.text_cases import texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_wavelet_matrix_answers_like_the_list():
    rng = np.random.default_rng(5)
    for size in (0, 1, 511, 512, 513, 4000):
        ids = rng.integers(0, 40, size).astype(np.uint32)
        matrix = WaveletMatrix.build(ids, 6)
        assert (matrix.ids() == ids).all()
        assert [matrix.access(i) for i in range(0, size, 37)] == ids[::37].tolist()
        for token in (0, 7, 39, 63):
            assert matrix.find(token) == np.flatnonzero(ids == token).tolist()
            assert matrix.count(token, size // 3, size) == (ids[size // 3 :] == token).sum()


def test_shards_hold_what_the_library_gives(spark, tmp_path):
    # made up: case, digits, signs and accents that pieces of words could get wrong
    more = ["J\u030c j\u030c A\u0301b aé1É2", "It's IT'S 'tis x!'s a1B22,c!!(D) --'re", "12'3 ΑΣ σ. I\u0307 K\u212a", "w" * (1 << 20) + " 7"]
    rows = [(i // 2 * 3 if i else None, text, i) for i, text in enumerate(texts() + more)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, shard long")
    write_token_shards(docs, str(tmp_path / "shards"), VOCABULARY, end_id=2, shard_tokens=3000)
    got = sorted(read_token_shards(spark, str(tmp_path / "shards")).collect(), key=lambda row: row.start)
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    want = sorted(rows, key=lambda row: (-1 if row[0] is None else row[0], (row[1] or "").encode()))
    start = 0
    for row, (doc_id, text, _) in zip(got, want, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert bytes(row.ids) == ids.tobytes() and row.ids_crc32 == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_shards(docs, str(tmp_path / "none"), VOCABULARY, end_id=2)
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0


def test_tokenizers_that_keep_case_are_refused(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="ignore case"):
        write_token_shards(docs, str(tmp_path / "cased"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
