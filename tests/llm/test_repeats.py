import re
from collections import Counter

import numpy as np

from airlake.llm import covers, passage_dedup, suffix_dedup
from tests.llm.text_cases import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def removed(rows, length):
    """By plain counting: which symbols of each row lie in a window found twice."""
    count = Counter(tuple(row[i : i + length]) for row in rows for i in range(len(row) - length + 1))
    out = []
    for row in rows:
        inside = np.zeros(len(row), bool)
        for i in range(len(row) - length + 1):
            if count[tuple(row[i : i + length])] > 1:
                inside[i : i + length] = True
        out.append(inside)
    return out


def test_covers_hold_every_difference():
    for cover in (suffix_dedup.COVER, passage_dedup.COVER):
        found = {(a - b) % cover.period for a in cover.residues for b in cover.residues}
        assert found == set(range(cover.period)) and cover.core > 0


def test_bytes(spark):
    rows = texts(90, seed=1)
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(rows)], "text string, kept int")
    got = {bytes(r.text_hash): r for r in suffix_dedup.repeated_bytes(docs).collect()}
    hashes = [r.h for r in docs.select(covers.text_hash("text").alias("h")).collect()]
    data = [(t or "").encode() for t in rows]
    for text_hash, text, inside in zip(hashes, data, removed(data, 200), strict=True):
        row = got.get(bytes(text_hash)) if text_hash else None
        assert (row.n_removed if row else 0) == inside.sum(), text[:60]
        if row:
            assert bytes(row.kept) == bytes(np.frombuffer(text, np.uint8)[~inside])
            assert row.n_spans == (np.diff(np.concatenate(([0], inside.astype(int)))) == 1).sum()


def test_words(spark):
    rows = texts(90, seed=2)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(rows)], "doc_id int, text string, marks int, _x string")
    got = {r.doc_id: r.text for r in passage_dedup.remove_repeated_words(docs).collect()}
    words = [WORD.findall(t or "") for t in rows]
    assert len(got) == len(rows)
    for i, inside in enumerate(removed(words, 35)):
        left = " ".join(w for w, out in zip(words[i], inside, strict=True) if not out)
        assert got[i] == (left if inside.any() else rows[i])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string")
    assert suffix_dedup.repeated_bytes(docs).count() == 0
    assert passage_dedup.repeated_words(docs).count() == 0
