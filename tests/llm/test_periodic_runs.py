import random
import re

import numpy as np

from airlake.llm import periodic_runs as pr
from tests.llm.text_cases import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(words):
    """All runs of a list of words by trying every period."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            m = i
            while m + q < n and words[m] == words[m + q]:
                m += 1
            if m + q - i >= max(12, 2 * q):
                found.setdefault((i, m + q), q)
            i = m + 1
    return sorted((start, end, q) for (start, end), q in found.items())


def repetitive(rng, n):
    """Made-up word lists with loops inside loops."""
    out = []
    while len(out) < n:
        unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 21, 40]))]
        out += unit * rng.choice([1, 2, 3, 7]) + unit[: rng.randrange(len(unit) + 1)]
        if out and rng.random() < 0.3:
            out += out[-rng.randrange(1, len(out) + 1) :]
    return out


def test_runs_match_trying_every_period(monkeypatch):
    rng = random.Random(5)
    cases = [repetitive(rng, rng.choice([0, 5, 12, 13, 30, 100, 300])) for _ in range(400)]
    cases += [[1] * 500, [1, 2] * 200, [], [1] * 11, [1] * 12, [rng.randrange(2) for _ in range(800)]]
    fib = ([1], [1, 2])
    while len(fib[1]) < 900:
        fib = (fib[1], fib[1] + fib[0])
    cases.append(fib[1])
    for pairs in (pr.PAIRS, 50):
        monkeypatch.setattr(pr, "PAIRS", pairs)
        for size in (1, 25):
            for i in range(0, len(cases), size):
                group = cases[i : i + size]
                first = np.concatenate(([0], np.cumsum([len(c) for c in group])))
                got = pr.find_runs(np.array(sum(group, []), np.uint64), first)
                want = [(a + at, b + at, q) for at, case in zip(first, group) for a, b, q in plain(case)]
                assert [tuple(r) for r in got.tolist()] == want


def test_collapsed_texts_and_odd_rows(spark):
    loop = "now and then " * 10
    rows = [(1, f"start {loop}\nend"), (2, None), (3, ""), (1, "a b"), (None, "x " * 12), (4, "x " * 11)]
    rows += [(10 + i, t) for i, t in enumerate(texts(30))]
    rows += [(100 + i, " ".join(map(str, repetitive(random.Random(i), 200)))) for i in range(20)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    got = pr.periodic_runs(docs).collect()
    for (key, text), row in zip(rows, got, strict=True):
        words = WORD.findall(text or "")
        runs = plain(words)
        dropped = {i for start, end, q in runs for i in range(start + q, end)}
        assert (row.doc_id, row.n_words) == (key, len(words))
        assert sorted(tuple(r) for r in row.runs) == sorted((start, end - start, q) for start, end, q in runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert got[0].collapsed == "start now and then end"
    assert pr.periodic_runs(docs.limit(0)).count() == 0


def test_a_very_long_loop_takes_one_pass():
    words = np.tile(np.arange(7, dtype=np.uint64), 200_000)
    assert pr.find_runs(words, np.array([0, len(words)])).tolist() == [[0, len(words), 7]]
