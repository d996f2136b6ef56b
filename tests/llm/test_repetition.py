import re

import pyarrow as pa

from airlake.llm.repetition import measure, repetition_quality
from tests.llm.text_cases import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The same figures by plain loops over one text."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(n - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    longest = 0
    for i in range(n):
        for j in range(i):
            k = longest + 1
            while i + k <= n and words[i : i + k] == words[j : j + k]:
                longest, k = k, k + 1
    return {
        "n_words": n,
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "longest_repeat": longest if longest >= 8 else 0,
    }


def test_figures_match_plain_loops():
    rows = texts()
    got = measure(pa.array(rows))
    for i, text in enumerate(rows):
        assert {k: int(v[i]) for k, v in got.items()} == plain(text), repr(text)[:80]


def test_verdicts_and_odd_tables(spark):
    clean = " ".join(f"w{i}" for i in range(100))
    many, part = " ".join(f"v{i}" for i in range(200)), lambda at: " ".join(f"v{i}" for i in range(at, at + 10))
    rows = [(1, clean, "x"), (1, clean, "x"), (None, "word " * 200, None), (3, None, "y"), (4, "too short", "y"),
            (5, clean + " " + " ".join(f"w{i}" for i in range(25)), "quotes a quarter of itself"),
            (6, f"{many} a {part(0)} b {part(20)} c {part(40)}", "many short repeats"), (7, f"{many} a {part(0)}", "few")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted((r.doc_id or 0, r.base_failed, r.kept) for r in repetition_quality(docs).collect())
    assert got == [(0, True, False), (1, False, True), (1, False, True), (3, True, False), (4, True, False),
                   (5, True, False), (6, False, False), (7, False, True)]
    assert repetition_quality(docs.limit(0)).count() == 0
