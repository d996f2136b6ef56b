import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from airlake.llm import language_model as lm
from tests.llm.text_cases import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text, order):
    """For each token of a text, its n-grams of every length up to ``order``."""
    words = ["<s>"] * (order - 1) + WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]
    return [[tuple(words[i - k : i + 1]) for k in range(order)] for i in range(order - 1, len(words))]


def plain(rows, order):
    """Base score and score of every text by dictionaries; ``part`` is 0 (tested), 1 or 2 (kept apart)."""
    counts = {part: Counter(g for _, text, p in rows if p == part for token in grams(text, order) for g in token) for part in (1, 2)}
    contexts = {part: Counter(g[:-1] for _, text, p in rows if p == part for token in grams(text, order) for g in token) for part in (1, 2)}
    types = len({g for c in counts.values() for g in c if len(g) == 1})

    def chances(token, count, context, weights):
        out = [1 / (types + 1)]
        for k, g in enumerate(token):
            seen = context[g[:-1]]
            weight = weights.get((k, seen.bit_length()), 0)
            out.append(weight * count[g] / max(seen, 1) + (1 - weight) * out[-1])
        return out

    weights = {(k, b): 0.5 for k in range(order) for b in range(1, 40)}
    events = [token for _, text, p in rows if p == 2 for token in grams(text, order)]
    before = -math.inf
    while events:
        reached, drawn, gain = Counter(), Counter(), 0
        for token in events:
            p, left = chances(token, counts[1], contexts[1], weights), 1
            gain += math.log(p[-1]) / len(events)
            for k in range(order - 1, -1, -1):
                cell = k, contexts[1][token[k][:-1]].bit_length()
                here = left * weights.get(cell, 0) * counts[1][token[k]] / max(contexts[1][token[k][:-1]], 1) / p[k + 1]
                reached[cell] += left
                drawn[cell] += here
                left -= here
        weights = {}
        for k in range(order):
            for b in range(40):
                weights[k, b] = drawn[k, b] / (reached[k, b] + 1) if reached[k, b] or not b else weights[k, b - 1]
        if gain - before < lm.ENOUGH:
            break
        before = gain
    count, context = counts[1] + counts[2], contexts[1] + contexts[2]
    total, out = context[()], []
    for key, text, _ in rows:
        tokens = grams(text, order)
        base = sum(math.log10((count[t[0]] + 1) / (total + types + 1)) for t in tokens)
        score = sum(math.log10(chances(t, count, context, weights)[-1]) for t in tokens)
        out.append((key, len(tokens), sum(count[t[0]] > 0 for t in tokens), total, base, score))
    return out


def some_texts(n):
    """Made-up texts in which the next word depends on the last two."""
    rng, out = random.Random(2), list(ODD)
    for _ in range(n):
        words, size = [0, 1], rng.choice([5, 40, 200])
        while len(words) < size:
            words.append((words[-1] * 3 + words[-2] + rng.choice([0, 0, 0, 1, 2])) % 97)
        out.append(" ".join(rng.choice(["w", "W"]) + str(w) for w in words))
    return out


def test_scores_match_dictionaries(spark):
    rows = [(None if i == 20 else i // 2 * 2, t, 7) for i, t in enumerate(some_texts(80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    apart = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(lm.APART)) == 0, 2).otherwise(1)
    held = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    parts = docs.select("doc_id", "text", F.when(held, 0).otherwise(apart)).collect()
    for order in (3, 2):
        got = lm.language_scores(docs, ~held, order=order).collect()
        order_by = lambda r: (r[0] is None, r[0] or 0, r[1], round(r[4], 6))
        for a, b in zip(sorted(map(tuple, got), key=order_by), sorted(plain(parts, order), key=order_by), strict=True):
            assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9) and math.isclose(a[5], b[5], rel_tol=1e-6)
        tested = [r for r in got if r.doc_id is not None and r.doc_id % 3 == 0 and r.n_tokens > 30]
        assert 0 > sum(r.score for r in tested) > sum(r.base_score for r in tested)


def test_without_documents_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in lm.language_scores(docs, F.lit(False)).collect()}
    assert got == {1: (3, 0, 0, 0.0, 0.0), 2: (1, 0, 0, 0.0, 0.0)}
    assert lm.language_scores(docs.limit(0), F.lit(True)).count() == 0


def test_counts_take_few_bytes_and_questions_come_in_turns():
    for kind in (np.int64, np.uint32):
        for values in ([], [0, 0], [1, 255, 0], [70_000, 3]):
            data = lm.planes(np.array(values, kind))
            assert lm.from_planes(data, kind).tolist() == values and len(data) <= 1 + 3 * len(values)
    names, tokens = np.array([1, 2, 77 << 40, 99 << 50], np.uint64), np.array([0, 0, 2, 3, 2, 1], np.uint32)
    row = {"names": names.tobytes(), "tokens": lm.planes(tokens), "sizes": lm.planes(np.array([6]))}
    part = lm.Slice(row, 3)
    whole = part.questions(8, range(8), True)
    turns = [part.questions(8, some, True) for some in (range(3), range(3, 8))]
    assert tuple(a + b for a, b in zip(*turns)) == whole
    assert sum(len(lm.from_planes(gaps, np.uint64)) for gaps in whole[0]) == len(part.keys)
