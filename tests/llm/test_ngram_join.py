import random
import re

from airlake.llm.ngram_join import near_duplicates
from tests.llm.text_cases import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain(rows, n, percent):
    """Compare all pairs and follow the links."""
    sets = [shingles(t, n) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if k == old else k for k in label]
    least = {k: min(rows[i][0] for i in range(len(rows)) if label[i] == k) for k in set(label)}
    return [(rows[i][0], len(sets[i]), least[label[i]]) for i in range(len(rows))]


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    cases = texts(60, seed=3)
    for base in [t for t in cases if t and len(t) > 600][:6]:  # chains and groups of near copies
        words = base.split(" ")
        for _ in range(12):
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(["x", "Y", "changed"])
            cases.append(" ".join(words))
            cases.append(" ".join(words).upper())
    rows = [(i * 7 % 1009, t) for i, t in enumerate(cases)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, a int, label int")
    for n, percent in ((4, 85), (5, 80)):
        got = sorted(tuple(r) for r in near_duplicates(docs, n, percent).collect())
        assert got == sorted(plain(rows, n, percent))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_and_pages_of_one_template(spark):
    unrelated = [(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(6)]
    docs = spark.createDataFrame(unrelated, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(i, 26, i) for i in range(6)}
    assert near_duplicates(docs.limit(1)).count() == 1
    # made-up pages: one template with ten words of their own each, too few alike for a link
    template = " ".join(f"menu{k}" for k in range(60))
    pages = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', array_join(transform(sequence(1, 10), k -> concat('own', id, 'x', k)), ' '), ' end of page') AS text"
    )
    assert near_duplicates(pages, 5, 80).where("doc_id <> component_id").count() == 0
