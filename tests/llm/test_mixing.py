import random
import re
from collections import defaultdict

from airlake.llm.mixing import mix_sources, take_copies


def targets(sizes, weights=(3, 1, 2)):
    """Share by weight, round after round, until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    total, out = 1.5 * sum(sizes.values()), {}
    while True:
        left = total - sum(out.values())
        rest = {s: w for s, w in weight.items() if s not in out}
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = [s for s, words in share.items() if words > 2 * sizes[s]]
        if not over:
            return out | share
        out |= {s: 2 * sizes[s] for s in over}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 5) for _ in range(rng.choice([1, 7, 40, 300]))), rng.choice("aaaaaabcdé"), i)
            for i in range(3000)]
    rows += [(9, "same words here", "a", 0)] * 1500 + [(None, None, None, 1), (1, "", "b", 2), (2, "null source " * 20, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = {round(t, 3): s for s, t in targets(sizes).items()}
    taken = defaultdict(int)
    for row in got:
        source = want[round(row.target, 3)]
        assert row.source_size == sizes[source] and row.taken <= 2 * row.size
        taken[source] += row.taken
    for source, words in targets(sizes).items():
        assert abs(taken[source] - words) <= 310, source
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    mixed = take_copies(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_no_documents_and_one_source(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c d", "x")], docs.schema)
    assert sum(r.taken for r in mix_sources(docs).collect()) == 6
