import zlib
from collections import Counter, defaultdict

from airlake.llm.sharding import shard_by_bytes
from tests.llm.text_cases import texts


def check(rows, got, shards, slack):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots, size = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size[i] for i in range(shards)) <= slack


def test_equal_sizes_with_many_copies(spark):
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts(500) + ["a hot text " * 20] * 1500)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, range int")
    total = sum(len((t or "").encode()) + 1 for _, t in rows)
    got = shard_by_bytes(docs, 4).collect()
    check(rows, got, 4, slack=total / 4 / 32 + 2 * 4000)
    homes, copies = defaultdict(set), Counter((r.text_crc32, r.size) for r in got)
    for r in got:
        homes[r.text_crc32, r.size].add(r.shard)
    divided = [text for text, shards in homes.items() if len(shards) > 1 and text[1] > 1]  # null and "" differ
    assert all(copies[text] * text[1] > total / 4 / 64 for text in divided)


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    check([(1, "a")] * 3, shard_by_bytes(docs, 4).collect(), 4, slack=2)
    assert shard_by_bytes(docs.limit(0), 4).count() == 0
