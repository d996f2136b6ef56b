import hashlib

from airlake.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(hashes):
    """Root of a list of digests, and the siblings of each from the bottom up."""
    proofs, under = [""] * len(hashes), [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        up, up_under = [], []
        for i in range(0, len(hashes), 3):
            run = hashes[i : i + 3]
            for k in range(len(run)):
                for one in under[i + k]:
                    proofs[one] += "".join(run[:k] + run[k + 1 :])
            up.append(sha(*run))
            up_under.append(sum(under[i : i + 3], []))
        hashes, under = up, up_under
    return hashes[0], proofs


def plain(rows):
    """Leaf, subroot, root and proof of every row, by plain loops."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = []
    for row in rows:
        if not groups or groups[-1][0] != row[1]:
            groups.append((row[1], []))
        groups[-1][1].append(leaf(row))
    trees = [tree(leaves) for _, leaves in groups]
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for (_, leaves), (subroot, proofs), rest in zip(groups, trees, above, strict=True):
        out += [(own, subroot, root, proof + rest) for own, proof in zip(leaves, proofs, strict=True)]
    return [(row[0], *found) for row, found in zip(rows, out, strict=True)]


def digests(frame):
    return [(r[0], *(None if v is None else bytes(v).hex() for v in r[1:6]), r.verified) for r in frame.collect()]


def test_trees_and_proofs_match_plain_loops(spark, monkeypatch):
    rows = [(i * 7 % 101, "big", f"text {i}\nline") for i in range(100)]
    rows += [(200 + i, f"s{i % 9}", "é" * i) for i in range(30)]
    rows += [(300, None, None), (None, "s1", "no key"), (400, "", ""), (401, "alone", "x"), (401, "alone", "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, hash int")
    want = sorted(map(str, plain(rows)))
    for small in (merkle.SMALL, 40, 0):  # everything, some or nothing of the trees is sent to all tasks
        monkeypatch.setattr(merkle, "SMALL", small)
        got = digests(merkle.verify(merkle.build_manifest(docs, FIELDS), docs))
        assert sorted(str(r[:5]) for r in got) == want
        assert all(r[3] == r[5] and r[6] for r in got)


def test_altered_and_missing_rows_are_found(spark):
    rows = [(i, f"s{i % 4}", f"text {i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    # made-up changes: one text altered, one row lost, one row added
    now = [(i, s, t + "!" if i == 7 else t) for i, s, t in rows if i != 9] + [(99, "s1", "new")]
    got = merkle.verify(merkle.build_manifest(docs), spark.createDataFrame(now, docs.schema))
    wrong = {r.doc_id: r.folded_root for r in got.where("not verified").collect()}
    assert set(wrong) == {7, 9} and wrong[7] is not None and wrong[9] is None


def test_one_row_one_group_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    (row,) = digests(merkle.verify(merkle.build_manifest(docs), docs))
    assert row == (1, leaf((1, "a", "x")), row[1], row[1], "", row[1], True)
    assert merkle.verify(merkle.build_manifest(docs.limit(0)), docs).count() == 0
