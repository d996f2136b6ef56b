import numpy as np
from pyspark.sql import functions as F

from airlake.llm.forest_search import nearest_vectors


def rows_with_copies():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    data = centres[rng.integers(0, 12, 1200)] + rng.normal(size=(1200, 16)) * 0.5
    data[100:500] = data[100]  # many copies of one vector
    return [(i, v.tolist(), i) for i, v in enumerate(data)]


def test_recall_and_ties(spark):
    rows = rows_with_copies()
    bad = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [1.0, None] * 8, 0), (5060, [float("nan")] * 16, 0), (5080, [1.0], 0)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, rank int")
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, leaf_rows=60, effort=1.0).collect()
    data = np.array([v for _, v, _ in rows])
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(range(0, 1200, 20))
    right = 0
    for query, hits in found.items():
        scores = data @ data[query]
        want = [i for i in np.lexsort((np.arange(1200), -scores.round(9))) if i != query][:20]
        hits.sort(key=lambda r: r.rank)
        assert [r.rank for r in hits] == list(range(1, 21)) and query not in {r.vec_id for r in hits}
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in hits)
        right += len({r.vec_id for r in hits} & set(want))
    assert right / 20 / len(found) > 0.9


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0])], schema)
    got = nearest_vectors(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 0.5), (2, 0.5)]
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_ties_go_to_the_smallest_keys(spark):
    # made up: all candidates have the same inner product with the query, in every order of rows
    rng = np.random.default_rng(4)
    rows = [(0, [1.0, *[0.0] * 7])] + [(i, [1.0, *rng.integers(-9, 10, 7).astype(float).tolist()]) for i in range(1, 300)]
    vectors = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>").repartition(5)
    got = nearest_vectors(vectors, F.col("vec_id") == 0, effort=30.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1.0) for i in range(1, 21)]
