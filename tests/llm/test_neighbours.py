import numpy as np
from pyspark.sql import functions as F

from shopsmith.llm import neighbours
from shopsmith.llm.neighbours import nearest


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")


def exact(vectors, query, k=20):
    scores = sorted((-float(np.dot(np.float64(v), np.float64(vectors[query]))), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def test_recall_against_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=24).astype(np.float32) * draw.uniform(0.5, 2) for i in range(3000)}
    found = nearest(table(spark, [(i, v.tolist(), "x") for i, v in vectors.items()]), lambda i: i % 50 == 0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    assert len(got) == 60
    assert np.mean([len(set(got[q]) & set(exact(vectors, q))) / 20 for q in got]) >= 0.9


def test_ties_and_vectors_that_take_no_part(spark):
    good = {i: [1.0, 0.0] for i in range(30)}
    odd = [(100, None, "x"), (101, [0.0, 0.0], "x"), (102, [1.0, None], "x"), (103, [float("nan"), 1.0], "x"), (104, [float("inf"), 1.0], "x"), (105, [1.0], "x")]
    found = nearest(table(spark, [(i, v, "x") for i, v in good.items()] + odd), lambda i: (i == 3) | (i >= 100))
    rows = found.orderBy("rank").collect()
    assert [r.id for r in rows] == [i for i in range(21) if i != 3]
    assert {r.query_id for r in rows} == {3} and all(r.score == 1.0 for r in rows)
    few = nearest(table(spark, [(1, [1.0, 2.0], "x"), (2, [2.0, 1.0], "x")]), lambda i: i == 1)
    assert [(r.id, r.rank, r.score) for r in few.collect()] == [(2, 1, 4.0)]
    assert nearest(table(spark, []), lambda i: F.lit(True)).count() == 0


def test_blocks_of_vectors_and_queries_change_nothing(spark, monkeypatch):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=8).astype(np.float32).tolist(), "x") for i in range(400)]
    rows += [(i, [1.0] * 8, "copy") for i in range(400, 600)]

    def found():
        return sorted(map(tuple, nearest(table(spark, rows), lambda i: i % 2 == 0).collect()))

    whole = found()
    monkeypatch.setattr(neighbours, "CHUNK", 30)
    parts = found()
    assert [r[:3] for r in parts] == [r[:3] for r in whole] and len(whole) == 300 * 20
    assert np.allclose([r[3] for r in parts], [r[3] for r in whole], rtol=1e-12)


def test_an_id_of_several_rows_comes_up_once(spark):
    rows = [(1, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x"), (2, [3.0, 0.0], "x"), (3, [2.0, 0.0], "x")]
    found = nearest(table(spark, rows), lambda i: i == 1).orderBy("rank")
    assert [(r.id, r.score) for r in found.collect()] == [(2, 3.0), (3, 2.0)]
