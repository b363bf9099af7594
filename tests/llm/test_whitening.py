import numpy as np
from pyspark.sql import functions as F

from shopsmith.llm.whitening import whitened_embeddings


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")


def whitened(spark, vectors, **options):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return whitened_embeddings(table(spark, rows), **options)


def test_equals_the_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(500, 12)) @ draw.normal(size=(12, 12))).astype(np.float32)
    rows = whitened(spark, vectors).orderBy("component", "vec_id").collect()
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 500)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(rows) == 500 * 8 and {r.n for r in rows} == {500}
    for k in range(8):
        got = np.array([r.whitened for r in rows[500 * k : 500 * (k + 1)]])
        expected = centred @ directions[:, k] / np.sqrt(values[k])
        assert np.allclose(got, expected * np.sign(got @ expected), atol=1e-9)
        assert np.isclose(rows[500 * k].explained, values[k] / values.sum(), rtol=1e-12)
    exact = [sum((500 * int(e) - int(s)) ** 2 for e, s in zip(row, x.sum(axis=0))) for row in x]
    assert [int(r.deviation) for r in rows[:500]] == exact
    assert rows[0].identity_error < 1e-9


def test_equal_variances_are_all_found(spark):
    vectors = np.vstack([np.eye(6), -np.eye(6)]) * 8
    found = whitened(spark, vectors, components=6)
    assert [r.n for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()] == [12] * 6
    assert all(abs(r.explained - 1 / 6) < 1e-9 and r.identity_error < 1e-9 for r in found.collect())


def test_directions_without_variance_are_no_components(spark):
    line = [[i, 2 * i, 5] for i in range(20)]
    found = whitened(spark, line)
    assert {r.component for r in found.collect()} == {1} and found.count() == 20
    assert whitened(spark, [[1, 2], [1, 2]]).count() == 0
    assert whitened(spark, []).count() == 0


def test_vectors_that_take_no_part(spark):
    good = [[1, 2], [3, 1], [5, 5], [5, 5]]
    odd = [None, [], [1, None], [float("nan"), 1], [float("-inf"), 1], [1, 2, 3]]
    found = whitened(spark, good + odd)
    assert sorted((r.vec_id, r.component) for r in found.collect()) == [(i, k) for i in range(4) for k in (1, 2)]


def test_deviations_beyond_64_bits_stay_exact(spark):
    far = [[0.0], [2.0**40], [2.0**40]]
    assert sorted(int(r.deviation) for r in whitened(spark, far).collect()) == [2**100, 2**100, 2**102]
