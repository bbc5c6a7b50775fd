import math

import numpy as np

from topicflow.llm.whitening import whiten


def by_brute_force(vectors, components):
    steps = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in vectors])
    n, sums = len(steps), steps.sum(0)
    centred = steps - sums / n
    covariance = centred.T @ centred / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    return ((n * steps - sums)**2).sum(1), centred @ directions / np.sqrt(variances), variances / np.trace(covariance)


def test_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(3000, 6)) * [1, 2, 3, 4, 5, 6] + 9).tolist()
    vectors[5] = vectors[6]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, steps int"), components=4).toPandas()
    deviation, whitened, explained = by_brute_force(vectors, 4)
    assert len(found) == 4 * len(vectors) and (found["n"] == len(vectors)).all()
    assert (found["identity_error"] < 1e-9).all()
    for k in range(4):
        of = found[found["component"] == k + 1].sort_values("vec_id")
        assert of["deviation"].tolist() == deviation.tolist()
        sign = np.sign(of["whitened"].iloc[0] * whitened[0, k])
        assert np.allclose(sign * of["whitened"], whitened[:, k], atol=1e-9)
        assert np.allclose(of["explained"], explained[k])


def test_repeated_rows_and_directions_without_variance(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 1.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == 6
    assert {r["component"]: r["explained"] for r in found} == {1: 1.0, 2: 0.0}
    assert [r["whitened"] for r in found if r["component"] == 2] == [None] * 3
    assert {round(abs(r["whitened"]), 6) for r in found if r["component"] == 1} == {round(0.5**0.5, 6), round(2**0.5, 6)}


def test_no_vectors(spark):
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whiten(nothing).collect() == [] and whiten(nothing).columns[:3] == ["vec_id", "component", "n"]
