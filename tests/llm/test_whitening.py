"""Whitened vectors against a direct solution, and rows that have none."""

import numpy as np
import pytest

from paddock.llm import whitening


def direct(x, weights, k):
    n, sums = weights.sum(), (x * weights[:, None]).sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh((centred * weights[:, None]).T @ centred / n)
    order = np.argsort(-values)[:k]
    return n, ((n * x - sums) ** 2).sum(axis=1), centred @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize("count_copies", [False, True])
def test_matches_a_direct_solution(spark, count_copies):
    rng = np.random.default_rng(4)
    different = (rng.normal(size=(300, 6)) * [1, 2, 3, 5, 8, 13] * 20).astype(int) + 1_000_000
    rows = [*different.tolist(), *[different[7].tolist()] * 400, *different[:20].tolist()]
    df = spark.createDataFrame([(i, v, "made up") for i, v in enumerate(rows)], "vec_id long, embedding array<long>, v string")
    got = whitening.whiten(df, components=4, count_copies=count_copies).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(len(rows)))
    x, copies = np.unique(np.array(rows), axis=0, return_counts=True)
    n, deviation, white, explained = direct(x, copies if count_copies else np.ones_like(copies), 4)
    at = {tuple(v): i for i, v in enumerate(x.tolist())}
    place = [at[tuple(v)] for v in rows]
    assert {r.n for r in got} == {n} and [r.deviation for r in got] == deviation[place].tolist()
    found = np.array([r.whitened for r in got])
    signs = np.sign((found * white[place]).sum(axis=0))
    assert np.allclose(found, white[place] * signs, atol=1e-9)
    assert np.allclose(got[0].explained, explained) and got[0].identity_error < 1e-9


def test_rows_without_a_vector_and_odd_tables(spark):
    schema = "vec_id long, embedding array<int>, a int, copies int"
    rows = [(1, None), (2, []), (3, [1, None]), (None, [1, 2]), (5, [4, 3]), (5, [4, 3]), (6, [1, 2, 3]), (7, [0, 0])]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], schema)
    got = whitening.whiten(df).collect()
    assert sorted((r.vec_id or 0, r.n, len(r.whitened)) for r in got) == [(0, 3, 2), (5, 3, 2), (5, 3, 2), (6, 1, 0), (7, 3, 2)]
    assert whitening.whiten(df.limit(0)).count() == whitening.whiten(df.where("vec_id < 4")).count() == 0
    large = spark.createDataFrame([(1, [2**40]), (2, [0])], "vec_id long, embedding array<long>")
    assert {r.deviation for r in whitening.whiten(large).collect()} == {None}
    with pytest.raises(ValueError):
        whitening.whiten(df.selectExpr("vec_id", "cast(embedding AS array<double>) AS embedding"))
