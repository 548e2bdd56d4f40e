"""Nearest neighbours against brute force."""

import math

import numpy as np

from paddock.llm import nearest
from tests.conftest import sf_dir


def brute(vectors, queries, count=10):
    out = {}
    for key, q in queries:
        scores = [(float(np.sqrt(((np.array(v, float) - np.array(q, float)) ** 2).sum())), k) for k, v in vectors if k != key and len(v) == len(q)]
        out[key] = sorted(scores)[:count]
    return out


def test_recall_and_exact_scores(spark):
    tables = sf_dir("0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    rows = [(k, v) for k, v in rows if v is not None and any(v) and all(x is not None and math.isfinite(x) for x in v)]
    want = brute(rows, [(k, v) for k, v in rows if k % 100 == 0])
    got = {}
    for r in nearest.run_nearest_embeddings(spark, tables).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert len(got[r.query_id]) == r.rank
    assert got.keys() == want.keys()
    vectors = dict(rows)
    for key, found in got.items():
        assert len(found) == 10 and found == sorted(found)
        for score, other in found:
            assert abs(score - np.linalg.norm(np.array(vectors[key], float) - np.array(vectors[other], float))) < 1e-12
    hits = sum(len({i for _, i in got[k]} & {i for _, i in want[k]}) for k in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_copies_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    nan = float("nan")
    good = [(i, [1.0, 2.0, 3.0]) for i in range(0, 60, 3)] + [(i, rng.normal(size=3).round(3).tolist()) for i in range(1, 40, 3)]
    good += [(500, [1.0, 0.0]), (501, [0.0, 2.0]), (502, [7.0])]
    odd = [(90, None), (91, []), (92, [0.0, 0.0, 0.0]), (93, [1.0, None, 2.0]), (94, [nan, 1.0, 1.0]), (95, [math.inf, 1.0, 1.0]), (None, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame([(k, v, "x") for k, v in [*good, *odd, good[0]]], "vec_id long, embedding array<double>, ids string")
    got = {}
    for r in nearest.nearest_vectors(df, df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = {k: v for k, v in brute(good, good).items() if v}
    assert {k: [i for _, i in v] for k, v in got.items()} == {k: [i for _, i in v] for k, v in want.items()}
    assert nearest.nearest_vectors(df.limit(0), df).count() == nearest.nearest_vectors(df, df.limit(0)).count() == 0
