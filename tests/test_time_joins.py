"""Joins on time against brute force, with keys that fill several partitions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from paddock.operators.intervals import join_intervals
from paddock.operators.latest_other import _Latest, _look_back, latest_other


def test_points_meet_the_intervals_that_hold_them(spark):
    rng = random.Random(5)
    points = [(rng.choice("aab"), rng.choice([None, *range(-50, 3000)]), i) for i in range(800)] + [("a", 7, 900)] * 2
    spans = [(rng.choice("aabc"), s := rng.choice([None, rng.randrange(-80, 3000)]), rng.choice([None, (s or 0) + rng.choice([0, -3, 1, 5, 70, 2500])]), i) for i in range(300)]
    a = spark.createDataFrame(points, "k string, at long, p int")
    b = spark.createDataFrame(spans, "k string, since long, until long, s int")
    got = sorted((r.p, r.s) for r in join_intervals(a, b, ["k"], "at", "since", "until").collect())
    want = [(p, s) for k, at, p in points for j, since, until, s in spans if k == j and at is not None and (since is None or since <= at) and (until is None or at < until)]
    assert got == sorted(want) and len(want) > 1000
    for x, y in ((a.limit(0), b), (a, b.limit(0)), (a.where("at IS NULL"), b)):
        assert join_intervals(x, y, ["k"], "at", "since", "until").count() == 0


@pytest.mark.parametrize("owners, times", [(2, 5000), (30, 300), (1, 50)])
def test_latest_row_of_another_owner(spark, owners, times):
    rng = random.Random(owners)
    rows = [(rng.choice([1, 1, 1, 2]), rng.randrange(times), rng.randrange(owners), rng.randrange(5)) for _ in range(3000)]
    rows += [(3, t, 0, 0) for t in range(400)] + [(3, 200, 9, 1)]  # nobody else for very long
    found = latest_other(spark.createDataFrame(rows, "g long, t long, w long, i long"), "g", "t", "w", "i")
    groups = defaultdict(list)
    for g, t, w, i in rows:
        groups[g].append((t, w, i))
    want = []
    for g, t, w, i in rows:
        best = min(((-u, v, -j) for u, v, j in groups[g] if u < t and v != w), default=None)
        want.append((g, t, w, i, *((-best[0], best[1], -best[2]) if best else (None,) * 3)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("size", [1, 7, 500])
def test_rows_are_looked_up_a_batch_at_a_time(size):
    rng = random.Random(size)
    rows = sorted((rng.randrange(3), rng.randrange(60), rng.randrange(3), rng.randrange(9)) for _ in range(500))
    state, got = _Latest(), []
    for i in range(0, len(rows), size):
        state, found, there = _look_back(state, np.array(rows[i : i + size]))
        got += [tuple(f) if ok else None for f, ok in zip(found.tolist(), there)]
    for (g, t, w, _), other in zip(rows, got):
        best = min(((-u, v, -j) for h, u, v, j in rows if h == g and u < t and v != w), default=None)
        assert other == (best and (-best[0], best[1], -best[2]))
