"""Teammate components and Elo ratings against brute-force versions."""

import datetime as dt
import math

import numpy as np
import pytest

from paddock.plans import ratings, teammates
from tests.conftest import sf_dir
from tests.oracle import duck

ENTRIES_SQL = """
SELECT DISTINCT r.resultId, r.raceId, r.driverId, r.constructorId, r.position, ra.year, ra.date
FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.raceId = ra.raceId
"""


def brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for _, _, d, c, _, y, _ in rows:
        if d is None:
            continue
        parent.setdefault(d, d)
        if c is None:
            continue
        groups.setdefault((c, y), []).append(d)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {d: (c, sizes[c]) for d, c in comp.items()}


def brute_elo(rows):
    best = {}
    for _, race, d, _, pos, _, date in rows:
        if pos is None or d is None:
            continue
        key = (date, race, d)
        best[key] = min(best.get(key, pos), pos)
    by_race = {}
    for (date, race, d), pos in best.items():
        by_race.setdefault((date, race), []).append((d, pos))
    rating, count = {}, {}
    for key in sorted(by_race):
        field = by_race[key]
        before = {d: rating.get(d, 1500.0) for d, _ in field}
        n = len(field)
        for d, p in field:
            gain = 0.0
            if n >= 2:
                for e, q in field:
                    if e == d:
                        continue
                    s = 1.0 if p < q else (0.0 if p > q else 0.5)
                    exp = 1.0 / (1.0 + 10 ** ((before[e] - before[d]) / 400.0))
                    gain += s - exp
                gain *= 32.0 / (n - 1)
            rating[d] = before[d] + gain
            count[d] = count.get(d, 0) + 1
    return {d: (rating[d], count[d]) for d in rating}


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_components_match_union_find(spark, sf):
    tables = sf_dir(sf) if sf != "odd" else f"{sf_dir('0.01')}/../odd"
    rows = duck(tables).execute(ENTRIES_SQL).fetchall()
    want = brute_components(rows)
    got = {r.driver_id: (r.component, r.size) for r in teammates.run_teammate_components(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_elo_matches_sequential_replay(spark, sf):
    tables = sf_dir(sf) if sf != "odd" else f"{sf_dir('0.01')}/../odd"
    rows = duck(tables).execute(ENTRIES_SQL).fetchall()
    want = brute_elo(rows)
    got = {r.driver_id: (r.rating, r.races) for r in ratings.run_driver_elo_ratings(spark, tables).collect()}
    assert got.keys() == want.keys()
    for d, (r, n) in want.items():
        assert got[d][1] == n
        assert math.isclose(got[d][0], r, rel_tol=1e-9, abs_tol=1e-6)


def test_elo_chunked_equals_single_chunk(spark):
    tables = sf_dir("0.01")
    results = spark.read.parquet(f"{tables}/results.parquet")
    from paddock.sources.feeds import RESULTS

    res = RESULTS.normalize(results)
    races = spark.read.parquet(f"{tables}/races.parquet").selectExpr("raceId AS race_id", "date AS race_date")
    one = {r.driver_id: (r.rating, r.races) for r in ratings.driver_elo_ratings(res, races).collect()}
    many = {r.driver_id: (r.rating, r.races) for r in ratings.driver_elo_ratings(res, races, chunk_rows=500).collect()}
    assert one.keys() == many.keys()
    for d in one:
        assert one[d][1] == many[d][1]
        assert np.isclose(one[d][0], many[d][0], rtol=1e-9)


def test_long_chains_and_drivers_without_a_team(spark):
    n = 300
    results = [(2 * i + k, i, i + k, i) for i in range(n) for k in (0, 1)] + [(9000, 0, 5000, None)]
    df = spark.createDataFrame(results, "result_id long, race_id long, driver_id long, constructor_id long")
    races = spark.createDataFrame([(i, 2000) for i in range(n)], "race_id long, race_year int")
    got = {r.driver_id: (r.component, r.size) for r in teammates.teammate_components(df, races).collect()}
    assert got == {**{i: (0, n + 1) for i in range(n + 1)}, 5000: (5000, 1)}


def test_undated_races_do_not_count(spark):
    results = spark.createDataFrame(
        [(1, 1, 1, 1), (2, 1, 2, 2), (3, 2, 1, 1), (4, 2, 3, 2), (5, 3, 4, 1)], "result_id long, race_id long, driver_id long, position int"
    )
    races = spark.createDataFrame([(1, dt.date(2000, 1, 1)), (2, None), (3, None)], "race_id long, race_date date")
    got = {r.driver_id: (r.rating, r.races) for r in ratings.driver_elo_ratings(results, races).collect()}
    assert got == {1: (1516.0, 1), 2: (1484.0, 1)}
