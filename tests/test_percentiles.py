"""Stored lap-time sketches: their error, and races that arrive late or again."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from paddock.plans import percentiles
from tests.conftest import sf_dir


@pytest.mark.parametrize("deliveries", [1, 3])
def test_percentiles_are_within_a_hundredth_in_rank(spark, scratch, deliveries):
    laps, races = (spark.read.parquet(f"{sf_dir('0.01')}/{t}.parquet") for t in ("lap_times", "races"))
    for i in reversed(range(deliveries)):
        store = percentiles.add_races(f"{scratch}/sketches", laps.where(f"raceId % {deliveries} = {i}"), races)
    store = percentiles.add_races(f"{scratch}/sketches", laps.where("raceId % 7 = 1"), races)  # delivered again
    known = {r.raceId: r for r in races.collect()}
    groups = defaultdict(list)
    for r in laps.select("raceId", "milliseconds").collect():
        if race := known.get(r.raceId):
            for group in (("race", r.raceId), ("circuit", race.circuitId), ("season", race.year)):
                groups[group].append(r.milliseconds)
    found = {(r.level, r.id): r for r in percentiles.lap_time_percentiles(store).collect()}
    assert found.keys() == groups.keys()
    for group, times in groups.items():
        times.sort()
        n = len(times)
        assert found[group].laps == n
        for q, value in ((0.5, found[group].p50_ms), (0.9, found[group].p90_ms), (0.99, found[group].p99_ms)):
            smaller, upto = bisect_left(times, value), bisect_right(times, value)
            assert smaller < upto and upto >= (q - 0.01) * n and smaller <= (q + 0.01) * n


def test_adding_a_race_touches_only_its_season(spark, scratch):
    races = spark.createDataFrame([(1, 7, 2000), (2, 7, 2001), (3, 8, 2001)], "raceId long, circuitId long, year int")
    laps = spark.createDataFrame([(1, 100), (2, 200), (9, 1)], "raceId long, milliseconds int")
    before = {tuple(r)[:2]: tuple(r) for r in percentiles.lap_time_percentiles(percentiles.add_races(f"{scratch}/s", laps, races)).collect()}
    added = spark.createDataFrame([(3, 50)], "raceId long, milliseconds int")
    after = {tuple(r)[:2]: tuple(r) for r in percentiles.lap_time_percentiles(percentiles.add_races(f"{scratch}/s", added, races)).collect()}
    assert {k for k in after if before.get(k) != after[k]} == {("race", 3), ("circuit", 8), ("season", 2001)}
    assert after["season", 2001][2:4] == (2, 50.0)
    none = percentiles.add_races(f"{scratch}/none", laps.limit(0), races)
    assert percentiles.lap_time_percentiles(none).count() == 0
