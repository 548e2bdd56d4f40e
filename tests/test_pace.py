"""Driver and car pace against a direct solution of the same least-squares problem."""

import numpy as np
import pytest

from paddock.plans import pace
from paddock.sources.feeds import processed
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_effects_match_direct_solution(spark, sf):
    tables = sf_dir(sf) if sf != "odd" else f"{sf_dir('0.01')}/../odd"
    laps = pace.relative_laps(processed(spark, tables, "qualifying"), processed(spark, tables, "races")).toPandas()
    cars = list(zip(laps["constructor_id"], laps["race_year"]))
    keys = {k: i for i, k in enumerate([*dict.fromkeys(laps["driver_id"]), *dict.fromkeys(cars)])}
    entries = np.zeros((len(laps), len(keys)))
    entries[range(len(laps)), [keys[d] for d in laps["driver_id"]]] = 1
    entries[range(len(laps)), [keys[c] for c in cars]] = 1
    want = np.linalg.solve(entries.T @ entries + pace.PENALTY * np.eye(len(keys)), entries.T @ laps["y"].to_numpy())
    got = pace.run_driver_car_pace(spark, tables).collect()
    assert {r.driver_id for r in got} == set(laps["driver_id"])
    for r in got:
        own = laps[laps["driver_id"] == r.driver_id]
        assert abs(r.pace - 100 - want[keys[r.driver_id]]) < 1e-7
        assert (r.entries, r.cars) == (len(own), len(own[["constructor_id", "race_year"]].drop_duplicates()))


def test_cars_and_empty_tables(spark):
    rows = [(1, 1, 2000, -1.0), (2, 1, 2000, 1.0), (1, 2, 2001, -2.0), (3, 2, 2001, 2.0)]
    laps = spark.createDataFrame(rows, "driver_id long, constructor_id long, race_year int, y double")
    drivers, cars = (df.collect() for df in pace.pace_effects(laps))
    effect, car = {r.driver_id: r.effect for r in drivers}, {r.constructor_id: r.effect for r in cars}
    for c, y in ((1, 0.0), (2, 0.0)):
        members = [d for d, k, _, _ in rows if k == c]
        assert abs(car[c] * 12 - (y - sum(effect[d] for d in members))) < 1e-9
    assert [df.count() for df in pace.pace_effects(laps.limit(0))] == [0, 0]
