"""Tyre wear against a direct least-squares solution, race by race."""

import numpy as np
import pytest

from paddock.plans import laps, tyres
from paddock.sources.feeds import processed
from tests.conftest import sf_dir


def solved_directly(times, stops, periods):
    """{race: (laps, mean, worn, later)} with one column per driver, lap and age."""
    used = {}
    for (race, driver, lap), ms in times.items():
        own = stops.get((race, driver), set())
        age = lap - max((s for s in own if s < lap), default=0)
        if age > 1 and lap not in own and not any(a <= lap <= b for a, b in periods.get(race, ())):
            used.setdefault(race, []).append((driver, lap, age, ms))
    out = {}
    for race, rows in used.items():
        drivers = {d: i for i, d in enumerate(dict.fromkeys(r[0] for r in rows))}
        table = np.zeros((len(rows), len(drivers) + 2))
        for i, (d, lap, age, _) in enumerate(rows):
            table[i, drivers[d]], table[i, -2], table[i, -1] = 1, lap, age
        y = np.array([r[3] for r in rows], dtype=float)
        if np.linalg.matrix_rank(table) == table.shape[1]:
            best = np.linalg.lstsq(table, y, rcond=None)[0]
            out[race] = (len(rows), y.mean(), y.mean() + 10 * best[-1], y.mean() + 10 * best[-2])
    return out


def compare(lap_times, pit_stops):
    times = {(r.race_id, r.driver_id, r.lap): r.milliseconds for r in lap_times.collect()}
    stops, periods = {}, {}
    for r in pit_stops.collect():
        stops.setdefault((r.race_id, r.driver_id), set()).add(r.lap)
    for r in laps.safety_car_periods(lap_times).collect():
        periods.setdefault(r.race_id, []).append((r.first_lap, r.last_lap))
    want = solved_directly(times, stops, periods)
    got = {r.race_id: r[1:] for r in tyres.tyre_wear(lap_times, pit_stops).collect()}
    assert got.keys() == want.keys()
    for race, row in want.items():
        assert got[race] == pytest.approx(row, rel=1e-7), race
    return got


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_direct_solution(spark, sf):
    tables = f"{sf_dir('0.001')}/../{sf}"
    assert compare(processed(spark, tables, "lap_times"), processed(spark, tables, "pit_stops"))


def test_wear_is_found_and_races_that_cannot_tell_give_no_row(spark):
    # Race 1 loses 50 ms a lap of tyre age and gains 30 ms a lap; race 2 has no stops; race 3 has two usable laps.
    stops = [(1, 1, 10), (1, 2, 14), (1, 2, 14), (3, 1, 3)]
    rows = []
    for driver, stop in ((1, 10), (2, 14)):
        for lap in range(1, 25):
            if not (driver == 1 and lap == stop):  # this stop's lap has no time
                rows.append((1, driver, lap, 90_000 + 500 * driver + 50 * (lap - (stop if lap > stop else 0)) - 30 * lap))
    rows += [(2, 1, lap, 90_000 + lap * lap) for lap in range(1, 20)] + [(3, 1, lap, 90_000 + lap) for lap in range(1, 6) if lap != 4]
    lap_times = spark.createDataFrame(rows + rows[:5], "race_id long, driver_id long, lap int, milliseconds int")
    pit_stops = spark.createDataFrame(stops, "race_id long, driver_id long, lap int")
    got = compare(lap_times, pit_stops)
    assert set(got) == {1}
    _, mean, worn, later = got[1]
    assert (worn - mean, later - mean) == pytest.approx((500, -300))
    assert tyres.tyre_wear(lap_times.limit(0), pit_stops.limit(0)).count() == 0
