"""Approximate lap-time quantiles within their rank bound, and the single-race
classification."""

import math

from paddock.plans import laps
from tests.conftest import sf_dir
from tests.oracle import duck

LAPS_BY_CIRCUIT_SQL = """
SELECT r.circuitId, l.milliseconds FROM lap_times l JOIN races r ON l.raceId = r.raceId
"""


def test_quantiles_are_lap_times_within_rank_bound(spark):
    tables = sf_dir("0.01")
    by_circuit = {}
    for c, ms in duck(tables).execute(LAPS_BY_CIRCUIT_SQL).fetchall():
        by_circuit.setdefault(c, []).append(ms)
    got = laps.run_approx_lap_time_quantiles(spark, tables).collect()
    assert {r.circuit_id for r in got} == set(by_circuit)
    for r in got:
        values = sorted(by_circuit[r.circuit_id])
        n = len(values)
        assert r.laps == n
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            assert est in values
            exact_rank = max(1, math.ceil(q * n))
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            # Some rank held by this value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
