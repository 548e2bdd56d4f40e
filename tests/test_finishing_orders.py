"""Ratings from finishing orders: the fit must be the one point where the likelihood has no slope."""

import math

import pytest

from paddock.plans import finishing_orders
from paddock.sources.feeds import processed
from tests.conftest import sf_dir


def slopes(orders, strengths):
    """Derivative of the penalised log-likelihood for every driver, straight from its definition."""
    fields = {}
    for r in orders:
        fields.setdefault(r.race_id, []).append((r.position, r.driver_id))
    out = {d: -math.log(s) for d, s in strengths.items()}
    for field in fields.values():
        ids = [d for _, d in sorted(field)]
        for k, picked in enumerate(ids):
            left = sum(strengths[d] for d in ids[k:])
            out[picked] += 1
            for d in ids[k:]:
                out[d] -= strengths[d] / left
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_likelihood_is_flat_at_the_ratings(spark, sf):
    tables = f"{sf_dir('0.01')}/../{sf}"
    orders = finishing_orders.finishing_orders(processed(spark, tables, "results"), processed(spark, tables, "races")).collect()
    got = finishing_orders.run_finishing_order_ratings(spark, tables).collect()
    strengths = {r.driver_id: r.strength for r in got}
    assert len(got) == len(strengths) and set(strengths) == {r.driver_id for r in orders}
    assert max(map(abs, slopes(orders, strengths).values())) < 1e-6
    assert sum(r.races for r in got) == len(orders)


def test_hand_made_orders(spark):
    # Driver 1 beats 2 in every one of many races; 3 only ever raced alone; 4 has no position; race 99 is unknown.
    rows = [(r, 1, 1) for r in range(40)] + [(r, 2, 2) for r in range(40)] + [(0, 2, 3), (0, 1, 1), (50, 3, 1), (0, 4, None), (99, 5, 1)]
    results = spark.createDataFrame(rows, "race_id long, driver_id long, position int")
    races = spark.createDataFrame([(r,) for r in range(60)], "race_id long")
    orders = finishing_orders.finishing_orders(results, races)
    got = {r.driver_id: (r.strength, r.races) for r in finishing_orders.order_ratings(orders).collect()}
    assert set(got) == {1, 2, 3} and got[3] == (1.0, 1)
    s = math.log(got[1][0])
    # By symmetry the second driver has the opposite rating.
    assert math.log(got[2][0]) == pytest.approx(-s) and 40 / (1 + math.exp(2 * s)) == pytest.approx(s)
    assert finishing_orders.order_ratings(orders.limit(0)).count() == 0


def test_drivers_are_not_broadcast(spark):
    orders = spark.createDataFrame([(r, d, 1 + (r + d) % 3) for r in range(4) for d in range(3)], "race_id long, driver_id long, position int")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1b")  # any broadcast fails
    try:
        assert finishing_orders.order_ratings(orders).count() == 3
    finally:
        spark.conf.unset(limit)
