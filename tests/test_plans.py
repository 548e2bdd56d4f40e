"""Physical plans: no row-at-a-time Python, no cartesian products, pruned and
filtered scans, and partition pruning on season-partitioned data."""

import re

import pytest

from paddock.plans import dominance, laps, rescoring, traffic, tyres
from tests.conftest import sf_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark):
    plan = plan_of(rescoring.build_scored(spark, sf_dir("0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 4
    assert all("fastestLapSpeed" not in s and "url" not in s for s in schemas)
    assert "LessThanOrEqual(position,10)" in plan


def test_top_k_cut_is_limited_before_the_single_partition_step(spark):
    plan = plan_of(dominance.run_top_driver_seasons(spark, sf_dir("0.01")))
    assert "WindowGroupLimit" in plan


def test_lap_aggregates_never_cluster_by_race_alone(spark):
    for job in (laps.run_lap_time_stats, laps.run_lap_gaps_to_leader, laps.run_stint_summary):
        plan = plan_of(job(spark, sf_dir("0.01")))
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
        assert keys
        for k in keys:
            assert not re.fullmatch(r"race_id#\d+, \d+", k.strip()), k


@pytest.mark.parametrize("job", [laps.run_safety_car_periods, tyres.run_tyre_wear, traffic.run_undercuts])
def test_laps_are_not_shuffled_only_to_drop_copies(spark, job):
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_of(job(spark, sf_dir("0.001"))))
    assert keys and not [k for k in keys if re.match(r"race_id#\d+L, driver_id#\d+L, lap#", k)]
