"""Standings, rescoring and dominance reports against reference SQL at sf0.01."""

import pytest
from pyspark.errors import AnalysisException

from paddock.plans import dominance, rescoring
from paddock.sinks.catalog import ensure_database
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def tables():
    return sf_dir("0.01")


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize(
    "fn, sql",
    [
        (rescoring.run_calculated_race_results, rescoring.CALCULATED_RACE_RESULTS_SQL),
    ],
)
def test_unordered_reports(spark, tables, con, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, tables)), rows_of_sql(con, sql))


@pytest.mark.parametrize(
    "fn, sql, order",
    [
        (dominance.run_dominant_drivers, dominance.DOMINANT_DRIVERS_SQL, [3]),
        (dominance.run_dominant_teams, dominance.DOMINANT_TEAMS_SQL, [3]),
        (dominance.run_ranked_drivers, dominance.RANKED_DRIVERS_SQL, [3, 4]),
        (dominance.run_ranked_teams, dominance.RANKED_TEAMS_SQL, [3, 4]),
        (dominance.run_driver_seasons, dominance.DRIVER_SEASONS_SQL, [1, 4]),
        (dominance.run_top_driver_seasons, dominance.TOP_DRIVER_SEASONS_SQL, [1, 4]),
        (dominance.run_top_five_team_seasons, dominance.TOP_FIVE_TEAM_SEASONS_SQL, [4]),
        (dominance.run_top_ten_team_seasons, dominance.TOP_TEN_TEAM_SEASONS_SQL, [4]),
    ],
)
def test_ordered_reports(spark, fn, sql, order):
    # The default thresholds (50 and 100 top-ten finishes) keep groups only at the
    # larger scale, so these run at sf0.1.
    tables = sf_dir("0.1")
    got = rows_of_spark(fn(spark, tables))
    want = rows_of_sql(duck(tables), sql)
    assert len(got) > 0
    assert_same_rows(got, want, ordered_by=order)


def test_storing_rescored_results_again_fails_unless_replaced(spark, scratch):
    ensure_database(spark, "paddock_rescored", f"{scratch}/warehouse")
    rows = spark.createDataFrame([(1,), (2,)], "calculated_points int")
    rescoring.store_calculated_race_results(rows, "paddock_rescored.t")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        rescoring.store_calculated_race_results(rows, "paddock_rescored.t")
    assert rescoring.store_calculated_race_results(rows.limit(1), "paddock_rescored.t", replace=True).count() == 1


def test_a_null_name_stays_among_the_top(spark):
    rows = [(2000 + i % 2, name, "t", 1.0, 1, score) for name, score in ((None, 10), ("a", 9), ("b", 1)) for i in range(60)]
    scored = spark.createDataFrame(rows, "race_year int, driver_name string, team_name string, points float, position int, calculated_points int")
    top = dominance.top_driver_seasons(scored, k=2).collect()
    assert [(r.race_year, r.driver_name, r.total_races) for r in top] == [(2000, None, 30), (2000, "a", 30), (2001, None, 30), (2001, "a", 30)]
