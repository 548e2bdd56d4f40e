"""Each pipeline step on its own against reference SQL."""

import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import lap_text_ms, race_start
from paddock.plans import steps
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (steps.results_export, steps.RESULTS_EXPORT_SQL),
    (steps.season_partitioned_races, steps.SEASON_PARTITIONED_RACES_SQL),
    (steps.circuits_table, steps.CIRCUITS_TABLE_SQL),
    (steps.stored_circuits, steps.STORED_CIRCUITS_SQL),
    (steps.race_partitioned_results, steps.RACE_PARTITIONED_RESULTS_SQL),
    (steps.scored_table, steps.SCORED_TABLE_SQL),
    (steps.season_partitioned_races_table, steps.SEASON_PARTITIONED_RACES_TABLE_SQL),
    (steps.dominant_drivers_by_sql, steps.DOMINANT_DRIVERS_BY_SQL_SQL),
    (steps.circuit_columns, steps.CIRCUIT_COLUMNS_SQL),
    (steps.driver_keys, steps.DRIVER_KEYS_SQL),
    (steps.results_snake_case, steps.RESULTS_SNAKE_CASE_SQL),
    (steps.constructors_without_link, steps.CONSTRUCTORS_WITHOUT_LINK_SQL),
    (steps.races_with_start, steps.RACES_WITH_START_SQL),
    (steps.races_partition_last, steps.RACES_PARTITION_LAST_SQL),
    (steps.race_results_wide, steps.RACE_RESULTS_WIDE_SQL),
    (steps.endurance_race_rows, steps.ENDURANCE_RACE_ROWS_SQL),
    (steps.top_ten_results, steps.TOP_TEN_RESULTS_SQL),
    (steps.twentieth_century_scored, steps.TWENTIETH_CENTURY_SCORED_SQL),
    (steps.race_circuits, steps.RACE_CIRCUITS_SQL),
    (steps.top_driver_finishes, steps.TOP_DRIVER_FINISHES_SQL),
    (steps.team_season_points, steps.TEAM_SEASON_POINTS_SQL),
    (steps.driver_season_wins, steps.DRIVER_SEASON_WINS_SQL),
    (steps.driver_finish_counts, steps.DRIVER_FINISH_COUNTS_SQL),
    (steps.team_average_score, steps.TEAM_AVERAGE_SCORE_SQL),
    (steps.busy_teams, steps.BUSY_TEAMS_SQL),
    (steps.lap_row_count, steps.LAP_ROW_COUNT_SQL),
    (steps.season_team_ranks, steps.SEASON_TEAM_RANKS_SQL),
    (steps.top_ten_drivers, steps.TOP_TEN_DRIVERS_SQL),
    (steps.driver_display_names, steps.DRIVER_DISPLAY_NAMES_SQL),
    (steps.driver_name_parts, steps.DRIVER_NAME_PARTS_SQL),
    (steps.race_start_times, steps.RACE_START_TIMES_SQL),
    (steps.rescored_positions, steps.RESCORED_POSITIONS_SQL),
    (steps.win_flags, steps.WIN_FLAGS_SQL),
]


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_reference_sql(spark, fn, sql):
    tables = sf_dir("0.1") if fn in (steps.top_driver_finishes, steps.top_ten_drivers, steps.busy_teams) else sf_dir("0.01")
    assert_same_rows(rows_of_spark(fn(spark, tables)), rows_of_sql(duck(tables), sql))


def test_load_stamp_is_one_value(spark):
    rows = steps.stamped_circuits(spark, sf_dir("0.01")).collect()
    assert len(rows) == 80 and len({r.ingestion_date for r in rows}) == 1


def test_time_texts_never_stop_a_query(spark):
    texts = ["1:27.452", "99999:00.000", "9" * 30 + ":00.000", "1:27.452\n", None]
    rows = [(t, "13:10:00" if t == "1:27.452" else "13:10:00\n") for t in texts]
    df = spark.createDataFrame(rows, "lap string, start string")
    got = df.select(lap_text_ms("lap"), race_start(F.lit("2020-01-01"), "start").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(87452, True), *[(None, False)] * 4]
