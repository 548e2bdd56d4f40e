"""Results, lap, pit, qualifying and data-quality reports against reference SQL."""

import pytest

from paddock.plans import careers, championships, history, laps, pits, qualifying, quality, records, traffic
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (careers.run_driver_career_summary, careers.DRIVER_CAREER_SUMMARY_SQL),
    (careers.run_constructor_career_summary, careers.CONSTRUCTOR_CAREER_SUMMARY_SQL),
    (careers.run_standings_progression, careers.STANDINGS_PROGRESSION_SQL),
    (careers.run_win_streaks, careers.WIN_STREAKS_SQL),
    (careers.run_teammate_head_to_head, careers.TEAMMATE_HEAD_TO_HEAD_SQL),
    (careers.run_grid_position_gain, careers.GRID_POSITION_GAIN_SQL),
    (careers.run_nationality_wins, careers.NATIONALITY_WINS_SQL),
    (careers.run_retirement_rates, careers.RETIREMENT_RATES_SQL),
    (careers.run_winner_margins, careers.WINNER_MARGINS_SQL),
    (laps.run_fastest_lap_per_race, laps.FASTEST_LAP_PER_RACE_SQL),
    (laps.run_lap_time_stats, laps.LAP_TIME_STATS_SQL),
    (laps.run_laps_led, laps.LAPS_LED_SQL),
    (laps.run_lap_gaps_to_leader, laps.LAP_GAPS_TO_LEADER_SQL),
    (laps.run_stint_summary, laps.STINT_SUMMARY_SQL),
    (laps.run_circuit_lap_records, laps.CIRCUIT_LAP_RECORDS_SQL),
    (pits.run_pit_stop_summary, pits.PIT_STOP_SUMMARY_SQL),
    (pits.run_team_pit_stop_stats, pits.TEAM_PIT_STOP_STATS_SQL),
    (qualifying.run_qualifying_gaps, qualifying.QUALIFYING_GAPS_SQL),
    (qualifying.run_qualifying_vs_result, qualifying.QUALIFYING_VS_RESULT_SQL),
    (careers.run_fastest_lap_awards, careers.FASTEST_LAP_AWARDS_SQL),
    (careers.run_constructor_points_progression, careers.CONSTRUCTOR_POINTS_PROGRESSION_SQL),
    (careers.run_circuit_history, careers.CIRCUIT_HISTORY_SQL),
    (qualifying.run_qualifying_head_to_head, qualifying.QUALIFYING_HEAD_TO_HEAD_SQL),
    (careers.run_driver_team_moves, careers.DRIVER_TEAM_MOVES_SQL),
    (pits.run_pit_stop_position_change, pits.PIT_STOP_POSITION_CHANGE_SQL),
    (careers.run_retirement_reasons, careers.RETIREMENT_REASONS_SQL),
    (laps.run_safety_car_periods, laps.SAFETY_CAR_PERIODS_SQL),
    (championships.run_championship_table, championships.CHAMPIONSHIP_TABLE_SQL),
    (championships.run_championship_decider, championships.CHAMPIONSHIP_DECIDER_SQL),
    (history.run_results_history, history.RESULTS_HISTORY_SQL),
    (records.run_form_before_race, records.FORM_BEFORE_RACE_SQL),
    (records.run_results_cube, records.RESULTS_CUBE_SQL),
    (records.run_retirement_survival, records.RETIREMENT_SURVIVAL_SQL),
    (records.run_titles_under_other_scoring, records.TITLES_UNDER_OTHER_SCORING_SQL),
    (traffic.run_car_ahead_on_track, traffic.CAR_AHEAD_ON_TRACK_SQL),
    (traffic.run_pit_lane_meetings, traffic.PIT_LANE_MEETINGS_SQL),
    (traffic.run_undercuts, traffic.UNDERCUTS_SQL),
    (quality.run_feed_orphan_report, quality.FEED_ORPHAN_REPORT_SQL),
    (quality.run_duplicate_lines_report, quality.DUPLICATE_LINES_REPORT_SQL),
    (quality.run_quarantine_results, quality.QUARANTINE_RESULTS_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, sf):
    tables = sf_dir(sf) if sf != "odd" else f"{sf_dir('0.01')}/../odd"
    got = rows_of_spark(fn(spark, tables))
    want = rows_of_sql(duck(tables), sql)
    assert len(want) > 0
    assert_same_rows(got, want)


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_race_documents_hold_every_entry_in_order(spark, sf):
    tables = sf_dir(sf) if sf != "odd" else f"{sf_dir('0.01')}/../odd"
    documents = history.run_race_documents(spark, tables)
    assert documents.where("classification IS NULL").count() == 0
    head = [c for c in documents.columns if c != "classification"]
    flat = documents.selectExpr(*head, "posexplode_outer(classification) AS (at, entry)").select(*head, "at", "entry.*")
    assert_same_rows(rows_of_spark(flat), rows_of_sql(duck(tables), history.RACE_DOCUMENT_ENTRIES_SQL))
