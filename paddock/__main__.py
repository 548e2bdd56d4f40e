"""Command line: run one job over a folder of feed exports.

    python -m paddock list
    python -m paddock run driver_standings /data/feeds --out /data/out/driver_standings
    python -m paddock ingest-all /data/raw /data/processed
    python -m paddock full-refresh /data/raw /data/processed /data/presentation f1 /data/warehouse/f1

``run`` writes the job's result as Parquet to ``--out`` (or prints every
row, tab-separated, when no output is given). Session settings come from the usual Spark
configuration (``spark-submit --conf`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from paddock.ingest import jobs as ingest_jobs
from paddock.plans import (
    careers,
    championships,
    dominance,
    history,
    laps,
    loads,
    model,
    pace,
    pits,
    qualifying,
    quality,
    race_results,
    ratings,
    rescoring,
    standings,
    teammates,
)
from paddock.session import build_session

JOBS = {
    "race_results": race_results.run_race_results,
    "race_classification": race_results.run_race_classification,
    "driver_standings": standings.run_driver_standings,
    "constructor_standings": standings.run_constructor_standings,
    "championship_winners": standings.run_championship_winners,
    "constructor_champions": standings.run_constructor_champions,
    "calculated_race_results": rescoring.run_calculated_race_results,
    "dominant_drivers": dominance.run_dominant_drivers,
    "dominant_teams": dominance.run_dominant_teams,
    "ranked_drivers": dominance.run_ranked_drivers,
    "ranked_teams": dominance.run_ranked_teams,
    "driver_seasons": dominance.run_driver_seasons,
    "top_driver_seasons": dominance.run_top_driver_seasons,
    "top_five_team_seasons": dominance.run_top_five_team_seasons,
    "top_ten_team_seasons": dominance.run_top_ten_team_seasons,
    "driver_career_summary": careers.run_driver_career_summary,
    "constructor_career_summary": careers.run_constructor_career_summary,
    "standings_progression": careers.run_standings_progression,
    "constructor_points_progression": careers.run_constructor_points_progression,
    "win_streaks": careers.run_win_streaks,
    "teammate_head_to_head": careers.run_teammate_head_to_head,
    "grid_position_gain": careers.run_grid_position_gain,
    "nationality_wins": careers.run_nationality_wins,
    "retirement_rates": careers.run_retirement_rates,
    "winner_margins": careers.run_winner_margins,
    "fastest_lap_awards": careers.run_fastest_lap_awards,
    "circuit_history": careers.run_circuit_history,
    "driver_team_moves": careers.run_driver_team_moves,
    "approx_distinct_drivers_per_season": careers.run_approx_distinct_drivers_per_season,
    "fastest_lap_per_race": laps.run_fastest_lap_per_race,
    "lap_time_stats": laps.run_lap_time_stats,
    "laps_led": laps.run_laps_led,
    "lap_gaps_to_leader": laps.run_lap_gaps_to_leader,
    "stint_summary": laps.run_stint_summary,
    "circuit_lap_records": laps.run_circuit_lap_records,
    "approx_lap_time_quantiles": laps.run_approx_lap_time_quantiles,
    "pit_stop_summary": pits.run_pit_stop_summary,
    "team_pit_stop_stats": pits.run_team_pit_stop_stats,
    "pit_stop_position_change": pits.run_pit_stop_position_change,
    "qualifying_gaps": qualifying.run_qualifying_gaps,
    "qualifying_vs_result": qualifying.run_qualifying_vs_result,
    "qualifying_head_to_head": qualifying.run_qualifying_head_to_head,
    "feed_orphan_report": quality.run_feed_orphan_report,
    "duplicate_lines_report": quality.run_duplicate_lines_report,
    "quarantine_results": quality.run_quarantine_results,
    "incremental_load": loads.run_incremental_load,
    "upsert_results": loads.run_upsert_results,
    "amended_driver_standings": loads.run_amended_driver_standings,
    "retirement_reasons": careers.run_retirement_reasons,
    "championship_table": championships.run_championship_table,
    "championship_decider": championships.run_championship_decider,
    "results_history": history.run_results_history,
    "race_documents": history.run_race_documents,
    "safety_car_periods": laps.run_safety_car_periods,
    "driver_elo_ratings": ratings.run_driver_elo_ratings,
    "teammate_components": teammates.run_teammate_components,
    "finish_position_model": model.run_finish_position_model,
    "driver_car_pace": pace.run_driver_car_pace,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paddock", description="Motor-racing results jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of feed exports")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here (replacing it)")
    ing = sub.add_parser("ingest-all", help="load every raw feed into processed datasets")
    ing.add_argument("raw_root")
    ing.add_argument("processed_root")
    full = sub.add_parser("full-refresh", help="ingest, build, publish")
    for name in ("raw_root", "processed_root", "presentation_root", "database", "location"):
        full.add_argument(name)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session()
    if args.command == "run":
        df = JOBS[args.job](spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            print("\t".join(df.columns))
            for row in df.toLocalIterator():
                print("\t".join("" if value is None else str(value) for value in row))
    elif args.command == "ingest-all":
        ingest_jobs.ingest_all(spark, args.raw_root, args.processed_root).show(truncate=False)
    else:
        ingest_jobs.full_refresh(
            spark, args.raw_root, args.processed_root, args.presentation_root, args.database, args.location
        ).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
