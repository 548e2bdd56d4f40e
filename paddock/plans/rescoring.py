"""Rescored results: every top-ten finish scored on one uniform scale.

10 points for a win down to 1 for tenth, whatever points were awarded, so eras
with different scoring tables compare fairly. Unlike race_results, no circuit is
needed, so this is built from the feeds directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.sinks.catalog import run_database, sink_table_as_select
from paddock.sources.feeds import processed_feeds

SCORED_COLUMNS = ["race_year", "driver_name", "team_name", "points", "position", "calculated_points"]


def calculated_race_results(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, cutoff: int = 10
) -> DataFrame:
    """Results with ``position <= cutoff`` joined to driver, team and race.

    The position filter is applied before the joins (Catalyst pushes it into the
    results scan); NULL positions fail it. Repeated result lines stay.
    """
    top = results.where(F.col("position") <= cutoff).select("race_id", "driver_id", "constructor_id", "points", "position")
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"))
    team = constructors.select("constructor_id", F.col("name").alias("team_name"))
    race = races.select("race_id", "race_year")
    joined = top.join(driver, "driver_id").join(team, "constructor_id").join(race, "race_id")
    return joined.select(
        "race_year", "driver_name", "team_name", "points", "position", position_score("position", cutoff).alias("calculated_points")
    )


def build_scored(spark: SparkSession, tables_dir: str, cutoff: int = 10) -> DataFrame:
    """calculated_race_results from a folder of raw feed exports."""
    f = processed_feeds(spark, tables_dir, ["results", "drivers", "constructors", "races"])
    return calculated_race_results(f["results"], f["drivers"], f["constructors"], f["races"], cutoff)


def store_calculated_race_results(df: DataFrame, table: str, replace: bool = False) -> DataFrame:
    """Store as a managed table; creating it again fails unless ``replace``."""
    sink_table_as_select(df, table, "overwrite" if replace else "error")
    return df.sparkSession.table(table)


def run_calculated_race_results(spark: SparkSession, tables_dir: str, cutoff: int = 10) -> DataFrame:
    """Build the rescored results and store them as the catalog table
    ``calculated_race_results`` in a database located in this run's folder."""
    _, database = run_database(spark, "calculated_race_results")
    return store_calculated_race_results(build_scored(spark, tables_dir, cutoff), f"{database}.calculated_race_results")


# Reference SQL over the raw feed tables.
CALCULATED_RACE_RESULTS_SQL = """
SELECT ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name, co.name AS team_name,
       r.points, r.position, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM results r
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors co ON r.constructorId = co.constructorId
JOIN races ra ON r.raceId = ra.raceId
WHERE r.position <= 10
"""
