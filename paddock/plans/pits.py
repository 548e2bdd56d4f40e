"""Pit-stop analyses per car and per team.

Rows repeated with the same (race, driver, stop) are copies and count once.
Durations are taken from ``milliseconds``; the duration text may hold minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key
from paddock.sources.feeds import processed

STOP_KEY = ["race_id", "driver_id", "stop"]


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    return one_per_key(pit_stops.select(*STOP_KEY, "lap", "milliseconds"), STOP_KEY)


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total, fastest and slowest stop time per car and race."""
    return distinct_stops(pit_stops).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_pit_ms"),
        F.min("milliseconds").alias("fastest_stop_ms"),
        F.max("milliseconds").alias("slowest_stop_ms"),
    )


def team_pit_stop_stats(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Stop counts and times per team and season.

    A stop belongs to the team when the driver's results rows of that race name
    exactly one team; other stops, and stops of unknown races, are left out.
    """
    car_team = (
        one_per_key(results.select("result_id", "race_id", "driver_id", "constructor_id"), ["result_id"])
        .groupBy("race_id", "driver_id")
        .agg(F.min("constructor_id").alias("constructor_id"), F.countDistinct("constructor_id").alias("n_teams"))
        .where(F.col("n_teams") == 1)
        .drop("n_teams")
    )
    stops = distinct_stops(pit_stops).join(car_team, ["race_id", "driver_id"]).join(
        races.select("race_id", "race_year"), "race_id"
    )
    return stops.groupBy("constructor_id", "race_year").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("milliseconds").alias("mean_stop_ms"),
        F.min("milliseconds").alias("fastest_stop_ms"),
    )


def pit_stop_position_change(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Running positions around every pit stop: on the lap before the stop and two
    laps after it, and the places gained (positive) or lost.

    Lap copies are collapsed by an aggregate on (race, driver, lap); its output is
    already clustered by that key, so both lookups (lap before, two laps after)
    join the stops against it without shuffling the lap rows again. A missing or
    unranked lap leaves a NULL.
    """
    laps = one_per_key(
        lap_times.select("race_id", "driver_id", "lap", "position"), ["race_id", "driver_id", "lap"]
    )
    before = laps.select("race_id", "driver_id", F.col("lap").alias("lap_b"), F.col("position").alias("position_before"))
    after = laps.select("race_id", "driver_id", F.col("lap").alias("lap_a"), F.col("position").alias("position_after"))
    stops = distinct_stops(pit_stops).select(
        "race_id", "driver_id", "stop", "lap", (F.col("lap") - 1).alias("lap_b"), (F.col("lap") + 2).alias("lap_a")
    )
    joined = stops.join(before, ["race_id", "driver_id", "lap_b"], "left").join(
        after, ["race_id", "driver_id", "lap_a"], "left"
    )
    return joined.select(
        "race_id",
        "driver_id",
        "stop",
        "lap",
        "position_before",
        "position_after",
        (F.col("position_before") - F.col("position_after")).alias("places_gained"),
    )


def run_pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pit_stop_summary(processed(spark, tables_dir, "pit_stops"))


def run_team_pit_stop_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_pit_stop_stats(
        processed(spark, tables_dir, "pit_stops"), processed(spark, tables_dir, "results"), processed(spark, tables_dir, "races")
    )


def run_pit_stop_position_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pit_stop_position_change(processed(spark, tables_dir, "pit_stops"), processed(spark, tables_dir, "lap_times"))


# Reference SQL over the raw feed tables.
PIT_STOP_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_pit_ms,
       min(milliseconds) AS fastest_stop_ms, max(milliseconds) AS slowest_stop_ms
FROM s GROUP BY ALL
"""

TEAM_PIT_STOP_STATS_SQL = """
WITH s AS (SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops),
ct AS (
  SELECT raceId, driverId, min(constructorId) AS constructor_id FROM (SELECT DISTINCT * FROM results) r
  GROUP BY raceId, driverId HAVING count(DISTINCT constructorId) = 1
)
SELECT ct.constructor_id, ra.year AS race_year, count(*) AS stops, avg(s.milliseconds) AS mean_stop_ms,
       min(s.milliseconds) AS fastest_stop_ms
FROM s JOIN ct ON s.raceId = ct.raceId AND s.driverId = ct.driverId JOIN races ra ON s.raceId = ra.raceId
GROUP BY ALL
"""

PIT_STOP_POSITION_CHANGE_SQL = """
WITH s AS (SELECT DISTINCT raceId, driverId, stop, lap FROM pit_stops),
l AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, b.position AS position_before,
       a.position AS position_after, b.position - a.position AS places_gained
FROM s
LEFT JOIN l b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
LEFT JOIN l a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 2
"""
