"""Single pipeline steps run on their own over the feeds.

The jobs are built from a small set of relational steps: projections, filters,
joins, aggregates, windows, sorts and column functions. Each function here runs
one such step over the feed exports in ``tables_dir`` and returns its
intermediate result, so a step can be inspected, reused or checked alone. The
steps use Spark's calls directly; most are the first stage of a job in
``paddock.plans``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import (
    display_name,
    ingestion_stamp,
    position_score,
    race_start,
    struct_field,
    when_only,
)
from paddock.operators.ranking import semi_join, top_k_with_ties
from paddock.plans.dominance import DRIVER, ranked_for_cut
from paddock.plans.race_results import build_race_results
from paddock.plans.rescoring import build_scored
from paddock.session import feed_path, run_dir
from paddock.sinks.catalog import (
    partition_last,
    run_database,
    sink_table_as_select,
    sink_table_partitioned,
    sink_temp_view,
)
from paddock.sinks.files import sink_parquet, sink_parquet_partitioned
from paddock.sources.catalog import scan_table
from paddock.sources.feeds import processed, read_feed
from paddock.sources.files import scan_parquet


# Scans


def results_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results feed as exported, read from Parquet."""
    return scan_parquet(spark, feed_path(tables_dir, "results"))


def season_partitioned_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races written partitioned by season, read back with the season restored
    from the directory names (it comes last)."""
    path = f"{run_dir(spark, 'season_partitioned_races')}/races"
    return sink_parquet_partitioned(read_feed(spark, tables_dir, "races"), path, "year")


def circuits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuits stored as a table of a database located in this run's folder and
    read back by qualified name."""
    _, database = run_database(spark, "circuits_table")
    sink_table_as_select(read_feed(spark, tables_dir, "circuits"), f"{database}.circuits")
    return scan_table(spark, "circuits", database)


# Stores


def stored_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuits written as a Parquet dataset (replacing it) and read back."""
    path = f"{run_dir(spark, 'stored_circuits')}/circuits"
    sink_parquet(read_feed(spark, tables_dir, "circuits"), path)
    return scan_parquet(spark, path)


def race_partitioned_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results written partitioned by race (every old partition replaced) and read
    back; the race id comes last."""
    path = f"{run_dir(spark, 'race_partitioned_results')}/results"
    return sink_parquet_partitioned(read_feed(spark, tables_dir, "results"), path, "raceId")


def scored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescored finishes stored as a managed table (creating it again would fail)."""
    _, database = run_database(spark, "scored_table")
    sink_table_as_select(build_scored(spark, tables_dir), f"{database}.calculated_race_results")
    return scan_table(spark, "calculated_race_results", database)


def season_partitioned_races_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races stored as a managed table partitioned by season."""
    _, database = run_database(spark, "season_partitioned_races_table")
    sink_table_partitioned(read_feed(spark, tables_dir, "races"), f"{database}.races", "year")
    return scan_table(spark, "races", database)


def dominant_drivers_by_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescored finishes named as a temporary view and queried with SQL for the
    drivers who dominated 1900-2000."""
    view = "calculated_race_results_" + uuid.uuid4().hex[:8]
    sink_temp_view(build_scored(spark, tables_dir), view)
    return spark.sql(
        f"""
        SELECT driver_name, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS total_races,
               avg(calculated_points) AS avg_points
        FROM {view}
        WHERE race_year BETWEEN 1900 AND 2000
        GROUP BY driver_name
        HAVING count(*) >= 50
        ORDER BY avg_points DESC
        """
    )


# Projections


def circuit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuits keeping every column but the link, in feed order."""
    return read_feed(spark, tables_dir, "circuits").select(
        "circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt"
    )


def driver_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ids and references selected and renamed in one step."""
    return read_feed(spark, tables_dir, "drivers").select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref")
    )


def results_snake_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results with their keys renamed in place; a name that is not a column is ignored."""
    return read_feed(spark, tables_dir, "results").withColumnsRenamed(
        {
            "resultId": "result_id",
            "raceId": "race_id",
            "driverId": "driver_id",
            "constructorId": "constructor_id",
            "positionOrder": "position_order",
            "noSuchColumn": "ignored",
        }
    )


def constructors_without_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams with the link column dropped."""
    return read_feed(spark, tables_dir, "constructors").drop("url")


def races_with_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races with their start timestamp appended as a derived column."""
    return read_feed(spark, tables_dir, "races").select("raceId", "date", "time").withColumn(
        "race_timestamp", race_start(F.col("date"), F.col("time"))
    )


def races_partition_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed races with the season column moved last, as a positional insert
    into a season-partitioned table expects."""
    return partition_last(processed(spark, tables_dir, "races").drop("ingestion_date"), "race_year")


def race_results_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results joined to races and circuits, drivers and teams (the race-results
    join), without the load stamp and race start."""
    return build_race_results(spark, tables_dir).drop("ingestion_date", "race_date")


# Filters


def endurance_race_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race-results rows of one season and race name (both compared exactly)."""
    rr = build_race_results(spark, tables_dir).drop("ingestion_date", "race_date")
    return rr.where((F.col("race_year") == 2019) & (F.col("race_name") == "Open Endurance 24 Hours"))


def top_ten_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results lines with a position of at most ten; a NULL position fails."""
    return read_feed(spark, tables_dir, "results").where(F.col("position") <= 10)


def twentieth_century_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescored finishes with the season between 1900 and 2000, both ends included."""
    return build_scored(spark, tables_dir).where(F.col("race_year").between(1900, 2000))


# Joins


def race_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every race with its circuit's location; races of unknown circuits drop out."""
    races = processed(spark, tables_dir, "races").select("race_id", "circuit_id", "name", "race_year")
    circuits = processed(spark, tables_dir, "circuits").select("circuit_id", "location")
    return races.join(circuits, "circuit_id", "inner")


def top_driver_finishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescored finishes of the drivers ranked in the all-time top ten (a semi-join
    against the member list, which never multiplies rows)."""
    scored = build_scored(spark, tables_dir)
    members = top_k_with_ties(ranked_for_cut(scored, DRIVER, 50), "driver_rank", 10)
    return semi_join(scored, members, "driver_name").select(*scored.columns)


# Aggregates


def team_season_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of awarded points per season and team."""
    rr = build_race_results(spark, tables_dir)
    return rr.groupBy("race_year", "team").agg(F.sum("points").alias("points"))


def driver_season_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins (rows with position 1) per driver and season; 0 when none."""
    rr = build_race_results(spark, tables_dir)
    return rr.groupBy("driver_name", "race_year").agg(F.count_if(F.col("position") == 1).alias("wins"))


def driver_finish_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescored finishes per driver name."""
    return build_scored(spark, tables_dir).groupBy("driver_name").agg(F.count(F.lit(1)).alias("finishes"))


def team_average_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rescored points per team, unrounded."""
    return build_scored(spark, tables_dir).groupBy("team_name").agg(F.avg("calculated_points").alias("avg_points"))


def busy_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams with at least one hundred rescored finishes."""
    counts = build_scored(spark, tables_dir).groupBy("team_name").agg(F.count(F.lit(1)).alias("finishes"))
    return counts.where(F.col("finishes") >= 100)


def lap_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the whole lap-time feed."""
    return read_feed(spark, tables_dir, "lap_times").agg(F.count(F.lit(1)).alias("row_count"))


# Windows and sorts


def season_team_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team point totals ranked within each season by points, then wins."""
    rr = build_race_results(spark, tables_dir)
    totals = rr.groupBy("race_year", "team").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"), F.count_if(F.col("position") == 1).alias("wins")
    )
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc(), F.col("wins").desc())
    return totals.withColumn("rank", F.rank().over(w))


def top_ten_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers ranked at most tenth by all-time average rescored points; ties
    can admit more than ten."""
    scored = build_scored(spark, tables_dir)
    return top_k_with_ties(ranked_for_cut(scored, DRIVER, 50), "driver_rank", 10)


# Column functions


def driver_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forename, a space and surname; NULL when either part is NULL."""
    d = read_feed(spark, tables_dir, "drivers")
    return d.select("driverId", display_name(struct_field("name.forename"), struct_field("name.surname")).alias("name"))


def driver_name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested name's fields read out of the struct."""
    d = read_feed(spark, tables_dir, "drivers")
    return d.select("driverId", struct_field("name.forename").alias("forename"), struct_field("name.surname").alias("surname"))


def race_start_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race date and start-time text as a UTC timestamp; NULL for a bad time."""
    r = read_feed(spark, tables_dir, "races")
    return r.select("raceId", race_start(F.col("date"), F.col("time")).alias("race_timestamp"))


def stamped_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuits with the query's load time appended, the same on every row."""
    return read_feed(spark, tables_dir, "circuits").select("circuitId", ingestion_stamp().alias("ingestion_date"))


def rescored_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of top-ten results mapped to 10 down to 1."""
    r = read_feed(spark, tables_dir, "results").where(F.col("position") <= 10)
    return r.select("resultId", "position", position_score("position").alias("calculated_points"))


def win_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per results line, 1 for a win and NULL otherwise (no else branch)."""
    r = read_feed(spark, tables_dir, "results")
    return r.select("resultId", when_only(F.col("position") == 1, F.lit(1)).alias("win"))


# Reference SQL over the raw feed tables.
RESULTS_EXPORT_SQL = "SELECT * FROM results"
CIRCUIT_COLUMNS_SQL = "SELECT circuitId, circuitRef, name, location, country, lat, lng, alt FROM circuits"
DRIVER_KEYS_SQL = "SELECT driverId AS driver_id, driverRef AS driver_ref FROM drivers"
RESULTS_SNAKE_CASE_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
       position, positionText, positionOrder AS position_order, points, laps, time, milliseconds, fastestLap, rank,
       fastestLapTime, fastestLapSpeed, statusId
FROM results
"""
CONSTRUCTORS_WITHOUT_LINK_SQL = "SELECT constructorId, constructorRef, name, nationality FROM constructors"
_START = (
    "CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END"
)
RACES_WITH_START_SQL = f"SELECT raceId, date, time, {_START} AS race_timestamp FROM races"
RACES_PARTITION_LAST_SQL = (
    f"SELECT raceId AS race_id, circuitId AS circuit_id, name, {_START} AS race_timestamp, year AS race_year FROM races"
)
ENDURANCE_RACE_ROWS_SQL = """
SELECT ra.name AS race_name, ra.year AS race_year, ci.location AS circuit_location,
       d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
       d.nationality AS driver_location, co.name AS team, r.grid, r.fastestLap AS fastest_lap,
       r.time AS race_time, r.position, r.points
FROM results r
JOIN races ra ON r.raceId = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors co ON r.constructorId = co.constructorId
WHERE ra.year = 2019 AND ra.name = 'Open Endurance 24 Hours'
"""
TOP_TEN_RESULTS_SQL = "SELECT * FROM results WHERE position <= 10"
_SCORED = """
SELECT ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name, co.name AS team_name,
       r.points, r.position, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM results r
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors co ON r.constructorId = co.constructorId
JOIN races ra ON r.raceId = ra.raceId
WHERE r.position <= 10
"""
TWENTIETH_CENTURY_SCORED_SQL = f"SELECT * FROM ({_SCORED}) s WHERE race_year BETWEEN 1900 AND 2000"
RACE_CIRCUITS_SQL = """
SELECT r.circuitId AS circuit_id, r.raceId AS race_id, r.name, r.year AS race_year, c.location
FROM races r JOIN circuits c ON r.circuitId = c.circuitId
"""
_TOP_TEN_DRIVERS = f"""
SELECT driver_name, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS total_races,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS driver_rank
FROM ({_SCORED}) s GROUP BY driver_name HAVING count(*) >= 50
QUALIFY rank() OVER (ORDER BY avg(calculated_points) DESC) <= 10
"""
TOP_DRIVER_FINISHES_SQL = f"""
SELECT * FROM ({_SCORED}) s WHERE driver_name IN (SELECT driver_name FROM ({_TOP_TEN_DRIVERS}) m)
"""
_RR = ENDURANCE_RACE_ROWS_SQL.replace("WHERE ra.year = 2019 AND ra.name = 'Open Endurance 24 Hours'", "")
TEAM_SEASON_POINTS_SQL = f"SELECT race_year, team, sum(points) AS points FROM ({_RR}) rr GROUP BY ALL"
DRIVER_SEASON_WINS_SQL = (
    f"SELECT driver_name, race_year, count(*) FILTER (WHERE position = 1) AS wins FROM ({_RR}) rr GROUP BY ALL"
)
DRIVER_FINISH_COUNTS_SQL = f"SELECT driver_name, count(*) AS finishes FROM ({_SCORED}) s GROUP BY ALL"
TEAM_AVERAGE_SCORE_SQL = f"SELECT team_name, avg(calculated_points) AS avg_points FROM ({_SCORED}) s GROUP BY ALL"
BUSY_TEAMS_SQL = f"SELECT team_name, count(*) AS finishes FROM ({_SCORED}) s GROUP BY ALL HAVING count(*) >= 100"
LAP_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM lap_times"
SEASON_TEAM_RANKS_SQL = f"""
WITH t AS (
  SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
  FROM ({_RR}) rr GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank FROM t
"""
TOP_TEN_DRIVERS_SQL = _TOP_TEN_DRIVERS
DRIVER_DISPLAY_NAMES_SQL = "SELECT driverId, name.forename || ' ' || name.surname AS name FROM drivers"
DRIVER_NAME_PARTS_SQL = "SELECT driverId, name.forename AS forename, name.surname AS surname FROM drivers"
RACE_START_TIMES_SQL = f"SELECT raceId, {_START} AS race_timestamp FROM races"
RESCORED_POSITIONS_SQL = (
    "SELECT resultId, position, CAST(11 - position AS INTEGER) AS calculated_points FROM results WHERE position <= 10"
)
WIN_FLAGS_SQL = "SELECT resultId, CASE WHEN position = 1 THEN 1 END AS win FROM results"

SEASON_PARTITIONED_RACES_SQL = "SELECT raceId, round, circuitId, name, date, time, url, year FROM races"
CIRCUITS_TABLE_SQL = "SELECT * FROM circuits"
STORED_CIRCUITS_SQL = "SELECT * FROM circuits"
RACE_PARTITIONED_RESULTS_SQL = """
SELECT resultId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time,
       milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId, raceId
FROM results
"""
SCORED_TABLE_SQL = _SCORED
SEASON_PARTITIONED_RACES_TABLE_SQL = SEASON_PARTITIONED_RACES_SQL
DOMINANT_DRIVERS_BY_SQL_SQL = f"""
SELECT driver_name, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS total_races,
       avg(calculated_points) AS avg_points
FROM ({_SCORED}) s WHERE race_year BETWEEN 1900 AND 2000 GROUP BY driver_name HAVING count(*) >= 50
ORDER BY avg_points DESC
"""
RACE_RESULTS_WIDE_SQL = _RR
