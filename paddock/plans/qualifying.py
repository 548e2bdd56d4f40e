"""Qualifying analyses: best lap and gap to pole, and qualifying versus finish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import lap_text_ms
from paddock.operators.dedup import one_per_key
from paddock.sources.feeds import processed


def qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Best valid lap of every qualifying entry and its gap to the race's fastest.

    ``least`` skips NULLs, so invalid or missing session times simply drop out.
    The race minimum is a map-side combined aggregate joined back by race, so a
    race with a huge field is never gathered into one task.
    """
    best = qualifying.select(
        "qualify_id",
        "race_id",
        "driver_id",
        F.least(lap_text_ms("q1"), lap_text_ms("q2"), lap_text_ms("q3")).alias("best_ms"),
    )
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return best.join(pole, "race_id", "left").select(
        "qualify_id", "race_id", "driver_id", "best_ms", (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms")
    )


def qualifying_vs_result(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Each qualifying row paired with the same car's (race, driver) result entries."""
    q = qualifying.select("qualify_id", "race_id", "driver_id", F.col("position").alias("quali_position"))
    r = one_per_key(results.select("result_id", "race_id", "driver_id", "position_order"), ["result_id"])
    return q.join(r, ["race_id", "driver_id"]).select(
        "qualify_id",
        "result_id",
        "race_id",
        "driver_id",
        "quali_position",
        F.col("position_order").alias("finish_order"),
        (F.col("quali_position") - F.col("position_order")).alias("places_gained"),
    )


def qualifying_head_to_head(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team, how often each pair of teammates out-qualified the
    other in sessions both took part in.

    A driver's place in a session for a team is their best qualifying position
    there. Places are paired on (race, team), so only drivers of the same team in
    the same session meet; the output is one row per teammate pair.
    """
    q = qualifying.select("race_id", "driver_id", "constructor_id", "position").join(
        races.select("race_id", "race_year"), "race_id"
    )
    places = q.groupBy("race_year", "race_id", "constructor_id", "driver_id").agg(F.min("position").alias("place"))
    a = places.select("race_year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"), F.col("place").alias("pa"))
    b = places.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("place").alias("pb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("sessions_together"),
        F.count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
        F.count_if(F.col("pb") < F.col("pa")).alias("b_ahead"),
    )


def run_qualifying_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qualifying_gaps(processed(spark, tables_dir, "qualifying"))


def run_qualifying_vs_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qualifying_vs_result(processed(spark, tables_dir, "qualifying"), processed(spark, tables_dir, "results"))


def run_qualifying_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qualifying_head_to_head(processed(spark, tables_dir, "qualifying"), processed(spark, tables_dir, "races"))


# Reference SQL over the raw feed tables.
_LAP_MS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}') THEN "
    "CAST(split_part({c}, ':', 1) AS INTEGER) * 60000 + "
    "CAST(split_part(split_part({c}, ':', 2), '.', 1) AS INTEGER) * 1000 + "
    "CAST(split_part({c}, '.', 2) AS INTEGER) END"
)

QUALIFYING_GAPS_SQL = f"""
WITH b AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         least({_LAP_MS.format(c='q1')}, {_LAP_MS.format(c='q2')}, {_LAP_MS.format(c='q3')}) AS best_ms
  FROM qualifying
)
SELECT *, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms FROM b
"""

QUALIFYING_VS_RESULT_SQL = """
SELECT q.qualifyId AS qualify_id, r.resultId AS result_id, q.raceId AS race_id, q.driverId AS driver_id,
       q.position AS quali_position, r.positionOrder AS finish_order, q.position - r.positionOrder AS places_gained
FROM qualifying q JOIN (SELECT DISTINCT * FROM results) r ON q.raceId = r.raceId AND q.driverId = r.driverId
"""

QUALIFYING_HEAD_TO_HEAD_SQL = """
WITH p AS (
  SELECT ra.year AS race_year, q.raceId AS race_id, q.constructorId AS constructor_id, q.driverId AS driver_id,
         min(q.position) AS place
  FROM qualifying q JOIN races ra ON q.raceId = ra.raceId GROUP BY ALL
)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS sessions_together,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead, count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM p a JOIN p b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
"""
