"""Who was near whom: the car ahead on the track, cars met in the pit lane, and undercuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key, one_per_key_together
from paddock.operators.intervals import join_intervals
from paddock.operators.latest_other import latest_other
from paddock.plans.laps import CAR, LAP_KEY, crossings
from paddock.session import shared_dir
from paddock.sources.feeds import processed


def car_ahead_on_track(lap_times: DataFrame) -> DataFrame:
    """For every crossing of the line, the last crossing of another car before it, on whatever lap.

    Lapped cars count, however long the gap; all three columns are null for a car that no
    other crossed before. A race with very many cars is spread over tasks by time.
    """
    line = crossings(lap_times).select("race_id", "driver_id", F.col("lap").cast("bigint").alias("lap"), "elapsed_ms")
    found = latest_other(line.dropna(), "race_id", "elapsed_ms", "driver_id", "lap")
    return found.select(
        "race_id",
        "driver_id",
        F.col("lap").cast("int").alias("lap"),
        F.col("other_who").alias("ahead_driver_id"),
        F.col("other_item").cast("int").alias("ahead_lap"),
        (F.col("elapsed_ms") - F.col("other_time")).alias("gap_ms"),
    )


def clock_ms(time: str) -> Column:
    """Milliseconds since midnight of an "HH:mm:ss" text; null for any other text."""
    parts = [F.regexp_extract(time, r"^(\d{2}):(\d{2}):(\d{2})$", i).try_cast("bigint") for i in (1, 2, 3)]
    return (parts[0] * 3600 + parts[1] * 60 + parts[2]) * 1000


def pit_lane_meetings(pit_stops: DataFrame) -> DataFrame:
    """Every stop that began while another car was in the pit lane, with that car: a check for unsafe releases.

    One row for each stop and other car's stop; two stops that begin in the same second meet
    each other. Repeated rows count once; stops without a clock time meet nothing.
    """
    stops = one_per_key(pit_stops.select(*CAR, "stop", "time", "milliseconds"), [*CAR, "stop"]).withColumn("entered", clock_ms("time"))
    stops = stops.where(F.col("entered").isNotNull() & F.col("milliseconds").isNotNull())
    others = stops.select("race_id", F.col("driver_id").alias("other_driver_id"), F.col("stop").alias("other_stop"), F.col("entered").alias("since"), (F.col("entered") + F.col("milliseconds")).alias("until"))
    met = join_intervals(stops, others, ["race_id"], "entered", "since", "until").where("driver_id != other_driver_id")
    return met.select(*CAR, "stop", "other_driver_id", "other_stop", (F.col("until") - F.col("entered")).alias("shared_ms"))


def places_around_stops(places: DataFrame, stops: DataFrame, max_laps: int) -> DataFrame:
    """(race_id, driver_id, lap, position, ahead) from the lap before each of a car's stops to ``max_laps`` + 1
    laps after it. ``ahead`` lists the drivers one position further up on that lap.

    All laps are shuffled once, by race and lap number; what is kept grows with the stops.
    """
    around = F.explode(F.sequence(F.col("stop_lap") - 1, F.col("stop_lap") + max_laps + 1)).alias("lap")
    wanted = stops.select(*CAR, around).withColumn("wanted", F.lit(True))
    marks = places.where("position IS NOT NULL").unionByName(wanted, allowMissingColumns=True)
    laps = one_per_key_together(marks, [*LAP_KEY, "wanted"], ["race_id", "lap"])
    cars = laps.groupBy(*LAP_KEY).agg(F.max("position").alias("position"), F.max("wanted").alias("wanted")).where("position IS NOT NULL")
    next_up = Window.partitionBy("race_id", "lap").orderBy("position").rangeBetween(-1, -1)
    kept = cars.withColumn("ahead", F.collect_list("driver_id").over(next_up)).where("wanted").drop("wanted")
    shared_dir(places.sparkSession)
    return kept.checkpoint()


def undercuts(lap_times: DataFrame, pit_stops: DataFrame, max_laps: int = 5) -> DataFrame:
    """Stops made before the rival directly ahead, who stops one to ``max_laps`` laps later.

    ``worked`` tells whether the driver is ahead of the rival on the lap after the rival's
    stop; null if either has no position there.
    """
    stops = pit_stops.select(*CAR, F.col("lap").alias("stop_lap")).distinct()
    place = places_around_stops(lap_times.select(*LAP_KEY, "position"), stops, max_laps)
    hunting = place.select(*CAR, (F.col("lap") + 1).alias("stop_lap"), F.explode("ahead").alias("rival_id")).join(stops, [*CAR, "stop_lap"])
    answers = stops.select("race_id", F.col("driver_id").alias("rival_id"), F.col("stop_lap").alias("answer"))
    near = (F.col("answer") >= F.col("stop_lap")) & (F.col("answer") <= F.col("stop_lap") + max_laps)
    attempt = [*CAR, "stop_lap", "rival_id"]
    attempts = hunting.join(answers, ["race_id", "rival_id"]).where(near).groupBy(*attempt).agg(F.min("answer").alias("rival_stop_lap"))
    attempts = attempts.where("rival_stop_lap > stop_lap")
    after = place.select("race_id", "driver_id", (F.col("lap") - 1).alias("rival_stop_lap"), "position")
    own = attempts.join(after, [*CAR, "rival_stop_lap"], "left")
    rival = after.select("race_id", F.col("driver_id").alias("rival_id"), "rival_stop_lap", F.col("position").alias("rival_position"))
    return own.join(rival, ["race_id", "rival_id", "rival_stop_lap"], "left").select(*attempt, "rival_stop_lap", (F.col("position") < F.col("rival_position")).alias("worked"))


def run_car_ahead_on_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return car_ahead_on_track(processed(spark, tables_dir, "lap_times"))


def run_pit_lane_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pit_lane_meetings(processed(spark, tables_dir, "pit_stops"))


def run_undercuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undercuts(processed(spark, tables_dir, "lap_times"), processed(spark, tables_dir, "pit_stops"))


_CROSSINGS = """l AS (SELECT DISTINCT ON (raceId, driverId, lap) raceId AS race_id, driverId AS driver_id, lap, milliseconds, position FROM lap_times),
e AS (SELECT *, CAST(sum(milliseconds) OVER (PARTITION BY race_id, driver_id ORDER BY lap ROWS UNBOUNDED PRECEDING) AS BIGINT) AS elapsed_ms FROM l)"""

CAR_AHEAD_ON_TRACK_SQL = f"""
WITH {_CROSSINGS},
p AS (
  SELECT a.race_id, a.driver_id, a.lap, b.driver_id AS ahead_driver_id, b.lap AS ahead_lap, a.elapsed_ms - b.elapsed_ms AS gap_ms,
         row_number() OVER (PARTITION BY a.race_id, a.driver_id, a.lap ORDER BY b.elapsed_ms DESC, b.driver_id, b.lap DESC) AS n
  FROM e a LEFT JOIN e b ON a.race_id = b.race_id AND a.driver_id != b.driver_id AND b.elapsed_ms < a.elapsed_ms
)
SELECT race_id, driver_id, lap, ahead_driver_id, ahead_lap, gap_ms FROM p WHERE n = 1
"""

PIT_LANE_MEETINGS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (raceId, driverId, stop) raceId AS race_id, driverId AS driver_id, stop, milliseconds,
         (split_part(time, ':', 1)::BIGINT * 3600 + split_part(time, ':', 2)::BIGINT * 60 + split_part(time, ':', 3)::BIGINT) * 1000 AS entered
  FROM pit_stops
)
SELECT a.race_id, a.driver_id, a.stop, b.driver_id AS other_driver_id, b.stop AS other_stop, b.entered + b.milliseconds - a.entered AS shared_ms
FROM s a JOIN s b ON a.race_id = b.race_id AND a.driver_id != b.driver_id AND a.entered >= b.entered AND a.entered < b.entered + b.milliseconds
"""

UNDERCUTS_SQL = f"""
WITH {_CROSSINGS},
s AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap AS stop_lap FROM pit_stops),
h AS (
  SELECT s.race_id, s.driver_id, s.stop_lap, r.driver_id AS rival_id,
         (SELECT min(t.stop_lap) FROM s t WHERE t.race_id = s.race_id AND t.driver_id = r.driver_id AND t.stop_lap >= s.stop_lap) AS rival_stop_lap
  FROM s JOIN l d ON d.race_id = s.race_id AND d.driver_id = s.driver_id AND d.lap = s.stop_lap - 1
  JOIN l r ON r.race_id = s.race_id AND r.lap = d.lap AND r.position = d.position - 1
)
SELECT h.race_id, h.driver_id, h.stop_lap, h.rival_id, h.rival_stop_lap, d.position < r.position AS worked
FROM h LEFT JOIN l d ON d.race_id = h.race_id AND d.driver_id = h.driver_id AND d.lap = h.rival_stop_lap + 1
LEFT JOIN l r ON r.race_id = h.race_id AND r.driver_id = h.rival_id AND r.lap = h.rival_stop_lap + 1
WHERE h.rival_stop_lap BETWEEN h.stop_lap + 1 AND h.stop_lap + 5
"""
