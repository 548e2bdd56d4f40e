"""Lap-time analyses: fastest laps, per-car statistics, laps led, gaps to the
leader, stints between pit stops, circuit records and lap-time quantiles.

The lap-time feed is the largest table and one race (a 24-hour endurance event)
holds about a tenth of it, so no plan here clusters rows by race alone:

* per-car work is clustered by (race, driver), which spreads the big race over
  all of its cars;
* per-race or per-circuit minima are map-side combined aggregates (one partial
  row per task and key), joined back on (race, milliseconds) so the lap rows are
  never shuffled by race id alone.

Rows repeated with the same (race, driver, lap) are copies and count once. The
copies are collapsed by an aggregate that combines map-side, so even a lap
delivered millions of times reaches the shuffle as one row per task. Safety-car
periods shuffle copies too, to shuffle the laps only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key, one_per_key_together
from paddock.sources.feeds import processed

LAP_KEY = ["race_id", "driver_id", "lap"]
CAR = ["race_id", "driver_id"]


def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """One row per (race, driver, lap)."""
    return one_per_key(lap_times, LAP_KEY)


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every (race, driver, lap) whose time equals the race's fastest lap."""
    laps = lap_times.select("race_id", "driver_id", "lap", "milliseconds", "time")
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    hits = laps.join(best, ["race_id", "milliseconds"], "left_semi")
    return one_per_key(hits, LAP_KEY).select("race_id", "driver_id", "lap", "milliseconds", "time")


def lap_time_stats(lap_times: DataFrame) -> DataFrame:
    """Laps timed, best, mean, exact median and total time per car and race.

    Copies are collapsed map-side first; the per-car aggregate then sees one row
    per lap. The median is exact (``percentile`` interpolates, so an even count
    gives the mean of the two middle laps).
    """
    d = distinct_laps(lap_times.select(*LAP_KEY, "milliseconds"))
    return d.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.percentile(F.col("milliseconds"), F.lit(0.5)).alias("median_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps at position 1 per car and race, with the first and last such lap."""
    lead = distinct_laps(lap_times.where(F.col("position") == 1).select(*LAP_KEY))
    return lead.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led"), F.max("lap").alias("last_lap_led")
    )


def crossings(lap_times: DataFrame) -> DataFrame:
    """Every car's crossings of the line: one row per (race, driver, lap) with the time since the start."""
    laps = distinct_laps(lap_times.select(*LAP_KEY, "milliseconds"))
    running = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return laps.withColumn("elapsed_ms", F.sum(F.col("milliseconds").cast("bigint")).over(running))


def lap_gaps_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time per car after each lap and its gap to the least elapsed
    time among cars with a row for that lap.

    Copies are collapsed map-side and the running sum is a window per car. The
    leader's time is a minimum per (race, lap), combined before it is shuffled and
    joined back, so a race with very many cars is never gathered in one task.
    """
    elapsed = crossings(lap_times)
    leader = elapsed.groupBy("race_id", "lap").agg(F.min("elapsed_ms").alias("leader_ms"))
    return elapsed.join(leader, ["race_id", "lap"]).select(
        "race_id",
        "driver_id",
        "lap",
        "elapsed_ms",
        (F.col("elapsed_ms") - F.col("leader_ms")).alias("gap_ms"),
    )


def laps_in_periods(lap_times: DataFrame, factor: float = 1.25) -> DataFrame:
    """(race_id, lap, driver_id, milliseconds, run) of laps on which the field's median time was at least
    ``factor`` times the race's median. Consecutive lap numbers share a ``run``.

    Lap rows are shuffled once, by race and lap number. Exact medians come from counts per
    distinct lap time, so no lap rows of a race are gathered; the runs are found among its lap
    numbers alone.
    """
    laps = one_per_key_together(lap_times.select(*LAP_KEY, "milliseconds"), LAP_KEY, ["race_id", "lap"])
    race = laps.groupBy("race_id").agg(F.median("milliseconds").alias("race_ms"))
    field = laps.groupBy("race_id", "lap").agg(F.median("milliseconds").alias("lap_ms"))
    slow = field.join(race, "race_id").where(F.col("lap_ms") >= F.col("race_ms") * factor)
    # Lap number and place in line grow alike along a run.
    run = F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    return laps.join(slow.select("race_id", "lap", run.alias("run")), ["race_id", "lap"])


def safety_car_periods(lap_times: DataFrame, factor: float = 1.25) -> DataFrame:
    """Runs of laps on which the field's median time was at least ``factor`` times the race's median."""
    return (
        laps_in_periods(lap_times, factor)
        .groupBy("race_id", "run")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count_distinct("driver_id").alias("cars"),
            F.median("milliseconds").alias("median_ms"),
        )
        .select("race_id", "first_lap", "last_lap", (F.col("last_lap") - F.col("first_lap") + 1).alias("laps"), "cars", "median_ms")
    )


def stint_summary(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Split each car's race at its pit stops and summarise every stint.

    Laps and stops are merged into one event list per car, a stop on lap s
    sorting after lap s; the running count of stops before a lap row is its
    stint number minus one. Copies (same lap, or same stop number) are collapsed
    map-side; the window and the per-stint aggregate then share one clustering by
    (race, driver).
    """
    laps = lap_times.select(
        *CAR, "lap", "milliseconds", F.lit(0).alias("is_stop"), F.col("lap").alias("event_key")
    )
    stops = pit_stops.select(
        *CAR, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("is_stop"), F.col("stop").alias("event_key")
    )
    events = one_per_key(laps.unionByName(stops), [*CAR, "is_stop", "event_key"])
    w = Window.partitionBy(*CAR).orderBy("lap", "is_stop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = events.withColumn("stint", (F.sum("is_stop").over(w) + 1).cast("int")).where(F.col("is_stop") == 0)
    return tagged.groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.min("milliseconds").alias("best_ms"),
    )


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """All-time lap record of every circuit, with the laps that set it.

    The record is found from per-race minima (a small aggregate); only laps equal
    to their race's minimum can hold a circuit record, so the lap rows are
    matched on (race, milliseconds) without shuffling them by circuit.
    """
    laps = lap_times.select(*LAP_KEY, "milliseconds")
    race = races.select("race_id", "circuit_id", "race_year")
    per_race = laps.groupBy("race_id").agg(F.min("milliseconds").alias("race_best")).join(race, "race_id")
    record = per_race.groupBy("circuit_id").agg(F.min("race_best").alias("record_ms"))
    holders = per_race.join(record, "circuit_id").where(F.col("race_best") == F.col("record_ms"))
    hits = laps.join(
        holders.select("race_id", F.col("record_ms").alias("milliseconds"), "circuit_id", "race_year", "record_ms"),
        ["race_id", "milliseconds"],
    )
    return one_per_key(hits, LAP_KEY).select("circuit_id", "race_id", "driver_id", "lap", "record_ms", "race_year")


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lap times per circuit.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    circuit's laps are summarized map-side; each estimate is an actual lap time
    whose rank is within ``n / accuracy`` of the exact one.
    """
    laps = lap_times.select("race_id", "milliseconds").join(races.select("race_id", "circuit_id"), "race_id")
    q = laps.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "circuit_id", "laps", F.col("q")[0].cast("double").alias("p50_ms"), F.col("q")[1].cast("double").alias("p90_ms")
    )


def run_fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastest_lap_per_race(processed(spark, tables_dir, "lap_times"))


def run_lap_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lap_time_stats(processed(spark, tables_dir, "lap_times"))


def run_laps_led(spark: SparkSession, tables_dir: str) -> DataFrame:
    return laps_led(processed(spark, tables_dir, "lap_times"))


def run_lap_gaps_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lap_gaps_to_leader(processed(spark, tables_dir, "lap_times"))


def run_safety_car_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return safety_car_periods(processed(spark, tables_dir, "lap_times"))


def run_stint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stint_summary(processed(spark, tables_dir, "lap_times"), processed(spark, tables_dir, "pit_stops"))


def run_circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return circuit_lap_records(processed(spark, tables_dir, "lap_times"), processed(spark, tables_dir, "races"))


def run_approx_lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_lap_time_quantiles(processed(spark, tables_dir, "lap_times"), processed(spark, tables_dir, "races"))


# Reference SQL over the raw feed tables.
_LAPS = "l AS (SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds FROM lap_times)"

FASTEST_LAP_PER_RACE_SQL = f"""
WITH {_LAPS}
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time
FROM l WHERE (raceId, milliseconds) IN (SELECT raceId, min(milliseconds) FROM lap_times GROUP BY raceId)
"""

LAP_TIME_STATS_SQL = f"""
WITH {_LAPS}
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, median(milliseconds)::DOUBLE AS median_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM l GROUP BY ALL
"""

LAPS_LED_SQL = f"""
WITH {_LAPS}
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_led, min(lap) AS first_lap_led, max(lap) AS last_lap_led
FROM l WHERE position = 1 GROUP BY ALL
"""

LAP_GAPS_TO_LEADER_SQL = f"""
WITH {_LAPS},
e AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap,
         CAST(sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms
  FROM l
)
SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM e
"""

SAFETY_CAR_PERIODS_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
r AS (SELECT raceId, median(milliseconds) AS race_ms FROM l GROUP BY raceId),
s AS (SELECT raceId, lap, median(milliseconds) AS lap_ms FROM l GROUP BY raceId, lap),
p AS (SELECT raceId, lap, lap - row_number() OVER (PARTITION BY raceId ORDER BY lap) AS run FROM s JOIN r USING (raceId) WHERE lap_ms >= 1.25 * race_ms)
SELECT raceId AS race_id, min(lap) AS first_lap, max(lap) AS last_lap, max(lap) - min(lap) + 1 AS laps,
       count(DISTINCT driverId) AS cars, median(milliseconds) AS median_ms
FROM l JOIN p USING (raceId, lap) GROUP BY raceId, run
"""

STINT_SUMMARY_SQL = f"""
WITH {_LAPS},
s AS (SELECT DISTINCT raceId, driverId, stop, lap FROM pit_stops),
t AS (
  SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds,
         CAST(1 + (SELECT count(*) FROM s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap)
              AS INTEGER) AS stint
  FROM l
)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS mean_ms, min(milliseconds) AS best_ms
FROM t GROUP BY ALL
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH {_LAPS},
c AS (SELECT l.*, r.circuitId, r.year FROM l JOIN races r ON l.raceId = r.raceId),
rec AS (SELECT circuitId, min(milliseconds) AS record_ms FROM c GROUP BY circuitId)
SELECT c.circuitId AS circuit_id, c.raceId AS race_id, c.driverId AS driver_id, c.lap, rec.record_ms, c.year AS race_year
FROM c JOIN rec ON c.circuitId = rec.circuitId AND c.milliseconds = rec.record_ms
"""
