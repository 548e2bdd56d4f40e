"""Career records as they stood at a given time, totals at every level, and comparisons between eras."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key
from paddock.plans.history import RESULTS_HISTORY_SQL, results_history
from paddock.sources.feeds import read_feed

LEVELS = ["race_year", "circuit_id", "constructor_id", "nationality"]


def _first_morning(moment: str) -> Column:
    """The first day that begins at or after a moment (UTC)."""
    return F.date_add(F.to_date(F.col(moment) - F.expr("INTERVAL 1 MICROSECOND")), 1)


def form_before_race(results: DataFrame, amendments: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins and points of every driver as officially known on the morning of each race.

    A version of a result is known from the morning after its race, or after its delivery if
    that is later, until the morning after the next version came. Instead of meeting every
    race with every earlier version, both ends become entries of the driver's ledger, summed
    by day before they are shuffled, and the record before a race is a running total. A
    driver's ledger has one row a day at most, however often results are delivered.
    """
    dated = races.select(F.col("raceId").alias("race_id"), F.to_date("date").alias("day")).where("day IS NOT NULL")
    versions = results_history(results, amendments).join(dated, "race_id")
    known = versions.select(
        "driver_id",
        F.greatest(F.date_add("day", 1), _first_morning("valid_from")).alias("since"),
        _first_morning("valid_to").alias("until"),
        F.when(F.col("position") == 1, 1).otherwise(0).alias("wins"),
        F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points"),
    ).where("until IS NULL OR since < until")
    ends = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    moves = known.select("driver_id", "wins", "points", F.inline(ends)).where("day IS NOT NULL")
    sums = {"starts": F.sum("sign"), "wins": F.sum(F.col("wins") * F.col("sign")), "points": F.sum(F.col("points") * F.col("sign"))}
    ledger = moves.groupBy("driver_id", "day").agg(*[total.alias(name) for name, total in sums.items()])
    entered = results.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).distinct().join(dated, "race_id")
    to_date = Window.partitionBy("driver_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = ledger.unionByName(entered, allowMissingColumns=True)
    running = [F.coalesce(F.sum(c).over(to_date), F.lit(0)).alias(c) for c in sums]
    return both.select("race_id", "driver_id", *running).where("race_id IS NOT NULL")


def results_cube(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Entries, points, wins and distinct drivers for every choice of season, circuit, team and nationality.

    ``level`` adds 8, 4, 2 and 1 for the dimensions left out, in that order. Entries are
    summed by driver first; the sixteen levels are made from these sums, not from entries.
    """
    entries = one_per_key(results.select("resultId", "raceId", "driverId", "constructorId", "position", "points"), ["resultId"])
    race = races.select("raceId", F.col("year").alias("race_year"), F.col("circuitId").alias("circuit_id"))
    driver = drivers.select("driverId", "nationality")
    sums = [F.count("*").alias("entries"), F.sum(F.col("points").cast("double")).alias("points"), F.count_if(F.col("position") == 1).alias("wins")]
    fact = entries.join(race, "raceId").join(driver, "driverId", "left").withColumnRenamed("constructorId", "constructor_id")
    by_driver = fact.groupBy(*LEVELS, "driverId").agg(*sums)
    totals = [F.sum("entries").alias("entries"), F.sum("points").alias("points"), F.sum("wins").alias("wins"), F.count_distinct("driverId").alias("drivers")]
    return by_driver.cube(*LEVELS).agg(F.grouping_id().cast("int").alias("level"), *totals).select("level", *LEVELS, "entries", "points", "wins", "drivers")


def retirement_survival(results: DataFrame, races: DataFrame) -> DataFrame:
    """The share of cars still running after each lap of a season, by the product-limit estimate.

    Cars that finished or left otherwise count as running up to their last lap only. The
    windows run over a season's different lap counts.
    """
    entries = one_per_key(results.select("resultId", "raceId", "laps", "positionText"), ["resultId"])
    season = entries.join(races.select("raceId", F.col("year").alias("race_year")), "raceId").where("laps IS NOT NULL")
    ends = season.groupBy("race_year", F.col("laps").alias("lap")).agg(F.count("*").alias("left"), F.count_if(F.col("positionText") == "R").alias("retired"))
    onwards = Window.partitionBy("race_year").orderBy(F.desc("lap"))
    upto = Window.partitionBy("race_year").orderBy("lap")
    at_risk = ends.withColumn("at_risk", F.sum("left").over(onwards)).where("retired > 0")
    staying = F.product(1 - F.col("retired") / F.col("at_risk")).over(upto)
    return at_risk.select("race_year", "lap", "at_risk", "retired", staying.alias("survival"))


def titles_under_other_scoring(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each season's champion under the points scale of every season; null where several share the lead.

    A season's scale gives a position the points it was awarded most often, the larger of
    equally frequent values. Drivers' finishes are counted by position first.
    """
    entries = one_per_key(results.select("resultId", "raceId", "driverId", "position", "points"), ["resultId"])
    fact = entries.join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
    awards = fact.where("position IS NOT NULL").groupBy(F.col("race_year").alias("scale_year"), "position", F.col("points").cast("double").alias("worth")).count()
    scale = awards.groupBy("scale_year", "position").agg(F.max_by("worth", F.struct("count", "worth")).alias("worth"))
    years = sorted(r[0] for r in fact.select("race_year").distinct().collect())  # seasons
    finishes = fact.groupBy("race_year", "driverId", "position").count().withColumn("scale_year", F.explode(F.lit(years).cast("array<int>")))
    scored = finishes.join(scale, ["scale_year", "position"], "left").groupBy("race_year", "scale_year", "driverId")
    sums = scored.agg(F.sum(F.coalesce(F.col("worth"), F.lit(0.0)) * F.col("count")).alias("points"))
    best = sums.groupBy("race_year", "scale_year", "points").agg(F.count("*").alias("n"), F.max("driverId").alias("driver_id"))
    top = best.groupBy("race_year", "scale_year").agg(F.max(F.struct("points", "n", "driver_id")).alias("top"))
    return top.select("race_year", "scale_year", F.when(F.col("top.n") == 1, F.col("top.driver_id")).alias("driver_id"), "top.points")


def run_form_before_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form_before_race(*[read_feed(spark, tables_dir, name) for name in ("results", "result_amendments", "races")])


def run_results_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_cube(*[read_feed(spark, tables_dir, name) for name in ("results", "races", "drivers")])


def run_retirement_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retirement_survival(read_feed(spark, tables_dir, "results"), read_feed(spark, tables_dir, "races"))


def run_titles_under_other_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_under_other_scoring(read_feed(spark, tables_dir, "results"), read_feed(spark, tables_dir, "races"))


FORM_BEFORE_RACE_SQL = f"""
WITH h AS ({RESULTS_HISTORY_SQL}),
v AS (SELECT h.*, r.date AS day FROM h JOIN races r ON r.raceId = h.race_id),
e AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, r.date AS day FROM results JOIN races r USING (raceId))
SELECT e.race_id, e.driver_id, count(v.result_id) AS starts, count(v.result_id) FILTER (v.position = 1) AS wins,
       coalesce(sum(v.points::DOUBLE), 0) AS points
FROM e LEFT JOIN v ON v.driver_id = e.driver_id AND v.day < e.day
  AND (v.valid_from IS NULL OR v.valid_from <= e.day::TIMESTAMPTZ) AND (v.valid_to IS NULL OR v.valid_to > e.day::TIMESTAMPTZ)
GROUP BY ALL
"""

_ENTRIES = "e AS (SELECT DISTINCT ON (resultId) x.*, year AS race_year, circuitId FROM results x JOIN races USING (raceId))"

RESULTS_CUBE_SQL = f"""
WITH {_ENTRIES},
f AS (SELECT race_year, circuitId AS circuit_id, constructorId AS constructor_id, nationality, resultId, points, position, driverId FROM e LEFT JOIN drivers USING (driverId))
SELECT CAST(grouping(race_year, circuit_id, constructor_id, nationality) AS INTEGER) AS level, race_year, circuit_id, constructor_id, nationality,
       count(*) AS entries, sum(points::DOUBLE) AS points, count(*) FILTER (position = 1) AS wins, count(DISTINCT driverId) AS drivers
FROM f GROUP BY CUBE (race_year, circuit_id, constructor_id, nationality)
"""

RETIREMENT_SURVIVAL_SQL = f"""
WITH {_ENTRIES},
g AS (SELECT race_year, laps AS lap, count(*) AS left_at, count(*) FILTER (positionText = 'R') AS retired FROM e GROUP BY ALL),
r AS (SELECT *, CAST(sum(left_at) OVER (PARTITION BY race_year ORDER BY lap DESC) AS BIGINT) AS at_risk FROM g)
SELECT race_year, lap, at_risk, retired, product(1 - retired / at_risk) OVER (PARTITION BY race_year ORDER BY lap) AS survival
FROM r WHERE retired > 0
"""

TITLES_UNDER_OTHER_SCORING_SQL = f"""
WITH {_ENTRIES},
a AS (SELECT race_year AS scale_year, position, points::DOUBLE AS worth, count(*) AS n FROM e WHERE position IS NOT NULL GROUP BY ALL),
s AS (SELECT scale_year, position, worth FROM a QUALIFY row_number() OVER (PARTITION BY scale_year, position ORDER BY n DESC, worth DESC) = 1),
y AS (SELECT DISTINCT race_year AS scale_year FROM e),
p AS (SELECT race_year, y.scale_year, driverId, sum(coalesce(worth, 0)) AS points FROM e CROSS JOIN y LEFT JOIN s ON s.scale_year = y.scale_year AND s.position = e.position GROUP BY ALL),
m AS (SELECT race_year, scale_year, max(points) AS points FROM p GROUP BY ALL)
SELECT race_year, scale_year, CASE WHEN count(*) = 1 THEN max(driverId) END AS driver_id, points FROM p JOIN m USING (race_year, scale_year, points) GROUP BY ALL
"""
