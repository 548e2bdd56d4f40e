"""Season championships: the table with sprint points and countback, and the race that decided each title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key
from paddock.plans.careers import STANDINGS_PROGRESSION_SQL, run_standings_progression
from paddock.session import shared_dir
from paddock.sources.feeds import processed, read_feed


def championship_table(results: DataFrame, sprints: DataFrame, races: DataFrame) -> DataFrame:
    """Race and sprint points per driver and season, with a rank settled by countback.

    A driver's finishing positions, best first and negated, compare like countback does:
    more wins come first, then more second places; and of two equal beginnings the longer
    list is the better one.
    """
    none = F.lit(None).cast("int")
    finishes = one_per_key(results.select("result_id", "race_id", "driver_id", "points", "position"), ["result_id"])
    shorts = one_per_key(sprints.select("sprint_result_id", "race_id", "driver_id", "points"), ["sprint_result_id"])
    points, nothing = F.col("points").cast("double"), F.lit(0.0)
    rows = finishes.select("race_id", "driver_id", points.alias("race"), nothing.alias("sprint"), "position").unionByName(
        shorts.select("race_id", "driver_id", nothing.alias("race"), points.alias("sprint"), none.alias("position"))
    )
    season = (
        rows.join(races.select("race_id", "race_year"), "race_id")
        .groupBy("race_year", "driver_id")
        .agg(
            F.sum("race").alias("race_points"),
            F.sum("sprint").alias("sprint_points"),
            F.count_if(F.col("position") == 1).alias("wins"),
            F.transform(F.sort_array(F.collect_list("position")), lambda p: -p).alias("countback"),
        )
        .withColumn("total_points", F.col("race_points") + F.col("sprint_points"))
    )
    order = Window.partitionBy("race_year").orderBy(F.col("total_points").desc(), F.col("countback").desc())
    return season.select("race_year", "driver_id", "race_points", "sprint_points", "total_points", "wins", F.rank().over(order).alias("rank"))


def blocks_of(first: Column, last: Column) -> Column:
    """The numbers ``first`` to ``last`` as an array of (level, block) that cover each of them once.

    Block b of level k holds the numbers from b * 2^k up to, not including, (b + 1) * 2^k. A run of n
    numbers needs at most about 2 * log2(n) blocks.
    """

    def at_level(k: Column) -> Column:
        size = F.pow(F.lit(2.0), k)
        start, end = F.ceil(first / size), F.floor((last + 1) / size)
        # What the next level cannot cover: a block with an odd number at the start, and an even one at the end.
        ends = [F.when((start < end) & (start % 2 == 1), start), F.when((start < end) & (end % 2 == 1), end - 1)]
        return F.array(*(F.struct(k.cast("int").alias("level"), block.alias("block")) for block in ends))

    both_ends = F.transform(F.sequence(F.lit(0), F.floor(F.log2(last - first + 1)).cast("int") + 1), at_level)
    return F.filter(F.flatten(both_ends), lambda b: b["block"].isNotNull())


def championship_decider(progression: DataFrame, wins: DataFrame) -> DataFrame:
    """The first race of each season after which the leader could not be caught.

    ``progression`` has the running points of every driver after each race entered, and
    ``wins`` a driver's wins per season. A score holds until the driver's next race. It is
    noted for blocks of races and not for every race between, so that rows grow with the
    entries and not with races times drivers. The two best after a race are among the two
    best of the blocks that hold it.
    """
    shared_dir(progression.sparkSession)
    progression = progression.checkpoint()
    calendar = Window.partitionBy("race_year").orderBy("race_date", "race_id")
    races = (
        progression.groupBy("race_year", "race_id", "race_date")
        .agg(F.max("race_points").alias("most"))
        .withColumn("n", F.row_number().over(calendar))
    )
    seasons = races.groupBy("race_year").agg(F.max("n").alias("races"), F.greatest(F.max("most"), F.lit(0.0)).alias("max_points"))
    career = Window.partitionBy("race_year", "driver_id").orderBy("n")
    # Of drivers level on points, the one with more wins; this only matters after the last race.
    standing = F.struct("cumulative_points", F.coalesce("wins", F.lit(0)).alias("wins"), "driver_id").alias("standing")
    scores = (
        progression.join(races.select("race_id", "n"), "race_id")
        .join(seasons, "race_year")
        .withColumn("until", F.coalesce(F.lead("n").over(career) - 1, F.col("races")))
        .join(wins, ["race_year", "driver_id"], "left")
        .select("race_year", standing, F.inline(blocks_of(F.col("n"), F.col("until"))))
    )
    best_first = Window.partitionBy("race_year", "level", "block").orderBy(F.col("standing").desc())
    best = scores.withColumn("place", F.row_number().over(best_first)).where("place <= 2").drop("place")
    levels = F.explode(F.sequence(F.lit(0), F.floor(F.log2("races")).cast("int") + 1)).alias("level")
    holding = races.join(seasons, "race_year").select("race_year", "n", levels).withColumn("block", F.floor(F.col("n") / F.pow(F.lit(2.0), "level")))
    order = F.sort_array(F.collect_list("standing"), asc=False)  # two for each level at most
    leaders = holding.join(best, ["race_year", "level", "block"]).groupBy("race_year", "n").agg(order.alias("order"))
    two = leaders.select("race_year", "n", F.get("order", F.lit(0)).alias("best"), F.get("order", F.lit(1)).alias("second"))
    # Drivers who come in later have 0 so far.
    debuts = progression.join(races.select("race_id", "n"), "race_id").groupBy("race_year", "driver_id").agg(F.min("n").alias("n"))
    complete = debuts.groupBy("race_year").agg(F.max("n").alias("complete"))
    unseen = F.when(F.col("n") < F.col("complete"), F.lit(0.0))
    lead = F.col("best.cumulative_points") - F.coalesce(F.greatest("second.cumulative_points", unseen), F.lit(0.0))
    after = (
        two.join(complete, "race_year")
        .join(seasons, "race_year")
        .withColumn("lead", lead)
        .withColumn("races_left", (F.col("races") - F.col("n")).cast("bigint"))
    )
    decided = F.col("lead") > F.col("races_left") * F.col("max_points")
    level = (F.col("second.cumulative_points") == F.col("best.cumulative_points")) & (F.col("second.wins") == F.col("best.wins")) & ~decided
    first = after.where(decided | (F.col("races_left") == 0)).groupBy("race_year").agg(
        F.min_by(
            F.struct("n", F.when(~F.coalesce(level, F.lit(False)), F.col("best.driver_id")).alias("driver_id"), F.col("best.cumulative_points").alias("points"), "lead", "races_left"),
            "n",
        ).alias("d")
    )
    named = first.select("race_year", "d.*").join(races.select("race_year", "n", "race_id", "race_date"), ["race_year", "n"])
    return named.select("race_year", "race_id", "race_date", "driver_id", "points", "lead", "races_left")


def season_wins(results: DataFrame, races: DataFrame) -> DataFrame:
    """Wins per driver and season."""
    won = one_per_key(results.where("position = 1").select("result_id", "race_id", "driver_id"), ["result_id"])
    return won.join(races.select("race_id", "race_year"), "race_id").groupBy("race_year", "driver_id").agg(F.count(F.lit(1)).alias("wins"))


def run_championship_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    sprints = read_feed(spark, tables_dir, "sprint_results").select(
        F.col("sprintResultId").alias("sprint_result_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "points"
    )
    return championship_table(processed(spark, tables_dir, "results"), sprints, processed(spark, tables_dir, "races"))


def run_championship_decider(spark: SparkSession, tables_dir: str) -> DataFrame:
    wins = season_wins(processed(spark, tables_dir, "results"), processed(spark, tables_dir, "races"))
    return championship_decider(run_standings_progression(spark, tables_dir), wins)


# Reference SQL over the raw feed tables.
CHAMPIONSHIP_TABLE_SQL = """
WITH f AS (
  SELECT raceId, driverId, points::DOUBLE AS race, 0.0::DOUBLE AS sprint, position
  FROM (SELECT DISTINCT resultId, raceId, driverId, points, position FROM results)
  UNION ALL
  SELECT raceId, driverId, 0.0, points::DOUBLE, NULL FROM (SELECT DISTINCT sprintResultId, raceId, driverId, points FROM sprint_results)
),
s AS (
  SELECT year AS race_year, driverId AS driver_id, sum(race) AS race_points, sum(sprint) AS sprint_points,
         sum(race) + sum(sprint) AS total_points, count(*) FILTER (WHERE position = 1) AS wins,
         coalesce(list(-position ORDER BY position) FILTER (WHERE position IS NOT NULL), []) AS countback
  FROM f JOIN races USING (raceId) GROUP BY ALL
)
SELECT race_year, driver_id, race_points, sprint_points, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, countback DESC) AS INTEGER) AS rank
FROM s
"""

CHAMPIONSHIP_DECIDER_SQL = f"""
WITH p AS ({STANDINGS_PROGRESSION_SQL}),
r AS (
  SELECT race_year, race_id, race_date, row_number() OVER (PARTITION BY race_year ORDER BY race_date, race_id) AS n
  FROM (SELECT DISTINCT race_year, race_id, race_date FROM p)
),
y AS (SELECT race_year, count(DISTINCT race_id) AS races, greatest(max(race_points), 0) AS max_points FROM p GROUP BY race_year),
w AS (
  SELECT year AS race_year, driverId AS driver_id, count(DISTINCT resultId) AS wins
  FROM results JOIN races USING (raceId) WHERE position = 1 GROUP BY ALL
),
d AS (
  SELECT r.race_year, r.n, r.race_id, r.race_date, v.driver_id, coalesce(w.wins, 0) AS wins,
         coalesce((SELECT arg_max(p.cumulative_points, q.n) FROM p JOIN r q USING (race_id)
                   WHERE p.race_year = r.race_year AND p.driver_id = v.driver_id AND q.n <= r.n), 0) AS score
  FROM r JOIN (SELECT DISTINCT race_year, driver_id FROM p) v USING (race_year)
  LEFT JOIN w ON w.race_year = v.race_year AND w.driver_id = v.driver_id
),
o AS (
  SELECT *, row_number() OVER x AS place, coalesce(lead(score) OVER x, 0) AS next_score,
         lead(score) OVER x IS NOT DISTINCT FROM score AND lead(wins) OVER x IS NOT DISTINCT FROM wins AS level
  FROM d WINDOW x AS (PARTITION BY race_year, n ORDER BY score DESC, wins DESC)
),
c AS (
  SELECT o.*, races - n AS races_left, score - next_score > (races - n) * max_points AS decided
  FROM o JOIN y USING (race_year) WHERE place = 1
)
SELECT race_year, race_id, race_date, CASE WHEN decided OR NOT level THEN driver_id END AS driver_id, score AS points,
       score - next_score AS lead, CAST(races_left AS BIGINT) AS races_left
FROM c WHERE decided OR races_left = 0 QUALIFY row_number() OVER (PARTITION BY race_year ORDER BY n) = 1
"""
