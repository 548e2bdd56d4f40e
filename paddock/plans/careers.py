"""Per-driver and per-team history from the results feed: career totals, how
championships developed, win streaks, teammate duels, grid gains, wins by
nationality, reliability and winning margins.

Results lines delivered twice are exact copies with the same ``result_id``; every
report here counts an entry once, so results are first reduced to one row per
``result_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_text_ms
from paddock.operators.dedup import one_per_key
from paddock.sources.feeds import processed, read_feed


def entries(results: DataFrame) -> DataFrame:
    """One row per result id."""
    return one_per_key(results, ["result_id"])


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and seasons per driver id (orphans included)."""
    e = entries(results).select("result_id", "race_id", "driver_id", "position", "points")
    r = races.select("race_id", "race_year")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    pos = F.col("position")
    per = e.join(r, "race_id", "left").groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.countDistinct("race_year").alias("seasons"),
    )
    return per.join(d, "driver_id", "left").select(
        "driver_id", "driver_name", "starts", "wins", "podiums", "points", "first_season", "last_season",
        F.when(F.col("first_season").isNotNull(), F.col("seasons")).alias("seasons"),
    )


def constructor_career_summary(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Entries, wins, podiums, points, distinct drivers and seasons per team id."""
    e = entries(results).select("result_id", "race_id", "driver_id", "constructor_id", "position", "points")
    r = races.select("race_id", "race_year")
    t = constructors.select("constructor_id", F.col("name").alias("team_name"))
    pos = F.col("position")
    per = e.join(r, "race_id", "left").groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.countDistinct("driver_id").alias("drivers"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    return per.join(t, "constructor_id", "left").select(
        "constructor_id", "team_name", "entries", "wins", "podiums", "points", "drivers", "first_season", "last_season"
    )


def standings_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points per driver and race, and the running season total after each race.

    The running sum is a window per (driver, season): each holds one row per race
    the driver entered that season.
    """
    e = entries(results).select("race_id", "driver_id", "points")
    r = races.select("race_id", "race_year", F.col("date").alias("race_date"))
    per_race = (
        e.join(r, "race_id")
        .groupBy("race_id", "driver_id", "race_year", "race_date")
        .agg(F.sum(F.col("points").cast("double")).alias("race_points"))
    )
    w = (
        Window.partitionBy("driver_id", "race_year")
        .orderBy("race_date", "race_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.select(
        "race_year", "race_id", "race_date", "driver_id", "race_points", F.sum("race_points").over(w).alias("cumulative_points")
    )


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive won races per driver, in race date order.

    Gaps and islands: numbering a driver's races and, separately, the won ones,
    the difference of the two numbers is constant along a run of wins.
    """
    e = entries(results).select("race_id", "driver_id", "position")
    r = races.select("race_id", F.col("date").alias("race_date"))
    per_race = e.join(r, "race_id").groupBy("driver_id", "race_id", "race_date").agg(
        F.max(F.col("position") == 1).alias("won")
    )
    order = Window.partitionBy("driver_id").orderBy("race_date", "race_id")
    numbered = per_race.withColumn("n_all", F.row_number().over(order))
    won = numbered.where(F.col("won")).withColumn(
        "island", F.col("n_all") - F.row_number().over(Window.partitionBy("driver_id").orderBy("race_date", "race_id"))
    )
    runs = won.groupBy("driver_id", "island").agg(
        F.count(F.lit(1)).cast("int").alias("length"),
        F.max(F.struct("race_date", "race_id")).alias("last"),
    )
    return runs.groupBy("driver_id").agg(
        F.sum("length").cast("bigint").alias("wins"),
        F.max("length").alias("longest_streak"),
        F.max_by(F.col("last.race_date"), F.struct("length", "last")).alias("streak_end_date"),
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team, how often each teammate pair finished ahead of the other.

    A driver's place in a race for a team is their best ``position_order`` there.
    Places are joined on (race, team), so only drivers of the same team in the
    same race are paired (a handful of cars), never a whole season's roster.
    """
    e = entries(results).select("race_id", "driver_id", "constructor_id", "position_order")
    r = races.select("race_id", "race_year")
    places = (
        e.join(r, "race_id")
        .groupBy("race_year", "race_id", "constructor_id", "driver_id")
        .agg(F.min("position_order").alias("place"))
    )
    a = places.select("race_year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"), F.col("place").alias("pa"))
    b = places.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("place").alias("pb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
        F.count_if(F.col("pb") < F.col("pa")).alias("b_ahead"),
    )


def grid_position_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season (pit-lane starts,
    unclassified entries and unknown races left out)."""
    e = entries(results).where((F.col("grid") > 0) & F.col("position").isNotNull())
    r = races.select("race_id", "race_year")
    g = e.join(r, "race_id").select("driver_id", "race_year", (F.col("grid") - F.col("position")).alias("gain"))
    return g.groupBy("driver_id", "race_year").agg(
        F.count(F.lit(1)).alias("counted"),
        F.sum("gain").cast("bigint").alias("total_gain"),
        F.avg("gain").alias("avg_gain"),
        F.max("gain").alias("best_gain"),
    )


def nationality_wins(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race wins and distinct winners per season and driver nationality."""
    w = entries(results).where(F.col("position") == 1).select("race_id", "driver_id")
    r = races.select("race_id", "race_year")
    d = drivers.select("driver_id", "nationality")
    return (
        w.join(r, "race_id")
        .join(d, "driver_id")
        .groupBy("race_year", "nationality")
        .agg(F.count(F.lit(1)).alias("wins"), F.countDistinct("driver_id").alias("winners"))
    )


def retirement_rates(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of unclassified entries per team and season."""
    e = entries(results).select("race_id", "constructor_id", "position")
    r = races.select("race_id", "race_year")
    agg = e.join(r, "race_id").groupBy("constructor_id", "race_year").agg(
        F.count(F.lit(1)).alias("entries"), F.count("position").alias("classified")
    )
    return agg.select(
        "constructor_id",
        "race_year",
        "entries",
        "classified",
        (F.col("entries") - F.col("classified")).alias("not_classified"),
        ((F.col("entries") - F.col("classified")) / F.col("entries")).cast("double").alias("rate"),
    )


def retirement_reasons(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Unclassified entries per season and finish status text, and their share of the season's.

    ``results`` carries the status code; unknown codes together are the reason NULL.
    """
    e = entries(results.where(F.col("position").isNull()).select("result_id", "race_id", "status_id"))
    named = e.join(races.select("race_id", "race_year"), "race_id").join(status, "status_id", "left")
    counts = named.groupBy("race_year", F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("entries"))
    season = F.sum("entries").over(Window.partitionBy("race_year"))
    return counts.select("race_year", "reason", "entries", (F.col("entries") / season).alias("share"))


def winner_margins(results: DataFrame, races: DataFrame) -> DataFrame:
    """Winning margin of every race with a single winner, in milliseconds.

    One aggregation per race picks the winner and runner-up entries with
    conditional aggregates; no window, no self-join.
    """
    e = entries(results).select("race_id", "driver_id", "position", "milliseconds")
    pos = F.col("position")
    per = e.groupBy("race_id").agg(
        F.count_if(pos == 1).alias("n1"),
        F.count_if(pos == 2).alias("n2"),
        F.max(F.when(pos == 1, F.col("driver_id"))).alias("winner_id"),
        F.max(F.when(pos == 1, F.col("milliseconds"))).alias("winner_ms"),
        F.max(F.when(pos == 2, F.col("driver_id"))).alias("second_id"),
        F.max(F.when(pos == 2, F.col("milliseconds"))).alias("second_ms"),
    ).where(F.col("n1") == 1)
    r = races.select("race_id", "race_year")
    single_second = F.col("n2") == 1
    return per.join(r, "race_id", "left").select(
        "race_id",
        "race_year",
        "winner_id",
        "winner_ms",
        F.when(single_second, F.col("second_id")).alias("runner_up_id"),
        F.when(single_second, F.col("second_ms") - F.col("winner_ms")).alias("margin_ms"),
    )


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct drivers entered per season.

    Each season keeps a mergeable HyperLogLog sketch (combined map-side, one
    small sketch per task and season). With ``lg_config_k=14`` the relative
    standard error is about 0.8%, and small seasons are counted exactly because
    the sketch stores individual hashes until it grows past a few hundred.
    """
    e = results.select("race_id", "driver_id").join(races.select("race_id", "race_year"), "race_id")
    return e.groupBy("race_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k)).cast("double").alias("drivers_estimate")
    )


def fastest_lap_awards(results: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest-lap awards per driver and season: entries whose fastest lap ranked
    first in the race, with the best such lap time and the highest speed.

    Lap and speed texts are parsed with built-in functions; unparseable text
    simply drops out of the minimum and maximum.
    """
    e = entries(results).where(F.col("rank") == 1)
    r = races.select("race_id", "race_year")
    awards = e.join(r, "race_id").select(
        "driver_id",
        "race_year",
        lap_text_ms("fastest_lap_time").alias("lap_ms"),
        F.col("fastest_lap_speed").try_cast("double").alias("speed"),
    )
    return awards.groupBy("driver_id", "race_year").agg(
        F.count(F.lit(1)).alias("awards"),
        F.min("lap_ms").alias("best_lap_ms"),
        F.max("speed").alias("top_speed"),
    )


def constructor_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points per team and race, and the running season total after each race."""
    e = entries(results).select("race_id", "constructor_id", "points")
    r = races.select("race_id", "race_year", F.col("date").alias("race_date"))
    per_race = (
        e.join(r, "race_id")
        .groupBy("race_id", "constructor_id", "race_year", "race_date")
        .agg(F.sum(F.col("points").cast("double")).alias("race_points"))
    )
    w = (
        Window.partitionBy("constructor_id", "race_year")
        .orderBy("race_date", "race_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.select(
        "race_year",
        "race_id",
        "race_date",
        "constructor_id",
        "race_points",
        F.sum("race_points").over(w).alias("cumulative_points"),
    )


def circuit_history(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: races held, races with a recorded winner, distinct winners,
    and the first and last season raced there."""
    r = races.select("race_id", "circuit_id", "race_year")
    held = r.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races_held"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    wins = entries(results).where(F.col("position") == 1).select("race_id", "driver_id").join(r, "race_id")
    winners = wins.groupBy("circuit_id").agg(
        F.countDistinct("race_id").alias("races_with_winner"), F.countDistinct("driver_id").alias("distinct_winners")
    )
    return held.join(winners, "circuit_id", "left").select(
        "circuit_id",
        "races_held",
        F.coalesce("races_with_winner", F.lit(0)).alias("races_with_winner"),
        F.coalesce("distinct_winners", F.lit(0)).alias("distinct_winners"),
        "first_season",
        "last_season",
    )


def driver_team_moves(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every change of team by a driver between consecutive races entered.

    A driver's team in a race is the smallest team id among their entries there
    (nearly always the only one). Races are ordered by date, then race id; a row
    is emitted where the team differs from the previous race's. The window is per
    driver and holds one row per race of the career.
    """
    e = entries(results).select("race_id", "driver_id", "constructor_id")
    r = races.select("race_id", "race_year", F.col("date").alias("race_date"))
    per_race = e.join(r, "race_id").groupBy("driver_id", "race_id", "race_year", "race_date").agg(
        F.min("constructor_id").alias("constructor_id")
    )
    w = Window.partitionBy("driver_id").orderBy("race_date", "race_id")
    moved = per_race.select(
        "driver_id",
        "race_id",
        "race_year",
        "race_date",
        F.lag("constructor_id").over(w).alias("from_constructor_id"),
        F.col("constructor_id").alias("to_constructor_id"),
    )
    return moved.where(
        F.col("from_constructor_id").isNotNull() & (F.col("from_constructor_id") != F.col("to_constructor_id"))
    )


def _feeds(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [processed(spark, tables_dir, n) for n in names]


def _raw_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races with the raw race date kept (the processed feed merges it into a timestamp)."""
    return read_feed(spark, tables_dir, "races").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").try_cast("date").alias("date")
    )


def run_driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races, drivers = _feeds(spark, tables_dir, "results", "races", "drivers")
    return driver_career_summary(results, races, drivers)


def run_constructor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races, constructors = _feeds(spark, tables_dir, "results", "races", "constructors")
    return constructor_career_summary(results, races, constructors)


def run_standings_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    (results,) = _feeds(spark, tables_dir, "results")
    return standings_progression(results, _raw_races(spark, tables_dir))


def run_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    (results,) = _feeds(spark, tables_dir, "results")
    return win_streaks(results, _raw_races(spark, tables_dir))


def run_teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races = _feeds(spark, tables_dir, "results", "races")
    return teammate_head_to_head(results, races)


def run_grid_position_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races = _feeds(spark, tables_dir, "results", "races")
    return grid_position_gain(results, races)


def run_nationality_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races, drivers = _feeds(spark, tables_dir, "results", "races", "drivers")
    return nationality_wins(results, races, drivers)


def run_retirement_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = read_feed(spark, tables_dir, "results").select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), "position", F.col("statusId").alias("status_id")
    )
    status = read_feed(spark, tables_dir, "status").select(F.col("statusId").alias("status_id"), "status")
    return retirement_reasons(results, processed(spark, tables_dir, "races"), status)


def run_retirement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races = _feeds(spark, tables_dir, "results", "races")
    return retirement_rates(results, races)


def run_winner_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races = _feeds(spark, tables_dir, "results", "races")
    return winner_margins(results, races)


def run_approx_distinct_drivers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races = _feeds(spark, tables_dir, "results", "races")
    return approx_distinct_drivers_per_season(results, races)


def run_fastest_lap_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races = _feeds(spark, tables_dir, "results", "races")
    return fastest_lap_awards(results, races)


def run_constructor_points_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    (results,) = _feeds(spark, tables_dir, "results")
    return constructor_points_progression(results, _raw_races(spark, tables_dir))


def run_circuit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    results, races = _feeds(spark, tables_dir, "results", "races")
    return circuit_history(results, races)


def run_driver_team_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    (results,) = _feeds(spark, tables_dir, "results")
    return driver_team_moves(results, _raw_races(spark, tables_dir))


# Reference SQL over the raw feed tables.
_ENTRIES = "e AS (SELECT DISTINCT * FROM results)"

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH {_ENTRIES}
SELECT e.driverId AS driver_id, any_value(d.name.forename || ' ' || d.name.surname) AS driver_name,
       count(*) AS starts, count(*) FILTER (WHERE e.position = 1) AS wins,
       count(*) FILTER (WHERE e.position BETWEEN 1 AND 3) AS podiums,
       sum(CAST(e.points AS DOUBLE)) AS points, min(ra.year) AS first_season, max(ra.year) AS last_season,
       CASE WHEN min(ra.year) IS NOT NULL THEN count(DISTINCT ra.year) END AS seasons
FROM e LEFT JOIN races ra ON e.raceId = ra.raceId LEFT JOIN drivers d ON e.driverId = d.driverId
GROUP BY e.driverId
"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = f"""
WITH {_ENTRIES}
SELECT e.constructorId AS constructor_id, any_value(c.name) AS team_name, count(*) AS entries,
       count(*) FILTER (WHERE e.position = 1) AS wins, count(*) FILTER (WHERE e.position BETWEEN 1 AND 3) AS podiums,
       sum(CAST(e.points AS DOUBLE)) AS points, count(DISTINCT e.driverId) AS drivers,
       min(ra.year) AS first_season, max(ra.year) AS last_season
FROM e LEFT JOIN races ra ON e.raceId = ra.raceId LEFT JOIN constructors c ON e.constructorId = c.constructorId
GROUP BY e.constructorId
"""

RETIREMENT_REASONS_SQL = """
WITH e AS (SELECT DISTINCT resultId, raceId, statusId FROM results WHERE position IS NULL)
SELECT year AS race_year, status AS reason, count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM e JOIN races USING (raceId) LEFT JOIN status USING (statusId) GROUP BY year, status
"""

STANDINGS_PROGRESSION_SQL = f"""
WITH {_ENTRIES},
pr AS (
  SELECT ra.year AS race_year, e.raceId AS race_id, ra.date AS race_date, e.driverId AS driver_id,
         sum(CAST(e.points AS DOUBLE)) AS race_points
  FROM e JOIN races ra ON e.raceId = ra.raceId GROUP BY ALL
)
SELECT *, sum(race_points) OVER (PARTITION BY driver_id, race_year ORDER BY race_date, race_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM pr
"""

WIN_STREAKS_SQL = f"""
WITH {_ENTRIES},
pr AS (
  SELECT e.driverId AS driver_id, e.raceId AS race_id, ra.date AS race_date, bool_or(e.position = 1) AS won
  FROM e JOIN races ra ON e.raceId = ra.raceId GROUP BY ALL
),
n AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS n_all FROM pr),
w AS (SELECT *, n_all - row_number() OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS island FROM n WHERE won),
runs AS (
  SELECT driver_id, island, count(*) AS len, max(race_date) AS end_date, max(n_all) AS end_n FROM w GROUP BY ALL
)
SELECT driver_id, CAST(sum(len) AS BIGINT) AS wins, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_max(end_date, len * 1000000000 + end_n) AS streak_end_date
FROM runs GROUP BY driver_id
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {_ENTRIES},
p AS (
  SELECT ra.year AS race_year, e.raceId AS race_id, e.constructorId AS constructor_id, e.driverId AS driver_id,
         min(e.positionOrder) AS place
  FROM e JOIN races ra ON e.raceId = ra.raceId GROUP BY ALL
)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races_together,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead, count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM p a JOIN p b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
"""

GRID_POSITION_GAIN_SQL = f"""
WITH {_ENTRIES}
SELECT e.driverId AS driver_id, ra.year AS race_year, count(*) AS counted,
       CAST(sum(e.grid - e.position) AS BIGINT) AS total_gain, avg(e.grid - e.position) AS avg_gain,
       max(e.grid - e.position) AS best_gain
FROM e JOIN races ra ON e.raceId = ra.raceId
WHERE e.grid > 0 AND e.position IS NOT NULL
GROUP BY ALL
"""

NATIONALITY_WINS_SQL = f"""
WITH {_ENTRIES}
SELECT ra.year AS race_year, d.nationality, count(*) AS wins, count(DISTINCT e.driverId) AS winners
FROM e JOIN races ra ON e.raceId = ra.raceId JOIN drivers d ON e.driverId = d.driverId
WHERE e.position = 1
GROUP BY ALL
"""

RETIREMENT_RATES_SQL = f"""
WITH {_ENTRIES}
SELECT e.constructorId AS constructor_id, ra.year AS race_year, count(*) AS entries, count(e.position) AS classified,
       count(*) - count(e.position) AS not_classified, (count(*) - count(e.position)) / count(*) AS rate
FROM e JOIN races ra ON e.raceId = ra.raceId
GROUP BY ALL
"""

WINNER_MARGINS_SQL = f"""
WITH {_ENTRIES},
per AS (
  SELECT raceId AS race_id, count(*) FILTER (WHERE position = 1) AS n1, count(*) FILTER (WHERE position = 2) AS n2,
         max(driverId) FILTER (WHERE position = 1) AS winner_id, max(milliseconds) FILTER (WHERE position = 1) AS winner_ms,
         max(driverId) FILTER (WHERE position = 2) AS second_id, max(milliseconds) FILTER (WHERE position = 2) AS second_ms
  FROM e GROUP BY raceId
)
SELECT per.race_id, ra.year AS race_year, winner_id, winner_ms,
       CASE WHEN n2 = 1 THEN second_id END AS runner_up_id,
       CASE WHEN n2 = 1 THEN second_ms - winner_ms END AS margin_ms
FROM per LEFT JOIN races ra ON per.race_id = ra.raceId
WHERE n1 = 1
"""

FASTEST_LAP_AWARDS_SQL = f"""
WITH {_ENTRIES}
SELECT e.driverId AS driver_id, ra.year AS race_year, count(*) AS awards,
       min(CASE WHEN regexp_full_match(e.fastestLapTime, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}') THEN
           CAST(split_part(e.fastestLapTime, ':', 1) AS INTEGER) * 60000
           + CAST(split_part(split_part(e.fastestLapTime, ':', 2), '.', 1) AS INTEGER) * 1000
           + CAST(split_part(e.fastestLapTime, '.', 2) AS INTEGER) END) AS best_lap_ms,
       max(TRY_CAST(e.fastestLapSpeed AS DOUBLE)) AS top_speed
FROM e JOIN races ra ON e.raceId = ra.raceId
WHERE e.rank = 1
GROUP BY ALL
"""

CONSTRUCTOR_POINTS_PROGRESSION_SQL = f"""
WITH {_ENTRIES},
pr AS (
  SELECT ra.year AS race_year, e.raceId AS race_id, ra.date AS race_date, e.constructorId AS constructor_id,
         sum(CAST(e.points AS DOUBLE)) AS race_points
  FROM e JOIN races ra ON e.raceId = ra.raceId GROUP BY ALL
)
SELECT *, sum(race_points) OVER (PARTITION BY constructor_id, race_year ORDER BY race_date, race_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM pr
"""

CIRCUIT_HISTORY_SQL = f"""
WITH {_ENTRIES},
held AS (SELECT circuitId, count(*) AS races_held, min(year) AS first_season, max(year) AS last_season
         FROM races GROUP BY circuitId),
w AS (SELECT ra.circuitId, count(DISTINCT e.raceId) AS races_with_winner, count(DISTINCT e.driverId) AS distinct_winners
      FROM e JOIN races ra ON e.raceId = ra.raceId WHERE e.position = 1 GROUP BY ra.circuitId)
SELECT held.circuitId AS circuit_id, races_held, coalesce(races_with_winner, 0) AS races_with_winner,
       coalesce(distinct_winners, 0) AS distinct_winners, first_season, last_season
FROM held LEFT JOIN w ON held.circuitId = w.circuitId
"""

DRIVER_TEAM_MOVES_SQL = f"""
WITH {_ENTRIES},
pr AS (
  SELECT e.driverId AS driver_id, e.raceId AS race_id, ra.year AS race_year, ra.date AS race_date,
         min(e.constructorId) AS constructor_id
  FROM e JOIN races ra ON e.raceId = ra.raceId GROUP BY ALL
),
m AS (
  SELECT driver_id, race_id, race_year, race_date,
         lag(constructor_id) OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS from_constructor_id,
         constructor_id AS to_constructor_id
  FROM pr
)
SELECT * FROM m WHERE from_constructor_id IS NOT NULL AND from_constructor_id <> to_constructor_id
"""

# Exact figures the estimate is compared with in the tests.
EXACT_DISTINCT_DRIVERS_PER_SEASON_SQL = """
SELECT ra.year AS race_year, CAST(count(DISTINCT r.driverId) AS DOUBLE) AS drivers_estimate
FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY ra.year
"""
