"""Dominance reports over rescored results: who dominated an era, all-time
rankings with thresholds, and season-by-season figures of the top drivers/teams.

All figures are over rescored top-ten finishes: ``total_points`` (sum of
calculated points), a row count (``total_races`` for drivers, ``no_of_races`` for
teams; two cars of a team in one race count twice) and ``avg_points``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_all, top_k_with_ties
from paddock.plans.rescoring import CALCULATED_RACE_RESULTS_SQL, build_scored
from paddock.session import shared_dir

DRIVER = ("driver_name", "total_races", "driver_rank")
TEAM = ("team_name", "no_of_races", "team_rank")


def rescored_totals(scored: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Sum, row count and mean of ``calculated_points`` per group."""
    return scored.groupBy(*keys).agg(
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.count(F.lit(1)).alias(count_name),
        F.avg("calculated_points").alias("avg_points"),
    )


def _era(scored: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    if years is None:
        return scored
    lo, hi = years
    return scored.where(F.col("race_year").between(lo, hi))


def dominant(scored: DataFrame, entity, years: tuple[int, int] | None, min_races: int) -> DataFrame:
    """Groups with at least ``min_races`` rows inside ``years``, by average descending."""
    key, count_name, _ = entity
    totals = rescored_totals(_era(scored, years), [key], count_name)
    return totals.where(F.col(count_name) >= min_races).orderBy(F.col("avg_points").desc())


def ranked(scored: DataFrame, entity, min_races: int) -> DataFrame:
    """All-time table with a rank by average; the threshold applies before ranking."""
    key, count_name, rank_name = entity
    totals = rescored_totals(scored, [key], count_name).where(F.col(count_name) >= min_races)
    return rank_all(totals, "avg_points", rank_name).select(
        key, "total_points", count_name, "avg_points", rank_name
    )


def seasons(scored: DataFrame, entity, years: tuple[int, int] | None = None) -> DataFrame:
    """Per-(entity, season) figures with no threshold."""
    key, count_name, _ = entity
    return rescored_totals(_era(scored, years), [key, "race_year"], count_name).select(
        key, "race_year", "total_points", count_name, "avg_points"
    )


def top_seasons(scored: DataFrame, entity, k: int, min_races: int) -> DataFrame:
    """Season figures, over all seasons, of the entities ranked in the top ``k``
    (ties admitted). The threshold is not applied again per season.

    The scored results are read once: all-time figures are sums of season figures.
    """
    key, count_name, rank_name = entity
    shared_dir(scored.sparkSession)
    per_season = seasons(scored, entity).checkpoint()
    points, races = F.sum("total_points"), F.sum(count_name)
    totals = per_season.groupBy(key).agg(races.alias(count_name), (points / races).alias("avg_points"))
    members = top_k_with_ties(_cut_ranks(totals, entity, min_races), rank_name, k).select(F.col(key).alias("_member"))
    # NULL names are one group, so they must match each other.
    return per_season.join(members, F.col(key).eqNullSafe(F.col("_member")), "left_semi")


def ranked_for_cut(scored: DataFrame, entity, min_races: int) -> DataFrame:
    """Ranked table for a top-k cut: an ordinary rank window is enough here,
    because the filter on the rank lets Spark keep only the best rows of each
    partition before the single-partition exchange."""
    key, count_name, rank_name = entity
    return _cut_ranks(rescored_totals(scored, [key], count_name), entity, min_races)


def _cut_ranks(totals: DataFrame, entity, min_races: int) -> DataFrame:
    _, count_name, rank_name = entity
    return totals.where(F.col(count_name) >= min_races).withColumn(rank_name, F.rank().over(Window.orderBy(F.col("avg_points").desc())))


# Public report functions, one per report.


def dominant_drivers(scored: DataFrame, years=(1900, 2000), min_races: int = 50) -> DataFrame:
    return dominant(scored, DRIVER, years, min_races)


def dominant_teams(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return dominant(scored, TEAM, None, min_races)


def ranked_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(scored, DRIVER, min_races).orderBy(F.col("avg_points").desc())


def ranked_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return ranked(scored, TEAM, min_races).orderBy(F.col("avg_points").desc())


def driver_seasons(scored: DataFrame, years=(1900, 2000)) -> DataFrame:
    return seasons(scored, DRIVER, years).orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def top_driver_seasons(scored: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return top_seasons(scored, DRIVER, k, min_races).orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def top_team_seasons(scored: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    return top_seasons(scored, TEAM, k, min_races).orderBy(F.col("avg_points").desc())


def run_dominant_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dominant_drivers(build_scored(spark, tables_dir))


def run_dominant_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dominant_teams(build_scored(spark, tables_dir))


def run_ranked_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_drivers(build_scored(spark, tables_dir))


def run_ranked_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_teams(build_scored(spark, tables_dir))


def run_driver_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_seasons(build_scored(spark, tables_dir))


def run_top_driver_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_driver_seasons(build_scored(spark, tables_dir))


def run_top_five_team_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_team_seasons(build_scored(spark, tables_dir), k=5)


def run_top_ten_team_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_team_seasons(build_scored(spark, tables_dir), k=10)


# Reference SQL over the raw feed tables, one statement per report with the
# default parameters.
_SCORED = f"scored AS ({CALCULATED_RACE_RESULTS_SQL})"


def _totals_sql(key: str, count_name: str, where: str = "", extra_keys: str = "") -> str:
    keys = key + (f", {extra_keys}" if extra_keys else "")
    return (
        f"SELECT {keys}, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
        f"count(*) AS {count_name}, avg(calculated_points) AS avg_points FROM scored {where} GROUP BY {keys}"
    )


DOMINANT_DRIVERS_SQL = f"""
WITH {_SCORED}
SELECT * FROM ({_totals_sql('driver_name', 'total_races', 'WHERE race_year BETWEEN 1900 AND 2000')}) t
WHERE total_races >= 50 ORDER BY avg_points DESC
"""

DOMINANT_TEAMS_SQL = f"""
WITH {_SCORED}
SELECT * FROM ({_totals_sql('team_name', 'no_of_races')}) t WHERE no_of_races >= 50 ORDER BY avg_points DESC
"""

RANKED_DRIVERS_SQL = f"""
WITH {_SCORED}
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank
FROM ({_totals_sql('driver_name', 'total_races')}) t WHERE total_races >= 50 ORDER BY avg_points DESC
"""

RANKED_TEAMS_SQL = f"""
WITH {_SCORED}
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank
FROM ({_totals_sql('team_name', 'no_of_races')}) t WHERE no_of_races >= 100 ORDER BY avg_points DESC
"""

DRIVER_SEASONS_SQL = f"""
WITH {_SCORED}
{_totals_sql('driver_name', 'total_races', 'WHERE race_year BETWEEN 1900 AND 2000', 'race_year')}
ORDER BY race_year ASC, avg_points DESC
"""

TOP_DRIVER_SEASONS_SQL = f"""
WITH {_SCORED},
ranked AS (
  SELECT driver_name, rank() OVER (ORDER BY avg_points DESC) AS driver_rank
  FROM ({_totals_sql('driver_name', 'total_races')}) t WHERE total_races >= 50
)
SELECT driver_name, race_year, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS total_races,
       avg(calculated_points) AS avg_points
FROM scored WHERE driver_name IN (SELECT driver_name FROM ranked WHERE driver_rank <= 10)
GROUP BY driver_name, race_year ORDER BY race_year ASC, avg_points DESC
"""


def _top_team_seasons_sql(k: int) -> str:
    return f"""
WITH {_SCORED},
ranked AS (
  SELECT team_name, rank() OVER (ORDER BY avg_points DESC) AS team_rank
  FROM ({_totals_sql('team_name', 'no_of_races')}) t WHERE no_of_races >= 100
)
SELECT team_name, race_year, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS no_of_races,
       avg(calculated_points) AS avg_points
FROM scored WHERE team_name IN (SELECT team_name FROM ranked WHERE team_rank <= {k})
GROUP BY team_name, race_year ORDER BY avg_points DESC
"""


TOP_FIVE_TEAM_SEASONS_SQL = _top_team_seasons_sql(5)
TOP_TEN_TEAM_SEASONS_SQL = _top_team_seasons_sql(10)
