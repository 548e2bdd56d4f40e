"""Connected components of the teammate graph.

Two drivers are linked when both entered for the same team in the same season.
Driver pairs would be quadratic in a team's roster, so each driver is linked only
to the smallest driver id of every (team, season) they drove for, which connects
the same drivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key
from paddock.operators.graph import connected_components
from paddock.sources.feeds import processed


def teammate_memberships(results: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct (driver, team, season) of entries with a known race; the team can be NULL."""
    e = one_per_key(results.select("result_id", "race_id", "driver_id", "constructor_id"), ["result_id"])
    known = e.join(races.select("race_id", "race_year"), "race_id").where(F.col("driver_id").isNotNull())
    return known.select("driver_id", "constructor_id", "race_year").distinct()


def teammate_components(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per driver with an entry: its component (smallest driver id) and size.

    A driver who never shared a team, or never had one, is a component alone.
    """
    members = teammate_memberships(results, races)
    first = members.groupBy("constructor_id", "race_year").agg(F.min("driver_id").alias("first"))
    links = members.join(first, ["constructor_id", "race_year"]).select("driver_id", "first")
    found = connected_components(links, "driver_id", "first").withColumnRenamed("node", "driver_id")
    comp = members.select("driver_id").distinct().join(found, "driver_id", "left")
    comp = comp.select("driver_id", F.coalesce("component", "driver_id").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("driver_id", "component", "size")


def run_teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teammate_components(processed(spark, tables_dir, "results"), processed(spark, tables_dir, "races"))
