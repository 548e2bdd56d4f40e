"""Driver ratings from whole finishing orders, all races fitted together.

A race is seen as a series of choices: the winner is picked from all starters, the second
from those left, and so on, each driver in proportion to their strength (the
Plackett-Luce model). A normal prior on the logarithms keeps the strengths of drivers who
always won, or never did, finite, and links drivers who never met.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import run_dir
from paddock.sinks.catalog import run_database
from paddock.sources.feeds import processed

# The fit ends when no two drivers move apart by more than this in a step.
TOLERANCE = 1e-6


def finishing_orders(results: DataFrame, races: DataFrame) -> DataFrame:
    """(race_id, driver_id, position) of classified drivers in known races, one row each with the best position."""
    known = results.where(F.col("position").isNotNull() & F.col("driver_id").isNotNull()).join(races.select("race_id"), "race_id", "left_semi")
    return known.groupBy("race_id", "driver_id").agg(F.min("position").alias("position"))


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder. Unlike a checkpoint, it has a size of its own in later
    plans; sizes estimated from the joins of all rounds before would slow down planning more and more."""
    path = run_dir(rows.sparkSession, "finishing_orders")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _by_driver(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` as a table in buckets by driver, so that drivers' values of every round join them without moving them."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(parts, "driver_id").write.format("parquet").bucketBy(parts, "driver_id").saveAsTable(table)
    return rows.sparkSession.table(table)


def _with_drivers(rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``drivers``. These go straight to the tasks that hold the driver's rows:
    a broadcast would bring all drivers to the driver program, in every round again."""
    return rows.join(drivers.hint("shuffle_hash"), "driver_id")


def _direction(chances: DataFrame, slopes: DataFrame, accuracy: float) -> DataFrame:
    """``slopes`` with a column ``step``: the Newton step, solved by conjugate gradients.

    Each round multiplies by the curvature once: drivers' values go to their races and come
    back as sums, and only three totals reach the driver program.
    """
    behind = Window.partitionBy("race_id").orderBy(F.desc("position"), F.desc("driver_id")).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("race_id").orderBy("position", "driver_id").rowsBetween(Window.unboundedPreceding, 0)

    def curved(state: DataFrame) -> DataFrame:
        rows = _with_drivers(chances, state.select("driver_id", "way"))
        rows = rows.withColumn("pull", F.sum(F.col("strength") * F.col("way")).over(behind) / F.col("left") / F.col("left"))
        rows = rows.withColumn("pull", F.sum("pull").over(ahead))
        push = F.col("strength") * (F.col("way") * F.col("picks") - F.col("pull"))
        return _with_drivers(state, rows.groupBy("driver_id").agg(F.sum(push).alias("push"))).withColumn("push", F.col("push") + F.col("way"))

    rest, push, way, bend = (F.col(c) for c in ("rest", "push", "way", "bend"))
    state = slopes.withColumn("step", F.lit(0.0)).withColumn("rest", F.col("slope")).withColumn("way", F.col("slope") / bend)
    size = start = state.agg(F.sum(rest * rest / bend)).first()[0] or 0.0
    while size > accuracy * accuracy * start:
        state = _kept(curved(state))
        along, across, pushed = state.agg(F.sum(way * push), F.sum(rest * push / bend), F.sum(push * push / bend)).first()
        length = size / along
        before, size = size, max(0.0, size - 2 * length * across + length * length * pushed)
        state = state.withColumn("step", F.col("step") + length * way).withColumn("rest", rest - length * push)
        state = state.withColumn("way", rest / bend + (size / before) * way).drop("push")
    return state


def order_ratings(orders: DataFrame) -> DataFrame:
    """(driver_id, strength, races): the strengths under which the finishing orders are likeliest.

    Newton's method. A step is shortened by how far it moves drivers apart, which makes
    every step an improvement from any start, without trying several lengths. Each race's
    field is one window; drivers' sums combine before they are shuffled.
    """
    _, database = run_database(orders.sparkSession, "finishing_orders")
    orders = _by_driver(orders, f"{database}.orders")
    behind = Window.partitionBy("race_id").orderBy(F.desc("position"), F.desc("driver_id")).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("race_id").orderBy("position", "driver_id").rowsBetween(Window.unboundedPreceding, 0)
    ratings = _kept(orders.groupBy("driver_id").agg(F.count(F.lit(1)).alias("races"), F.lit(0.0).alias("rating")))
    moved, steps = 1.0, 0
    while moved > TOLERANCE:
        steps += 1
        # left: strength of those not yet placed when this driver was; picks: sum of 1 / left down to there.
        strong = _with_drivers(orders, ratings.select("driver_id", F.exp("rating").alias("strength")))
        chances = strong.withColumn("left", F.sum("strength").over(behind))
        squares: Column = F.sum(1 / F.col("left") / F.col("left")).over(ahead)
        chances = _by_driver(chances.withColumn("picks", F.sum(1 / F.col("left")).over(ahead)).withColumn("squares", squares), f"{database}.chances_{steps}")
        expected = F.col("strength") * F.col("picks")
        sums = chances.groupBy("driver_id").agg(F.sum(1 - expected).alias("slope"), F.sum(expected - F.col("strength") * F.col("strength") * F.col("squares")).alias("bend"))
        slopes = _kept(_with_drivers(ratings, sums).withColumn("slope", F.col("slope") - F.col("rating")).withColumn("bend", F.col("bend") + 1))
        solved = _direction(chances, slopes, min(0.1, moved))
        low, high = solved.agg(F.min("step"), F.max("step")).first()
        moved = (high or 0.0) - (low or 0.0)
        length = math.log1p(moved) / moved if moved else 1.0
        ratings = _kept(solved.select("driver_id", "races", (F.col("rating") + length * F.col("step")).alias("rating")))
    return ratings.select("driver_id", F.exp("rating").alias("strength"), "races")


def run_finishing_order_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One strength per driver with a classified finish, from all races ever held."""
    return order_ratings(finishing_orders(processed(spark, tables_dir, "results"), processed(spark, tables_dir, "races")))
