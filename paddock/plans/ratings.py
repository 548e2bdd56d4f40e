"""Driver Elo ratings built race by race in date order.

Each classified pair of drivers in a race is one game. A driver's rating before
a race depends on every earlier race, so the computation is a fold over races in
(date, race_id) order. To keep it distributed and bounded:

1. entries are cut into chunks of consecutive races of at most ``chunk_rows``
   rows, at approximate quantiles of the race order (a race never straddles two
   chunks);
2. chunks are folded in order: a chunk's entries are joined with the current
   ratings table (a distributed join by driver), one task replays the chunk's
   races with a small vectorized helper, and the drivers it touched are merged
   back into the ratings table, which is checkpointed.

Only the ratings of the chunk's drivers and the chunk's rows meet in a task;
nothing passes through the driver program. Small data sets form a single chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import one_per_key
from paddock.session import shared_dir
from paddock.sources.feeds import processed, read_feed

START_RATING = 1500.0
K_FACTOR = 32.0
DRIVERS_AT_ONCE = 1000

RATING_SCHEMA = "driver_id long, rating double, races long"


def counted_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per (race, driver) with the driver's best position in that race,
    for entries of known races with a position; ordered by an integer race key."""
    e = one_per_key(results.select("result_id", "race_id", "driver_id", "position"), ["result_id"])
    e = e.where(F.col("position").isNotNull() & F.col("driver_id").isNotNull())
    r = races.select("race_id", "race_date").where(F.col("race_date").isNotNull())  # no date, no place in the order
    joined = e.join(r, "race_id")
    best = joined.groupBy("race_id", "race_date", "driver_id").agg(F.min("position").alias("position"))
    # Days since epoch in the high bits, race id in the low bits: sorts by date, then race id.
    order = (F.unix_date(F.col("race_date")).cast("long") * F.lit(1 << 40)) + F.col("race_id")
    return best.withColumn("race_order", order)


def elo_race_update(ratings: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Rating changes of one race: each driver plays every other classified driver."""
    n = len(ratings)
    if n < 2:
        return np.zeros(n)
    # Drivers with the same rating expect the same, so games are summed over distinct ratings.
    levels, counts = np.unique(ratings, return_counts=True)
    order = np.sort(positions)
    behind = n - np.searchsorted(order, positions, side="right")
    equal = n - behind - np.searchsorted(order, positions, side="left")
    score = behind + 0.5 * equal
    expected = np.zeros(n)
    for at in range(0, n, DRIVERS_AT_ONCE):
        part = slice(at, at + DRIVERS_AT_ONCE)
        expected[part] = (counts / (1.0 + np.power(10.0, (levels[None, :] - ratings[part, None]) / 400.0))).sum(axis=1)
    # The game against oneself stands in both sums, as a half.
    return (K_FACTOR / (n - 1)) * (score - expected)


def _replay_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one chunk's races in order, starting from the joined ratings."""
    pdf = pdf.sort_values(["race_order", "driver_id"])
    current: dict[int, float] = {}
    races: dict[int, int] = {}
    for d, r, c in zip(pdf["driver_id"], pdf["rating"], pdf["races"]):
        current.setdefault(int(d), float(r))
        races.setdefault(int(d), int(c))
    for _, race in pdf.groupby("race_order", sort=True):
        ids = race["driver_id"].to_numpy()
        before = np.array([current[int(d)] for d in ids])
        delta = elo_race_update(before, race["position"].to_numpy(dtype=float))
        for d, new in zip(ids, before + delta):
            current[int(d)] = float(new)
            races[int(d)] += 1
    return pd.DataFrame(
        {"driver_id": list(current), "rating": list(current.values()), "races": [races[d] for d in current]}
    )


def _chunk_bounds(entries: DataFrame, chunk_rows: int) -> list[float]:
    total = entries.count()
    chunks = max(1, -(-total // chunk_rows))
    if chunks == 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    return sorted(set(entries.approxQuantile("race_order", probs, 0.5 / chunks)))


def driver_elo_ratings(results: DataFrame, races: DataFrame, chunk_rows: int = 500_000) -> DataFrame:
    """Rating after the last counted race and the number of counted races, per driver."""
    spark = results.sparkSession
    shared_dir(spark)
    entries = counted_entries(results, races)
    bounds = _chunk_bounds(entries, chunk_rows)
    if bounds:
        arr = F.array(*[F.lit(int(b)) for b in bounds])
        chunk = F.size(F.filter(arr, lambda b: b < F.col("race_order")))
    else:
        chunk = F.lit(0)
    entries = entries.withColumn("chunk", chunk).checkpoint()
    ratings = spark.createDataFrame([], RATING_SCHEMA)
    for k in range(len(bounds) + 1):
        rows = entries.where(F.col("chunk") == k).select("chunk", "race_order", "driver_id", "position")
        seeded = rows.join(ratings, "driver_id", "left").select(
            "chunk",
            "race_order",
            "driver_id",
            "position",
            F.coalesce("rating", F.lit(START_RATING)).alias("rating"),
            F.coalesce("races", F.lit(0).cast("long")).alias("races"),
        )
        touched = seeded.groupBy("chunk").applyInPandas(_replay_chunk, RATING_SCHEMA).checkpoint()
        ratings = ratings.join(touched.select("driver_id"), "driver_id", "left_anti").unionByName(touched).checkpoint()
    return ratings


def run_driver_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    races = read_feed(spark, tables_dir, "races").select(
        F.col("raceId").alias("race_id"), F.col("date").try_cast("date").alias("race_date")
    )
    return driver_elo_ratings(processed(spark, tables_dir, "results"), races)
