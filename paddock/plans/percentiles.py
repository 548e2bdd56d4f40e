"""Lap-time percentiles kept current from one stored sketch per race."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import run_dir, shared_dir
from paddock.sinks.files import sink_parquet_partitioned
from paddock.sources.feeds import read_feed

SKETCH_SIZE = 1000  # rank error well under half a percent, about 8 KB a sketch
SKETCHES = "race_id long, circuit_id long, laps long, sketch binary, race_year int"


def race_sketches(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """One quantile sketch for each race with laps; laps of unknown races are left out."""
    laps = lap_times.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count("*").alias("laps"), F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), SKETCH_SIZE).alias("sketch")
    )
    known = races.select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"), F.col("year").alias("race_year"))
    return laps.join(known, "race_id").select("race_id", "circuit_id", "laps", "sketch", "race_year")


def add_races(path: str, lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Add the races that ``lap_times`` holds to the sketches stored at ``path``; returns the store.

    A race delivered again replaces its sketch. Only the seasons of these races are
    rewritten, from their sketches; no lap of another race is read. ``races`` may list
    more races than were delivered.
    """
    spark = lap_times.sparkSession
    shared_dir(spark)
    new = race_sketches(lap_times, races).checkpoint()
    try:
        held = spark.read.schema(SKETCHES).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return sink_parquet_partitioned(new, path, "race_year")
    same_seasons = held.join(new.select("race_year").distinct(), "race_year", "left_semi")
    kept = same_seasons.join(new.select("race_id"), "race_id", "left_anti").select(new.columns)
    return sink_parquet_partitioned(kept.unionByName(new).checkpoint(), path, "race_year", dynamic=True)


def lap_time_percentiles(sketches: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile per race, circuit and season, from the stored sketches alone."""
    kinds = F.array(*[F.struct(F.lit(n).alias("level"), F.col(c).cast("bigint").alias("id")) for n, c in (("race", "race_id"), ("circuit", "circuit_id"), ("season", "race_year"))])
    merged = sketches.select("laps", "sketch", F.inline(kinds)).groupBy("level", "id").agg(F.sum("laps").alias("laps"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    shares = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    return merged.select("level", "id", "laps", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(n) for n, q in shares.items()])


def run_lap_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'lap_time_percentiles')}/race_sketches"
    return lap_time_percentiles(add_races(path, read_feed(spark, tables_dir, "lap_times"), read_feed(spark, tables_dir, "races")))
