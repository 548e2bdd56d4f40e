"""Loading raw feed files into the processed layer, publishing it as catalog
tables, and the full nightly refresh.

Raw files live under one root, each feed at its usual relative location
(``circuits.csv``, ``races.csv``, ``constructors.json``, ``drivers.json``,
``results.json``, ``pit_stops.json``, ``lap_times/lap_times_split*.csv``,
``qualifying/qualifying_split*.json``). Processed datasets are written to
``<processed root>/<feed>``, replacing earlier contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.plans.race_results import race_results
from paddock.plans.rescoring import calculated_race_results
from paddock.plans.standings import constructor_standings, driver_standings
from paddock.session import load_time, shared_dir
from paddock.sinks.catalog import sink_publish_database
from paddock.sinks.files import cluster_for_write
from paddock.sources.feeds import FEED_ORDER, FEEDS, Feed
from paddock.sources.files import (
    scan_csv_glob,
    scan_csv_header,
    scan_csv_schema,
    scan_json_lines,
    scan_json_multiline,
    scan_parquet,
)


def read_raw(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read one raw feed according to its declared layout."""
    if feed.layout == "csv_positional":
        return scan_csv_schema(spark, path, feed.raw_schema)
    if feed.layout == "csv_header":
        return scan_csv_header(spark, path)
    if feed.layout == "csv_positional_glob":
        return scan_csv_glob(spark, path, feed.raw_schema)
    if feed.layout == "json_lines":
        return scan_json_lines(spark, path, feed.raw_schema)
    if feed.layout == "json_multiline":
        return scan_json_multiline(spark, path, feed.raw_schema)
    raise ValueError(f"unknown layout {feed.layout}")


def raw_location(raw_root: str, name: str) -> str:
    return f"{raw_root.rstrip('/')}/{FEEDS[name].file_hint}"


def write_processed(df: DataFrame, path: str, partition_by: str | None) -> int:
    """Replace a processed dataset and return the number of rows written.

    The count is observed on the write itself, so the data is read once. It stands
    after the shuffle: a task run again for a lost executor is then not counted twice.
    """
    obs = Observation()
    clustered = cluster_for_write(df, partition_by) if partition_by else df
    writer = clustered.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def ingest_feed(
    spark: SparkSession, name: str, raw_path: str, out_path: str, at: dt.datetime | None = None
) -> int:
    """Load one raw feed into its processed dataset; returns rows written."""
    feed = FEEDS[name]
    df = feed.normalize(read_raw(spark, feed, raw_path), load_time(at))
    return write_processed(df, out_path, feed.partition_by)


def ingest_circuits(spark, raw_path, out_path, at=None) -> int:
    """Circuits: snake-case keys, spelled-out coordinates, ``url`` dropped."""
    return ingest_feed(spark, "circuits", raw_path, out_path, at)


def ingest_races(spark, raw_path, out_path, at=None) -> int:
    """Races read by header name; date and start time merged; partitioned by season."""
    return ingest_feed(spark, "races", raw_path, out_path, at)


def ingest_constructors(spark, raw_path, out_path, at=None) -> int:
    """Teams: snake-case keys, ``url`` dropped."""
    return ingest_feed(spark, "constructors", raw_path, out_path, at)


def ingest_drivers(spark, raw_path, out_path, at=None) -> int:
    """Drivers: nested name flattened to ``forename surname``, ``url`` dropped."""
    return ingest_feed(spark, "drivers", raw_path, out_path, at)


def ingest_results(spark, raw_path, out_path, at=None) -> int:
    """Results: snake-case names, status code dropped, partitioned by race."""
    return ingest_feed(spark, "results", raw_path, out_path, at)


def ingest_pit_stops(spark, raw_path, out_path, at=None) -> int:
    """Pit stops from a multi-line JSON document; either race-key spelling."""
    return ingest_feed(spark, "pit_stops", raw_path, out_path, at)


def ingest_lap_times(spark, raw_pattern, out_path, at=None) -> int:
    """Lap times from many headerless CSV splits; returns the loaded row count."""
    return ingest_feed(spark, "lap_times", raw_pattern, out_path, at)


def ingest_qualifying(spark, raw_pattern, out_path, at=None) -> int:
    """Qualifying from many multi-line JSON splits."""
    return ingest_feed(spark, "qualifying", raw_pattern, out_path, at)


def ingest_all(spark: SparkSession, raw_root: str, processed_root: str, at: dt.datetime | None = None) -> DataFrame:
    """Refresh all eight processed feeds with one load time, in order, stopping at
    the first failure (its exception propagates). Returns (dataset, row_count)."""
    at = load_time(at)
    counts = []
    for name in FEED_ORDER:
        n = ingest_feed(spark, name, raw_location(raw_root, name), f"{processed_root.rstrip('/')}/{name}", at)
        counts.append((name, n))
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def processed_datasets(processed_root: str) -> dict[str, tuple[str, str | None]]:
    """Processed dataset locations and their partition columns."""
    root = processed_root.rstrip("/")
    return {name: (f"{root}/{name}", FEEDS[name].partition_by) for name in FEED_ORDER}


def partitioned_schemas(spark: SparkSession) -> dict[str, StructType]:
    """Declared columns of the processed datasets that are stored in partitions."""
    return {name: FEEDS[name].output_schema(spark) for name in FEED_ORDER if FEEDS[name].partition_by}


def publish_database(
    spark: SparkSession, processed_root: str, database: str, location: str, drop_first: bool = False
) -> DataFrame:
    """Register the processed datasets as tables of a database at ``location``."""
    return sink_publish_database(
        spark, processed_datasets(processed_root), database, location, drop_first, partitioned_schemas(spark)
    )


def full_refresh(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    presentation_root: str,
    database: str,
    location: str,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Nightly run: ingest every feed, build race results, standings and rescored
    results, publish all of them, and report the rows each output holds.

    Presentation outputs are built from the processed datasets just written, so
    each stage reads the previous stage's files, not the raw feeds again.
    """
    at = load_time(at)
    loaded = {r["dataset"]: r["row_count"] for r in ingest_all(spark, raw_root, processed_root, at).collect()}
    p = {name: FEEDS[name].read_processed(spark, path) for name, (path, _) in processed_datasets(processed_root).items()}
    shared_dir(spark)
    # Results have a folder for every race, which takes long to read: once for all outputs.
    p["results"] = p["results"].checkpoint()
    pres = presentation_root.rstrip("/")
    rr_path = f"{pres}/race_results"
    counts = dict(loaded)
    counts["race_results"] = write_processed(
        race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], at), rr_path, None
    )
    rr = scan_parquet(spark, rr_path)
    outputs = {
        "driver_standings": driver_standings(rr),
        "constructor_standings": constructor_standings(rr),
        "calculated_race_results": calculated_race_results(p["results"], p["drivers"], p["constructors"], p["races"]),
    }
    for name, df in outputs.items():
        counts[name] = write_processed(df, f"{pres}/{name}", None)
    datasets = processed_datasets(processed_root)
    datasets.update({name: (f"{pres}/{name}", None) for name in ["race_results", *outputs]})
    sink_publish_database(spark, datasets, database, location, schemas=partitioned_schemas(spark))
    return spark.createDataFrame(list(counts.items()), "dataset string, row_count bigint")
