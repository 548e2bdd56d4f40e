"""The eight raw feeds: their raw schemas, file layouts and normalization.

A feed is declared once (raw schema, how its files are laid out, and the
processed columns as expressions over the raw fields). The same normalization is
used when loading raw CSV/JSON files and when a job starts from a Parquet export
of the raw feed, so both paths give identical processed rows.

Processed names are snake-case; ``ingestion_date`` (the load time) is appended to
every feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from paddock.functions.columns import display_name, ingestion_stamp, race_start, struct_field
from paddock.session import feed_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CIRCUITS_RAW = _schema(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", DoubleType()),
    ("url", StringType()),
)

# Races are read by header name (every column text) and then cast, so an extra
# column such as ``round`` never shifts the others.
RACES_RAW = _schema(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("url", StringType()),
)

CONSTRUCTORS_RAW_DDL = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"

DRIVERS_RAW = _schema(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", IntegerType()),
    ("code", StringType()),
    ("name", _schema(("forename", StringType()), ("surname", StringType()))),
    ("dob", DateType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

RESULTS_RAW = _schema(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("grid", IntegerType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("positionOrder", IntegerType()),
    ("points", FloatType()),
    ("laps", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
    ("fastestLap", IntegerType()),
    ("rank", IntegerType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", StringType()),
    ("statusId", IntegerType()),
)

# Pit-stop feeds have been delivered with the race key spelled both ways; both are
# declared and coalesced.
PIT_STOPS_RAW = _schema(
    ("raceId", LongType()),
    ("race_id", LongType()),
    ("driverId", LongType()),
    ("stop", IntegerType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", IntegerType()),
)

LAP_TIMES_RAW = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("position", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
)

QUALIFYING_RAW = _schema(
    ("qualifyId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("position", IntegerType()),
    ("q1", StringType()),
    ("q2", StringType()),
    ("q3", StringType()),
)


def _c(name: str, dtype: str | None = None) -> Column:
    c = F.col(name)
    return c.try_cast(dtype) if dtype else c


def _pit_race_key(df: DataFrame) -> Column:
    cols = set(df.columns)
    keys = [F.col(k).try_cast("bigint") for k in ("race_id", "raceId") if k in cols]
    return F.coalesce(*keys) if len(keys) > 1 else keys[0]


@dataclass(frozen=True)
class Feed:
    """Declaration of one raw feed and its processed form."""

    name: str
    raw_schema: StructType | str
    # How the raw files are laid out: csv_positional, csv_header,
    # csv_positional_glob, json_lines or json_multiline.
    layout: str
    # (processed name, function from the raw DataFrame to the column), in order.
    columns: tuple
    partition_by: str | None = None
    # Usual location of the raw files under a raw root (a path or a glob).
    file_hint: str = ""

    @property
    def output_columns(self) -> list[str]:
        return [n for n, _ in self.columns] + ["ingestion_date"]

    def output_schema(self, spark: SparkSession) -> StructType:
        """Names and types of the processed columns."""
        schema = self.raw_schema
        if self.layout == "csv_header":
            names = StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names
            schema = StructType([StructField(name, StringType()) for name in names])
        return self.normalize(spark.createDataFrame([], schema)).schema

    def read_processed(self, spark: SparkSession, path: str) -> DataFrame:
        """The processed dataset at ``path`` with its declared types and column order.

        Without a declared schema, Spark guesses a partition column's type from
        directory names, which turns a BIGINT id into an INT.
        """
        return spark.read.schema(self.output_schema(spark)).parquet(path).select(*self.output_columns)

    def normalize(self, raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
        """Select the processed columns from a raw-shaped DataFrame in one projection."""
        exprs = [fn(raw).alias(n) for n, fn in self.columns]
        return raw.select(*exprs, ingestion_stamp(at).alias("ingestion_date"))


def _same(name: str, dtype: str | None = None):
    return lambda df: _c(name, dtype)


CIRCUITS = Feed(
    "circuits",
    CIRCUITS_RAW,
    "csv_positional",
    (
        ("circuit_id", _same("circuitId")),
        ("circuit_ref", _same("circuitRef")),
        ("name", _same("name")),
        ("location", _same("location")),
        ("country", _same("country")),
        ("latitude", _same("lat")),
        ("longitude", _same("lng")),
        ("altitude", _same("alt")),
    ),
    file_hint="circuits.csv",
)

RACES = Feed(
    "races",
    RACES_RAW,
    "csv_header",
    (
        ("race_id", _same("raceId", "bigint")),
        ("race_year", _same("year", "int")),
        ("circuit_id", _same("circuitId", "bigint")),
        ("name", _same("name")),
        ("race_timestamp", lambda df: race_start(F.col("date"), F.col("time"))),
    ),
    partition_by="race_year",
    file_hint="races.csv",
)

CONSTRUCTORS = Feed(
    "constructors",
    CONSTRUCTORS_RAW_DDL,
    "json_lines",
    (
        ("constructor_id", _same("constructorId")),
        ("constructor_ref", _same("constructorRef")),
        ("name", _same("name")),
        ("nationality", _same("nationality")),
    ),
    file_hint="constructors.json",
)

DRIVERS = Feed(
    "drivers",
    DRIVERS_RAW,
    "json_lines",
    (
        ("driver_id", _same("driverId")),
        ("driver_ref", _same("driverRef")),
        ("number", _same("number")),
        ("code", _same("code")),
        ("name", lambda df: display_name(struct_field("name.forename"), struct_field("name.surname"))),
        ("dob", _same("dob")),
        ("nationality", _same("nationality")),
    ),
    file_hint="drivers.json",
)

RESULTS = Feed(
    "results",
    RESULTS_RAW,
    "json_lines",
    (
        ("result_id", _same("resultId")),
        ("race_id", _same("raceId")),
        ("driver_id", _same("driverId")),
        ("constructor_id", _same("constructorId")),
        ("number", _same("number")),
        ("grid", _same("grid")),
        ("position", _same("position")),
        ("position_text", _same("positionText")),
        ("position_order", _same("positionOrder")),
        ("points", _same("points")),
        ("laps", _same("laps")),
        ("time", _same("time")),
        ("milliseconds", _same("milliseconds")),
        ("fastest_lap", _same("fastestLap")),
        ("rank", _same("rank")),
        ("fastest_lap_speed", _same("fastestLapSpeed")),
        ("fastest_lap_time", _same("fastestLapTime")),
    ),
    partition_by="race_id",
    file_hint="results.json",
)

PIT_STOPS = Feed(
    "pit_stops",
    PIT_STOPS_RAW,
    "json_multiline",
    (
        ("race_id", _pit_race_key),
        ("driver_id", _same("driverId")),
        ("stop", _same("stop")),
        ("lap", _same("lap")),
        ("time", _same("time")),
        ("duration", _same("duration")),
        ("milliseconds", _same("milliseconds")),
    ),
    file_hint="pit_stops.json",
)

LAP_TIMES = Feed(
    "lap_times",
    LAP_TIMES_RAW,
    "csv_positional_glob",
    (
        ("race_id", _same("raceId")),
        ("driver_id", _same("driverId")),
        ("lap", _same("lap")),
        ("position", _same("position")),
        ("time", _same("time")),
        ("milliseconds", _same("milliseconds")),
    ),
    file_hint="lap_times/lap_times_split*.csv",
)

QUALIFYING = Feed(
    "qualifying",
    QUALIFYING_RAW,
    "json_multiline",
    (
        ("qualify_id", _same("qualifyId")),
        ("race_id", _same("raceId")),
        ("driver_id", _same("driverId")),
        ("constructor_id", _same("constructorId")),
        ("number", _same("number")),
        ("position", _same("position")),
        ("q1", _same("q1")),
        ("q2", _same("q2")),
        ("q3", _same("q3")),
    ),
    file_hint="qualifying/qualifying_split*.json",
)

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}

# Load order of a full ingestion run.
FEED_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw feed from a folder of Parquet exports (one ``<name>.parquet`` per feed)."""
    return spark.read.parquet(feed_path(tables_dir, name))


def processed(spark: SparkSession, tables_dir: str, name: str, at: dt.datetime | None = None) -> DataFrame:
    """A feed in its processed (ingested) form, straight from its Parquet export.

    The normalization is a single projection that Catalyst merges into the scan,
    so only the columns a job uses are read.
    """
    return FEEDS[name].normalize(read_feed(spark, tables_dir, name), at)


def processed_feeds(spark: SparkSession, tables_dir: str, names, at: dt.datetime | None = None) -> dict[str, DataFrame]:
    return {n: processed(spark, tables_dir, n, at) for n in names}
