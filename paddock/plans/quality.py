"""Data-quality jobs: referential checks, repeated-delivery counts and a
validating results load that quarantines bad lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import run_dir, shared_dir
from paddock.sinks.files import sink_parquet
from paddock.sources.feeds import read_feed

# The checked references, as (feed, column, target table, target column), in the
# raw feed and column names.
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("result_amendments", "raceId", "races", "raceId"),
    ("result_amendments", "driverId", "drivers", "driverId"),
    ("result_amendments", "constructorId", "constructors", "constructorId"),
    ("result_amendments", "resultId", "results", "resultId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
)

# Fact feeds and the key that identifies one delivered row.
FACT_KEYS = {
    "results": ["resultId"],
    "result_amendments": ["batchId", "resultId"],
    "qualifying": ["qualifyId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
}


def orphan_check(feed: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Rows and distinct keys of ``feed.column`` that are NULL or absent from the target.

    The feed is first reduced to (key, row count), a map-side combined aggregate,
    so only one row per distinct key meets the target, whatever the feed's size.
    """
    keys = feed.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(target_column).alias("k")).distinct().withColumn("_known", F.lit(True))
    missing = keys.join(known, "k", "left").select("k", "n", F.col("_known").isNull().alias("_orphan"))
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(F.col("_orphan"), F.col("k"))).alias("orphan_keys"),
    )


def feed_orphan_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per checked reference: total rows, orphan rows and orphan keys."""
    parts = []
    for feed, column, target, target_column in REFERENCES:
        check = orphan_check(feeds[feed], column, feeds[target], target_column)
        parts.append(
            check.select(
                F.lit(feed).alias("feed"), F.lit(column).alias("column"), "total_rows", "orphan_rows", "orphan_keys"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_lines(feed: DataFrame, key: list[str]) -> DataFrame:
    """Total, distinct and repeated rows of a feed, and keys held by several
    distinct rows.

    Copies are counted per distinct row by an aggregate that combines map-side,
    so a row delivered many times reaches the shuffle once per task; distinct
    rows are then counted per key, and one row per key is folded into the totals.
    """
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(*key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
    )
    return totals.select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_keys",
    )


def duplicate_lines_report(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = [
        duplicate_lines(feeds[name], key).select(F.lit(name).alias("feed"), "*") for name, key in FACT_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "reason"]


def validate_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every results line with the first check it fails (``reason``) or NULL.

    Checks in order: unknown_race, unknown_driver, unknown_constructor,
    repeated_line (a copy of an identical line; one copy passes). Identical
    lines are first counted by an aggregate that combines map-side, so a line
    delivered many times never gathers in one task before the checks; each
    distinct line is then checked once against the dimensions (unique ids, so
    the left joins never multiply lines) and expanded back to its copies.
    """
    cols = results.columns
    lines = results.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known_race = races.select(F.col("raceId"), F.lit(True).alias("_race_ok")).dropDuplicates(["raceId"])
    known_driver = drivers.select(F.col("driverId"), F.lit(True).alias("_driver_ok")).dropDuplicates(["driverId"])
    known_team = constructors.select(F.col("constructorId"), F.lit(True).alias("_team_ok")).dropDuplicates(
        ["constructorId"]
    )
    flagged = (
        lines.join(known_race, "raceId", "left")
        .join(known_driver, "driverId", "left")
        .join(known_team, "constructorId", "left")
    )
    copies = flagged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    reason = (
        F.when(F.col("_race_ok").isNull(), "unknown_race")
        .when(F.col("_driver_ok").isNull(), "unknown_driver")
        .when(F.col("_team_ok").isNull(), "unknown_constructor")
        .when(F.col("_copy") > 1, "repeated_line")
    )
    return copies.select(*cols, reason.alias("reason"))


def quarantine_results(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write clean lines (one per result id) and the quarantine; return both read back."""
    shared_dir(results.sparkSession)
    checked = validate_results(results, races, drivers, constructors).checkpoint()
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "reason",
    )
    sink_parquet(clean, clean_path)
    sink_parquet(rejected, quarantine_path)
    spark = results.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def _raw_feeds(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_feed(spark, tables_dir, n) for n in names}


def run_feed_orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = {f for ref in REFERENCES for f in (ref[0], ref[2])}
    return feed_orphan_report(_raw_feeds(spark, tables_dir, names))


def run_duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_lines_report(_raw_feeds(spark, tables_dir, FACT_KEYS))


def run_quarantine_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the results feed; clean lines and the quarantine are stored in
    this run's folder, and the quarantine is returned."""
    f = _raw_feeds(spark, tables_dir, ["results", "races", "drivers", "constructors"])
    out = run_dir(spark, "quarantine_results")
    _, rejected = quarantine_results(
        f["results"], f["races"], f["drivers"], f["constructors"], f"{out}/results_clean", f"{out}/results_quarantine"
    )
    return rejected


# Reference SQL over the raw feed tables.
def _orphan_sql(feed: str, column: str, target: str, target_column: str) -> str:
    return f"""
SELECT '{feed}' AS feed, '{column}' AS "column", count(*) AS total_rows,
       count(*) FILTER (WHERE t.k IS NULL) AS orphan_rows,
       count(DISTINCT f.{column}) FILTER (WHERE t.k IS NULL) AS orphan_keys
FROM {feed} f LEFT JOIN (SELECT DISTINCT {target_column} AS k FROM {target}) t ON f.{column} = t.k"""


FEED_ORPHAN_REPORT_SQL = " UNION ALL ".join(_orphan_sql(*ref) for ref in REFERENCES)


def _duplicates_sql(feed: str, key: list[str]) -> str:
    k = ", ".join(key)
    return f"""
SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS distinct_rows,
       (SELECT count(*) FROM {feed}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {feed}) GROUP BY {k} HAVING count(*) > 1))
         AS conflicting_keys"""


DUPLICATE_LINES_REPORT_SQL = " UNION ALL ".join(_duplicates_sql(f, k) for f, k in FACT_KEYS.items())

QUARANTINE_RESULTS_SQL = """
WITH f AS (
  SELECT r.*, ra.raceId IS NOT NULL AS race_ok, d.driverId IS NOT NULL AS driver_ok, c.constructorId IS NOT NULL AS team_ok,
         row_number() OVER (PARTITION BY r.resultId, r.raceId, r.driverId, r.constructorId, r.number, r.grid, r.position,
                            r.positionText, r.positionOrder, r.points, r.laps, r.time, r.milliseconds, r.fastestLap,
                            r.rank, r.fastestLapTime, r.fastestLapSpeed, r.statusId) AS copy_no
  FROM results r
  LEFT JOIN races ra ON r.raceId = ra.raceId
  LEFT JOIN drivers d ON r.driverId = d.driverId
  LEFT JOIN constructors c ON r.constructorId = c.constructorId
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       CASE WHEN NOT race_ok THEN 'unknown_race' WHEN NOT driver_ok THEN 'unknown_driver'
            WHEN NOT team_ok THEN 'unknown_constructor' ELSE 'repeated_line' END AS reason
FROM f WHERE NOT race_ok OR NOT driver_ok OR NOT team_ok OR copy_no > 1
"""
