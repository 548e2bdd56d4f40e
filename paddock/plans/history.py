"""Version history of race entries, and race documents for a results website."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import display_name
from paddock.operators.dedup import one_per_key
from paddock.session import run_dir
from paddock.sinks.files import sink_parquet
from paddock.sources.feeds import RESULTS_RAW, read_feed

VERSION_COLUMNS = {
    "race_id": "raceId",
    "driver_id": "driverId",
    "constructor_id": "constructorId",
    "position": "position",
    "position_text": "positionText",
    "position_order": "positionOrder",
    "points": "points",
    "laps": "laps",
    "status_id": "statusId",
}


def results_history(results: DataFrame, amendments: DataFrame) -> DataFrame:
    """Every version of every entry that differs from the one before it, with the time it was valid.

    The windows are per result id, whose rows are one delivery each.
    """
    fields = [f.name for f in RESULTS_RAW.fields]
    first = results.select(F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("timestamp").alias("valid_from"), *fields)
    later = amendments.select(F.col("batchId").alias("batch_id"), F.col("deliveredAt").alias("valid_from"), *fields)
    content = F.struct(*fields)
    by_entry = Window.partitionBy("resultId").orderBy(F.col("valid_from").asc_nulls_first(), "batch_id")
    versions = first.unionByName(later).distinct().withColumn("before", F.lag(content).over(by_entry))
    changed = versions.where(F.col("before").isNull() | ~content.eqNullSafe(F.col("before")))
    return changed.select(
        F.col("resultId").alias("result_id"),
        F.row_number().over(by_entry).alias("version"),
        "batch_id",
        "valid_from",
        F.lead("valid_from").over(by_entry).alias("valid_to"),
        *[F.col(source).alias(name) for name, source in VERSION_COLUMNS.items()],
    )


def race_documents(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per race with its classification as an array, ordered by finishing order.

    Reference tables join the entries before they are gathered, so that a document is
    built in one aggregate; it holds a race's entries and nothing else.
    """
    drivers = feeds["drivers"].select("driverId", display_name("name.forename", "name.surname").alias("driver"))
    teams = feeds["constructors"].select("constructorId", F.col("name").alias("team"))
    grid = feeds["qualifying"].groupBy("raceId", "driverId").agg(F.min("position").alias("qualifying"))
    stops = one_per_key(feeds["pit_stops"].select("raceId", "driverId", "stop"), ["raceId", "driverId", "stop"]).groupBy("raceId", "driverId").count()
    entries = (
        one_per_key(feeds["results"], ["resultId"])
        .join(drivers, "driverId", "left")
        .join(teams, "constructorId", "left")
        .join(feeds["status"], "statusId", "left")
        .join(grid, ["raceId", "driverId"], "left")
        .join(stops, ["raceId", "driverId"], "left")
    )
    shown = F.struct(
        "position",
        "driver",
        "team",
        "grid",
        "qualifying",
        "laps",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("pit_stops"),
        F.col("time").alias("race_time"),
        "status",
        "points",
    )
    gathered = entries.groupBy("raceId").agg(F.sort_array(F.collect_list(F.struct("positionOrder", "resultId", shown.alias("shown")))).alias("entries"))
    circuits = feeds["circuits"].select("circuitId", F.col("name").alias("circuit"), "country")
    races = feeds["races"].select("raceId", "circuitId", F.col("year").alias("race_year"), "round", F.col("name").alias("race_name"), F.col("date").alias("race_date"))
    whole = races.join(circuits, "circuitId", "left").join(gathered, "raceId", "left")
    classification = F.coalesce(F.transform("entries", lambda e: e["shown"]), F.array())
    return whole.select(F.col("raceId").alias("race_id"), "race_year", "round", "race_name", "race_date", "circuit", "country", classification.alias("classification"))


def run_results_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all deliveries, stored as a dataset."""
    path = f"{run_dir(spark, 'results_history')}/results_history"
    sink_parquet(results_history(read_feed(spark, tables_dir, "results"), read_feed(spark, tables_dir, "result_amendments")), path)
    return spark.read.parquet(path)


def run_race_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents written as JSON, one per line, and read back."""
    names = ("races", "circuits", "drivers", "constructors", "status", "results", "qualifying", "pit_stops")
    documents = race_documents({name: read_feed(spark, tables_dir, name) for name in names})
    path = f"{run_dir(spark, 'race_documents')}/race_documents"
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


# Reference SQL over the raw feed tables.
_FIELDS = ", ".join(f.name for f in RESULTS_RAW.fields)

RESULTS_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT NULL::BIGINT AS batch_id, NULL::TIMESTAMPTZ AS valid_from, {_FIELDS} FROM results
  UNION ALL SELECT DISTINCT batchId, deliveredAt, {_FIELDS} FROM result_amendments
),
c AS (
  SELECT *, row_number() OVER w AS n, row({_FIELDS}) IS DISTINCT FROM lag(row({_FIELDS})) OVER w AS changed
  FROM v WINDOW w AS (PARTITION BY resultId ORDER BY valid_from NULLS FIRST, batch_id)
)
SELECT resultId AS result_id, CAST(row_number() OVER w AS INTEGER) AS version, batch_id, valid_from, lead(valid_from) OVER w AS valid_to,
       {", ".join(f"{source} AS {name}" for name, source in VERSION_COLUMNS.items())}
FROM c WHERE n = 1 OR changed WINDOW w AS (PARTITION BY resultId ORDER BY n)
"""

# One row per element of the documents' classifications, and one for a race without any.
RACE_DOCUMENT_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM results),
q AS (SELECT raceId, driverId, min(position) AS qualifying FROM qualifying GROUP BY ALL),
p AS (SELECT raceId, driverId, count(DISTINCT stop) AS stops FROM pit_stops GROUP BY ALL)
SELECT ra.raceId AS race_id, ra.year AS race_year, ra.round, ra.name AS race_name, ra.date AS race_date, ci.name AS circuit, ci.country,
       CASE WHEN e.resultId IS NOT NULL THEN row_number() OVER (PARTITION BY ra.raceId ORDER BY e.positionOrder, e.resultId) - 1 END AS at,
       e.position, d.name.forename || ' ' || d.name.surname AS driver, co.name AS team, e.grid, q.qualifying, e.laps,
       CASE WHEN e.resultId IS NOT NULL THEN coalesce(p.stops, 0) END AS pit_stops, e.time AS race_time, s.status, e.points
FROM races ra LEFT JOIN circuits ci USING (circuitId) LEFT JOIN e ON e.raceId = ra.raceId
LEFT JOIN drivers d ON d.driverId = e.driverId LEFT JOIN constructors co ON co.constructorId = e.constructorId
LEFT JOIN status s ON s.statusId = e.statusId
LEFT JOIN q ON q.raceId = e.raceId AND q.driverId = e.driverId LEFT JOIN p ON p.raceId = e.raceId AND p.driverId = e.driverId
"""
