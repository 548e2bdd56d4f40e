"""Catalog writers: managed tables, partition replacement, views and databases."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.session import run_dir
from paddock.sinks.files import cluster_for_write

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_overwrite_lock = threading.Lock()


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def sink_table_as_select(df: DataFrame, table: str, mode: str = "error") -> None:
    """Store ``df`` as a managed Parquet table.

    ``mode="error"`` fails when the table exists; ``"overwrite"`` replaces it.
    """
    df.write.format("parquet").mode(mode).saveAsTable(table)


def sink_table_partitioned(df: DataFrame, table: str, by: str) -> None:
    """Create a managed Parquet table partitioned by ``by``."""
    cluster_for_write(df, by).write.format("parquet").partitionBy(by).saveAsTable(table)


def create_table(df: DataFrame, table: str, by: str | None = None) -> None:
    """Write ``df`` to a new folder beside the database's tables, then name it as a table.

    A write that is stopped leaves no table and blocks nothing: the next attempt takes
    another folder. The table does not own its files, so dropping it leaves them.
    """
    spark = df.sparkSession
    *database, name = table.split(".")
    home = spark.catalog.getDatabase(".".join(database) or spark.catalog.currentDatabase()).locationUri
    writer = (cluster_for_write(df, by).write.partitionBy(by) if by else df.write).format("parquet")
    writer.option("path", f"{home.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}").saveAsTable(table)


def partition_last(df: DataFrame, partition_col: str) -> DataFrame:
    """The same columns with the partition column moved to the end.

    Positional inserts expect the partition column last. Stateless: each call
    derives the order from its own input only.
    """
    others = [c for c in df.columns if c != partition_col]
    return df.select(*others, partition_col)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Switch the session to dynamic partition overwrite and always restore it.

    ``insertInto(overwrite=True)`` ignores the per-write option and follows the
    session setting; in static mode it would wipe every partition not present in
    the batch. Writers in this process take a lock so two jobs never see each
    other's setting.
    """
    with _overwrite_lock:
        previous = spark.conf.get(_OVERWRITE_MODE, None)
        spark.conf.set(_OVERWRITE_MODE, "dynamic")
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(_OVERWRITE_MODE)
            else:
                spark.conf.set(_OVERWRITE_MODE, previous)


def sink_partition_overwrite(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions of ``table`` present in ``df``.

    Columns are matched by name to the table's order before the positional
    insert. A batch must hold each of its partitions in full.
    """
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    # The partition column comes last; grouped by it, each partition gets few files.
    aligned = cluster_for_write(df.select(*target_cols), target_cols[-1])
    with dynamic_partition_overwrite(spark):
        aligned.write.insertInto(table, overwrite=True)


def load_partitions(df: DataFrame, table: str, partition_col: str) -> None:
    """Create a table partitioned by ``partition_col`` on first load; later loads
    replace only the partitions present in ``df``.

    An empty batch leaves the table unchanged.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        create_table(partition_last(df, partition_col), table, partition_col)
        return
    sink_partition_overwrite(df, table)


def sink_temp_view(df: DataFrame, name: str) -> None:
    """Name a query for later SQL, replacing an older view of that name."""
    df.createOrReplaceTempView(name)


def drop_temp_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.dropTempView(name)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database bound to a storage location when it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")


def run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new run folder for ``job`` and a database located inside it, so tables
    a run stores never collide with another run's."""
    folder = run_dir(spark, job)
    database = "paddock_" + folder.rsplit("-", 1)[-1]
    ensure_database(spark, database, f"{folder}/warehouse")
    return folder, database


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database and its tables. Spark also deletes managed table files, so
    this is only ever done on explicit request."""
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(database)} CASCADE")


def register_dataset(
    spark: SparkSession, table: str, path: str, partition_col: str | None = None, schema: StructType | None = None
) -> None:
    """Register an existing Parquet dataset as a table, replacing a table of that
    name; partitions are discovered so the table reads complete at once.

    ``schema`` declares the columns of a partitioned dataset. Without it they are read from
    the files, which an empty dataset does not have, and an id that names directories
    becomes an INT.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    if not partition_col:
        spark.catalog.createTable(table, path=path, source="parquet")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema or spark.read.parquet(path).schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_quote(table)} ({columns}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{location}'")
    spark.catalog.recoverPartitions(table)


def sink_publish_database(
    spark: SparkSession,
    datasets: dict[str, tuple[str, str | None]],
    database: str,
    location: str,
    drop_first: bool = False,
    schemas: dict[str, StructType] | None = None,
) -> DataFrame:
    """Publish datasets (name -> (path, partition column)) as tables of a located
    database, replacing only the tables being published. ``schemas`` declares the columns of
    partitioned datasets by name.

    Returns one row per table with its readable row count and partition column.
    """
    if drop_first:
        drop_database(spark, database)
    ensure_database(spark, database, location)
    rows = []
    for name, (path, partition_col) in datasets.items():
        table = f"{database}.{name}"
        register_dataset(spark, table, path, partition_col, (schemas or {}).get(name))
        rows.append(
            spark.table(table)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", F.lit(partition_col).cast("string").alias("partition_column"))
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
