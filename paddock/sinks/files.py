"""Parquet dataset writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cluster_for_write(df: DataFrame, by: str) -> DataFrame:
    """Group rows by a partition column before a partitioned write.

    A rebalance (rather than a plain repartition) lets adaptive execution size
    the write tasks from the measured data, split a partition value that holds a
    large share of the rows over several tasks, and merge tiny ones, so each
    partition directory gets few, reasonably sized files.
    """
    return df.hint("rebalance", by)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset with ``df``."""
    df.write.mode("overwrite").parquet(path)


def sink_parquet_partitioned(df: DataFrame, path: str, by: str, dynamic: bool = False) -> DataFrame:
    """Write ``df`` partitioned by ``by`` and return the dataset, that column last.

    The dataset is read with the types written: directory names would turn a BIGINT into an
    INT, and an empty dataset has no file that could tell its columns.

    By default every old partition is replaced (static overwrite). With
    ``dynamic=True`` only the partitions present in ``df`` are replaced; the
    option applies to this write alone, not to the session.

    Rows are first rebalanced on the partition column so each task writes few,
    larger files per partition instead of one small file per task and partition;
    adaptive execution splits a partition value that holds a large share of the
    rows over several tasks and merges tiny ones.
    """
    mode = "dynamic" if dynamic else "static"
    (
        cluster_for_write(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(by)
        .parquet(path)
    )
    kinds = df.select(*(c for c in df.columns if c != by), by).schema
    return df.sparkSession.read.schema(kinds).parquet(path)
