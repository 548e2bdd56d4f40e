"""Catalog reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a table by qualified name, or from the current database."""
    return spark.table(f"{database}.{name}" if database else name)
