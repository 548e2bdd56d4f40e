"""File readers for the raw and processed layers.

All readers take an explicit schema (no inference pass over the data) and keep
Spark's default PERMISSIVE mode, so an unparseable field becomes NULL and the
rest of its row survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Typed CSV read that binds columns by position; a header line is skipped."""
    return spark.read.csv(path, schema=schema, header=header, quote='"', escape='"')


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV read taking column names from the header; every column is a string."""
    return spark.read.csv(path, header=True, quote='"', escape='"')


def scan_csv_glob(spark: SparkSession, pattern: str, schema: StructType | str) -> DataFrame:
    """Many headerless CSV files matched by a glob, read as one table.

    A pattern that matches no file raises ``PATH_NOT_FOUND`` instead of giving an
    empty table.
    """
    return spark.read.csv(pattern, schema=schema, header=False, quote='"', escape='"')


def scan_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines bound by field name (names are case-sensitive); nested structs allowed."""
    return spark.read.json(path, schema=schema)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Multi-line JSON documents (a top-level array yields one row per element).

    Such a file cannot be split, so parallelism comes from the number of files;
    ``path`` may be a glob over many documents.
    """
    return spark.read.json(path, schema=schema, multiLine=True)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset; partition columns are restored from directory names."""
    return spark.read.parquet(path)
