"""Repeated-delivery handling: collapse copies and pick the latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for feeds where rows equal in ``keys`` are exact copies."""
    return df.dropDuplicates(keys)


def one_per_key_together(df: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    """Like ``one_per_key``, with the rows of each ``group`` (some of the keys) left in one task.

    Joins on the group and windows or sums within it then need no further shuffle. Copies are
    shuffled too, so this suits feeds in which few rows are repeated.
    """
    return one_per_key(df.repartition(*group), keys)


def latest_per_key(df: DataFrame, keys: list[str], version: list[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (compared left to right).

    An aggregate (``max_by`` over a struct of the version fields), so it combines
    map-side before the shuffle and never sorts a key's rows.
    """
    payload = [c for c in df.columns if c not in keys]
    vcols = [F.col(v) if isinstance(v, str) else v for v in version]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*vcols)).alias("_row")
    )
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
