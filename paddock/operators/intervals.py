"""Joins of points in time with the intervals that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_intervals(points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str) -> DataFrame:
    """Pairs of a point and an interval of the same keys with start <= at < end.

    The three columns hold whole numbers; a null start or end is open, a null ``at`` meets
    nothing. Time is cut into bins whose widths are powers of four. An interval stands in the
    one or two bins of the smallest width that is not below its length, and a point is looked
    up once for each width in use: few rows however long an interval is, and a key with very
    many rows is spread over its bins.
    """
    first, last = points.agg(F.min(at), F.max(at)).first()
    if first is None:
        return points.join(intervals, keys).limit(0)
    low = F.greatest(F.col(start), F.lit(first))
    high = F.least(F.col(end) - 1, F.lit(last))
    length = F.col("_high") - F.col("_low") + 1
    level = F.ceil(F.log(4.0, length.cast("double"))).cast("int")
    width = F.pow(F.lit(4.0), F.col("_level")).cast("long")
    sized = intervals.withColumns({"_low": low, "_high": high}).where("_low <= _high").withColumn("_level", level)
    held = F.sequence(F.floor(F.col("_low") / width), F.floor(F.col("_high") / width))
    binned = sized.withColumn("_bin", F.explode(held)).drop("_low", "_high")
    levels = [r[0] for r in sized.select("_level").distinct().collect()]  # at most 32
    bins = [F.struct(F.lit(n).alias("_level"), F.floor(F.col(at) / 4**n).alias("_bin")) for n in levels]
    if not bins:
        return points.join(intervals, keys).limit(0)
    looked_up = points.where(F.col(at).isNotNull()).select("*", F.inline(F.array(*bins)))
    inside = (F.col(at) >= F.coalesce(start, at)) & (F.col(at) < F.coalesce(F.col(end), F.col(at) + 1))
    return looked_up.join(binned, [*keys, "_level", "_bin"]).where(inside).drop("_level", "_bin")
