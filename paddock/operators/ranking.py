"""Ranking operators: per-period standings rank, all-rows rank, top-k with ties.

``rank`` semantics throughout: equal keys share a rank and the next rank skips
(1, 1, 3). Ties are never broken by an extra key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_dir


def rank_within(df: DataFrame, partition: str | list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Rank rows inside each partition value (a season, say) by ``order``.

    Used on aggregated rows, so each partition holds one row per competitor.
    """
    parts = [partition] if isinstance(partition, str) else list(partition)
    return df.withColumn(name, F.rank().over(Window.partitionBy(*parts).orderBy(*order)))


def rank_all(df: DataFrame, key: str, name: str, descending: bool = True, buckets: int = 64) -> DataFrame:
    """Rank every row of ``df`` by one non-NULL numeric ``key`` without moving all
    rows into one task.

    An unpartitioned ``rank()`` window gathers the whole input in a single
    partition. Instead the rank is computed as 1 + the number of rows with a
    better key:

    1. count rows per distinct key (map-side combined, so a key held by many rows
       collapses to one row);
    2. cut the key range into buckets at approximate quantiles (a few numbers on
       the driver); a key always falls in one bucket, so ties stay together;
    3. inside a bucket, a running sum of the counts over better keys gives the
       local rank; bucket totals (one row per bucket) give each bucket's offset;
    4. join the rank back to the rows by key.

    The input (typically an aggregate) is checkpointed first, so the quantile
    pass and the final join read it back instead of recomputing the plan that
    produced it.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    k = F.col(key)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(counts.approxQuantile(key, probs, 0.001))) if buckets > 1 else []
    if bounds:
        arr = F.array(*[F.lit(float(b)) for b in bounds])
        if descending:
            bucket = F.size(F.filter(arr, lambda b: b > k))
        else:
            bucket = F.size(F.filter(arr, lambda b: b < k))
    else:
        bucket = F.lit(0)
    keyed = counts.withColumn("_bucket", bucket)
    order = k.desc() if descending else k.asc()
    local = keyed.withColumn(
        "_better_in_bucket",
        F.sum("_n").over(
            Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - F.col("_n"),
    )
    totals = keyed.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    ranks = local.join(offsets, "_bucket").select(
        k.alias(key), (F.col("_offset") + F.col("_better_in_bucket") + 1).cast("int").alias(name)
    )
    return df.join(ranks, key)


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows whose rank is at most ``k``; ties can admit more than ``k`` rows."""
    return ranked.where(F.col(rank_col) <= k)


def semi_join(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``members`` (an uncorrelated IN)."""
    return df.join(members.select(key), key, "left_semi")
