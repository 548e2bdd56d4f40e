"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import feed_path, shared_dir

NEIGHBOURS = 10
# Eight tables with twelve probes each find over 95% of the true neighbours even of vectors
# without any clusters, the hardest kind; clustered vectors need far fewer.
TABLES = 8
PROBES = 12
ROTATIONS = 3
# A bucket is searched in parts of at most so many vectors and queries.
VECTORS_AT_ONCE, QUERIES_AT_ONCE, ROWS_AT_ONCE = 20_000, 5_000, 128


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation of unit vectors: random signs, then a fast Hadamard transform, three times."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng((table, width)).choice([-1.0, 1.0], (ROTATIONS, width))
    for sign in signs:
        out *= sign
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated vector, nearest first; 2i is axis i and 2i + 1 its opposite."""
    rotated = rotate(vectors, table)
    signed = np.stack([rotated, -rotated], axis=2).reshape(len(rotated), -1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _buckets(count: int) -> Callable[[Column], Column]:
    """Every table's ``count`` nearest buckets as (table, bucket); vectors of unlike length have unlike buckets."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for size, group in batch.groupby(batch.map(len)):
                units = _stacked(group)
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                codes = [(size * TABLES + t) << 32 | nearest_axes(units, t, count) for t in range(TABLES)]
                for at, row in zip(group.index, np.concatenate(codes, axis=1)):
                    out[at] = row
            yield out

    return F.pandas_udf(each, "array<long>")


def _search(count: int):
    """Exact distances within one part of a bucket: the ``count`` nearest vectors of each query."""

    def each(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            base, ids = _stacked(vectors["vector"]), vectors["ids"].to_numpy()
            for at in range(0, len(queries), ROWS_AT_ONCE):
                block = queries.iloc[at : at + ROWS_AT_ONCE]
                wanted = _stacked(block["vector"])
                rough = (base**2).sum(axis=1) - 2 * wanted @ base.T
                # One vector more than asked for, since the query's own may be among them.
                reach = np.partition(rough, min(count, len(base) - 1), axis=1)[:, min(count, len(base) - 1)]
                slack = 1e-9 * (1 + np.abs(rough).max(axis=1))
                for query, vector, row, most in zip(block["query_id"], wanted, rough, reach + slack):
                    near = np.flatnonzero(row <= most)
                    scores = np.sqrt(((base[near] - vector) ** 2).sum(axis=1))
                    pairs = sorted((s, i) for s, n in zip(scores.tolist(), near) for i in ids[n] if i != query)
                    found += [(query, i, s) for s, i in pairs[:count]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return each


def _nearest(queries: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of ``queries`` (query_id, vector, bucket) in ``index`` (ids, vector, bucket)."""

    def parts(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))

    # At most one row for each bucket of each table, whatever the number of vectors.
    sizes = parts(queries, QUERIES_AT_ONCE, "query_parts").join(parts(index, VECTORS_AT_ONCE, "vector_parts"), "bucket")

    def dealt(rows: DataFrame, own: str, other: str, key: str) -> DataFrame:
        part = F.pmod(F.xxhash64(key), F.col(f"{own}_parts")).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))
        return rows.join(sizes, "bucket").select(*rows.columns, part.alias(f"{own}_part"), copies.alias(f"{other}_part"))

    keys = ["bucket", "query_part", "vector_part"]
    left = dealt(queries, "query", "vector", "query_id").groupBy(*keys)
    right = dealt(index, "vector", "query", "ids").groupBy(*keys)
    search = _search(count)
    found = left.cogroup(right).applyInPandas(lambda q, v: search(q, v), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors found nearest to each query, by Euclidean distance.

    Every vector is in ``TABLES`` tables under the signed axis nearest to its direction after
    a random rotation. A query looks into the ``PROBES`` nearest buckets of each table and
    ranks what it finds by exact distance, ties by smaller key; a query that finds too few
    looks into all buckets. It never finds its own key.

    Equal vectors are searched once, with as many of their smallest keys as any answer can
    use. Rows whose key or vector is null, and vectors that are zero, empty or hold nulls or
    non-finite numbers, take no part; vectors of another length than the query's are not
    found; repeated rows count once. Empty tables give no rows.
    """
    shared_dir(vectors.sparkSession)
    v = F.col("vector")

    def usable(rows: DataFrame, name: str) -> DataFrame:
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.select(F.col(key).cast("long").alias(name), F.col(vector).alias("vector"))
        return rows.where(F.col(name).isNotNull() & finite & F.exists(v, lambda x: x != 0))

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (
        usable(vectors, "id").distinct().withColumn("n", first).where(F.col("n") <= count + 1).groupBy("vector").agg(F.collect_list("id").alias("ids"))
    )
    index = distinct.withColumn("buckets", _buckets(1)(v)).checkpoint()
    asked = usable(queries, "query_id").distinct().withColumn("buckets", _buckets(PROBES)(v)).checkpoint()
    spread = index.select("ids", "vector", F.explode("buckets").alias("bucket"))
    found = _nearest(asked.select("query_id", "vector", F.explode("buckets").alias("bucket")), spread, count).checkpoint()
    short = asked.join(found.where(F.col("rank") == count), "query_id", "left_anti").select("query_id", "vector").checkpoint()
    if short.isEmpty():
        return found
    # All buckets of the first table hold every vector once.
    table = F.size("vector").cast("long") * TABLES
    whole = spread.where(F.shiftright("bucket", 32) == table)
    axes = F.pow(F.lit(2), F.greatest(F.ceil(F.log2(F.size("vector"))), F.lit(1)) + 1).cast("long")
    everywhere = short.select("query_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), axes - 1)).alias("axis"), table.alias("table"))
    rest = _nearest(everywhere.select("query_id", "vector", (F.shiftleft("table", 32) + F.col("axis")).alias("bucket")), whole, count)
    return found.join(short.select("query_id"), "query_id", "left_anti").unionByName(rest)


def run_nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(feed_path(tables_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
