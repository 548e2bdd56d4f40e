"""Whitened embeddings, fitted on every different vector once.

Crawls hold the same page many times, and so do embedding tables. Equal vectors are
grouped first: the covariance is fitted on the different ones, each is whitened once,
and the result is joined back to all rows. Vectors are whole numbers, as quantised
embedding stores keep them, so that equal means equal and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.text import join_split, stored

COMPONENTS = 16
LEAST = 1e-12  # components with less than this share of the largest variance hold only rounding errors


def _partial_sums(of):
    """Each task's sum of ``of(vectors, weights)``, a matrix, as one row for each of its lines."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for b in batches:
            if len(b):
                part = of(np.stack(b["v"]), b["weight"].to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"line": np.arange(len(total)), "entries": list(total)})

    return each


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lines: dict[int, np.ndarray] = {}
    for b in batches:
        for line, entries in zip(b["line"], b["entries"]):
            lines[line] = lines[line] + entries if line in lines else entries
    if lines:
        yield pd.DataFrame({"line": list(lines), "entries": list(lines.values())})


def _matrix(vectors: DataFrame, of, kind: str) -> np.ndarray:
    """The sum of ``of`` over all vectors; its size depends on their length alone."""
    schema = f"line int, entries array<{kind}>"
    lines = vectors.select("v", "weight").mapInPandas(_partial_sums(of), schema).repartition("line").mapInPandas(_added, schema)
    return np.array([r.entries for r in sorted(lines.collect())])


def _covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    def products(v: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = v - mean
        return (centred * weight[:, None]).T @ centred

    return _matrix(vectors, products, "double") / n


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n * x - sums) ** 2, exactly; None beyond 64 bits."""
    exact = x.astype(object) * n - sums.astype(object)
    found = (exact**2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in found]


def _whitened(distinct: DataFrame, components: int) -> DataFrame:
    """(a, b, copies, n, deviation, whitened, explained, identity_error) of different vectors of one length."""
    sums = _matrix(distinct, lambda v, w: np.vstack([(v * w[:, None]).sum(axis=0), np.full(v.shape[1], w.sum())]), "long")
    n, sums = int(sums[1, 0]), sums[0]
    mean = sums / n
    values, axes = np.linalg.eigh(_covariance(distinct, mean, n))
    order = np.argsort(-values)[:components]
    order = order[values[order] > LEAST * max(values.max(), 0)]
    to_components = axes[:, order] / np.sqrt(values[order])
    explained = (values[order] / values.sum()).tolist()

    def each(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors)
        return pd.DataFrame({"deviation": _deviation(x, n, sums), "v": list((x - mean) @ to_components)}).astype({"deviation": "Int64"})

    found = distinct.select("a", "b", "copies", "weight", F.pandas_udf(each, "deviation long, v array<double>")("v").alias("w"))
    white = stored(found.select("a", "b", "copies", "weight", "w.*"), "whitened")
    error = None
    if len(order):
        centre = _matrix(white, lambda v, w: (v * w[:, None]).sum(axis=0, keepdims=True), "double")[0] / n
        error = float(np.abs(_covariance(white, centre, n) - np.eye(len(order))).max())
    return white.select(
        "a",
        "b",
        "copies",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("v").alias("whitened"),
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, count_copies: bool = False) -> DataFrame:
    """Every row's vector on the ``components`` axes of largest variance, each scaled to variance one.

    Returns key, n (the weight fitted on), deviation (sum over dimensions of (n * x - S)**2
    for column sums S; null if it exceeds 64 bits), whitened and explained (arrays, largest
    variance first; explained is the share of the whole variance) and identity_error (how far
    the whitened covariance is from the identity, at worst).

    Different vectors weigh one each, or as often as they occur with ``count_copies``. Rows
    whose vector is null, empty or holds a null have no result; repeated rows and null keys
    have one each. Vectors of several lengths are fitted apart. Axes without variance are
    left out, so a table with a single different vector gives empty arrays.
    """
    kind = vectors.schema[vector].dataType
    if not (isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.IntegralType)):
        raise ValueError(f"{vector} must hold arrays of whole numbers; quantise real vectors first")
    whole = F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull())
    rows = vectors.where(whole).select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("v"))
    # Two hashes stand for the vector where rows are joined: 16 bytes instead of 8 a dimension.
    hashes = [F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b")]
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("v").agg(F.count("*").alias("copies")).select("v", "copies", weight.alias("weight"), *hashes), "distinct_vectors")
    lengths = distinct.groupBy(F.size("v").alias("length")).agg(F.sum("copies").alias("rows")).collect()
    named = stored(rows.select("key", *hashes), "vector_keys")
    parts = [_whitened(distinct.where(F.size("v") == r.length), components) for r in lengths]
    if not parts:
        kinds = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], T.StructType([T.StructField(key, vectors.schema[key].dataType), *T.StructType.fromDDL(kinds)]))
    found = join_split(named, reduce(DataFrame.unionByName, parts), ["a", "b"], "copies", sum(r.rows for r in lengths))
    return found.select(F.col("key").alias(key), "n", "deviation", "whitened", "explained", "identity_error")
