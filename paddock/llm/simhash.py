"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import LOWER_ASCII, small_batches, utf8, with_ids
from paddock.operators.graph import connected_components
from paddock.session import feed_path, shared_dir

HASH_SEED = 42
MAX_DISTANCE = 3
SHINGLES_AT_ONCE = 100_000

# Two fingerprints at 3 or fewer differing bits share at least 5 of their 8 bytes, and so
# at least 3 bytes of one half. The index therefore has an entry for every 3 bytes of a half.
INDEXED_BYTES = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 text as a signed 64-bit number: a bit is set if over half the shingles' hashes set it."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), HASH_SEED)
            for i in range(at, min(count, at + SHINGLES_AT_ONCE))
        ]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fp) for every row; a text with fewer words than a shingle is one shingle, no words give 0."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(key, of(utf8(F.col(text))).alias("fp"))


def _mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << (8 * p) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many byte positions hold the same byte in both."""
    differing = a.bitwiseXOR(b)
    return sum((differing.bitwiseAND(F.lit(_mask((p,)))) == 0).cast("int") for p in range(8))


def linked_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints ``fp`` at ``max_distance`` or fewer differing bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")
    entries = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("fp").bitwiseAND(F.lit(_mask(p))).alias("shared")) for i, p in enumerate(INDEXED_BYTES)])
    index = distinct.select("fp", F.explode(entries).alias("e")).select("fp", "e.slot", "e.shared")
    a, b = F.col("a"), F.col("b")
    pairs = index.withColumnRenamed("fp", "a").join(index.withColumnRenamed("fp", "b"), ["slot", "shared"])
    return (
        pairs.where((a < b) & (_shared_bytes(a, b) >= 8 - max_distance))
        .where(F.bit_count(a.bitwiseXOR(b)) <= max_distance)
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: key, fp (signed 64-bit fingerprint) and component_id.

    Documents link when their fingerprints differ in ``max_distance`` bits or fewer;
    ``component_id`` is the smallest key reachable over links. Documents with the same
    fingerprint are one node of the link graph, however many there are, so a large group
    of copies costs no pairs. Null texts count as empty, empty texts have fingerprint 0
    and link like any other; repeated rows each give a row; a row without a key gets the
    group of its text, but its missing key never names one. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    with small_batches(docs.sparkSession):
        prints = fingerprints(docs, key, text, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min(key).alias("first")).checkpoint()
    groups = connected_components(linked_fingerprints(distinct.select("fp"), max_distance))
    member = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(member.join(smallest, "component").select("fp", "component_id"), "fp").select(key, "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest key of every near-duplicate group, once; rows without a key stay."""
    groups = near_duplicate_groups(docs, key, text, shingle, max_distance)
    once = docs.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))
    return with_ids(once, groups.where(F.col(key) == F.col("component_id")), key)


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(feed_path(tables_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
