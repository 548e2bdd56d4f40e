"""Mixing sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.text import word_count
from paddock.session import feed_path, shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 3  # 36 bits of hash tell documents of a source apart
HASHES = (1 << (BUCKET_BITS * LEVELS)) - 1


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for rows (source, size).

    Sources in code-point order, null last, take the weights in turn and share the
    total size by them. A target stops at ``max_repeats`` times its source's size and
    the others share the excess by weight, which leaves every other source the same
    amount per unit of weight: the largest that any source gets when those which fill
    up before it are taken out.
    """
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    whole, filled = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    per_weight = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("per_weight", per_weight)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("per_weight").over(whole)))
        .select("source", "source_size", "target")
    )


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, below, left): documents of a source with a hash under ``below`` fill its budget but for ``left``.

    Sums sizes by hash bucket, finds the bucket in which the budget runs out, and
    looks again at that bucket alone, in finer buckets, until it holds one document.
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("prefix"), F.col("budget").alias("left"))
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("hash", BUCKET_BITS * (LEVELS - level))
        sums = (
            _joined(rows, state)
            .where(F.shiftright(bucket, BUCKET_BITS) == F.col("prefix"))
            .groupBy("source", "left", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        fits = F.col("upto") <= F.col("left")
        ends = (
            sums.withColumn("upto", upto)
            .groupBy("source")
            .agg(
                F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("bucket"),
                F.max(F.when(fits, F.col("upto"))).alias("used"),
            )
        )
        state = (
            _joined(state, ends)
            .select(
                "source",
                F.coalesce("bucket", F.shiftleft("prefix", BUCKET_BITS)).alias("prefix"),
                (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            )
            .checkpoint()
        )
    return state.select("source", F.col("prefix").alias("below"), "left")


def _fitting(free: DataFrame, left: DataFrame) -> DataFrame:
    """(source, hash) of free documents that fill what is ``left`` of each source's budget until no other fits.

    Goes through the sizes from the largest down and takes as many documents of each as
    fit. What is left only shrinks, so no size passed fits again. Of documents of one size
    those with the lowest hashes are taken. ``left`` is less than one document, which
    bounds the sizes to go through.
    """
    units = (
        _joined(free, left)
        .where(F.col("size") <= F.col("left"))
        .groupBy("source", "left", "hash")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") <= F.col("left"))
        .checkpoint()
    )
    sizes = units.groupBy("source", "left", "size").count().groupBy("source", "left").agg(F.sort_array(F.collect_list(F.struct("size", "count")), asc=False).alias("sizes"))

    def take(state: Column, one: Column) -> Column:
        used = F.least(one["count"], F.floor(state["open"] / one["size"])) * one["size"]
        takes = F.array_append(state["takes"], F.struct(one["size"].alias("size"), used.cast("double").alias("budget")))
        return F.struct((state["open"] - used).alias("open"), F.when(used > 0, takes).otherwise(state["takes"]).alias("takes"))

    start = F.struct(F.col("left").alias("open"), F.array().cast("array<struct<size:bigint,budget:double>>").alias("takes"))
    takes = sizes.select("source", F.inline(F.aggregate("sizes", start, take, lambda state: state["takes"])))
    of_size = F.struct("source", "size").alias("source")
    by_size = units.select(of_size, "hash", "size")
    found = _thresholds(by_size, takes.select(of_size, "budget").checkpoint())
    return _joined(by_size, found).where(F.col("hash") < F.col("below")).select("source.source", "hash")


def _still_open(found: DataFrame, free: DataFrame, added: DataFrame) -> DataFrame:
    """(source, left): what each source's budget lacks after the documents in ``added`` (s, h)."""
    used = free.join(added, F.col("source").eqNullSafe(F.col("s")) & (F.col("hash") == F.col("h"))).groupBy("source").agg(F.sum("size").alias("used"))
    return _joined(found.select("source", "left"), used).select("source", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left")).checkpoint()


def _more_copies(taken: DataFrame, left: DataFrame, max_repeats: int) -> DataFrame:
    """(s, h, copies): how often documents (source, size, hash, taken) are taken again to fill what is left.

    Each further copy is a document of its own here, with its own hash.
    """
    again = taken.where((F.col("size") > 0) & (F.col("taken") < max_repeats)).withColumn("copy", F.explode(F.sequence(F.col("taken") + 1, F.lit(max_repeats).cast("long"))))
    again = again.select("source", "size", F.col("hash").alias("h"), F.xxhash64("hash", "copy").bitwiseAND(F.lit(HASHES)).alias("hash"))
    added = _fitting(again.select("source", "hash", "size"), left).select(F.col("source").alias("s"), F.col("hash").alias("again"))
    found = again.join(added, F.col("source").eqNullSafe(F.col("s")) & (F.col("hash") == F.col("again"))).select("s", "h", "again").distinct()
    return found.groupBy("s", "h").agg(F.count("*").alias("copies"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per document: key, source, size (words), source_size, target, repeats (times the mix takes it), hash.

    A source whose target is a whole number of times its size repeats every document so
    often. What is left is a budget for one more copy of some documents: those whose hash
    lies under a threshold. The document at the threshold may be a long one, so what it
    leaves open is filled with others, the largest first, until none of the source fits,
    and then with further copies of short ones, up to ``max_repeats`` of each.
    Hashes come from the key and the text alone, so reruns agree.

    Null texts have size 0; null is a source of its own; repeated rows have the same hash
    and are taken together; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        _document_hash(key, text).alias("hash"),
    ).checkpoint()
    targets = source_targets(rows, weights, max_repeats).checkpoint()
    budgets = targets.select(
        "source",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("full"),
        "target",
        "source_size",
    ).select("source", "full", (F.col("target") - F.col("full") * F.col("source_size")).alias("budget"))
    found = _thresholds(rows.where(F.col("size") > 0).select("source", "hash", "size"), budgets).checkpoint()
    under = F.coalesce(F.col("hash") < F.col("below"), F.lit(False))
    chosen = _joined(rows, found.select("source", "below")).select("key", "source", "size", "hash", under.alias("under")).checkpoint()
    free = chosen.where(~F.col("under") & (F.col("size") > 0)).select("source", "hash", "size")
    added = _fitting(free, found.select("source", "left")).select(F.col("source").alias("s"), F.col("hash").alias("h")).checkpoint()
    chosen = chosen.join(added, F.col("source").eqNullSafe(F.col("s")) & (F.col("hash") == F.col("h")), "left")
    chosen = chosen.select("key", "source", "size", "hash", (F.col("under") | F.col("h").isNotNull()).alias("extra"))
    counted = _joined(chosen, budgets.select("source", "full")).select("source", "size", "hash", (F.col("full") + F.col("extra").cast("long")).alias("taken"))
    more = _more_copies(counted, _still_open(found, free, added), max_repeats)
    chosen = chosen.join(more, F.col("source").eqNullSafe(F.col("s")) & (F.col("hash") == F.col("h")), "left").drop("s", "h")
    sources = targets.join(budgets.select(F.col("source").alias("s"), "full"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return _joined(chosen, sources).select(
        F.col("key").alias(key),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        (F.col("full") + F.col("extra").cast("long") + F.coalesce("copies", F.lit(0))).cast("long").alias("repeats"),
        "hash",
    )


def _document_hash(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text)).bitwiseAND(F.lit(HASHES))


def take_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents that the mix takes, with their own columns and ``repeats``, how many times it takes each, which replaces a column of that name."""
    taken = mix_sources(docs, key, text, source, weights).where(F.col("repeats") > 0)
    taken = taken.select(F.col(key).alias("_key"), F.col("hash").alias("_hash"), F.col("repeats").alias("_repeats")).distinct()
    found = docs.join(taken, (_document_hash(key, text) == F.col("_hash")) & F.col(key).eqNullSafe(F.col("_key")))
    return found.select(*[c for c in docs.columns if c != "repeats"], F.col("_repeats").alias("repeats"))


def _joined(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Rows with the columns of their source, null being a source; a source without a row there has nulls."""
    return rows.join(by_source.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def run_mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    mixed = mix_sources(spark.read.parquet(feed_path(tables_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
