"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import plain_words
from paddock.session import feed_path, shared_dir

# Bound of the training sample, which bounds the terms too; scoring covers all rows.
MAX_TRAINING_ROWS = 20_000
# How far from chance a term must be: on its own, and in texts that hold such a term. The second
# is lower because a term that only matters beside an insult stands in few of these texts.
MIN_Z = 5.0
MIN_Z_BESIDE = 3.0
PREFIX = 6
FACTORS = 4
THRESHOLD = 0.5


@dataclass
class ToxicityModel:
    """score = sigmoid(intercept + sum of linear weights + sum over pairs of terms of factor products)."""

    terms: dict[int, int]
    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, text: str) -> float:
        at = [self.terms[t] for t in hashed_terms(text) & self.terms.keys()]
        v = self.factors[at]
        pairs = ((v.sum(axis=0) ** 2) - (v**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.linear[at].sum() + pairs, -500, 500))))


def hashed_terms(text: str) -> set[int]:
    """32-bit hashes of a text's different words and of the longer ones' first bytes, which inflected forms share."""
    digest = xxhash.xxh32_intdigest
    words = set(plain_words(text))
    return {digest(w, 0) for w in words} | {digest(w, 1) for w in {w[:PREFIX] for w in words if len(w) >= PREFIX}}


def _over_texts(f: Callable[[str], object], kind: str) -> Callable[[Column], Column]:
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([f(t) for t in texts], dtype=object if "array" in kind else "float64")

    return lambda text: F.pandas_udf(each, kind)(F.coalesce(text, F.lit("")))


def _telling(rows: DataFrame, least: float) -> set[int]:
    """Terms that are more or less common in toxic rows (label, terms) than chance explains."""
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if toxic in (0, total):
        return set()
    common = F.col("n") / total
    deviation = F.sqrt(common * (1 - common) * (1 / toxic + 1 / (total - toxic)))
    z = F.abs(F.col("t") / toxic - (F.col("n") - F.col("t")) / (total - toxic)) / deviation
    counts = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    return {r.term for r in counts.where((F.col("n") < total) & (z >= least)).select("term").collect()}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit on the documents of at most ``max_rows`` labels, chosen by a hash of their key.

    Terms enter the model if they are far more or less common in toxic texts than chance
    explains, either in all texts or in those that hold such a term: the mention of a group
    tells nothing alone, but does beside an insult. Rows without key or label are left out. Where only one class has rows, every
    text gets that class's smoothed share as its score.
    """
    shared_dir(docs.sparkSession)
    sample = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(max_rows)
    )
    terms = _over_texts(lambda t: [*hashed_terms(t)], "array<long>")
    rows = docs.join(F.broadcast(sample), F.col(key) == F.col("_key")).select(F.col("_label").alias("label"), terms(F.col(text)).alias("terms")).checkpoint()
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = (toxic + 1) / (total + 2)
    constant = ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    if toxic in (0, total):
        return constant
    alone = _telling(rows, MIN_Z)
    if not alone:
        return constant
    beside = _telling(rows.where(F.arrays_overlap("terms", F.lit(sorted(alone)).cast("array<long>"))), MIN_Z_BESIDE)
    names = [str(term) for term in sorted(alone | beside)]
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="names", outputCol="features", minTF=1.0)
    named = rows.select("label", F.col("terms").cast("array<string>").alias("names"))
    training = vectors.transform(named).select("label", "features").coalesce(8).cache()
    machine = FMClassifier(factorSize=FACTORS, maxIter=200, stepSize=0.1, initStd=0.05, seed=7).fit(training)
    training.unpersist()
    return ToxicityModel(
        {int(name): i for i, name in enumerate(names)}, float(machine.intercept), machine.linear.toArray(), machine.factors.toArray()
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text, 0 to 1; null and empty texts get the score of a text without telling terms."""
    return _over_texts(model.score, "double")(text)


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that training leaves out."""
    return F.crc32(key.cast("string")) % 5 == 0


def keep_clean(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that score under THRESHOLD, with their own columns; repeated rows are judged alike."""
    model = fit_toxicity(docs, labels.where(~held_out(F.col(key))), key, text)
    return docs.where(toxicity(F.col(text), model) < THRESHOLD)


def run_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled rows that are not held out."""
    docs = spark.read.parquet(feed_path(tables_dir, "documents"))
    labels = spark.read.parquet(feed_path(tables_dir, "labels"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
