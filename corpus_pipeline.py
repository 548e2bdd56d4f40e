"""From raw documents to a training corpus.

Toxic documents go, then boilerplate lines, then near copies, then documents that
hold benchmark passages; what is left is mixed from its sources by weight. Every
stage reads what the one before it wrote.

    python -c "import corpus_pipeline as c; from paddock.session import build_session; c.run(build_session(), '/data/tables')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, line_dedup, mixing, simhash, toxicity
from paddock.session import feed_path, run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.keep_clean(docs, spark.read.parquet(feed_path(sf_dir, "labels")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents have no address, so their source stands for the site."""
    kept = line_dedup.drop_boilerplate(docs, "source", "text", dropped="_lines_dropped")
    length = F.when(F.col("_lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs, shingle=3, max_distance=3)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(feed_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``repeats``: how many times the mix takes the document."""
    return mixing.take_mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from ``documents``; each stage's output stays in the shared folder."""
    docs = spark.read.parquet(feed_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
