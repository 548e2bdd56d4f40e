"""Toxicity scores: held-out accuracy, and odd tables of made-up texts."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import toxicity
from tests.conftest import sf_dir


def test_held_out_accuracy(spark):
    tables = sf_dir("0.1")
    scored = toxicity.run_document_toxicity(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    # One labelled toxic text in sixteen holds no term that others share.
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.9
    assert n.get((0, 1), 0) / (n[0, 0] + n.get((0, 1), 0)) < 0.01


def test_pairs_of_terms_count_beyond_their_sum():
    texts = {"brute": 0, "group": 1}
    terms = {min(toxicity.hashed_terms(w)): i for w, i in texts.items()}
    model = toxicity.ToxicityModel(terms, -1.0, np.array([0.1, 0.1]), np.array([[2.0], [2.0]]))
    alone, both = model.score("a brute"), model.score("Brute, GROUP!")
    assert 0.5 > alone == model.score("the group") > model.score("") and both > 0.5


def test_insults_count_only_beside_a_group_name(spark):
    """Made-up texts: each of the two words alone is harmless."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulnrst", k=8)) for _ in range(2000)]
    groups, rows = ["".join(rng.choices("bcdfgaeiou", k=7)) for _ in range(40)], []
    for i in range(5000):
        text, insult, group = rng.choices(words, k=rng.randrange(5, 60)), rng.random() < 0.35, rng.random() < 0.35
        text += ["brute"] * insult + [rng.choice(groups)] * group
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    kept = {r.doc_id for r in toxicity.keep_clean(docs, docs.selectExpr("doc_id", "truth AS toxic")).collect()}
    tested = [(i, truth) for i, _, truth in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    toxic, clean = [i for i, t in tested if t], [i for i, t in tested if not t]
    assert sum(i not in kept for i in toxic) >= 0.9 * len(toxic) > 90
    assert sum(i in kept for i in clean) >= 0.98 * len(clean)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "bad " * 50_000, "good", "good"])], "doc_id long, text string")
    docs = docs.withColumn("label", F.lit("x")).withColumn("toxic", F.lit("y"))
    none = spark.createDataFrame([(None, 1), (2, None), (99, 1)], "doc_id long, toxic int")
    kept = toxicity.keep_clean(docs, none)
    assert kept.columns == docs.columns and kept.count() in (0, 5)
    model = toxicity.fit_toxicity(docs, none)
    assert docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == 5
    assert toxicity.keep_clean(docs.limit(0), none.limit(0)).count() == 0
