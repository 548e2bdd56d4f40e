"""The corpus pipeline on a small table with odd rows; all texts are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, path, rows, labels, benchmark):
    docs = [(k, t, None, s, None if t is None else len(t)) for k, t, s in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(6)

    def text(n=80):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    item, copied = text(20), text(300)
    rows = [(i, text() + "\nShared menu line", "abc"[i % 3]) for i in range(90)]
    rows += [(200 + i, text() + " horrid fool", "a") for i in range(40)]
    rows += [(300, copied, "b"), (301, copied, "c"), (302, copied + " end", "a"), (303, text() + " " + item + " " + text(), "b")]
    rows += [(400, None, None), (401, "", "a"), (402, text(), None), rows[5]]
    labels = [(i, None, 0) for i in range(80)] + [(200 + i, 1, 1) for i in range(35)]
    tables(spark, str(tmp_path), rows, labels, [(1, item)])
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {*range(90), 300, 301, 302, 303, 400, 401, 402}
    assert set(seen["toxicity"]) == clean
    assert all("menu" not in (r.text or "") and r.n_chars in (None, len(r.text or "")) for r in seen["line_dedup"].values())
    assert set(seen["near_dedup"]) == clean - {301, 302, 401}
    assert set(seen["decontamination"]) == set(seen["near_dedup"]) - {303}
    assert docs.count() == len(seen["mixing"]) and {r.repeats for r in seen["mixing"].values()} <= {1, 2, 3}


def test_empty_tables(spark, tmp_path):
    tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
