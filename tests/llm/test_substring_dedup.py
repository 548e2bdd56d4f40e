"""Copied passages against a brute-force version on small, made-up documents."""

import hashlib
import random

import pytest

from paddock.llm import substring_dedup


def brute(rows, window=50):
    first = {}
    texts = [(key, (text or "").encode().split()) for key, text in rows]
    for key, words in texts:
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if key is not None:
                first[run] = min(first.get(run, key), key)
    out = []
    for key, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if key is not None and first[tuple(words[i : i + window])] < key:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((key, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def documents(rng):
    vocabulary = [f"w{i}" for i in range(50)] + ["é", "Ω."]
    passages = [rng.choices(vocabulary, k=k) for k in (49, 50, 51, 60, 75, 100, 140, 300)]
    rows = [(0, None), (1, ""), (2, "short text"), (3, "same " * 200), (4, "same " * 49), (5, "same " * 51), (6, "a b " * 60), (7, " b a" * 40)]
    for i in range(60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choices(vocabulary, k=rng.randrange(0, 60))
            passage = rng.choice(passages)
            cut = rng.randrange(0, 20)
            words += passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut]
        rows.append((rng.randrange(10, 10**15), rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [rows[20], (None, rows[21][1]), (8, rows[22][1]), (rows[23][0], rows[24][1])]
    rows.append((9, " ".join(rng.choices(vocabulary, k=60_000))))
    return rows


def test_kept_text_matches_brute_force(spark, tmp_path):
    rows = documents(random.Random(11))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((tuple(r) for r in substring_dedup.run_documents_without_copies(spark, str(tmp_path)).collect()), key=str)
    want = brute(rows)
    assert got == want
    assert sum(r[2] > 0 for r in want) > 30


def test_spans_and_odd_tables(spark):
    schema = "doc_id long, text string, doc string, spans string, block int"
    words = [f"x{i}" for i in range(80)]
    rows = [(1, " ".join(words), "a", "b", 1), (2, " ".join(["y", *words[10:70], "z"]), "a", "b", 1)]
    got = substring_dedup.drop_copied_passages(spark.createDataFrame(rows, schema)).orderBy("doc_id").collect()
    assert (got[1].text, [tuple(s) for s in got[1].spans], got[0].n_removed) == ("y z", [(1, 61)], 0)
    assert substring_dedup.drop_copied_passages(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        substring_dedup.drop_copied_passages(spark.createDataFrame([], schema), window=5)
