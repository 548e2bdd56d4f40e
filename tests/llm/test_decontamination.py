"""Benchmark passages against a brute-force alignment on small, made-up texts."""

import random

from paddock.llm import decontamination as d


def edit_distance_inside(item, words):
    """Fewest edits that turn the item into some part of the words."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(words, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def edited(words, n, rng, vocabulary):
    out = list(words)
    for _ in range(n):
        at = rng.randrange(len(out))
        kind = rng.randrange(3)
        out[at : at + 1] = [rng.choice(vocabulary)] if kind == 0 else [] if kind == 1 else [out[at], rng.choice(vocabulary)]
    return out


def test_passages_reach_target_recall_and_hold(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "é"] * 40
    items = [(i, rng.choices(vocabulary, k=rng.randrange(8, 70))) for i in range(40)]
    rows, planted = [(0, None), (1, ""), (2, "short")], set()
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(0, 120))
        if i % 2:
            key, item = rng.choice(items)
            most = int(len(item) * d.MAX_EDIT_SHARE)
            copy = edited(item, rng.randrange(0, most + 1), rng, vocabulary)
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            planted.add((10 + i, key))
        rows.append((10 + i, " ".join(w.upper() + "!" if i % 3 == 0 else w for w in words)))
    rows.append((999, " ".join(rng.choices(vocabulary, k=100_000))))
    docs = spark.createDataFrame([(k, t, 1) for k, t in [*rows, rows[4]]], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*[(k, " ".join(w)) for k, w in items], (77, "the of"), (None, None)], "item_id long, text string")
    found = [tuple(r) for r in d.benchmark_passages(docs, benchmark).collect()]
    pairs = {(doc, item) for doc, item, *_ in found}
    assert len(planted & pairs) >= 0.99 * len(planted)
    texts, by_key = dict(rows), dict(items)
    for doc, item, start, end, edits in found[:150]:
        words = texts[doc].lower().replace("!", "").split()
        assert edit_distance_inside(by_key[item], words[start:end]) == edits <= d.MAX_EDIT_SHARE * len(by_key[item])
    kept = d.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(texts) - {doc for doc, _ in pairs}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    assert d.benchmark_passages(docs, benchmark).collect() == [(1, 1, 0, 10, 0)]
    assert d.benchmark_passages(docs.limit(0), benchmark).count() == d.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_blanks(spark):
    items = [(1, "What is the capital of France?"), (2, "\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u4e2a\u57ce\u5e02\uff1f"), (3, "Yes. Of course!"), (4, "...")]
    rows = [
        (10, "Quiz night.\nwhat is the capital of france\nParis!"),
        (11, "He asked what is the capital of France and left."),
        (12, "\u8bf7\u95ee\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u4e2a\u57ce\u5e02\uff1f\u5317\u4eac\u3002"),
        (13, "Well? Yes! Of course."),
        (14, "Yes of course."),
        (15, "\u4e2d\u56fd\u83dc\u5f88\u597d\u5403\u3002"),
    ]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in d.benchmark_passages(docs, benchmark).orderBy("doc_id").collect()]
    assert found == [(10, 1, 2, 8, 0), (12, 2, 2, 12, 0), (13, 3, 1, 4, 0)]
