"""Source mixing on small, made-up documents."""

import random

import pytest

from paddock.llm import mixing


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; stop at the cap; share the excess again until none is above it."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= above
    return target


def documents(rng):
    rows = [(0, None, "a"), (1, "", "a"), (2, "x", None), (2, "x", None), (None, "y z", "B"), (3, "lonely", "zero"), (4, " ", "empty")]
    for i in range(900):
        source = rng.choice(["a", "a", "a", "a", "B", "é", "d", None])
        rows.append((10 + i, "w " * int(rng.lognormvariate(4, 1)), source))
    rows.append((5000, "long " * 30_000, "d"))
    return rows


def test_sources_meet_their_targets(spark, tmp_path):
    rows = documents(random.Random(3))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = mixing.run_mixed_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    sizes, taken, largest = {}, {}, {}
    by_source = {key: source for key, _, source in rows}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for r in got:
        s = by_source[r.doc_id]
        assert r.source_size == sizes[s] and r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[s] = taken.get(s, 0) + r.taken
        largest[s] = max(largest.get(s, 0), r.size)
    targets = brute_targets(sizes)
    for r in got:
        assert r.target == pytest.approx(targets[by_source[r.doc_id]])
    for s in ("a", "B", "é", "d"):
        assert abs(taken[s] - targets[s]) <= 0.01 * targets[s] or abs(taken[s] - targets[s]) <= largest[s] / 4
    assert sorted(map(str, got)) == sorted(map(str, mixing.run_mixed_documents(spark, str(tmp_path)).collect()))


def test_no_document_left_out_would_fit(spark):
    # Sources a0, a1, ... have 800 words to fill, from documents of 1000 and 600.
    rows = [(i, "w " * n, f"{s}{i}") for i in range(8) for s, n in (("a", 1000), ("a", 600), ("b", 1600))]
    names = {s: f"{i:02}" for i, s in enumerate(sorted({s for _, _, s in rows}, key=lambda s: (s[1:], s)))}
    docs = spark.createDataFrame([(k, t, names[s]) for k, t, s in rows], "doc_id long, text string, source string")
    got = [r for r in mixing.mix_sources(docs, weights=(1.0, 3.0)).collect() if r.target == 800]
    assert sorted((r.size, r.repeats) for r in got) == [(600, 1)] * 8 + [(1000, 0)] * 8

    docs = spark.createDataFrame([*documents(random.Random(4)), *[(6000, "copied " * 5, "d")] * 9], "doc_id long, text string, source string")
    sources = {}
    for r in mixing.mix_sources(docs).where("size > 0").collect():
        sources.setdefault(r.source, []).append(r)
    for rows in sources.values():
        left = rows[0].target - sum(r.size * r.repeats for r in rows)
        units = {}
        for r in rows:
            if r.repeats == rows[0].target // rows[0].source_size:
                units[r.hash] = units.get(r.hash, 0) + r.size
        assert left > -1e-6 and all(size > left for size in units.values())


def test_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, source string, size string, hash int, target int"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).count() == 0
    one = mixing.mix_sources(spark.createDataFrame([(1, "a b", "s", "x", 1, 2)], schema)).collect()
    assert [(r.size, r.target, r.repeats) for r in one] == [(2, 2.0, 1)]


def test_short_documents_are_repeated_to_fill_a_gap(spark):
    # Each source has about 800 words to fill, but the long document does not fit.
    rows = [(i * 10 + j, "w " * n, f"s{i}") for i in range(8) for j, n in enumerate((1500, 100, 90, 70))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(800.0, 800.0, 4000.0)).collect()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert max(r.repeats for r in own) <= 3
        if own[0].target < 1500:
            assert sum(r.repeats * r.size for r in own) >= min(own[0].target - 70, 3 * 260)
