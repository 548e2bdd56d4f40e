"""SimHash groups against a brute-force version on small, made-up documents."""

import random

import pytest
import xxhash

from paddock.llm import simhash
from paddock.operators.graph import connected_components

SCHEMA = "doc_id long, text string, fp string, component_id string"


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(rows):
    prints = [brute_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            smallest[g] = min(smallest.get(g, key), key)
    return sorted(((key, f"{p:016x}", smallest.get(g)) for (key, _), p, g in zip(rows, prints, group)), key=str)


def test_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ÀB"]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One"), (5, "one two"), (None, "one two"), (5, "one two")]
    for i in range(12):
        words = rng.choices(vocabulary, k=400)
        for j in range(6):
            copy = list(words)
            for _ in range(j // 2):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((100 + 10 * i + j, " ".join(copy)))
    rows.append((900, " ".join(rng.choices(vocabulary, k=250_000))))
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], SCHEMA)
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in simhash.run_near_duplicate_documents(spark, str(tmp_path)).collect()]
    want = brute_groups(rows)
    assert sorted(got, key=str) == want
    assert len({c for _, _, c in want}) < len(want) - 10
    clashing = simhash.near_duplicate_groups(docs)
    assert clashing.columns == ["doc_id", "fp", "component_id"] and clashing.count() == len(rows)


def test_every_link_within_three_bits_is_found(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (1, 2, 3, 4)]
    prints = sorted({v - (1 << 64) if v >> 63 else v for v in [*base, *near]})
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert {tuple(r) for r in found.collect()} == want
    with pytest.raises(ValueError):
        simhash.linked_fingerprints(found, 4)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
