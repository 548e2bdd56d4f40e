"""Repeated byte strings against a brute-force version on small, made-up documents."""

import hashlib
import random
from collections import Counter

import pytest

from paddock.llm import repeated_bytes


def brute(rows, length):
    texts = [(key, (text or "").encode()) for key, text in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for key, t in texts:
        gone, spans = bytearray(len(t) + 1), 0
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(a and not b for a, b in zip(gone, gone[1:]))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((key, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def documents(rng, length):
    def noise(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages = [noise(k) for k in (length - 1, length, length + 1, length + 40, 2 * length, 5 * length)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "z" * 3 * length), (4, "z" * (length - 1)), (5, "ab" * length), (6, "ba" * length), (7, "xyz" * 20)]
    for i in range(80):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            passage, cut = rng.choice(passages), rng.randrange(0, 60)
            parts += [noise(rng.randrange(0, length)), passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut]]
        rows.append((10 + i, "".join(parts)))
    base = noise(3 * length)
    for i in range(40):  # near copies of one text
        at = rng.randrange(len(base))
        rows.append((200 + i, base[:at] + "#" + base[at + 1 :]))
    return [*rows, rows[20], (None, rows[21][1]), (None, noise(900)), (300, noise(40_000) + passages[3])]


@pytest.mark.parametrize("length, mark, piece", [(400, 64, 1 << 20), (100, 20, 1 << 20), (100, 20, 333)])
def test_kept_bytes_match_brute_force(spark, monkeypatch, length, mark, piece):
    monkeypatch.setattr(repeated_bytes, "PIECE", piece)
    rows = documents(random.Random(length + piece), length)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, doc string, run int")
    found = repeated_bytes.drop_repeated_bytes(df, length=length, mark=mark).collect()
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in found), key=str)
    want = brute(rows, length)
    assert got == want
    assert 40 < sum(r[2] > 0 for r in want) < len(rows)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.drop_repeated_bytes(none).count() == 0
    with pytest.raises(ValueError):
        repeated_bytes.drop_repeated_bytes(none, length=64)
