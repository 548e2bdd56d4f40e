"""Benchmark passages in training documents, found in spite of small edits."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import plain_words, small_batches, stored, with_ids
from paddock.session import feed_path, shared_dir

MAX_EDIT_SHARE = 0.1
SHORT_WORDS = 8  # items under this length must fill whole sentences or lines
ITEMS_AT_ONCE = 20_000
CELLS_AT_ONCE = 4_000_000

# A window is a candidate if any sample of SAMPLED embedding positions agrees in full. One
# walk may lose its way at an early edit, so there are several, each sampled REPEATS times.
# Measured with edits to a tenth of the words: over 98% of windows pass, for 8 to 120 words.
WALKS = 4
REPEATS = 16
SAMPLED = 3


# Characters of scripts that are written without blanks (Thai to Khmer, kana, Chinese); each is a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WIDE_PUNCTUATION = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]")
SENTENCE_END = re.compile("[.!?\\n\u3002\uff01\uff1f]+")


def word_list(text: str) -> list[bytes]:
    """A text's words without case and punctuation; in scripts without blanks, its characters."""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", WIDE_PUNCTUATION.sub(" ", text))
    return plain_words(text)


def folded_words(text: str) -> np.ndarray:
    """64-bit hashes of a text's words."""
    words = word_list(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def sentences(text: str) -> list[tuple[bytes, ...]]:
    """The words of each sentence or line that has any."""
    return [tuple(words) for part in SENTENCE_END.split(text) if (words := word_list(part))]


def walk(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, number: int) -> Iterator[np.ndarray]:
    """Random-walk embedding of the word runs [start, end): at every step, each run's current word.

    A walk notes its word and then stays or moves on, as a random bit of its number, the step
    and the word says. After an edit two walks soon meet again, so a small edit distance becomes a
    small Hamming distance. Past its end a run has zeros; a run of n words takes about 2n steps.
    """
    padded, at = np.append(words, np.uint64(0)), starts.copy()
    for step in range(steps):
        current = padded[np.where(at < ends, at, len(words))]
        yield current
        mixed = (current ^ np.uint64((number * 1_000_003 + step) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        at += (mixed >> np.uint64(63)).astype(np.int64)


def best_alignment(item: Sequence[int], region: Sequence[int]) -> tuple[int, int, int]:
    """(edits, start, end) of the part of the region that the item's words reach with the fewest edits."""
    row = [(0, j) for j in range(len(region) + 1)]
    for i, word in enumerate(item, 1):
        above, row = row, [(i, 0)]
        for j, other in enumerate(region, 1):
            same = above[j - 1] if word == other else (above[j - 1][0] + 1, above[j - 1][1])
            row.append(min(same, (above[j][0] + 1, above[j][1]), (row[j - 1][0] + 1, row[j - 1][1])))
    edits, start, end = min((edits, start, end) for end, (edits, start) in enumerate(row))
    return edits, start, end


class BenchmarkIndex:
    """Words, embeddings and anchors of a bounded block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int, str]], max_edit_share: float):
        texts = [(key, folded_words(text)) for key, text in items]
        self.short: dict[tuple, list[int]] = {}
        for (key, text), (_, words) in zip(items, texts):
            if 0 < len(words) < SHORT_WORDS:
                self.short.setdefault(tuple(sentences(text)), []).append(key)
        texts = [(key, words) for key, words in texts if len(words) >= SHORT_WORDS]
        self.keys = [key for key, _ in texts]
        self.words = [words for _, words in texts]
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        self.edits = (self.lengths * max_edit_share).astype(np.int64)
        if not texts:
            return
        # One anchor more than there can be edits: at least one of them stands in any copy.
        spread = Counter(w for words in self.words for w in set(words.tolist()))
        anchors = []
        for i, words in enumerate(self.words):
            rarest = sorted(range(len(words)), key=lambda at: (spread[int(words[at])], int(words[at]), at))
            anchors += [(int(words[at]), i, at) for at in rarest[: self.edits[i] + 1]]
        anchors.sort()
        self.anchor = np.array([a[0] for a in anchors], dtype=np.uint64)
        self.anchor_item, self.anchor_at = (np.array([a[k] for a in anchors], dtype=np.int64) for k in (1, 2))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.anchor & np.uint64((1 << 20) - 1)] = True
        # Items of like length share a table, so that a long item costs the others nothing.
        self.sizes = 1 << np.ceil(np.log2(self.lengths)).astype(np.int64)
        self.rank = np.zeros(len(texts), dtype=np.int64)
        self.tables = {}
        for size in np.unique(self.sizes).tolist():
            members = np.flatnonzero(self.sizes == size)
            self.rank[members] = np.arange(len(members))
            ends = np.cumsum(self.lengths[members])
            joined = np.concatenate([self.words[i] for i in members])
            for number in range(WALKS):
                embedded = np.stack([*walk(joined, ends - self.lengths[members], ends, 2 * size, number)], axis=1)
                drawn = np.random.default_rng((size, number)).random(REPEATS * SAMPLED)
                self.tables[size, number] = embedded, (drawn * 1.8 * self.lengths[members][:, None]).astype(np.int64)

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, start, item) of every item-sized window that has one of the item's anchors in its place."""
        hits = np.flatnonzero(self.maybe[words & np.uint64((1 << 20) - 1)])
        low, high = (np.searchsorted(self.anchor, words[hits], side) for side in ("left", "right"))
        counts = high - low
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        anchor = np.repeat(hits, counts)
        return anchor, anchor - self.anchor_at[row], self.anchor_item[row]

    def similar(self, words: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which windows agree with their item in at least one whole sample of embedding positions."""
        passed = np.zeros(len(start), dtype=bool)
        for (size, number), (embedded, positions) in self.tables.items():
            members = np.flatnonzero((self.sizes[item] == size) & ~passed)
            for part in np.array_split(members, len(members) * size // CELLS_AT_ONCE + 1):
                row = self.rank[item[part]]
                steps = walk(words, start[part], end[part], 2 * size, number)
                same = np.stack([current == embedded[row, step] for step, current in enumerate(steps)], axis=1)
                sampled = np.take_along_axis(same, positions[row], axis=1).reshape(-1, REPEATS, SAMPLED)
                passed[part] = sampled.all(axis=2).any(axis=1)
        return passed

    def short_matches(self, number: int, text: str) -> Iterator[tuple[int, int, int, int, int]]:
        """Short items that fill whole sentences of a text."""
        parts, start = sentences(text), 0
        for i, first in enumerate(parts):
            end, run = start, ()
            for part in parts[i : i + SHORT_WORDS]:
                end, run = end + len(part), (*run, part)
                if end - start >= SHORT_WORDS:
                    break
                for key in self.short.get(run, ()):
                    yield number, key, start, end, 0
            start += len(first)

    def matches(self, texts: Sequence[str]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item key, start, end, edits) of every passage within the edit bound, in word positions."""
        short = [m for n, text in enumerate(texts) for m in self.short_matches(n, text)] if self.short else []
        return sorted({*short, *self.long_matches(texts)})

    def long_matches(self, texts: Sequence[str]) -> set[tuple[int, int, int, int, int]]:
        if not self.keys:
            return set()
        parts = [folded_words(t) for t in texts]
        words, ends = np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum([len(p) for p in parts])
        anchor, start, item = self.windows(words)
        text = np.searchsorted(ends, anchor, side="right")
        last = ends[text]
        first = last - np.array([len(p) for p in parts], dtype=np.int64)[text]
        passed = self.similar(words, np.maximum(start, first), np.minimum(start + self.lengths[item], last), item)
        found = set()
        for t, s, i, low, high in sorted({*zip(*(x[passed].tolist() for x in (text, start, item, first, last)))}):
            most = int(self.edits[i])
            begin, end = max(low, s - most), min(high, s + int(self.lengths[i]) + most)
            edits, a, b = best_alignment(self.words[i].tolist(), words[begin:end].tolist())
            if edits <= most:
                found.add((t, self.keys[i], begin - low + a, begin - low + b, edits))
        return found


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", max_edit_share: float = MAX_EDIT_SHARE
) -> DataFrame:
    """(key, item_id, start, end, edits) for every passage of a document that a benchmark item's words reach
    with edits to at most ``max_edit_share`` of them.

    Words are compared without case and punctuation, and positions count such words, end
    exclusive. The benchmark is searched in blocks of about ITEMS_AT_ONCE items, each sent
    to all tasks. An item under SHORT_WORDS words could stand in any sentence by chance, so it
    must fill whole ones, without an edit. In scripts without blanks each character counts as
    a word. Null
    and empty texts have no passages, repeated rows each have theirs, and a row without a
    key has its passages under a null key. An empty table on either side gives no rows.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.coalesce(text, F.lit("")).alias("text")).where(F.length("text") > 0)
    blocks = items.count() // ITEMS_AT_ONCE + 1
    texts = docs.select(F.col(key).cast("string").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([(r.item, r.text) for r in rows], max_edit_share))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = index.value.matches(batch["text"].tolist())
                frame = pd.DataFrame(rows, columns=["doc", "item", "start", "end", "edits"])
                yield frame.assign(doc=batch["doc"].to_numpy()[frame["doc"].to_numpy(dtype=np.int64)])

        part = texts.mapInPandas(search, "doc string, item long, start long, end long, edits long")
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("doc").cast(docs.schema[key].dataType).alias(key), F.col("item").alias("item_id"), "start", "end", "edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with their own columns; rows without a key stay."""
    shared_dir(docs.sparkSession)
    with small_batches(docs.sparkSession):
        found = stored(benchmark_passages(docs, benchmark, key, text).select(key).distinct(), "contaminated")
    return with_ids(docs, found, key, "left_anti")


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that stands in the benchmark."""
    docs, benchmark = (spark.read.parquet(feed_path(tables_dir, t)) for t in ("documents", "benchmark"))
    return benchmark_passages(docs, benchmark)
