"""Passages that stand in an earlier document.

Documents are parsed against the corpus itself. Each is cut into blocks where its
own words say so, so that a passage is cut the same way wherever it stands, and an
index keeps the first document of every different block. A block that has an earlier
document is a copied factor as a whole. Where a passage begins or ends inside a block,
the block differs although part of it is copied; only there are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import packed_text, small_batches, stored, unpack, utf8
from paddock.session import feed_path, shared_dir

WINDOW = 50
ANCHOR = 12  # words of an anchor; every window has one, the smallest by hash

BASE = 0x9E3779B97F4A7C15  # an odd number, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the word runs [start, end), equal for equal runs wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words))[:-1], dtype=np.uint64)])
    mixed = (sums[ends] - sums[starts]) * _powers(INVERSE, len(words))[starts] + (ends - starts).astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def blocks(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, block, first, last) hashes and window starts of the blocks of a text.

    A block is a run of neighbouring windows with the same anchor. Any window that
    stands in two texts has the same anchor in both.
    """
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    at = np.arange(len(words) - ANCHOR + 1)
    anchors = run_hashes(words, at, at + ANCHOR)
    smallest = sliding_window_view(anchors, window - ANCHOR + 1).argmin(axis=1) + at[: len(words) - window + 1]
    cuts = np.flatnonzero(np.diff(smallest))
    first, last = np.append(0, cuts + 1), np.append(cuts, len(smallest) - 1)
    return anchors[smallest[first]].view(np.int64), run_hashes(words, first, last + window).view(np.int64), first, last


def _block_rows(window: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            found = [blocks(word_hashes(t), window) for t in docs["text"]]
            if not found:
                continue
            counts = [len(f[0]) for f in found]
            columns = dict(zip(("anchor", "block", "first", "last"), map(np.concatenate, zip(*found))))
            yield pd.DataFrame({"doc": np.repeat(docs["doc"].to_numpy(), counts), "text_hash": np.repeat(docs["text_hash"].to_numpy(), counts), **columns})

    return each


def _window_rows(window: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for doc, text, wanted in zip(docs["doc"], docs["text"], docs["wanted"]):
                words = word_hashes(unpack(text))
                spans = [(w["anchor"], w["block"], w["first"], w["last"] + 1) for w in wanted]
                sizes = [stop - start for _, _, start, stop in spans]
                starts = np.concatenate([np.arange(start, stop) for _, _, start, stop in spans])
                yield pd.DataFrame(
                    {
                        "doc": doc,
                        "anchor": np.repeat([s[0] for s in spans], sizes),
                        "block": np.repeat([s[1] for s in spans], sizes),
                        "offset": np.concatenate([np.arange(n) for n in sizes]),
                        "run": run_hashes(words, starts, starts + window).view(np.int64),
                    }
                )

    return each


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Texts without the words of their spans, and the spans joined where they touch."""
    rows = []
    for text, a, b in zip(texts, starts, ends):
        words = unpack(text).split()
        change = np.zeros(len(words) + 1, np.int64)
        if a is not None and len(a):
            np.add.at(change, a, 1)
            np.add.at(change, b, -1)
        gone = np.cumsum(change[:-1]) > 0 if words else np.zeros(0, bool)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        spans = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
        kept = words if not spans else [words[i] for i in np.flatnonzero(~gone)]
        rows.append((b" ".join(kept).decode("utf-8", "replace"), len(words), int(gone.sum()), spans))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed", "spans"])


def copied_spans(docs: DataFrame, packed: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, text_hash, starts, ends): word spans of ``docs`` (doc, text_hash, text) that earlier documents hold.

    ``packed`` has the same rows with their texts compressed.
    """
    kind = "doc long, text_hash int, anchor long, block long, first int, last int"
    found = stored(docs.where(F.col("doc").isNotNull()).mapInPandas(_block_rows(window), kind), "blocks")
    # Most anchors stand in one document only, and so do all windows around them.
    repeated = found.groupBy("anchor").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    shared = stored(found.join(repeated.select("anchor"), "anchor"), "shared_blocks")
    place = F.struct("doc", "text_hash", "first", "last")
    index = shared.groupBy("anchor", "block").agg(F.min(place).alias("origin"), F.max("doc").alias("latest")).checkpoint()
    # Blocks that share an anchor but differ may still share windows.
    differing = index.groupBy("anchor").agg(F.min("origin.doc").alias("least"), F.max("origin.doc").alias("most")).where("least < most")
    wanted = (
        index.join(differing.select("anchor"), "anchor")
        .groupBy(F.col("origin.doc").alias("doc"), F.col("origin.text_hash").alias("text_hash"))
        .agg(F.collect_list(F.struct("anchor", "block", "origin.first", "origin.last")).alias("wanted"))
    )
    kind = "doc long, anchor long, block long, offset int, run long"
    windows = stored(packed.join(wanted, ["doc", "text_hash"]).select("doc", "text", "wanted").mapInPandas(_window_rows(window), kind), "windows")
    earliest = windows.groupBy("anchor", "run").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest < latest")
    partly = (
        windows.join(earliest, ["anchor", "run"])
        .where("earliest < doc")
        .groupBy("anchor", "block")
        .agg(F.collect_set("offset").alias("offsets"))
    )
    copied = (
        index.select("anchor", "block", F.col("origin.doc").alias("origin"), "latest")
        .join(partly, ["anchor", "block"], "left")
        .where((F.col("latest") > F.col("origin")) | F.col("offsets").isNotNull())
        .join(shared, ["anchor", "block"])
        .where((F.col("doc") > F.col("origin")) | F.col("offsets").isNotNull())
    )
    whole = F.array(F.struct(F.col("first").alias("start"), (F.col("last") + window).alias("end")))
    parts = F.transform("offsets", lambda o: F.struct((F.col("first") + o).alias("start"), (F.col("first") + o + window).alias("end")))
    spans = copied.select("doc", "text_hash", F.explode(F.when(F.col("doc") > F.col("origin"), whole).otherwise(parts)).alias("span"))
    listed = spans.groupBy("doc", "text_hash").agg(F.collect_list("span").alias("spans"))
    return listed.select("doc", "text_hash", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))


def drop_copied_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: key, text (kept words joined by one space), n_words, n_removed and spans.

    A word goes if a run of ``window`` words around it also stands in a document with a
    smaller key; runs are looked up in the texts as given. Spans are word positions, end
    exclusive. Null texts count as empty; texts shorter than a window stay whole; rows that
    repeat a key never remove each other's words; a row without a key is left whole and
    removes nothing elsewhere. An empty table gives no rows.
    """
    if window <= ANCHOR:
        raise ValueError(f"a window must have more than {ANCHOR} words")
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.hash(text).alias("text_hash"), utf8(F.col(text)).alias("text"))
    packed = rows.withColumn("text", packed_text(F.col("text")))
    with small_batches(docs.sparkSession):
        spans = copied_spans(rows, packed, window)
    kind = "text string, n_words long, n_removed long, spans array<struct<start:int,end:int>>"
    kept = F.pandas_udf(_without, kind)("text", "starts", "ends")
    return packed.join(spans, ["doc", "text_hash"], "left").select(F.col("doc").alias(key), kept.alias("kept")).select(key, "kept.*")


def run_documents_without_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and a digest of the text that is left without copied passages."""
    kept = drop_copied_passages(spark.read.parquet(feed_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
