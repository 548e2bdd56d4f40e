"""Byte strings that stand more than once, found by sorting text positions.

A string of ``length`` bytes is repeated if the suffixes of two positions agree that far.
Positions are ranked by longer and longer strings, as in prefix doubling: a rank is a
number that equal strings share, and a position leaves as soon as its rank is its own or
its string is long enough. Two things keep the sorted rows few:

* The first ranking covers sampled positions only. The smallest hash among a window's
  short strings marks the same place in every copy of the window, so copies meet there.
* Next, positions with the same mark move together. A group of neighbouring starts is ranked
  by the string that all their windows share; it leaves if that is unique, and is settled if
  the string that covers them all is repeated. The others are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import join_split, packed_text, small_batches, stored, unpack, utf8
from paddock.session import feed_path

LENGTH = 400
MARK = 64  # bytes of a mark; every window holds one
GROUP = 16  # starts that are ranked together at first
PIECE = 1 << 20  # windows of a text that are looked at together

BASE = 0x9E3779B97F4A7C15  # an odd number, so that it has an inverse modulo 2**64
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class RunNames:
    """64-bit names of the runs [start, end) of a text, equal for equal runs wherever they stand."""

    def __init__(self, text: np.ndarray):
        bits = 14 if len(text) < 1 << 14 else max(21, len(text).bit_length())  # few sizes, so that their tables are kept
        self.inverse = _powers(pow(BASE, -1, 1 << 64), bits)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTES[text] * _powers(BASE, bits)[: len(text)], dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def _marked(text: np.ndarray, length: int, mark: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with the same mark: its name and place, and the first and last window start.

    ``run`` names the bytes that the windows cover, ``copies`` counts equal runs that follow
    each other (as in "abababab") and ``end`` is the last start of the last of them.
    """
    names = RunNames(text)
    at = np.arange(len(text) - mark + 1)
    marks = names(at, at + mark)
    # The place stands in the low bits, so that the leftmost of equal marks is the smallest.
    least, width, wanted = (marks >> np.uint64(22) << np.uint64(22)) | at.astype(np.uint64), 1, length - mark + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(place))
    first, last = np.append(0, cuts + 1), np.append(cuts, len(place) - 1)
    mark_name, run = marks[place[first]], names(first, last + length)
    new = np.flatnonzero(np.concatenate([[True], (mark_name[1:] != mark_name[:-1]) | (run[1:] != run[:-1])]))
    copies = np.diff(np.append(new, len(first)))
    return {
        "mark": mark_name[new].view(np.int64),
        "run": run[new].view(np.int64),
        "at": place[first][new],
        "first": first[new],
        "last": last[new],
        "end": last[new + copies - 1],
        "copies": copies,
    }


def _mark_rows(length: int, mark: int):
    piece = PIECE

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            found, counts = [], []
            for text in docs["text"]:
                text = np.frombuffer(text, np.uint8)
                counts.append(0)
                for start in range(0, len(text) - length + 1, piece):
                    rows = _marked(text[start : start + piece + length - 1], length, mark)
                    for c in ("at", "first", "last", "end"):
                        rows[c] = rows[c] + start
                    found.append(rows)
                    counts[-1] += len(rows["at"])
            if found:
                columns = {c: np.concatenate([f[c] for f in found]) for c in found[0]}
                yield pd.DataFrame({c: np.repeat(docs[c].to_numpy(), counts) for c in ("doc", "text_hash")} | columns)

    return each


def _run_texts(length: int):
    """The bytes that wanted runs cover, cut out of their texts."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            rows = []
            for text, wanted in zip(docs["text"], docs["wanted"]):
                text = unpack(text)
                for w in wanted:
                    at, first, last = w["at"], w["first"], w["last"]
                    rows.append((w["mark"], w["run"], w["open"], at - first, at - last, text[first : last + length]))
            yield pd.DataFrame(rows, columns=["mark", "run", "open", "most", "least", "text"])

    return each


def _ranks(length: int, group: int, chosen: bool):
    """Names of the strings that groups of window starts share (``rank``) and that cover them all (``whole``).

    A start is given by its distance before the mark, which is the same in every copy;
    group g holds the distances from g * group on. ``whole`` is null where the run has only
    some of them. With ``chosen``, only the starts of the groups of GROUP in ``groups`` are named.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in batches:
            if not len(runs):
                continue
            names = RunNames(np.frombuffer(b"".join(runs["text"]), np.uint8))
            begin = np.concatenate([[0], np.cumsum(runs["text"].map(len).to_numpy())[:-1]])
            least, most = runs["least"].to_numpy(), runs["most"].to_numpy()
            if chosen:
                number = runs["groups"].map(len).to_numpy()
                row = np.repeat(np.arange(len(runs)), number * GROUP)
                g = (np.concatenate(runs["groups"].to_list())[:, None] * GROUP + np.arange(GROUP)).ravel()
                inside = (g >= least[row]) & (g <= most[row])
                row, g = row[inside], g[inside]
            else:
                number = most // group - least // group + 1
                row = np.repeat(np.arange(len(runs)), number)
                g = np.arange(len(row)) - np.repeat(np.cumsum(number) - number - least // group, number)
            near, far = g * group, g * group + group - 1
            mark = begin[row] + most[row]
            full = (near >= least[row]) & (far <= most[row])
            whole = names(np.where(full, mark - far, 0), np.where(full, mark - near + length, 0))
            yield pd.DataFrame(
                {
                    "mark": runs["mark"].to_numpy()[row],
                    "run": runs["run"].to_numpy()[row],
                    "open": runs["open"].to_numpy()[row],
                    "g": g,
                    "rank": (names(mark - near, mark - far + length) + g.astype(np.uint64)).view(np.int64),
                    "whole": pd.Series((whole + g.astype(np.uint64)).view(np.int64), dtype="Int64").where(full),
                }
            )

    return each


RANKED = "mark long, run long, open boolean, g int, rank long, whole long"


def _repeated(ranked: DataFrame, rank: str) -> DataFrame:
    """Rows whose rank other runs share, where that can still settle an open one."""
    known = ranked.where(F.col(rank).isNotNull())
    shared = known.groupBy("mark", rank).agg(F.count("*").alias("met"), F.bool_or("open").alias("wanted")).where("met > 1 AND wanted")
    return join_split(known, shared.drop("wanted"), ["mark", rank], "met", ranked.count())


def _partly_repeated(runs: DataFrame, length: int) -> DataFrame:
    """(mark, run, least, most): distances of the first and last repeated window of runs that are not repeated whole."""
    grouped = stored(runs.mapInPandas(_ranks(length, GROUP, False), RANKED), "group_ranks")
    alive = stored(_repeated(grouped, "rank").select("mark", "run", "open", "g"), "repeated_groups")
    settled = stored(_repeated(grouped, "whole").where("open").select("mark", "run", "g"), "settled_groups")
    # Settled groups stay in the last ranking as partners, but only where another start is still open.
    unsettled = alive.where("open").join(settled, ["mark", "run", "g"], "left_anti").select("mark", "g").distinct()
    chosen = alive.join(unsettled, ["mark", "g"], "left_semi").groupBy("mark", "run").agg(F.collect_list("g").alias("groups"))
    single = stored(runs.join(chosen, ["mark", "run"]).mapInPandas(_ranks(length, 1, True), RANKED), "start_ranks")
    found = _repeated(single, "rank").where("open").select("mark", "run", F.col("g").alias("least"), F.col("g").alias("most"))
    whole = settled.select("mark", "run", (F.col("g") * GROUP).alias("least"), (F.col("g") * GROUP + GROUP - 1).alias("most"))
    return found.unionByName(whole).groupBy("mark", "run").agg(F.min("least").alias("least"), F.max("most").alias("most"))


def repeated_spans(docs: DataFrame, packed: DataFrame, length: int = LENGTH, mark: int = MARK) -> DataFrame:
    """(doc, text_hash, starts, ends): byte spans of ``docs`` (doc, text_hash, text) that are covered by repeated strings."""
    kind = "doc long, text_hash long, mark long, run long, at int, first int, last int, end int, copies int"
    found = stored(docs.mapInPandas(_mark_rows(length, mark), kind), "marks")
    marks = found.groupBy("mark").agg(F.count("*").alias("met"), F.sum("copies").alias("copies")).where("copies > 1")
    shared = stored(join_split(found, stored(marks.select("mark", "met"), "repeated_marks"), ["mark"], "met", found.count()), "shared_marks")
    place = F.struct("doc", "text_hash", "at", "first", "last")
    sums = [F.count("*").alias("met"), F.sum("copies").alias("copies"), F.min(place).alias("place")]
    runs = stored(shared.groupBy("mark", "run").agg(*sums), "runs")
    # Runs that differ may still share windows; at least one of them must be open.
    several = runs.groupBy("mark").agg(F.count("*").alias("met"), F.min("copies").alias("fewest")).where("met > 1 AND fewest = 1")
    compared = join_split(runs.drop("met"), stored(several.select("mark", "met"), "compared_marks"), ["mark"], "met", runs.count())
    is_open = (F.col("copies") == 1).alias("open")
    wanted = compared.groupBy("place.doc", "place.text_hash").agg(F.collect_list(F.struct("mark", "run", is_open, "place.at", "place.first", "place.last")).alias("wanted"))
    kind = "mark long, run long, open boolean, most int, least int, text binary"
    texts = stored(packed.join(wanted, ["doc", "text_hash"]).select("text", "wanted").mapInPandas(_run_texts(length), kind), "run_texts")
    partly = _partly_repeated(texts, length).join(runs.select("mark", "run", "place"), ["mark", "run"])
    at = F.col("place.at")
    parts = partly.select("place.doc", "place.text_hash", (at - F.col("most")).alias("start"), (at - F.col("least") + length).alias("end"))
    copied = join_split(shared.drop("met", "copies"), runs.where("copies > 1").select("mark", "run", "met"), ["mark", "run"], "met", shared.count())
    spans = parts.unionByName(copied.select("doc", "text_hash", F.col("first").alias("start"), (F.col("end") + length).alias("end")))
    listed = spans.distinct().groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return listed.select("doc", "text_hash", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Texts without the bytes of their spans, and the spans joined where they touch."""
    rows = []
    for text, a, b in zip(texts, starts, ends):
        text, spans = unpack(text), []
        if a is not None:
            for start, end in sorted(zip(a.tolist(), b.tolist())):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
        kept = b"".join(text[i:j] for i, j in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)]))
        rows.append((kept, len(text), len(text) - len(kept), spans))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "spans"])


def drop_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, mark: int = MARK) -> DataFrame:
    """One row per document: key, kept (the bytes left), n_bytes, n_removed and spans.

    A byte goes if a string of ``length`` UTF-8 bytes that covers it also starts anywhere
    else, in the same document or another; strings never cross documents and are looked up in
    the texts as given. Every copy loses such bytes, the first one too. A cut can fall into
    a character, so ``kept`` is binary. Spans are byte positions, end exclusive. Null texts
    count as empty; shorter texts stay whole; repeated rows and rows without a key are
    documents like any other. An empty table gives no rows.
    """
    if not 0 < mark <= length - GROUP:
        raise ValueError(f"a mark must be at least {GROUP} bytes shorter than the string")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("doc"), F.xxhash64(text).alias("text_hash"), utf8(F.col(text)).alias("text"))
    packed = rows.withColumn("text", packed_text(F.col("text")))
    with small_batches(docs.sparkSession):
        spans = stored(repeated_spans(rows.drop("key"), packed.drop("key"), length, mark), "repeated_spans")
    kind = "kept binary, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>"
    kept = F.pandas_udf(_without, kind)("text", "starts", "ends")
    return packed.join(spans, ["doc", "text_hash"], "left").select(F.col("key").alias(key), kept.alias("found")).select(key, "found.*")


def run_documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte counts and a digest of what is left without repeated strings."""
    kept = drop_repeated_bytes(spark.read.parquet(feed_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
