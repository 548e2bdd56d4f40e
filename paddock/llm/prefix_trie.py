"""The trie of shared conversation beginnings.

Conversations that begin with the same turns can share the work on them. Every
different beginning is a node; each node learns how many conversations pass through it
and what its subtree holds. Totals travel upwards in time-forward order: nodes are
sorted from the deepest level up, and a node finds its children's totals in a queue when
its turn comes. Subtrees of bounded size are such shards; the few nodes above them form
paths, which are passed over in the same way, one step for each path.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.text import join_split, stored
from paddock.operators.scan import scan_sorted

SHARD_TURNS = 100_000
QUEUE_ITEMS = 200_000
IDS_A_CHUNK = 10_000

# Two polynomial hashes over the turns' own hashes name a beginning; odd, so that no turn is lost modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class SpillingQueue:
    """A priority queue that keeps ``limit`` items in memory and the rest in sorted runs.

    The runs are nameless files of the task that uses them; nothing is left behind or shared.
    """

    def __init__(self, limit: int):
        self.limit, self.items, self.heads, self.runs = limit, [], [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            run = tempfile.TemporaryFile()
            for kept in sorted(self.items):
                pickle.dump(kept, run)
            run.seek(0)
            self.items = []
            self.runs.append(run)
            self._next(len(self.runs) - 1)

    def _next(self, at: int) -> None:
        try:
            heapq.heappush(self.heads, (pickle.load(self.runs[at]), at))
        except EOFError:
            self.runs[at].close()

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Takes out the items that begin with ``key``, which must be the smallest left."""
        while self.items and self.items[0][: len(key)] == key:
            yield heapq.heappop(self.items)
        while self.heads and self.heads[0][0][: len(key)] == key:
            item, at = heapq.heappop(self.heads)
            self._next(at)
            yield item


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    result, square = np.ones(len(exponents), np.uint64), base
    for bit in range(int(exponents.max()).bit_length() if len(exponents) else 0):
        result = np.where((exponents >> bit) & 1 == 1, result * np.uint64(square), result)
        square = square * square % 2**64
    return result


def _last_conversation(batches: Iterator[pd.DataFrame]) -> tuple | None:
    """(conversation, turns, hashes): what a partition holds of the conversation that it ends in."""
    key, turns, sums = None, 0, [0, 0]
    for b in batches:
        if not len(b):
            continue
        keys = b["conv"].to_numpy()
        if key != keys[-1]:
            key, turns, sums = int(keys[-1]), 0, [0, 0]
        own = keys == key
        at = turns + np.arange(int(own.sum()))
        for i, column in enumerate("ab"):
            parts = b[column].to_numpy()[own].view(np.uint64) * _powers(BASES[i], at)
            sums[i] = (sums[i] + int(parts.sum(dtype=np.uint64))) % 2**64
        turns += len(at)
    return None if key is None else (key, turns, sums)


def _merged(before: tuple | None, piece: tuple | None) -> tuple | None:
    if piece is None or before is None or before[0] != piece[0]:
        return piece or before
    (key, turns, sums), (_, more, added) = before, piece
    return key, turns + more, [(p + s * pow(base, turns, 2**64)) % 2**64 for p, s, base in zip(sums, added, BASES)]


def _beginnings(before: tuple | None, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each turn's depth and the names of the beginning that it ends and of the one before it."""
    key, turns, sums = before or (None, 0, [0, 0])
    for b in batches:
        if not len(b):
            continue
        keys = b["conv"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        length = np.diff(np.append(first, len(keys)))
        goes_on = key == keys[0]
        start = np.zeros(len(first), np.int64)
        start[0] = turns if goes_on else 0
        at = np.arange(len(keys)) - np.repeat(first - start, length)
        out = {"conv": keys, "depth": at + 1, "size": b["size"], "rest": b["turns"].to_numpy() - at - 1}
        for i, column in enumerate("ab"):
            parts = b[column].to_numpy().view(np.uint64) * _powers(BASES[i], at)
            running = np.cumsum(parts, dtype=np.uint64)
            earlier = (running - parts)[first]  # sums of the conversations before; to be taken off
            if goes_on:
                earlier[:1] -= np.uint64(sums[i])
            named = running - np.repeat(earlier, length)
            out[column], out[f"up_{column}"] = named.view(np.int64), (named - parts).view(np.int64)
            sums = [*sums[:i], int(named[-1]), *sums[i + 1 :]]
        key, turns = int(keys[-1]), int(at[-1]) + 1
        yield pd.DataFrame(out)


def _pass_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Subtree totals of nodes that come sorted from the deepest level up.

    A node without a parent here (``up_depth`` null) passes nothing on.
    """
    queue = SpillingQueue(QUEUE_ITEMS)
    for b in batches:
        totals = []
        for depth, a, c, up_depth, up_a, up_c, leaves, saved in zip(
            *(b[n].to_numpy() for n in ("depth", "a", "b", "up_depth", "up_a", "up_b", "leaves", "saved"))
        ):
            children, leaves, saved = 0, int(leaves), int(saved)
            for *_, child_leaves, child_saved in queue.pop_equal((-int(depth), int(a), int(c))):
                children, leaves, saved = children + 1, leaves + child_leaves, saved + child_saved
            leaves = leaves or 1
            totals.append((children, leaves, saved))
            if up_depth >= 0:
                queue.push((-int(up_depth), int(up_a), int(up_c), leaves, saved))
        if totals:
            links = b[["a", "b", "up_depth", "up_a", "up_b"]].reset_index(drop=True)
            yield pd.concat([links, pd.DataFrame(totals, columns=["children", "leaves", "saved"])], axis=1)


PASSED = "a long, b long, up_depth long, up_a long, up_b long, children long, leaves long, saved long"


def _passed_up(nodes: DataFrame) -> DataFrame:
    """``_pass_up`` over each partition, sorted for it by Spark."""
    return nodes.sortWithinPartitions(F.desc("depth"), "a", "b").mapInPandas(_pass_up, PASSED)


def _id_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of the conversations that end at a node, joined in chunks of bounded length."""
    for b in batches:
        chunks = []
        for (a, c), rows in groupby(zip(b["a"].tolist(), b["b"].tolist(), b["conv"].tolist()), key=itemgetter(0, 1)):
            while ids := [row[2] for row in islice(rows, IDS_A_CHUNK)]:
                chunks.append((a, c, ids[0], ",".join(map(str, ids))))
        yield pd.DataFrame(chunks, columns=["a", "b", "first", "ids"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, None
    for b in batches:
        done = []
        for a, c, ids in zip(b["a"], b["b"], b["ids"]):
            if node != (a, c):
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, c), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _turn_rows(turns: DataFrame) -> DataFrame:
    """One row for every turn of every conversation: the node that it reaches and how many turns follow."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b")]
    hashed = stored(turns.select("conv", "turn", *hashes, F.octet_length(text).alias("size")), "turn_hashes")
    lengths = stored(hashed.groupBy("conv").agg(F.count("*").alias("turns")), "conversation_lengths")
    total = lengths.agg(F.sum("turns")).first()[0] or 0
    schema = "conv long, depth long, size long, rest long, a long, up_a long, b long, up_b long"
    return scan_sorted(join_split(hashed, lengths, ["conv"], "turns", total), ["conv", "turn", "a", "b"], _last_conversation, _merged, _beginnings, schema)


def _lower_totals(rows: DataFrame, lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Totals of all nodes in subtrees of at most a shard's size; each such subtree is passed over by one task."""
    above = upper.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    # Below the last upper node on its way, a conversation enters its shard.
    entered = rows.where("depth > 0").join(above, ["up_a", "up_b"]).groupBy("conv").agg(F.max_by(F.struct("a", "b"), "depth").alias("shard"))
    sharded = lower.join(entered, "conv", "left")
    top = F.coalesce(F.struct("a", "b") == F.col("shard"), F.col("depth") == 0)
    up_depth = F.when(top, -1).otherwise(F.col("depth") - 1).alias("up_depth")
    nodes = sharded.select("shard", "depth", "a", "b", up_depth, "up_a", "up_b", F.lit(0).alias("leaves"), "saved")
    return stored(_passed_up(nodes.repartition("shard")), "lower_totals")


def _upper_totals(upper: DataFrame, lower: DataFrame, shard: int) -> DataFrame:
    """Totals of the nodes above the shards.

    Each such node has over ``shard`` turns below it. Nodes of one conversation whose number
    of turns below falls into the same multiple of ``shard`` form a path: a second branch
    with as many turns would lift the number above it to the next multiple. So further
    paths begin only where one ends.
    """
    sums = [F.count("*").alias("children"), F.sum("leaves").alias("leaves"), F.sum("below").alias("below")]
    hanging = lower.where("up_depth < 0").withColumnRenamed("saved", "below").groupBy("up_a", "up_b").agg(*sums)
    inner = upper.where("depth > 0").groupBy("up_a", "up_b").agg(F.count("*").alias("more"))
    fed = upper
    for found in (hanging, inner):
        fed = fed.join(found.withColumnsRenamed({"up_a": "a", "up_b": "b"}), ["a", "b"], "left")
    fed = fed.fillna(0, ["children", "leaves", "below", "more"])
    part = F.floor(F.col("below_turns") / shard).alias("part")
    fed = stored(fed.select("conv", part, "depth", "a", "b", "up_a", "up_b", (F.col("children") + F.col("more")).alias("children"), "leaves", (F.col("saved") + F.col("below")).alias("saved")), "upper_nodes")
    paths = fed.groupBy("conv", "part").agg(F.min_by(F.struct("depth", "up_a", "up_b"), "depth").alias("first"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    tops = paths.select(F.col("conv").alias("up_conv"), F.col("part").alias("up_part"), F.col("first.depth").alias("up_depth"))
    parents = fed.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("up_conv"), F.col("part").alias("up_part")).join(tops, ["up_conv", "up_part"])
    linked = paths.select("conv", "part", "first.*", "leaves", "saved").join(parents, ["up_a", "up_b"], "left")
    steps = linked.select(
        "depth", F.col("conv").alias("a"), F.col("part").alias("b"), F.coalesce("up_depth", F.lit(-1)).alias("up_depth"),
        F.coalesce("up_conv", F.lit(0)).alias("up_a"), F.coalesce("up_part", F.lit(0)).alias("up_b"), "leaves", "saved",
    )
    # One row for each path, and every path stands for ``shard`` turns or more: few enough for one task.
    whole = _passed_up(steps.coalesce(1))
    ends = whole.select(F.col("a").alias("conv"), F.col("b").alias("part"), F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved"))
    before = Window.partitionBy("conv", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    above = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"above_{c}") for c in ("leaves", "saved")]
    found = fed.select("conv", "part", "a", "b", "up_a", "up_b", "children", *above).join(ends, ["conv", "part"])
    return found.select("a", "b", "children", (F.col("all_leaves") - F.col("above_leaves")).alias("leaves"), (F.col("all_saved") - F.col("above_saved")).alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest conversation that begins so), depth (its number of turns; 0 is
    the root), parent_conv_id (that of the beginning one turn shorter; null for the root),
    n_convs, n_children, n_leaves (beginnings in its subtree that nothing continues),
    saved_bytes (text that need not be processed again in its subtree: every node's last text
    for each conversation but one) and ends_sha256 (digest of the ids of the conversations that
    end here, ascending, joined by commas).

    Turns are ordered by ``turn``, null first; turns with equal numbers stand in a fixed order.
    Null roles and texts count as empty. Rows without a conversation are left out.
    ``conversations`` (conv_id) adds conversations that may have no turn. Without any
    conversation there is no root and no row.
    """
    named = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv"), "turn", "role", "text")
    walked = stored(_turn_rows(named), "turn_nodes")
    ids = walked.select("conv", (F.col("depth") + F.col("rest")).alias("rest"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv"), F.lit(0).cast("long").alias("rest")))
    none = {c: F.lit(0).cast("long") for c in ("depth", "size", "a", "up_a", "b", "up_b")}
    roots = ids.groupBy("conv").agg(F.max("rest").alias("rest")).withColumns(none)
    rows = stored(walked.unionByName(roots), "nodes_of_conversations")
    saved = ((F.count("*") - 1) * F.max("size")).alias("saved")
    sums = [F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.sum("rest").alias("below_turns"), saved]
    nodes = stored(rows.groupBy("depth", "a", "b", "up_a", "up_b").agg(*sums), "trie_nodes")
    upper, lower = nodes.where(F.col("below_turns") > shard_turns), nodes.where(F.col("below_turns") <= shard_turns)
    below = _lower_totals(rows, lower, upper)
    totals = below.select("a", "b", "children", "leaves", "saved").unionByName(_upper_totals(upper, below, shard_turns))
    ending = rows.where("rest = 0").select("a", "b", "conv")
    chunks = ending.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv").mapInPandas(_id_chunks, "a long, b long, first long, ids string")
    digests = chunks.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(_digests, "a long, b long, ends_sha256 string")
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), (F.col("depth") + 1).alias("depth"), F.col("conv").alias("parent_conv_id"))
    found = nodes.drop("saved").join(totals, ["a", "b"]).join(digests, ["a", "b"], "left").join(parents, ["up_a", "up_b", "depth"], "left")
    return found.select(
        F.col("conv").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
