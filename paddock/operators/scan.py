"""A running state over sorted rows that passes from one partition to the next."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from paddock.session import shared_dir

Batches = Iterator[pd.DataFrame]


def scan_sorted(
    rows: DataFrame,
    order: list[str | Column],
    summary: Callable[[Batches], Any],
    merge: Callable[[Any, Any], Any],
    walk: Callable[[Any, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Walk the rows in ``order``, as one task would, with the work of one key spread over many tasks.

    Rows are dealt to partitions by range, so a key with very many rows is cut into pieces.
    ``summary`` gives what later rows need to know of a partition, ``merge`` adds one
    partition's summary to that of all before it (None for the first), and ``walk`` turns a
    partition's batches into output rows, given the summary of all rows before. Only one
    summary for each partition reaches the driver; it must not grow with the rows.
    """
    shared_dir(rows.sparkSession)
    pieces = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def ends(batches: Batches) -> Batches:
        yield pd.DataFrame({"piece": [TaskContext.get().partitionId()], "state": [pickle.dumps(summary(batches))]})

    states = {r.piece: pickle.loads(r.state) for r in pieces.mapInPandas(ends, "piece int, state binary").collect()}
    before, starts = None, {}
    for piece in sorted(states):
        starts[piece] = before
        before = merge(before, states[piece])

    def each(batches: Batches) -> Batches:
        yield from walk(starts.get(TaskContext.get().partitionId()), batches)

    return pieces.mapInPandas(each, schema)
