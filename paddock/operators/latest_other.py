"""As-of matching: for every row, the last earlier row of somebody else."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from paddock.operators.scan import scan_sorted


class _Latest:
    """The two latest rows (time, who, item) of different owners in a group, seen in order of time.

    Rows of one moment are not earlier than each other, so they wait until the next moment.
    """

    def __init__(self, group: int | None = None):
        self.group, self.moment, self.best, self.waiting = group, None, [], []

    def move_to(self, group: int, moment: int) -> None:
        if group != self.group:
            self.__init__(group)
        elif moment != self.moment:
            self.settle()
        self.moment = moment

    def settle(self) -> None:
        if self.waiting:
            self.best = (self.waiting + [b for b in self.best if all(b[1] != w[1] for w in self.waiting)])[:2]
            self.waiting = []

    def add(self, who: int, item: int) -> None:
        """Of rows of one moment the smaller owner counts first, then the larger item."""
        items = {w: i for _, w, i in self.waiting}
        items[who] = max(item, items.get(who, item))
        self.waiting = [(self.moment, w, items[w]) for w in sorted(items)[:2]]


def _look_back(state: _Latest, rows: np.ndarray) -> tuple[_Latest, np.ndarray, np.ndarray]:
    """The state after a batch, and for each of its rows the other's (time, who, item) and whether there is one.

    ``rows`` has the columns group, time, who and item. Sorted so that the row that counts
    first stands last in its moment, the last row before a moment is the answer or, if it has
    the same owner, the one before its owner's run of rows.
    """
    known = [(state.group, *r) for r in (*state.best, *state.waiting)]
    both = np.concatenate([np.array(known, np.int64).reshape(-1, 4), rows])
    order = np.lexsort((both[:, 3], -both[:, 2], both[:, 1], both[:, 0]))
    g, t, w, _ = both[order].T
    at = np.arange(len(g))

    def first(new: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(np.concatenate([[True], new]), at, 0))

    new_group = g[1:] != g[:-1]
    begin, moment, run = first(new_group), first(new_group | (t[1:] != t[:-1])), first(new_group | (w[1:] != w[:-1]))
    last = moment - 1
    second = run[last] - 1
    found = np.where((last >= begin) & (w[last] == w), second, last)
    place = np.empty_like(at)
    place[order] = at
    mine = place[len(known) :]
    after = _Latest()
    for i in [i for i in (second[-1], last[-1]) if last[-1] >= begin[-1] and i >= begin[-1]] + list(range(moment[-1], len(g))):
        after.move_to(int(g[i]), int(t[i]))
        after.add(int(w[i]), int(both[order[i], 3]))
    return after, both[order[found[mine]], 1:], found[mine] >= begin[mine]


def latest_other(rows: DataFrame, group: str, time: str, who: str, item: str) -> DataFrame:
    """Every row with the last strictly earlier row of its group that has another ``who``.

    The four columns hold whole numbers and no nulls. Adds other_time, other_who and
    other_item, null where nobody else came before. At equal times the smaller ``who``
    counts, then the larger ``item``. Rows are dealt out by (group, time) and what came
    before is handed from one partition to the next, so a group can be of any size.
    """

    columns = [group, time, who, item]

    def summary(batches: Iterator[pd.DataFrame]) -> _Latest:
        state = _Latest()
        for b in batches:
            if len(b):
                state, _, _ = _look_back(state, b[columns].to_numpy(np.int64))
        state.settle()
        return state

    def merge(before: _Latest | None, piece: _Latest) -> _Latest:
        if piece.group is None:
            return before or piece
        if before and before.group == piece.group:
            piece.best = (piece.best + [b for b in before.best if all(b[1] != p[1] for p in piece.best)])[:2]
        return piece

    def walk(before: _Latest | None, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = before or _Latest()
        for b in batches:
            if len(b):
                state, found, there = _look_back(state, b[columns].to_numpy(np.int64))
                others = {f"other_{c}": pd.arrays.IntegerArray(found[:, i].copy(), ~there) for i, c in enumerate(("time", "who", "item"))}
                yield b.assign(**others)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return scan_sorted(rows, [group, time], summary, merge, walk, f"{kinds}, other_time long, other_who long, other_item long")
