"""Stretches of text that repeat the same words over and over, found and collapsed.

A *run* is a stretch of consecutive words with smallest period q (words q apart are
equal) that is at least ``least`` words and two periods long and cannot be extended.

Recursive frequency splitting leaves little text to search.  A word of a run occurs
in it at least twice, so a word that occurs once in its segment belongs to no run and
splits the segment.  The parts are split again, as a word may now be alone in its part,
until nothing changes or a part is too short.  Only the surviving segments are compared
with themselves at every lag.

Lags are compared in groups that double.  A run of period q repeats q words or more, so
for q in [2b, 4b) it holds a repeated block of b words at a multiple of b; comparing only
those blocks takes two comparisons a word for each group, whatever the lags.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that are searched together; a longer text is searched alone.
TOGETHER = 500_000
#: Lags below this are compared word by word.
SHORT = 16

RUN = "struct<start: long, length: long, period: long>"


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions of some segments, with the start and the end of the segment of each."""
    sizes = ends - starts
    first = np.repeat(starts, sizes)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return first + inside, first, np.repeat(ends, sizes)


def surviving_segments(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Split segments at words that occur only once in them, again and again."""
    at, low, high = _spread(starts, ends)
    order = np.lexsort((at, words[at], low))
    ranked, first = at[order], low[order]
    same = (words[ranked[1:]] == words[ranked[:-1]]) & (first[1:] == first[:-1])
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[ranked[1:][same]] = ranked[:-1][same]
    after[ranked[:-1][same]] = ranked[1:][same]
    settled = [(starts[:0], ends[:0])]
    while len(starts):
        at, low, high = _spread(starts, ends)
        alone = (before[at] < low) & (after[at] >= high)
        changed = np.zeros(len(words), dtype=bool)
        changed[low[alone]] = True
        stable = ~changed[starts]
        settled.append((starts[stable], ends[stable]))
        open_ = changed[low] & ~alone
        at, low = at[open_], low[open_]
        apart = (np.diff(at) != 1) | (np.diff(low) != 0)
        starts, ends = at[np.append(True, apart)[: len(at)]], at[np.append(apart, True)[: len(at)]] + 1
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
    starts, ends = map(np.concatenate, zip(*settled))
    order = np.argsort(starts)
    return starts[order], ends[order]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Segments:
    """Segments laid end to end, with a hash of the 1, 2, 4, ... words from each position.

    The number of its segment is part of each word, so nothing is equal across segments.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.at, first, end = _spread(starts, ends)
        self.size = end - first
        self.words = words[self.at] + first * (words.max(initial=0) + 1)
        self.hashes = [_mixed(self.words.astype(np.uint64) + np.uint64(1))]

    def keep(self, least: int) -> None:
        """Leave out segments of fewer words."""
        long = self.size >= least
        if not long.all():
            self.at, self.size, self.words = self.at[long], self.size[long], self.words[long]
            self.hashes = [h[long] for h in self.hashes]

    def double(self) -> None:
        last = self.hashes[-1]
        ahead = np.zeros_like(last)
        width = 1 << (len(self.hashes) - 1)
        ahead[: max(len(last) - width, 0)] = last[width:]
        self.hashes.append(_mixed(last * np.uint64(0x9E3779B97F4A7C15) + ahead))

    def extend(self, at: np.ndarray, lag: np.ndarray, levels: int, back: bool) -> np.ndarray:
        """Move each position on while words ``lag`` apart are equal, by less than 2 ** levels."""
        for level in reversed(range(levels)):
            width = 1 << level
            start = at - width if back else at
            fits = (start >= 0) & (start + lag + width <= len(self.words))
            hashes = self.hashes[level]
            safe = np.where(fits, start, 0)
            same = fits & (hashes[safe] == hashes[np.minimum(safe + lag, len(hashes) - 1)])
            at = np.where(same, start if back else at + width, at)
        return at


def _short_lags(text: _Segments, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    for lag in range(1, min(SHORT, len(text.words))):
        same = np.zeros(len(text.words) - lag + 2, dtype=np.int8)
        same[1:-1] = text.words[lag:] == text.words[:-lag]
        turns = np.flatnonzero(np.diff(same))
        start, matched = turns[::2], turns[1::2] - turns[::2]
        found = matched >= max(least - lag, lag)
        yield text.at[start[found]], matched[found] + lag, np.full(found.sum(), lag)


def _long_lags(text: _Segments, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    block = SHORT // 2
    for _ in range(block.bit_length() - 1):
        text.double()
    while True:
        text.keep(4 * block)
        if not len(text.words):
            return
        hashes = np.concatenate((text.hashes[-1], np.zeros(4 * block, dtype=np.uint64)))
        firsts = hashes[: len(text.words) : block]
        later = sliding_window_view(hashes[2 * block :], 2 * block)[::block][: len(firsts)]
        same = np.zeros((2 * block, len(firsts) + 2), dtype=np.int8)
        same[:, 1:-1] = (later == firsts[:, None]).T
        lag, turn = np.nonzero(np.diff(same, axis=1))
        lag, start, end = lag[::2] + 2 * block, turn[::2] * block, turn[1::2] * block
        near = end - start + 2 * block > lag
        lag, start, end = lag[near], start[near], end[near]
        levels = block.bit_length() - 1
        start = text.extend(start, lag, levels, back=True)
        end = text.extend(end, lag, levels, back=False)
        found = end - start >= np.maximum(least - lag, lag)
        yield text.at[start[found]], (end - start + lag)[found], lag[found]
        text.double()
        block *= 2


def periodic_runs(words: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period.

    ``words`` are numbers for the words of several texts; text i is
    ``words[bounds[i]:bounds[i + 1]]``.
    """
    starts, ends = bounds[:-1], bounds[1:]
    long = ends - starts >= least
    starts, ends = surviving_segments(words, starts[long], ends[long], least)
    text = _Segments(words, starts, ends)
    found = [np.stack(c, axis=1) for lags in (_short_lags, _long_lags) for c in lags(text, least)]
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    # A stretch also repeats at multiples of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without the later periods of any run."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    bounds = np.cumsum([0, *map(len, texts)])
    words = np.fromiter((numbers[w] for text in texts for w in text), dtype=np.int64, count=bounds[-1])
    runs = periodic_runs(words, bounds, least)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    cuts = np.searchsorted(runs[:, 0], bounds)
    for i, text in enumerate(texts):
        own = runs[cuts[i] : cuts[i + 1]]
        left = compress(text, kept[bounds[i] : bounds[i + 1]].tolist()) if len(own) else text
        yield own - [bounds[i], 0, 0], b" ".join(left)


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed): the runs of every document, and its text with one period of each.

    Words are separated by ASCII white space and numbered from 0.  ``collapsed`` holds
    the words that no run contains after its first period, joined by single spaces.  A
    null text counts as empty: it has no runs and collapses to an empty text.  Repeated
    rows give repeated results; other columns are ignored.
    """
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def results(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, collapsed = zip(*_collapse(texts, least))
        rows = np.concatenate(runs)
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        parts = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], fields=list(kind.value_type))
        columns = [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, parts), pa.array(collapsed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["id", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, words = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append((text.as_py() or b"").split())
                words += len(texts[-1])
                if words >= TOGETHER:
                    yield results(ids, texts)
                    ids, texts, words = [], [], 0
        if ids:
            yield results(ids, texts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(search, f"id long, runs array<{RUN}>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def longest_run(runs: Column) -> Column:
    """The run of greatest length; ties go to the smallest start, then period."""
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda a, b: F.when(a["length"] >= b["length"], a).otherwise(b))
