"""Packing tokenized documents into full sequences by non-negative least squares.

Documents may be cut.  Their full windows are sequences by themselves; what is left of
each document is a tail shorter than a window.  Two lengths with repeats, such as three
tails of 500 tokens and one of 548, can fill a window exactly.  All such combinations are
listed, and least squares finds how often to use each so that together they need as many
tails of each length as there are.  The rounded counts place most tails whole.

The others are packed greedily: longest first, each behind the one before, cut where a
sequence is full.  The last, incomplete sequence is split into powers of two, which need
no padding.  Only the histogram of lengths takes part in the search, so its cost does not
depend on the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.numbering import number_by_length
from adpulse.llm.packing import WordBpe, read_tokenizer
from adpulse.llm.storage import read_documents, stored

#: Rounds of the solver; more than about 300 no longer place more documents.
ROUNDS = 300


def combinations(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (a, i, b, j) with i tails of length a and j of length b filling a window; j may be 0."""
    times = capacity // lengths
    length = np.repeat(lengths, times)
    repeats = np.arange(len(length)) - np.repeat(np.cumsum(times) - times, times) + 1
    parts = np.stack([length, repeats], axis=1)
    order = np.argsort(length * repeats, kind="stable")
    parts, total = parts[order], (length * repeats)[order]
    low, high = (np.searchsorted(total, capacity - total, side) for side in ("left", "right"))
    first = np.repeat(np.arange(len(parts)), high - low)
    second = np.arange(len(first)) - np.repeat(np.cumsum(high - low) - high, high - low)
    both = np.concatenate([parts[first], parts[second]], axis=1)
    alone = parts[total == capacity]
    return np.concatenate([both[both[:, 0] < both[:, 2]], np.pad(alone, ((0, 0), (0, 2)))])


def repeat_counts(mixes: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How often to use each combination: min |A x - counts| with x >= 0.

    Coordinate descent: each round takes the best step of every combination that
    gains most among all that use its lengths, so that no two steps share a length.
    """
    a, i, b, j = mixes.T
    norm = i * i + j * j
    left, x = counts.astype(float), np.zeros(len(mixes))
    for _ in range(rounds):
        step = np.maximum((i * left[a] + j * left[b]) / norm, -x)
        gain = step * (2 * (i * left[a] + j * left[b]) - step * norm)
        order = np.argsort(-gain, kind="stable")
        order = order[gain[order] > 1e-6]
        rank = np.full(len(counts), len(order))
        np.minimum.at(rank, a[order], np.arange(len(order)))
        np.minimum.at(rank, np.where(j > 0, b, a)[order], np.arange(len(order)))
        best = order[(rank[a[order]] == np.arange(len(order))) & (rank[np.where(j > 0, b, a)[order]] == np.arange(len(order)))]
        if not len(best):
            break
        x[best] += step[best]
        np.subtract.at(left, a[best], i[best] * step[best])
        np.subtract.at(left, b[best], j[best] * step[best])
    return x


@dataclass
class Layout:
    """Where tails go, by their length and their number among the tails of that length."""

    capacity: int
    #: Rows (length, first number, first sequence, tails per sequence, offset), sorted.
    whole: np.ndarray
    #: Tails of each length in ``whole``; the others form one stream.
    placed: np.ndarray
    #: Where the stream's tails of each length begin.
    begins: np.ndarray
    #: First sequence of the stream, its full sequences, and the edges of the shorter last ones.
    sequence: int
    full: int
    edges: np.ndarray

    def _edge(self, sequence: np.ndarray) -> np.ndarray:
        last = np.clip(sequence - self.full, 0, len(self.edges) - 1)
        return np.minimum(sequence, self.full) * self.capacity + self.edges[last]

    def _sequence(self, at: np.ndarray) -> np.ndarray:
        beyond = at - self.full * self.capacity
        return np.where(beyond < 0, at // self.capacity, self.full + np.searchsorted(self.edges, beyond, side="right") - 1)

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, ...]:
        """(tail, from, to, sequence, offset) of every part of the given tails."""
        streamed = number >= self.placed[length]
        tail = np.flatnonzero(~streamed)
        size, n = length[tail], number[tail]
        key = (self.whole[:, 0] << 44) | self.whole[:, 1]
        row = self.whole[np.searchsorted(key, (size << 44) | n, side="right") - 1]
        times, slot = np.divmod(n - row[:, 1], row[:, 3]) if len(tail) else (n, n)
        whole = (tail, np.zeros_like(tail), size, row[:, 2] + times, row[:, 4] + slot * size)

        tail = np.flatnonzero(streamed)
        start = self.begins[length[tail]] + (number[tail] - self.placed[length[tail]]) * length[tail]
        end = start + length[tail]
        first = self._sequence(start)
        parts = self._sequence(end - 1) - first + 1
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        tail, start, end, sequence = (np.repeat(c, parts) for c in (tail, start, end, first))
        sequence = sequence + nth
        low, high = np.maximum(start, self._edge(sequence)), np.minimum(end, self._edge(sequence + 1))
        cut = (tail, low - start, high - start, self.sequence + sequence, low - self._edge(sequence))
        return tuple(np.concatenate(c) for c in zip(whole, cut))


def plan_layout(counts: dict[int, int], capacity: int) -> Layout:
    """A layout for so many tails of each length from 1 to ``capacity - 1``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    total = left.copy()
    rows, sequence = [], 0
    mixes = combinations(np.flatnonzero(left), capacity)
    x = repeat_counts(mixes, left)
    for k in np.argsort(-x, kind="stable"):
        if x[k] < 0.5:
            break
        a, i, b, j = mixes[k].tolist()
        times = min(int(x[k] + 0.5), left[a] // i, left[b] // j if j else left[a])
        if times:
            for length, n, offset in ((a, i, 0), (b, j, a * i)):
                if n:
                    rows.append((length, total[length] - left[length], sequence, n, offset))
                    left[length] -= n * times
            sequence += times
    whole = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    tokens = (left * np.arange(capacity + 1))[::-1]
    begins = (np.cumsum(tokens) - tokens)[::-1]
    full, rest = divmod(int(tokens.sum()), capacity)
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return Layout(capacity, whole, total - left, begins, sequence, full, np.cumsum([0, *powers]))


_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def tokenized(docs: DataFrame, definition: str, capacity: int, separator: int, id_col: str, text_col: str) -> DataFrame:
    """The full windows and the tail of each document, with the tail's ids in four bytes each."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end, window = separator.to_bytes(4, "little"), 4 * capacity
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "ids"]
    types = [*[pa.int64()] * 5, pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe.load(shared.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.encode(text.as_py() or "") + end
                for at in range(0, len(ids), window):
                    part = ids[at : at + window]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, part if len(part) < window else None))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` long, {_PIECE}")


def mix_sequences(
    docs: DataFrame,
    definition: str,
    capacity: int = 2048,
    separator: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut all documents into pieces and give each its place in a sequence.

    Returns (id, start, length, ids_crc32, doc_tokens, sequence_id, offset), where a piece
    holds tokens ``start`` to ``start + length`` of its document.  ``definition`` is the
    content of a tokenizer file; ``separator`` ends each document, so a null or empty text
    is one piece of one token.  Sequences have ``capacity`` tokens or a power of two.  Rows
    that repeat are packed each by itself; other columns are ignored.
    """
    pieces = tokenized(docs, definition, capacity, separator, id_col, text_col)
    pieces = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "tokenized_pieces")
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]
    windows = pieces.where(F.col("length") == capacity).select(*names, (-1 - F.col("__row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    tails = pieces.where(F.col("length") < capacity).select("__row", *names)
    counts = {r["length"]: r["count"] for r in tails.groupBy("length").count().collect()}  # a row per length
    layout = plan_layout(counts, capacity)
    at = {c: i for i, c in enumerate(["__row", *names])}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(batch.schema.get_field_index(c)) for c in (*at, "__number")}
            length = columns["length"].to_numpy()
            tail, low, high, sequence, offset = layout.places(length, columns.pop("__number").to_numpy())
            taken = {c: values.take(pa.array(tail)) for c, values in columns.items()}
            added = {"__from": low, "start": taken["start"].to_numpy() + low, "length": high - low, "__cut": high - low < length[tail], "sequence_id": sequence, "offset": offset}
            yield pa.RecordBatch.from_pydict(taken | {c: pa.array(v) for c, v in added.items()})

    schema = f"__row long, `{id_col}` long, start long, length long, ids_crc32 long, doc_tokens long, __from long, __cut boolean, sequence_id long, offset long"
    placed = stored(number_by_length(tails, counts, ["__row"]).mapInArrow(place, schema), "placed_tails")
    # Few tails are cut; only their ids are read again.
    cut = stored(placed.where("__cut"), "cut_tails").join(pieces.select("__row", "ids"), "__row")
    part = F.substring("ids", (4 * F.col("__from") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    cut = cut.withColumn("ids_crc32", F.crc32(part))
    out = [*names, "sequence_id", "offset"]
    return windows.unionByName(placed.where("not __cut").select(out)).unionByName(cut.select(out))


def mixed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, nearly all without padding."""
    return mix_sequences(read_documents(spark, root), read_tokenizer(tokenizer_dir), capacity=2048, separator=1)
