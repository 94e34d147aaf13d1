"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed when it lies in a ``length``-byte string that also starts at
another place, in the same or another document.  The method is a suffix array
built by range partitioning: suffixes are dealt to buckets by sampled splitters
over their leading bytes, every bucket is sorted, and a suffix repeats when it
agrees with a neighbour for ``length`` bytes; the first and last suffix of each
bucket are compared across the boundary.

Sorting a suffix for every byte would move hundreds of times the corpus, so two
such passes share the work:

1. *Runs.*  Every ``length``-byte window has an anchor, the position in it with
   the smallest ``gram``-byte hash.  Equal windows have equal anchors, so windows
   with the same anchor position form a run that is judged at once.  Runs are
   sorted by (anchor hash, hash of the whole run): an equal neighbour settles all
   windows of a run, an anchor that occurs once rules them all out.
2. *Suffixes.*  Only runs whose anchor repeats but whose surroundings differ, as
   at the ends of a copied passage, are expanded into single suffixes.

Agreement beyond the leading bytes is decided by 64-bit hashes of the strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import bloom_words, maybe_member, read_documents, stored

_U = np.uint64
#: Bytes of one text that are hashed at a time, so that memory stays flat.
CHUNK = 1 << 20
#: Rows of one Arrow batch that a task sends back.
BATCH = 1 << 16


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    for _ in range(2):
        x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


class RollingHash:
    """Polynomial hashes of any substring of one stretch of bytes."""

    BASE = 0x5851F42D4C957F2D
    VALUES = _mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
    _powers: dict[int, np.ndarray] = {}

    @classmethod
    def powers(cls, base: int, count: int) -> np.ndarray:
        known = cls._powers.get(base)
        if known is None or len(known) < count:
            known = np.full(max(count, 1 << 14), base, dtype=_U)
            known[0] = 1
            known = cls._powers[base] = np.cumprod(known, dtype=_U)
        return known[:count]

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=_U)
        np.cumsum(self.VALUES[data] * self.powers(self.BASE, n), out=self.sums[1:])
        self.back = self.powers(pow(self.BASE, -1, 1 << 64), n + 1)

    def all(self, width: int) -> np.ndarray:
        """The hash at every start of a ``width``-byte string."""
        sums = self.sums[width:] - self.sums[:-width]
        return _mix(sums * self.back[: len(sums)])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    blocks = np.full(-(-len(x) // width) * width, ~_U(0))
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - width + 1], ahead[width - 1 : len(x)])


def _stretches(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping stretches that together hold every ``length``-byte window once."""
    for at in range(0, len(data) - length + 1, CHUNK):
        yield at, data[at : at + CHUNK + length - 1]


def window_runs(data: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, run hash, first window, windows) of each run of windows in one text."""
    for at, part in _stretches(data, length):
        rolling = RollingHash(part)
        grams = rolling.all(gram)
        ranked = (grams & ~_U((1 << 21) - 1)) | np.arange(len(grams), dtype=_U)
        anchor = (_sliding_min(ranked, length - gram + 1) & _U((1 << 21) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        last = np.concatenate((first[1:], [len(anchor)])) - 1
        whole = rolling.at(first, last + length) ^ _mix(((last - first) * length + anchor[first] - first).astype(_U))
        yield grams[anchor[first]], whole, first + at, last - first + 1


def _batches(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Join small groups of columns into Arrow batches of about ``BATCH`` rows."""
    held: list[tuple[np.ndarray, ...]] = []
    count = 0
    for columns in rows:
        held.append(columns)
        count += len(columns[0])
        if count >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)
            held, count = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)


def _runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    names = ["lead", "whole", "doc", "first", "windows"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                for lead, whole, first, windows in window_runs(data, length, gram):
                    yield lead.view(np.int64), whole.view(np.int64), np.full(len(first), doc), first, windows

    return docs.where(F.octet_length("text") >= length).mapInArrow(
        lambda batches: _batches(rows(batches), names), "lead long, whole long, doc long, first long, windows long"
    )


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The suffixes at the windows named in the array column ``runs`` of each document."""
    names = ["lead", "whole", "doc", "first", "windows"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                for run in runs.values:
                    first, windows = run["first"].as_py(), run["windows"].as_py()
                    part = data[first : first + windows + length - 1]
                    leading = np.lib.stride_tricks.sliding_window_view(part, 8)[:windows]
                    lead = np.ascontiguousarray(leading).view(">i8").ravel().astype(np.int64)
                    starts = np.arange(first, first + windows)
                    hashes = RollingHash(part).all(length).view(np.int64)
                    yield lead, hashes, np.full(windows, doc), starts, np.ones(windows, dtype=np.int64)

    return docs.mapInArrow(
        lambda batches: _batches(rows(batches), names), "lead long, whole long, doc long, first long, windows long"
    )


_FLAGS = "lead long, whole long, doc long, first long, windows long, repeats boolean, differs boolean, edge boolean"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted bucket with the rows before and after it.

    ``repeats``: a neighbour is equal.  ``differs``: a neighbour shares only the
    leading part.  Rows with neither are left out, except the first and the last
    of the bucket (``edge``), whose outer neighbours are in other buckets.
    """
    held: pa.RecordBatch | None = None
    before: tuple[int, int] | None = None

    def judged(batch: pa.RecordBatch, after: tuple[int, int] | None) -> pa.RecordBatch:
        lead, whole = (batch.column(i).to_numpy() for i in (0, 1))
        same_lead, same_whole = (np.zeros(len(lead) + 1, dtype=bool) for _ in range(2))
        same_lead[1:-1] = lead[1:] == lead[:-1]
        same_whole[1:-1] = same_lead[1:-1] & (whole[1:] == whole[:-1])
        for i, row, other in ((0, 0, before), (-1, -1, after)):
            if other is not None:
                same_lead[i] = lead[row] == other[0]
                same_whole[i] = same_lead[i] and whole[row] == other[1]
        repeats = same_whole[1:] | same_whole[:-1]
        shares = same_lead & ~same_whole
        differs = shares[1:] | shares[:-1]
        edge = np.zeros(len(lead), dtype=bool)
        edge[0] |= before is None
        edge[-1] |= after is None
        columns = [*batch.columns, pa.array(repeats), pa.array(differs), pa.array(edge)]
        out = pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "repeats", "differs", "edge"])
        return out.filter(pa.array(repeats | differs | edge))

    ends: Callable[[pa.RecordBatch, int], tuple[int, int]] = lambda b, i: (b.column(0)[i].as_py(), b.column(1)[i].as_py())
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield judged(held, ends(batch, 0))
            before = ends(held, held.num_rows - 1)
        held = batch
    if held is not None:
        yield judged(held, None)


def compare_neighbours(rows: DataFrame, name: str) -> DataFrame:
    """Sort (lead, whole, doc, first, windows) over the cluster and compare neighbours.

    Sampled splitters deal the rows to buckets by the full sort key, so equal
    strings, however many, spread over as many buckets as they need.
    """
    key = ["lead", "whole", "doc", "first"]
    compared = stored(rows.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(_compare, _FLAGS), name)
    # Two rows of each bucket at most: small enough for one task.
    order = Window.orderBy(*key)
    lead, whole = F.col("lead"), F.col("whole")

    def beside(shift):
        same = shift("lead").over(order) == lead
        equal = same & (shift("whole").over(order) == whole)
        return F.coalesce(equal, F.lit(False)), F.coalesce(same & ~equal, F.lit(False))

    (equal_a, near_a), (equal_b, near_b) = beside(F.lag), beside(F.lead)
    edges = (
        compared.where("edge")
        .withColumns({"repeats_": F.col("repeats") | equal_a | equal_b, "differs_": F.col("differs") | near_a | near_b})
        .select("doc", "first", "windows", F.col("repeats_").alias("repeats"), F.col("differs_").alias("differs"))
    )
    return compared.where("not edge").select("doc", "first", "windows", "repeats", "differs").unionByName(edges)


def _with_arrays(docs: DataFrame, rows: DataFrame, name: str, found: str) -> tuple[DataFrame, DataFrame]:
    """Documents that have rows, with the rows as an array column, and the other documents."""
    words = stored(bloom_words(rows, "doc"), name)
    flagged = maybe_member(docs, words, "doc", "maybe")
    arrays = rows.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "windows"))).alias(found))
    some = flagged.where("maybe").drop("maybe").join(arrays, "doc", "left")
    return some, flagged.where("not maybe").drop("maybe")


def _merge_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Turn each document's repeated windows into its maximal covered byte ranges."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = []
        for found in batch.column(1):
            runs = found.values
            start = runs.field("first").to_numpy()
            end = np.maximum.accumulate(start + runs.field("windows").to_numpy() + length - 1)
            opens = np.concatenate(([0], np.flatnonzero(start[1:] > end[:-1]) + 1))
            closes = np.concatenate((opens[1:], [len(start)])) - 1
            spans.append([{"start": s, "end": e} for s, e in zip(start[opens].tolist(), end[closes].tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, type=kind)], names=["doc", "spans"])


def repeated_spans(
    docs: DataFrame, length: int = 400, gram: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, spans) of the documents that share a ``length``-byte string with any other place.

    Texts that differ must have different ids; :func:`remove_repeats` takes any rows.
    ``spans`` are the maximal ranges [start, end) of UTF-8 bytes covered by such
    strings, in order.  Rows without an id are left out.  Null and short texts
    have no spans; identical documents are covered whole, every copy of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.where("doc is not null")
    runs = compare_neighbours(stored(_runs(texts, length, gram), "window_runs"), "window_runs_compared")
    runs = stored(runs.where("repeats or differs"), "window_runs_judged")
    unsettled, _ = _with_arrays(texts, runs.where("differs"), "unsettled_documents", "runs")
    suffixes = compare_neighbours(_suffixes(unsettled.where("runs is not null"), length), "suffixes_compared")
    windows = runs.where("repeats").unionByName(suffixes.where("repeats"))
    arrays = windows.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "windows"))).alias("found"))
    merged = arrays.mapInArrow(
        lambda batches: _merge_spans(batches, length), "doc long, spans array<struct<start: long, end: long>>"
    )
    return merged.withColumnRenamed("doc", id_col)


def remove_spans(
    docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``kept`` (the bytes outside the spans) and ``spans`` to every document.

    A null text counts as empty; a document without spans has null ``spans``.
    Names already taken by columns of ``docs`` are replaced.
    """
    docs = docs.drop("kept", "spans")
    spans = stored(spans, "repeated_spans")
    words = stored(bloom_words(spans, id_col), "repeated_span_documents")
    flagged = maybe_member(docs, words, id_col, "__maybe")
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size = F.octet_length(data).cast("long")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(size))
    pieces = F.arrays_zip(starts.alias("a"), ends.alias("b"))
    # Pieces are joined as hexadecimal text, since only text joins in one step.
    cut = F.transform(pieces, lambda p: F.hex(F.substring(data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int"))))
    kept = F.unhex(F.array_join(cut, ""))
    some = flagged.where("maybe").drop("maybe").join(arrays, "doc", "left")
    return some, flagged.where("not maybe").drop("maybe")


def _merge_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Turn each document's repeated windows into its maximal covered byte ranges."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = []
        for found in batch.column(1):
            runs = found.values
            start = runs.field("first").to_numpy()
            end = np.maximum.accumulate(start + runs.field("windows").to_numpy() + length - 1)
            opens = np.concatenate(([0], np.flatnonzero(start[1:] > end[:-1]) + 1))
            closes = np.concatenate((opens[1:], [len(start)])) - 1
            spans.append([{"start": s, "end": e} for s, e in zip(start[opens].tolist(), end[closes].tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, type=kind)], names=["doc", "spans"])


def repeated_spans(
    docs: DataFrame, length: int = 400, gram: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, spans) of the documents that share a ``length``-byte string with any other place.

    Texts that differ must have different ids; :func:`remove_repeats` takes any rows.
    ``spans`` are the maximal ranges [start, end) of UTF-8 bytes covered by such
    strings, in order.  Rows without an id are left out.  Null and short texts
    have no spans; identical documents are covered whole, every copy of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.where("doc is not null")
    runs = compare_neighbours(stored(_runs(texts, length, gram), "window_runs"), "window_runs_compared")
    runs = stored(runs.where("repeats or differs"), "window_runs_judged")
    unsettled, _ = _with_arrays(texts, runs.where("differs"), "unsettled_documents", "runs")
    suffixes = compare_neighbours(_suffixes(unsettled.where("runs is not null"), length), "suffixes_compared")
    windows = runs.where("repeats").unionByName(suffixes.where("repeats"))
    arrays = windows.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "windows"))).alias("found"))
    merged = arrays.mapInArrow(
        lambda batches: _merge_spans(batches, length), "doc long, spans array<struct<start: long, end: long>>"
    )
    return merged.withColumnRenamed("doc", id_col)


def remove_spans(
    docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``kept`` (the bytes outside the spans) and ``spans`` to every document.

    A null text counts as empty; a document without spans has null ``spans``.
    Names already taken by columns of ``docs`` are replaced.
    """
    docs = docs.drop("kept", "spans")
    spans = stored(spans, "repeated_spans")
    words = stored(bloom_words(spans, id_col), "repeated_span_documents")
    flagged = maybe_member(docs, words, id_col, "__maybe")
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size = F.octet_length(data).cast("long")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(size))
    pieces = F.arrays_zip(starts.alias("a"), ends.alias("b"))
    kept = F.aggregate(
        pieces,
        F.lit(b""),
        lambda done, p: F.concat(done, F.substring(data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int"))),
    )
    some = flagged.where("__maybe").join(spans, id_col, "left")
    none = flagged.where("not __maybe").withColumn("spans", F.lit(None).cast("array<struct<start: long, end: long>>"))
    cut = some.withColumn("kept", F.when(F.col("spans").isNull(), data).otherwise(kept))
    return cut.unionByName(none.withColumn("kept", data)).drop("__maybe")


def remove_repeats(
    docs: DataFrame, length: int = 400, gram: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find and remove strings of ``length`` bytes that occur more than once.

    Adds the columns of :func:`remove_spans`.  Every row counts as a document of its own:
    rows may repeat, lack an id or share one id with different texts.
    """
    known = docs.groupBy(F.col(id_col).alias("id")).count()
    unique = known.where("count > 1 or id is null").isEmpty()
    key = F.col(id_col).cast("long") if unique else F.xxhash64(id_col, text_col)
    keyed = docs.withColumn("__doc", key)
    return remove_spans(keyed, repeated_spans(keyed, length, gram, "__doc", text_col), "__doc", text_col).drop("__doc")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once strings of 400 repeated bytes are removed."""
    cut = remove_repeats(read_documents(spark, root).select("doc_id", "text"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.when(F.col("spans").isNotNull(), F.size("spans")), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )
