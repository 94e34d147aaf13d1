"""Drawing documents that resemble a target collection, by importance resampling.

Each document is a bag of word n-grams hashed into buckets.  A bucket's *gain* is the log
ratio of its smoothed shares in the target and in the corpus; a document's weight is the
mean gain of its n-grams.  Adding Gumbel noise to the weights and taking the highest sums
draws without replacement, with chances that grow with the weight.

Buckets come from the CRC-32 of an n-gram's bytes.  A CRC is linear: apart from a constant
for its length, it is the XOR of one contribution for each byte, which depends only on the
byte and its distance from the end.  These are looked up for a whole batch of text at once
and folded with ``bitwise_xor.reduceat`` over the n-grams; longer ones fold block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import read_documents, stored
from adpulse.session import shared_root

#: Distances from the end with contributions of their own; longer spans fold in blocks of this size.
BLOCK = 64
#: Bytes that are hashed at a time.
CHUNK = 1 << 21


def _contributions() -> np.ndarray:
    """The CRC-32 contribution of each byte at each distance from the end."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    rows = [table]
    for _ in range(BLOCK - 1):
        rows.append((rows[-1] >> 8) ^ table[rows[-1] & 0xFF])
    return np.stack(rows)


CONTRIBUTIONS = _contributions()


@cache
def _constant(length: int) -> int:
    return zlib.crc32(bytes(length))


def _fold(value: np.ndarray) -> np.ndarray:
    """Carry the value of a block over the block behind it."""
    return np.bitwise_xor.reduce([CONTRIBUTIONS[BLOCK - 1 - k, (value >> (8 * k)) & 0xFF] for k in range(4)])


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of bytes; spans are in order, not empty and don't overlap."""
    out = np.zeros(len(starts), dtype=np.uint32)
    sizes = ends - starts
    done = np.cumsum(sizes)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(done, done[low] - sizes[low] + CHUNK, side="right")))
        size = sizes[low:high]
        first = np.cumsum(size) - size
        back = np.repeat(first + size - 1, size) - np.arange(first[-1] + size[-1])
        byte = data[back * -1 + np.repeat(ends[low:high] - 1, size)]
        parts = CONTRIBUTIONS[back % BLOCK, byte]
        blocks = -(-size // BLOCK)
        begin = np.cumsum(blocks) - blocks
        nth = np.arange(blocks.sum()) - np.repeat(begin, blocks)
        edges = np.repeat(first + size - blocks * BLOCK, blocks) + nth * BLOCK
        values = np.bitwise_xor.reduceat(parts, np.maximum(edges, np.repeat(first, blocks)))
        crc = values[begin]
        longer = np.flatnonzero(blocks > 1)
        step = 1
        while len(longer):
            crc[longer] = _fold(crc[longer]) ^ values[begin[longer] + step]
            step += 1
            longer = longer[blocks[longer] > step]
        kinds, kind = np.unique(size, return_inverse=True)
        out[low:high] = crc ^ np.array([_constant(int(n)) for n in kinds], dtype=np.uint32)[kind]
        low = high
    return out


#: Bytes of words, letters A-Z excluded: digits, a-z and all of a non-ASCII character.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def hashed_ngrams(data: np.ndarray, bounds: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram of up to ``longest`` words, and the words of each text.

    Text i is ``data[bounds[i]:bounds[i + 1]]``; words of an n-gram are joined by one space.
    """
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = np.searchsorted(bounds, starts, side="right") - 1
    words = np.bincount(text, minlength=len(bounds) - 1)
    owners, found = [text], [span_crcs(data, starts, ends) % buckets]
    if longest > 1:  # lay the words out with one space between them
        sizes = ends - starts
        ends = np.cumsum(sizes + 1) - 1
        joined = np.full(len(starts) + sizes.sum(), 0x20, dtype=np.uint8)
        joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(starts)), sizes)] = data[inside[1:-1]]
        starts = ends - sizes
        for n in range(2, longest + 1):
            for shift in range(n):
                first = np.arange(shift, len(starts) - n + 1, n)
                first = first[text[first] == text[first + n - 1]]
                owners.append(text[first])
                found.append(span_crcs(joined, starts[first], ends[first + n - 1]) % buckets)
    return np.concatenate(owners), np.concatenate(found).astype(np.int64), words


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of groups of texts, each of about ``CHUNK`` bytes."""
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + CHUNK, side="right")) - 1)
        yield low, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def _binary(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in _texts(batch.column(0)):
                total += np.bincount(hashed_ngrams(data, bounds, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select(_binary(text_col)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():  # a row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    t, s, size = target.astype(float), corpus.astype(float), float(len(corpus))
    ratio = (t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight): the mean gain of each document's n-grams, rounded down."""
    names = [id_col, "n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, bounds in _texts(batch.column(1)):
                texts = len(bounds) - 1
                text, bucket, words = hashed_ngrams(data, bounds, longest, len(gains))
                features = np.bincount(text, minlength=texts)
                total = np.zeros(texts, dtype=np.int64)
                np.add.at(total, text, gains[bucket])
                columns = [batch.column(0).slice(low, texts), *map(pa.array, (words, features, total // np.maximum(features, 1)))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(id_col).cast("long"), _binary(text_col)).mapInArrow(run, ", ".join(f"`{c}` long" for c in names))


def draw(scored: DataFrame, percent: int, id_col: str) -> DataFrame:
    """Add ``rank`` (from 1) to the ``percent`` highest scores of the ``eligible`` rows.

    Ties go to the smaller id; other rows have no rank.  Scores are whole numbers, so rows
    are counted per score first, and only rows of one score are put in order together.
    """
    ahead = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where("eligible").groupBy("score").count()
    levels = levels.select("score", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before"), F.sum("count").over(Window.partitionBy()).alias("total"))
    wanted = F.floor(F.col("total") * percent / 100)
    levels = levels.select("score", "before", wanted.alias("wanted")).where("before < wanted").checkpoint()
    cutoff = levels.agg(F.min("score")).first()[0]
    high = F.col("eligible") & (F.col("score") >= F.lit(cutoff))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(id_col))
    ranked = scored.where(high).join(levels, "score").withColumn("rank", F.when(rank <= F.col("wanted"), rank).cast("long"))
    others = scored.where(~F.coalesce(high, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(others.columns).unionByName(others)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of every document.

    ``rank`` numbers the drawn ``percent`` of the documents that have ``min_words`` words;
    it is null for all others.  The noise depends only on the seed and the id, so a draw
    can be repeated.  A null or empty text has no features and weight 0.  If the target is
    empty, weights only tell rare words from frequent ones.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)  # makes sure that a checkpoint folder is set
    gains = bucket_gains(bucket_counts(target, longest, buckets, text_col), bucket_counts(docs, longest, buckets, text_col))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    chance = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weigh(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + F.coalesce(noise, F.lit(0)))
    scored = stored(scored.withColumn("eligible", F.col("n_words") >= min_words), "weighed_documents")
    return draw(scored, percent, id_col).drop("eligible")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, preferring words that benchmark items use."""
    found = resample(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), percent=10, longest=1)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
