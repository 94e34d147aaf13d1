"""Toxicity scores from a sparse logistic regression over hashed n-grams.

Features are the words, word pairs and one-word skip-grams that occur in a text,
hashed to a fixed number of buckets.  FTRL-proximal learning gives every bucket its
own rate, and its L1 penalty leaves most weights at exactly zero, so the model that
is sent to the executors is a short list.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.storage import read_documents

#: ASCII letters to lower case; other ASCII characters but digits end a word.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
_U = np.uint64


@dataclass(frozen=True)
class Training:
    """Settings of the learner; ``max_documents`` bounds the labelled rows it sees."""

    max_documents: int = 15_000
    bits: int = 20
    epochs: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0


def features(text: str | None, bits: int) -> np.ndarray:
    """The distinct buckets of a text's words, word pairs and skip-grams."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    codes = np.fromiter(map(zlib.crc32, words), dtype=_U, count=len(words))
    grams = [codes * _U(0x9E3779B97F4A7C15)]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xC2B2AE3D27D4EB4F)):
        grams.append((codes[:-gap] * _U(factor) + codes[gap:]) * _U(0x9E3779B97F4A7C15))
    return np.unique(np.concatenate(grams) >> _U(64 - bits)).astype(np.int64)


def fit(rows: list[tuple[np.ndarray, int]], training: Training) -> tuple[np.ndarray, float]:
    """Weights and bias learned from (buckets, label) rows in the given order."""
    z = np.zeros((1 << training.bits) + 1)
    n = np.zeros_like(z)

    def weights(at):
        size = np.maximum(np.abs(z[at]) - training.l1, 0)
        return -np.sign(z[at]) * size / ((training.beta + np.sqrt(n[at])) / training.alpha + training.l2)

    rows = [(np.append(buckets, len(z) - 1), label) for buckets, label in rows]
    for _ in range(training.epochs):
        for at, label in rows:
            own = weights(at)
            error = _sigmoid(own.sum()) - label
            squared = n[at] + error * error
            z[at] += error - (np.sqrt(squared) - np.sqrt(n[at])) / training.alpha * own
            n[at] = squared
    learned = weights(slice(None))
    return learned[:-1], float(learned[-1])


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(x)))))


def train(labelled: DataFrame, training: Training = Training()) -> list[tuple[int, float]]:
    """Non-zero weights (bucket, weight) learned from rows (id, text, label).

    At most ``max_documents`` rows may be given.  They are read in an order that
    depends on their ids alone, in one task.  Bucket -1 is the bias.  No rows give no
    weights.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (features(text.as_py(), training.bits), label.as_py())
            for batch in batches
            for text, label in zip(batch.column(0), batch.column(1))
        ]
        if rows:
            weights, bias = fit(rows, training)
            found = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, -1)), pa.array(np.append(weights[found], bias))], names=["bucket", "weight"]
            )

    ordered = labelled.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id").select("text", "label")
    return [(r["bucket"], r["weight"]) for r in ordered.mapInArrow(run, "bucket long, weight double").collect()]


def pick_labelled(docs: DataFrame, labels: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """(id, text, label) of at most ``limit`` labelled documents, chosen by a hash of the id."""
    known = labels.where("label is not null").groupBy("id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(limit)
    return docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(chosen), "id")


def score(docs: DataFrame, weights: list[tuple[int, float]], bits: int = 20, text_col: str = "text") -> DataFrame:
    """Add ``score`` to every document; null and empty texts get the score of the bias alone.

    A column of that name is replaced.  Without weights nothing was learned, and all
    scores are 0.
    """
    docs = docs.drop("score")
    if not weights:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((1 << bits) + 1)
        for bucket, weight in shared.value:
            dense[bucket] = weight
        for batch in batches:
            scores = [_sigmoid(dense[-1] + dense[features(t.as_py(), bits)].sum()) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"]
            )

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, root: str, docs: DataFrame, training: Training = Training()) -> DataFrame:
    """Add ``score`` to ``docs``, by a model learned from the labelled documents under ``root``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    labels = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    labelled = pick_labelled(read_documents(spark, root), labels, training.max_documents)
    return score(docs, train(labelled, training), training.bits)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = score_documents(spark, root, read_documents(spark, root).select("doc_id", "text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
