"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns what it keeps, with the columns of
the documents table; the last returns the place of every piece in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import packing, repeats, secrets, simhash, toxicity
from adpulse.llm.storage import read_documents, stored

#: Documents that score this much or more are rejected.
TOXIC = 0.3
#: Bytes of the shortest repeated passage that is cut: less than 50 words of any language take.
PASSAGE = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject toxic documents, by a model learned from the labelled ones under ``root``."""
    return toxicity.score_documents(spark, root, docs).where(F.col("score") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = simhash.near_duplicates(docs, words=3, max_bits=3)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out every passage of ``PASSAGE`` bytes or more that occurs elsewhere too."""
    cut = repeats.remove_repeats(docs, length=PASSAGE, gram=PASSAGE // 4)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    return _with_text(cut, text).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials by a mark."""
    return _with_text(secrets.redact(docs, secrets.find_secrets(docs)), F.col("text")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a sequence of 2048 tokens."""
    pieces = packing.token_pieces(docs, packing.read_tokenizer(), capacity=2048)
    return packing.pack(stored(pieces, "token_pieces"), capacity=2048)


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Set the text and its length in characters."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once and read by the next."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus_{name.replace(' ', '_')}")
    return docs
