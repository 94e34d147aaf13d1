"""Reading the text tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import run_folder


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage and lets several steps use one result; the files
    outlive the loss of an executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bloom_words(ids: DataFrame, id_col: str, bits: int = 1 << 22) -> DataFrame:
    """A one-hash Bloom filter of the ids, as at most ``bits / 64`` rows (word, mask).

    The row count is bounded whatever the input, so the filter can be broadcast.
    """
    slot = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(bits))
    return (
        ids.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("__word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))).alias("__mask"))
    )


def maybe_member(df: DataFrame, words: DataFrame, id_col: str, flag: str, bits: int = 1 << 22) -> DataFrame:
    """Add a boolean ``flag``: false only where the id is surely not in the filter."""
    slot = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(bits))
    hit = F.call_function("shiftrightunsigned", F.col("__mask"), (slot % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
    return (
        df.join(F.broadcast(words), F.shiftright(slot, 6) == F.col("__word"), "left")
        .withColumn(flag, F.coalesce(hit, F.lit(False)))
        .drop("__word", "__mask")
    )
