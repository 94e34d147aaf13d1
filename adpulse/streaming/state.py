"""Running state of the streaming jobs: where it is kept and how to read it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STORE = "spark.sql.streaming.stateStore."
#: State on local disk instead of the executor's heap; each micro-batch uploads its changes only.
SETTINGS = {
    f"{_STORE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}rocksdb.changelogCheckpointing.enabled": "true",
}

_KEY = "struct<dates: date, hours: int, job_id: int, campaign_id: int, group_id: int, publisher_id: int>"
_VALUE = (
    "struct<disqualified_application: bigint, qualified_application: bigint, conversion: bigint, "
    "bid_total: double, bids: bigint, clicks: bigint, spend: bigint>"
)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store for new checkpoints; old ones keep the store they began with."""
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)


@contextmanager
def state_for_small_batches(spark: SparkSession) -> Iterator[None]:
    """Split the state of streams started inside into at most two partitions a core.

    Every partition opens and commits its store in each micro-batch, however few rows
    come in, so many small micro-batches spend nearly all their time on that.  A checkpoint
    keeps the number of partitions it began with.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def read_hourly_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The measures per hourly key that a stopped changelog stream holds in ``checkpoint``.

    Applies to streams that keep late messages.  The state has the columns of the
    rollup in its order: six keys, then the buffers of the measures.
    """
    keep_state_on_disk(spark)  # the reader takes the store from the session
    _ = spark.streams.active  # and needs the state coordinator, which this starts
    stored = spark.read.format("statestore").load(checkpoint)
    # Spark's own field names repeat, so the fields are renamed by their position.
    state = stored.select(F.col("key").cast(_KEY).alias("key"), F.col("value").cast(_VALUE).alias("value")).select("key.*", "value.*")
    return state.withColumn("spend_hour", F.col("spend").cast("double")).drop("bid_total", "bids", "spend")
