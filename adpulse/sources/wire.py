"""Sources and sinks of topic messages.

In production the wire is a Kafka topic; offline, a folder of parquet files
with exactly the columns a Kafka source yields stands in for it.  Both give
a DataFrame with ``key, value, topic, partition, offset, timestamp``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from adpulse.schemas import WIRE_SCHEMA

WIRE_COLUMNS = WIRE_SCHEMA.fieldNames()

# Producer delivery settings: wait for all in-sync replicas, retry 3 times,
# block at most 10 seconds.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.max.block.ms": "10000"}

#: Messages of one file of a slice, so that many tasks share the decoding of the slice.
MESSAGES_PER_FILE = 50_000

#: Slices that one task writes side by side; it sorts its messages only when it meets more.
OPEN_SLICES = 8


def kafka_wire_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Subscribe to one topic; offsets are then tracked by the checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*WIRE_COLUMNS)


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``, whether it is a file or a folder.

    A file stream source needs a folder or a glob; a glob lets a single-file
    table and a folder of part files be streamed alike.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def file_wire_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream wire messages from parquet files (a folder, file or glob)."""
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*WIRE_COLUMNS)


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep ``OPEN_SLICES`` files open instead of holding all their messages to sort them."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_SLICES))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def arrivals(wire: DataFrame, slice_: Column, base: str) -> Iterator[tuple[str | None, DataFrame]]:
    """Let messages arrive in the folder ``{base}/topic`` slice by slice; yield each that has come in.

    The messages are written once, by slice, to a waiting area under ``base``; files then move
    to the topic in ascending order of their slice's text.  NULL slices stay behind.  An
    empty table arrives as one slice, named None, without messages.
    """
    spark, waiting, topic = wire.sparkSession, f"{base}/waiting", f"{base}/topic"
    sliced = wire.select(*WIRE_COLUMNS, slice_.cast("string").alias("slice")).where("slice is not null")
    with _unsorted_writes(spark):
        sliced.write.partitionBy("slice").option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(waiting)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(waiting).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    slices = sorted(f.getPath().getName().split("=")[1] for f in files.listStatus(path(waiting)) if f.isDirectory())
    if not slices:
        wire.limit(0).write.parquet(topic)
        yield None, spark.read.schema(WIRE_SCHEMA).parquet(topic)
        return
    files.mkdirs(path(topic))
    for name in slices:
        moved = []
        for file in files.listStatus(path(f"{waiting}/slice={name}")):
            moved.append(f"{topic}/{name}-{file.getPath().getName()}")
            if not files.rename(file.getPath(), path(moved[-1])):
                raise OSError(f"cannot move {file.getPath()} to {topic}")
        yield name, spark.read.schema(WIRE_SCHEMA).parquet(*moved)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) messages to a topic with all-replica acknowledgement."""
    writer = messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()
