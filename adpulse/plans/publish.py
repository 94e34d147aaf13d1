"""Jobs that produce wire messages: load-test synthesis and re-publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.wire import encode_key, encode_value, format_event_time
from adpulse.operators.decode import decodable_events
from adpulse.operators.synth import DEFAULT_SPAN, DEFAULT_START, synthesize_events
from adpulse.plans import common as C
from adpulse.session import run_folder
from adpulse.sources.wire import publish_to_kafka


def encode_events(decoded: DataFrame) -> DataFrame:
    """Decoded events as (key, value) wire messages keyed by job id."""
    return decoded.select(
        encode_key(F.col("job_id")).alias("key"),
        encode_value({"ts": format_event_time(F.col("event_time"))}).alias("value"),
    )


def publish(messages: DataFrame, folder: str, bootstrap_servers: str | None = None, topic: str = "tracking-events") -> None:
    """Send (key, value) messages to a topic, or to a folder of files when there is no broker.

    The files have all columns of a topic's messages, so a stream can read them.
    """
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers, topic)
        return
    placed = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    placed.write.mode("append").parquet(folder)


def publish_tracking_events(
    spark: SparkSession, root: str, bootstrap_servers: str | None = None, topic: str = "tracking-events"
) -> DataFrame:
    """Re-encode every decodable message, publish it and return what was sent.

    A broker must acknowledge each message on all replicas, with 3 retries; without
    one, a folder of files stands in for the topic.
    """
    C.start(spark)
    messages = encode_events(decodable_events(C.wire(spark, root)))
    out = run_folder(spark, "published")
    publish(messages, out, bootstrap_servers, topic)
    return messages if bootstrap_servers else spark.read.parquet(out).select("key", "value")


def synthesize_tracking_events(
    spark: SparkSession,
    root: str,
    n: int = 1_000_000,
    seed: int = 42,
    start: dt.datetime = DEFAULT_START,
    span: dt.timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """A seeded load-test table of ``n`` events within ``span`` of ``start``, drawn from job and publishers."""
    C.start(spark)
    events = synthesize_events(spark, C.job(spark, root), C.publishers(spark, root), n=n, seed=seed, start=start, span=span)
    out = run_folder(spark, "synthetic_events")
    events.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def publish_synthetic(events: DataFrame) -> DataFrame:
    """Synthetic events as wire messages keyed by job id."""
    return events.select(encode_key(F.col("job_id")).alias("key"), encode_value().alias("value"))
