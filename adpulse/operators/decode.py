"""Decoding of raw topic messages into tracking events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.wire import event_columns, parse_event, reject_reason, value_text
from adpulse.schemas import DECODED_COLUMNS


def parsed(wire: DataFrame) -> DataFrame:
    """Wire rows plus ``_e``, the parsed value.

    Spark copies an expression into every filter above it, but none passes a
    generator: behind this one, of a single row, each value is parsed once.
    """
    return wire.select("*", F.explode(F.array(parse_event(value_text(F.col("value"))))).alias("_e"))


def decode_wire(wire: DataFrame) -> DataFrame:
    """One typed event per message, identified by (topic, partition, offset).

    Bad input becomes NULL fields; nothing is dropped.  Only the message
    position and value are read, so the key and broker time are pruned
    from the scan unless a caller keeps them.
    """
    return decode_wire_keeping(wire)


def decode_wire_keeping(wire: DataFrame, *extra: str) -> DataFrame:
    """Like :func:`decode_wire` but also keeps ``extra`` wire columns."""
    return parsed(wire).select(*DECODED_COLUMNS[:3], *event_columns(F.col("_e")), *extra)


def decodable_events(wire: DataFrame) -> DataFrame:
    """Typed events of the messages whose value is one complete JSON object."""
    found = parsed(wire).where(F.col("_e").isNotNull())
    return found.select(*DECODED_COLUMNS[:3], *event_columns(F.col("_e")))


def with_reject_reason(wire: DataFrame) -> DataFrame:
    """Wire rows plus ``reason``: NULL when accepted, else the first failure."""
    return parsed(wire).withColumn("reason", reject_reason(F.col("value"), F.col("_e"))).drop("_e")


def judged_events(wire: DataFrame) -> DataFrame:
    """Decoded events plus ``value`` and ``reason``, from one parse of each message.

    An accepted message has no reason and needs its value no longer; a rejected one
    keeps it.
    """
    judged = parsed(wire).withColumn("reason", reject_reason(F.col("value"), F.col("_e")))
    kept = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return judged.select(*DECODED_COLUMNS[:3], *event_columns(F.col("_e")), kept, "reason")


def split_rejects(wire: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted wire rows, rejected rows with their reason)."""
    judged = with_reject_reason(wire)
    accepted = judged.where(F.col("reason").isNull()).drop("reason")
    rejected = judged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")
    return accepted, rejected


def dedupe_events(decoded: DataFrame, *, arrival: str = "timestamp") -> DataFrame:
    """Keep one message per non-NULL ``create_time``; keep all NULL ones.

    The kept message is the one that arrived first (broker time), then the
    lowest partition, then the lowest offset.  ``decoded`` must carry the
    ``arrival`` column; it is dropped from the output.  The choice is a
    grouped ``min`` over a struct, so duplicates collapse map-side before
    the one shuffle; a message without an id is a group of its own.
    """
    place = ["partition", "offset", "topic"]
    rest = [c for c in DECODED_COLUMNS if c not in (*place, "create_time")]
    alone = F.when(F.col("create_time").isNull(), F.struct(*place))
    first = decoded.groupBy("create_time", alone.alias("_alone")).agg(F.min(F.struct(arrival, *place, *rest)).alias("_k"))
    return first.select("create_time", "_k.*").select(*DECODED_COLUMNS)
