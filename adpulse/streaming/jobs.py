"""Streaming jobs over the tracking topic.

Each builder takes a streaming DataFrame of wire messages (Kafka or files)
and returns a started :class:`StreamingQuery`.  Every query checkpoints its
offsets and state, so a restart with the same checkpoint resumes exactly
where it stopped; a new checkpoint needs a new output location, because
``batch_id`` restarts at 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adpulse.functions.measures import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED, click_bid, count_track, hourly_measures, is_track
from adpulse.functions.wire import encode_key, encode_value, format_event_time
from adpulse.operators.decode import decode_wire, decode_wire_keeping, judged_events, split_rejects
from adpulse.operators.reports import top_publishers_by_spend
from adpulse.operators.rollup import hour_keys
from adpulse.schemas import FACT_KEYS
from adpulse.sources.wire import PRODUCER_OPTIONS
from adpulse.streaming.sinks import ChangelogWriter, SnapshotWriter, UpsertWriter, upsert_by_key
from adpulse.streaming.state import keep_state_on_disk

# Declared lateness and the default micro-batch interval.
LATENESS = "10 minutes"
TRIGGER_INTERVAL = "10 seconds"


def _writer(result: DataFrame, mode: str, checkpoint: str) -> DataStreamWriter:
    """A writer that resumes from ``checkpoint`` and keeps its state on disk."""
    keep_state_on_disk(result.sparkSession)
    return result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)


def _trigger(writer, trigger: str | None):
    """``None`` drains what is available and stops; else a fixed interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def hourly_state(wire: DataFrame, late: str = "keep", lateness: str = LATENESS) -> DataFrame:
    """Running hourly measures per six-column key over a wire stream.

    ``late='keep'`` counts every message however late (state grows with the
    keys, and untimed messages form the NULL-hour key) and equals the batch
    rollup.  ``late='drop'`` groups by a one-hour event-time window with a
    watermark: a message is dropped once the watermark has passed the end
    of its hour, and closed hours are evicted from state.
    """
    events = decode_wire(wire)
    if late == "keep":
        return events.groupBy(*hour_keys()).agg(*hourly_measures())
    if late != "drop":
        raise ValueError("late must be 'keep' or 'drop'")
    windowed = events.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", "1 hour"), "job_id", "campaign_id", "group_id", "publisher_id"
    )
    return windowed.agg(*hourly_measures()).select(
        F.to_date(F.col("window.start")).alias("dates"),
        F.hour(F.col("window.start")).alias("hours"),
        "job_id",
        "campaign_id",
        "group_id",
        "publisher_id",
        "disqualified_application",
        "qualified_application",
        "conversion",
        "bid_set",
        "clicks",
        "spend_hour",
    )


def start_changelog(
    wire: DataFrame,
    load_job: Callable[[], DataFrame],
    changelog_path: str,
    checkpoint: str,
    *,
    late: str = "keep",
    trigger: str | None = TRIGGER_INTERVAL,
    log: Callable[[str], None] = print,
    name: str | None = None,
    callback: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Hourly rollup in update mode; each non-empty micro-batch's changed keys
    are enriched with the job's company and appended to the changelog.

    ``callback`` replaces the default :class:`ChangelogWriter`.
    """
    state = hourly_state(wire, late)
    writer = _writer(state, "update", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(callback or ChangelogWriter(load_job, changelog_path, log))
    return _trigger(writer, trigger).start()


def start_current_facts_upsert(
    wire: DataFrame,
    load_job: Callable[[], DataFrame],
    table_path: str,
    checkpoint: str,
    *,
    trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Keep a current hourly fact table by merging each batch's changed keys."""
    state = hourly_state(wire, "keep")
    writer = _writer(state, "update", checkpoint).foreachBatch(UpsertWriter(load_job, table_path, FACT_KEYS))
    return _trigger(writer, trigger).start()


def running_totals(wire: DataFrame) -> DataFrame:
    """One row: messages, the four event counts and click spend so far."""
    events = decode_wire(wire)
    return events.agg(
        F.count(F.lit(1)).alias("messages"),
        count_track(CLICK).alias("clicks"),
        count_track(CONVERSION).alias("conversions"),
        count_track(QUALIFIED).alias("qualified"),
        count_track(UNQUALIFIED).alias("disqualified"),
        F.coalesce(F.sum(click_bid()), F.lit(0)).alias("_spend"),
    )


def _shape_totals(batch: DataFrame) -> DataFrame:
    return batch.select(
        "messages", "clicks", "conversions", "qualified", "disqualified", F.round(F.col("_spend"), 2).cast("double").alias("spend")
    )


def campaign_counts(wire: DataFrame) -> DataFrame:
    events = decode_wire(wire)
    return events.groupBy("campaign_id").agg(count_track(CLICK).alias("clicks"), count_track(CONVERSION).alias("conversions"))


def publisher_spend(wire: DataFrame) -> DataFrame:
    events = decode_wire(wire).where(F.col("publisher_id").isNotNull())
    return events.groupBy("publisher_id").agg(
        F.round(F.coalesce(F.sum(click_bid()), F.lit(0)), 2).cast("double").alias("spend_hour")
    )


def _shape_top_publishers(batch: DataFrame) -> DataFrame:
    return top_publishers_by_spend(batch, 10)


def hourly_clicks(wire: DataFrame) -> DataFrame:
    events = decode_wire(wire).where(F.col("event_time").isNotNull() & is_track(CLICK))
    return events.groupBy(F.date_trunc("hour", F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks")
    )


def start_snapshot(
    result: DataFrame,
    path: str,
    checkpoint: str,
    *,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Run a live aggregate in complete mode and keep its latest result.

    Used for panels bounded by a dimension; the aggregate's state is
    checkpointed, so a restart resumes the totals.
    """
    writer = _writer(result, "complete", checkpoint).foreachBatch(SnapshotWriter(path, shape))
    return _trigger(writer, trigger).start()


def start_running_totals(wire: DataFrame, path: str, checkpoint: str, *, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    return start_snapshot(running_totals(wire), path, checkpoint, shape=_shape_totals, trigger=trigger)


def start_campaign_counts(wire: DataFrame, path: str, checkpoint: str, *, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    return start_snapshot(campaign_counts(wire), path, checkpoint, trigger=trigger)


def start_top_publishers(wire: DataFrame, path: str, checkpoint: str, *, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    return start_snapshot(publisher_spend(wire), path, checkpoint, shape=_shape_top_publishers, trigger=trigger)


def start_hourly_clicks(wire: DataFrame, path: str, checkpoint: str, *, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Clicks per event hour, late messages included, merged into a table
    keyed by ``hour_start`` (only the touched dates are rewritten)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("dates", F.to_date("hour_start")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.persist()
        try:
            upsert_by_key(rows, path, ["hour_start"], "dates", "batch_id")
        finally:
            rows.unpersist()

    writer = _writer(hourly_clicks(wire), "update", checkpoint).foreachBatch(merge)
    return _trigger(writer, trigger).start()


def start_rejects_quarantine(wire: DataFrame, folder: str, checkpoint: str, *, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Append rejected messages with their reason to a quarantine folder.

    The file sink commits each micro-batch in its metadata log, so after a
    restart no reject is written twice.
    """
    _accepted, rejected = split_rejects(wire)
    writer = rejected.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", folder)
    return _trigger(writer, trigger).start()


def clean_messages(wire: DataFrame) -> DataFrame:
    """Accepted messages re-encoded as (key, value) keyed by job id."""
    events = judged_events(wire).where(F.col("reason").isNull())
    return events.select(
        encode_key(F.col("job_id")).alias("key"),
        encode_value({"ts": format_event_time(F.col("event_time"))}).alias("value"),
    )


def start_republish(
    wire: DataFrame,
    checkpoint: str,
    *,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    folder: str | None = None,
    trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Publish accepted events to a separate topic (or a folder offline)."""
    out = clean_messages(wire)
    if bootstrap_servers:
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
    else:
        writer = out.writeStream.format("parquet").option("path", folder)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def dedupe_within_watermark(wire: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Drop repeated messages by event id, keeping state only within lateness.

    A retry follows its original within moments of broker time, however old the
    event is, so the watermark runs on the broker's clock and no first delivery is
    ever late.  Messages without an id cannot be matched and pass unchanged.
    """
    events = decode_wire_keeping(wire, "timestamp")
    named = events.where(F.col("create_time").isNotNull())
    deduped = named.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["create_time"])
    return deduped.unionByName(events.where(F.col("create_time").isNull())).drop("timestamp")


def start_dedupe(wire: DataFrame, folder: str, checkpoint: str, *, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    writer = _writer(dedupe_within_watermark(wire), "append", checkpoint).format("parquet").option("path", folder)
    return _trigger(writer, trigger).start()
