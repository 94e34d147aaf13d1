"""Jobs that check what a tracking stream has kept, and mend what it has dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.changelog import current_facts, current_facts_without_batch, reconcile
from adpulse.operators.joins import null_safe_on
from adpulse.operators.rollup import events_to_facts, hour_keys
from adpulse.plans import common as C
from adpulse.plans.sql import FACTS_FROM_WIRE_CTE
from adpulse.plans.streams import arrival_slice, drain, read_or_empty, run_in_slices
from adpulse.schemas import CHANGELOG_SCHEMA, FACT_COLUMNS, FACT_KEYS, FACT_SCHEMA
from adpulse.session import run_folder
from adpulse.sources.slices import read_slices, replace_slices
from adpulse.sources.wire import arrivals, file_wire_stream
from adpulse.streaming import jobs as J
from adpulse.streaming.state import read_hourly_state


def audit_stream_state(spark: SparkSession, root: str, checkpoint: str | None = None, changelog: str | None = None) -> DataFrame:
    """Compare a stopped stream's state with its changelog, per event date.

    Without a ``checkpoint`` and its ``changelog`` the tracking messages first run
    through the stream, which stops halfway and resumes.  The run fails when a key is
    missing on one side or its measures differ.
    """
    C.start(spark)
    base = run_folder(spark, "state_audit")
    if checkpoint is None:
        changelog, checkpoint = run_in_slices(spark, root, base, slices=2), f"{base}/checkpoint"
    written = current_facts(read_or_empty(spark, changelog, CHANGELOG_SCHEMA))
    compared = reconcile(written, read_hourly_state(spark, checkpoint))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    by_date = compared.groupBy("dates").agg(
        F.count_if(F.col("status") != "stored_only").alias("state_keys"),
        F.count_if(F.col("status") != "fresh_only").alias("changelog_keys"),
        total("fresh_clicks").alias("state_clicks"),
        total("stored_clicks").alias("changelog_clicks"),
        F.count_if(F.col("status") != "match").alias("mismatches"),
    )
    by_date.write.parquet(f"{base}/result")
    result = spark.read.parquet(f"{base}/result")
    if wrong := result.agg(F.sum("mismatches")).first()[0]:
        raise RuntimeError(f"state and changelog differ in {wrong} keys; see {base}/result")
    return result


AUDIT_STREAM_STATE_SQL = (
    "WITH "
    + FACTS_FROM_WIRE_CTE
    + """
SELECT dates, count(*) AS state_keys, count(*) AS changelog_keys, CAST(sum(clicks) AS BIGINT) AS state_clicks,
       CAST(sum(clicks) AS BIGINT) AS changelog_clicks, 0 AS mismatches
FROM facts GROUP BY dates"""
)


def run_keeping_late(
    spark: SparkSession, root: str, base: str, slices: int = 4, events: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the stream with bounded state; return its current facts and the messages it dropped.

    A message is dropped when its hour had ended by the watermark of the micro-batch it
    came in.  The stream reports that watermark, and each slice of arrivals is one
    micro-batch, so the same rule finds the dropped messages.  ``events`` are the decoded
    messages with their broker time, for callers that have stored them already.
    """
    topic, changelog, dropped = f"{base}/topic", f"{base}/changelog", f"{base}/late_messages"
    wire = C.wire(spark, root)
    events = C.decoded(spark, root, "timestamp") if events is None else events
    slice_ = arrival_slice(wire, slices)
    watermarks = [F.lit(None).cast("timestamp")]
    for name, _ in arrivals(wire, slice_, base):
        query = J.start_changelog(
            file_wire_stream(spark, topic), lambda: C.job(spark, root), changelog, f"{base}/checkpoint", late="drop", trigger=None
        )
        drain(query)
        marks = [p["eventTime"]["watermark"] for p in query.recentProgress if p["numInputRows"]]
        if len(marks) > 1:
            raise RuntimeError("a slice was split over several micro-batches")
        watermarks += [F.when(slice_ == F.lit(name), F.lit(mark).cast("timestamp")) for mark in marks]
    hour_end = F.date_trunc("hour", "event_time") + F.expr("INTERVAL 1 HOUR")
    events.where(hour_end <= F.coalesce(*watermarks)).drop("timestamp").write.parquet(dropped)
    facts = current_facts_without_batch(read_or_empty(spark, changelog, CHANGELOG_SCHEMA))
    return facts, spark.read.parquet(dropped)


def correct_facts(events: DataFrame, late: DataFrame, job: DataFrame) -> DataFrame:
    """Fresh facts of every hourly key with a late message, and the number of those messages."""
    keys = late.groupBy(*hour_keys()).agg(F.count(F.lit(1)).alias("late_messages"))
    hours = keys.select("dates", "hours", "job_id").distinct().toDF("_date", "_hour", "_job")
    same = (F.to_date("event_time") == F.col("_date")) & (F.hour("event_time") == F.col("_hour")) & F.col("job_id").eqNullSafe(F.col("_job"))
    facts = events_to_facts(events.join(hours, same, "left_semi"), job)
    return facts.join(keys, null_safe_on(facts, keys, FACT_KEYS)).select(*[facts[c] for c in FACT_COLUMNS], "late_messages")


def repair_late_facts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the facts of a stream that drops late messages, then correct those the messages belong to.

    Returns the corrected facts.  All other rows of ``table`` stay as they were, and its
    readers see the corrections at once.
    """
    C.start(spark)
    base = run_folder(spark, "late_repair")
    table = table or f"{base}/facts"
    C.decoded(spark, root, "timestamp").write.parquet(f"{base}/events")
    events = spark.read.parquet(f"{base}/events")
    streamed, late = run_keeping_late(spark, root, base, events=events)
    replace_slices(streamed, table, "dates")
    correct_facts(events, late, C.job(spark, root)).write.parquet(f"{base}/corrected")
    corrected = spark.read.parquet(f"{base}/corrected")
    touched = corrected.select(F.col("dates").alias("_date")).distinct()
    stored = read_slices(spark, table, FACT_SCHEMA, "dates").join(touched, F.col("dates") == F.col("_date"), "left_semi")
    others = stored.join(corrected, null_safe_on(stored, corrected, FACT_KEYS), "left_anti")
    replace_slices(others.unionByName(corrected.select(*FACT_COLUMNS)), table, "dates")
    return corrected
