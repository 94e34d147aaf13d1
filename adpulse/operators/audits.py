"""Audits over raw topic messages: activity, retries, lateness, rejects.

Each audit decodes the messages once and reduces them with a grouped
aggregate, so a hot job or publisher is pre-aggregated in every task before
the shuffle.  Joins with the job catalogue happen after the aggregation,
on one row per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.measures import CLICK, KNOWN_TRACKS, is_track, rate
from adpulse.functions.wire import typed_field
from adpulse.operators.decode import parsed

# Declared lateness after the end of an event hour.
LATENESS_SECONDS = 10 * 60


def _job_ids(job: DataFrame) -> DataFrame:
    return job.select(F.col("id").cast("bigint").alias("_id")).distinct()


def _activity(decoded: DataFrame) -> DataFrame:
    return (
        decoded.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(is_track(CLICK)).alias("clicks"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def job_activity_span(decoded: DataFrame, job: DataFrame) -> DataFrame:
    """First and last activity, messages and clicks per job seen."""
    act = _activity(decoded)
    ids = _job_ids(job)
    joined = act.join(ids, act["job_id"].cast("bigint") == ids["_id"], "left")
    return joined.select(
        "job_id", "messages", "clicks", "first_event_time", "last_event_time", F.col("_id").isNotNull().alias("in_catalogue")
    )


def unknown_job_activity(decoded: DataFrame, job: DataFrame) -> DataFrame:
    """Activity of job ids the catalogue does not know."""
    act = _activity(decoded)
    ids = _job_ids(job)
    return act.join(ids, act["job_id"].cast("bigint") == ids["_id"], "left_anti")


def inactive_jobs(decoded: DataFrame, job: DataFrame) -> DataFrame:
    """Catalogued jobs that no message names."""
    seen = decoded.where(F.col("job_id").isNotNull()).select(F.col("job_id").cast("bigint").alias("_seen")).distinct()
    return job.join(seen, job["id"] == seen["_seen"], "left_anti").select("id", "campaign_id", "group_id", "company_id")


def campaign_mismatch_audit(decoded: DataFrame, job: DataFrame) -> DataFrame:
    """Per catalogued job, events whose campaign or group differ from the job's.

    Messages are first counted per (job, campaign, group), which collapses a
    hot job to a few rows, and only then joined with the catalogue.
    """
    combos = decoded.where(F.col("job_id").isNotNull()).groupBy("job_id", "campaign_id", "group_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    j = job.select(
        F.col("id").cast("bigint").alias("_id"), F.col("campaign_id").alias("_campaign"), F.col("group_id").alias("_group")
    )
    joined = combos.join(j, combos["job_id"].cast("bigint") == j["_id"], "inner")
    per_job = joined.groupBy("job_id").agg(
        F.sum("_n").alias("messages"),
        F.sum(F.when(~F.col("campaign_id").eqNullSafe(F.col("_campaign")), F.col("_n")).otherwise(0)).alias(
            "campaign_mismatches"
        ),
        F.sum(F.when(~F.col("group_id").eqNullSafe(F.col("_group")), F.col("_n")).otherwise(0)).alias("group_mismatches"),
    )
    return per_job.where((F.col("campaign_mismatches") > 0) | (F.col("group_mismatches") > 0)).select(
        "job_id",
        F.col("messages").cast("bigint"),
        F.col("campaign_mismatches").cast("bigint"),
        F.col("group_mismatches").cast("bigint"),
    )


def duplicate_event_audit(decoded_with_wire: DataFrame) -> DataFrame:
    """Event ids carried by more than one message.

    ``decoded_with_wire`` holds ``create_time``, ``value`` and ``timestamp``.
    """
    per_id = decoded_with_wire.where(F.col("create_time").isNotNull()).groupBy("create_time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per_id.where(F.col("copies") > 1)


def late_event_audit(decoded_with_wire: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per event hour, messages that arrived after the hour closed plus lateness."""
    timed = decoded_with_wire.where(F.col("event_time").isNotNull())
    hour_end = F.date_trunc("hour", F.col("event_time")) + F.expr("INTERVAL 1 HOUR")
    deadline = hour_end + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))
    delay = F.floor((F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000))
    return timed.groupBy(F.to_date("event_time").alias("dates"), F.hour("event_time").alias("hours")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("timestamp") > deadline).alias("late_messages"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def reject_rate_by_partition(judged: DataFrame) -> DataFrame:
    """Rejected share per (topic, partition, arrival date); needs ``reason``."""
    agg = judged.groupBy("topic", "partition", F.to_date("timestamp").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNotNull()).alias("rejects")
    )
    return agg.withColumn("reject_pct", rate(F.col("rejects"), F.col("messages")))


def unknown_track_types(wire: DataFrame) -> DataFrame:
    """Event types outside the known four among messages that are JSON objects.

    ``normalized`` is the type in lower case without white space around it, Unicode
    spaces included.
    """
    types = parsed(wire).where(F.col("_e").isNotNull()).select(typed_field(F.col("_e"), "custom_track").alias("custom_track"))
    agg = types.groupBy("custom_track").agg(F.count(F.lit(1)).alias("messages"))
    odd = agg.where(~F.coalesce(F.col("custom_track").isin(*KNOWN_TRACKS), F.lit(False)))
    return odd.withColumn("normalized", F.lower(F.regexp_replace("custom_track", r"(?U)^\s+|\s+$", "")))


def sketch_distinct(df: DataFrame, keys: list[str], col: str, lg_k: int, count_name: str, distinct_name: str) -> DataFrame:
    """Exact row count and approximate distinct count of ``col`` per group of ``keys``.

    Every group has an HLL sketch with ``2**lg_k`` slots, merged across tasks; the
    relative error is about ``1.04 / sqrt(2**lg_k)`` and nil for small groups.
    """
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), distinct.alias(distinct_name))


def approx_active_jobs_per_day(decoded: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact clicks and approximate distinct clicked jobs per event date."""
    clicks = decoded.where(is_track(CLICK) & F.col("job_id").isNotNull() & F.col("event_time").isNotNull())
    dated = clicks.select(F.to_date("event_time").alias("dates"), "job_id")
    return sketch_distinct(dated, ["dates"], "job_id", lg_k, "clicks", "active_jobs")


def approx_ingest_lag_percentiles(decoded_with_wire: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival lag per date.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches across tasks, so no group is sorted in full.
    """
    timed = decoded_with_wire.where(F.col("event_time").isNotNull())
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000.0)
    agg = timed.groupBy(F.to_date("event_time").alias("dates")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "dates",
        "messages",
        F.col("_q")[0].alias("p50_lag"),
        F.col("_q")[1].alias("p95_lag"),
        F.col("_q")[2].alias("p99_lag"),
    )


def approx_distinct_events_per_hour(decoded: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact messages and approximate distinct event ids per event hour."""
    timed = decoded.where(F.col("event_time").isNotNull()).select(
        F.to_date("event_time").alias("dates"), F.hour("event_time").alias("hours"), "create_time"
    )
    return sketch_distinct(timed, ["dates", "hours"], "create_time", lg_k, "messages", "distinct_events")

