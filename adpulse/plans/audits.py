"""Audits of the raw tracking messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import audits as A
from adpulse.operators.decode import dedupe_events, judged_events, with_reject_reason
from adpulse.operators.rollup import events_to_facts
from adpulse.plans import common as C
from adpulse.plans.sql import DECODED_WIRE_CTE, ratio2
from adpulse.schemas import DECODED_COLUMNS
from adpulse.session import run_folder
from adpulse.sources import tables as T

_W = "WITH " + DECODED_WIRE_CTE


def decode_tracking_wire(spark: SparkSession, root: str) -> DataFrame:
    """Typed tracking events, one per message, bad input as NULL fields."""
    C.start(spark)
    return C.decoded(spark, root)


DECODE_TRACKING_WIRE_SQL = (
    _W
    + """
SELECT topic, "partition", "offset", create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, event_time
FROM decoded"""
)

# Why a message is rejected, first applicable reason first.
_REASON_SQL = """CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN NOT is_obj THEN 'not_json'
            WHEN has_bad_field THEN 'bad_field'
            WHEN event_time IS NULL THEN 'bad_time' END"""


def split_rejects(spark: SparkSession, root: str, facts: str | None = None) -> DataFrame:
    """Rejected messages with their reason; the accepted ones are rolled up into ``facts``.

    One pass parses the messages and writes both kinds, apart from each other: the
    rejects are the quarantine table that is returned, and the accepted events go on to
    the hourly facts, written by date.
    """
    C.start(spark)
    base = run_folder(spark, "judged_messages")
    judged = judged_events(C.wire(spark, root))
    judged.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(base)
    stored = spark.read.schema(judged.schema.add("rejected", "boolean")).parquet(base)
    accepted = stored.where("not rejected").select(*DECODED_COLUMNS)
    T.write_partitioned(events_to_facts(accepted, C.job(spark, root)), facts or run_folder(spark, "accepted_facts"))
    return stored.where("rejected").select("topic", "partition", "offset", "value", "reason")


SPLIT_REJECTS_SQL = (
    _W
    + f"""
SELECT topic, "partition", "offset", value, reason FROM (SELECT *, {_REASON_SQL} AS reason FROM decoded)
WHERE reason IS NOT NULL"""
)


def dedupe_tracking_events(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return dedupe_events(C.decoded(spark, root, "timestamp"))


DEDUPE_TRACKING_EVENTS_SQL = (
    _W
    + """
SELECT topic, "partition", "offset", create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY create_time ORDER BY "timestamp", "partition", "offset") AS _rn FROM decoded)
WHERE create_time IS NULL OR _rn = 1"""
)


def job_activity_span(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.job_activity_span(C.decoded(spark, root), C.job(spark, root))


JOB_ACTIVITY_SPAN_SQL = (
    _W
    + """
SELECT d.job_id, count(*) AS messages, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       bool_or(j.id IS NOT NULL) AS in_catalogue
FROM decoded d LEFT JOIN job j ON CAST(d.job_id AS BIGINT) = j.id
WHERE d.job_id IS NOT NULL GROUP BY d.job_id"""
)


def inactive_jobs(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.inactive_jobs(C.decoded(spark, root), C.job(spark, root))


INACTIVE_JOBS_SQL = (
    _W
    + """
SELECT id, campaign_id, group_id, company_id FROM job
WHERE id NOT IN (SELECT CAST(job_id AS BIGINT) FROM decoded WHERE job_id IS NOT NULL)"""
)


def unknown_job_activity(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.unknown_job_activity(C.decoded(spark, root), C.job(spark, root))


UNKNOWN_JOB_ACTIVITY_SQL = (
    _W
    + """
SELECT job_id, count(*) AS messages, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM decoded WHERE job_id IS NOT NULL AND CAST(job_id AS BIGINT) NOT IN (SELECT id FROM job WHERE id IS NOT NULL)
GROUP BY job_id"""
)


def campaign_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.campaign_mismatch_audit(C.decoded(spark, root), C.job(spark, root))


CAMPAIGN_MISMATCH_AUDIT_SQL = (
    _W
    + """
SELECT * FROM (
  SELECT d.job_id, count(*) AS messages,
         count(*) FILTER (WHERE d.campaign_id IS DISTINCT FROM j.campaign_id) AS campaign_mismatches,
         count(*) FILTER (WHERE d.group_id IS DISTINCT FROM j.group_id) AS group_mismatches
  FROM decoded d JOIN job j ON CAST(d.job_id AS BIGINT) = j.id GROUP BY d.job_id)
WHERE campaign_mismatches > 0 OR group_mismatches > 0"""
)


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.duplicate_event_audit(C.decoded(spark, root, "value", "timestamp"))


DUPLICATE_EVENT_AUDIT_SQL = (
    _W
    + """
SELECT create_time, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM decoded WHERE create_time IS NOT NULL GROUP BY create_time HAVING count(*) > 1"""
)


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.late_event_audit(C.decoded(spark, root, "timestamp"))


LATE_EVENT_AUDIT_SQL = (
    _W
    + """
SELECT CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us("timestamp") > epoch_us(date_trunc('hour', event_time)) + 4200000000) AS late_messages,
       max(CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM decoded WHERE event_time IS NOT NULL GROUP BY 1, 2"""
)


def reject_rate_by_partition(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.reject_rate_by_partition(with_reject_reason(C.wire(spark, root)))


REJECT_RATE_BY_PARTITION_SQL = (
    _W
    + f"""
SELECT topic, "partition", arrival_date, messages, rejects, {ratio2('rejects', 'messages')} AS reject_pct
FROM (SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date, count(*) AS messages,
             count(*) FILTER (WHERE {_REASON_SQL} IS NOT NULL) AS rejects
      FROM decoded GROUP BY 1, 2, 3)"""
)


def unknown_track_types(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.unknown_track_types(C.wire(spark, root))


UNKNOWN_TRACK_TYPES_SQL = (
    _W
    + r"""
SELECT custom_track, count(*) AS messages, lower(regexp_replace(custom_track, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS normalized
FROM decoded WHERE is_obj AND (custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified'))
GROUP BY custom_track"""
)


def approx_active_jobs_per_day(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.approx_active_jobs_per_day(C.decoded(spark, root))


def approx_ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.approx_ingest_lag_percentiles(C.decoded(spark, root, "timestamp"))


def approx_distinct_events_per_hour(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return A.approx_distinct_events_per_hour(C.decoded(spark, root))

