"""Runnable streaming jobs over the tracking table, drained to completion.

Each job streams the ``tracking_wire`` table (a stand-in for the topic)
through its streaming query with a bounded trigger, waits until everything
available has been processed, and returns what its sink then holds.  In
production the same builders run on a Kafka source with a 10-second trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.changelog import current_facts, current_facts_without_batch
from adpulse.operators.reports import verify_totals
from adpulse.plans import common as C
from adpulse.plans.sql import DECODED_WIRE_CTE, FACTS_FROM_WIRE_CTE
from adpulse.schemas import CHANGELOG_SCHEMA, FACT_SCHEMA
from adpulse.session import run_folder
from adpulse.sources import tables as TB
from adpulse.sources.slices import read_slices
from adpulse.sources.wire import arrivals, as_glob, file_wire_stream
from adpulse.streaming import jobs as J


def wire_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tracking table read as a stream of wire messages."""
    return file_wire_stream(
        spark, as_glob(TB.table_path(root, TB.TRACKING_WIRE)), max_files_per_trigger=max_files_per_trigger
    )


def drain(query) -> None:
    """Wait for a bounded query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_changelog(
    spark: SparkSession,
    wire: DataFrame,
    root: str,
    base: str,
    late: str = "keep",
    load_job: Callable[[], DataFrame] | None = None,
) -> str:
    """Drain ``wire`` through the changelog job; return the changelog path.

    ``load_job`` reads the job catalogue for each micro-batch, by default the stored table.
    """
    path = f"{base}/changelog"
    load_job = load_job or (lambda: C.job(spark, root))
    drain(J.start_changelog(wire, load_job, path, f"{base}/checkpoint", late=late, trigger=None))
    return path


def stream_tracking_to_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the changelog written by the streaming rollup."""
    C.start(spark)
    base = run_folder(spark, "stream_changelog")
    path = run_changelog(spark, wire_stream(spark, root), root, base)
    return current_facts_without_batch(read_or_empty(spark, path, CHANGELOG_SCHEMA))


def arrival_slice(wire: DataFrame, slices: int) -> Column:
    """Number of the message's stretch of broker time, from 0; the stretches are about equal in size.

    Messages without a broker time come first.
    """
    arrival = F.unix_micros("timestamp")
    shares = [i / slices for i in range(1, slices)]
    cuts = wire.agg(F.percentile_approx(arrival, shares).alias("cuts")).first()["cuts"] or []
    passed = sum((F.coalesce(arrival > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    return F.format_string("%05d", passed)


def run_in_slices(spark: SparkSession, root: str, base: str, slices: int, late: str = "keep") -> str:
    """Feed the tracking table to the changelog job in order of arrival; return the changelog path.

    The job stops after each slice and resumes from its checkpoint, with its state,
    offsets and watermark, when the next slice has been added to the topic folder.
    """
    wire = C.wire(spark, root)
    path = f"{base}/changelog"
    for _ in arrivals(wire, arrival_slice(wire, slices), base):
        path = run_changelog(spark, file_wire_stream(spark, f"{base}/topic"), root, base, late=late)
    return path


def stream_tracking_drop_late(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the changelog when messages for closed hours are dropped.

    Messages come in four slices of arrival time, so that the watermark moves on
    between them and late messages meet hours that have closed.
    """
    C.start(spark)
    path = run_in_slices(spark, root, run_folder(spark, "stream_changelog_drop_late"), slices=4, late="drop")
    return current_facts_without_batch(read_or_empty(spark, path, CHANGELOG_SCHEMA))


def resume_stream_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Current rows after the stream job stopped halfway and resumed from its checkpoint."""
    C.start(spark)
    path = run_in_slices(spark, root, run_folder(spark, "resume"), slices=2)
    return current_facts_without_batch(read_or_empty(spark, path, CHANGELOG_SCHEMA))


def scheduled_ingest_and_verify(spark: SparkSession, root: str) -> DataFrame:
    """Check the job table, drain the topic through the stream job, verify.

    Fails when the job table cannot be read or no fact rows were written.
    """
    C.start(spark)
    job_rows = C.job(spark, root).count()
    print(f"job table: {job_rows} rows")
    base = run_folder(spark, "scheduled_ingest")
    path = run_changelog(spark, wire_stream(spark, root), root, base)
    current = current_facts(read_or_empty(spark, path, CHANGELOG_SCHEMA))
    totals = verify_totals(current).first()
    print(
        f"facts: {totals['row_count']} rows, {totals['total_clicks']} clicks, "
        f"{totals['total_conversions']} conversions, spend {totals['total_spend']:.0f}"
    )
    if not totals["passed"]:
        raise RuntimeError("no fact rows were written")
    return verify_totals(current).select(
        F.lit(job_rows).cast("bigint").alias("job_rows"),
        F.col("row_count").alias("fact_rows"),
        "total_clicks",
        "total_conversions",
        "total_spend",
        "passed",
    )


def stream_current_facts_upsert(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    base = run_folder(spark, "stream_upsert")
    path = f"{base}/current"
    drain(J.start_current_facts_upsert(wire_stream(spark, root), lambda: C.job(spark, root), path, f"{base}/checkpoint", trigger=None))
    return read_slices(spark, path, FACT_SCHEMA, "dates")


TOTALS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ["messages", "clicks", "conversions", "qualified", "disqualified"]]
    + [T.StructField("spend", T.DoubleType())]
)
CAMPAIGNS = T.StructType(
    [T.StructField("campaign_id", T.IntegerType()), T.StructField("clicks", T.LongType()), T.StructField("conversions", T.LongType())]
)
TOP = T.StructType(
    [T.StructField("rank", T.IntegerType()), T.StructField("publisher_id", T.IntegerType()), T.StructField("spend", T.DoubleType())]
)
HOURS = T.StructType(
    [T.StructField("hour_start", T.TimestampType()), T.StructField("clicks", T.LongType()), T.StructField("dates", T.DateType())]
)
_REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
_MESSAGES = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def stream_kpi_running_totals(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    base = run_folder(spark, "stream_totals")
    drain(J.start_running_totals(wire_stream(spark, root), f"{base}/out", f"{base}/checkpoint", trigger=None))
    return read_slices(spark, f"{base}/out", TOTALS)


def stream_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    base = run_folder(spark, "stream_campaigns")
    drain(J.start_campaign_counts(wire_stream(spark, root), f"{base}/out", f"{base}/checkpoint", trigger=None))
    return read_slices(spark, f"{base}/out", CAMPAIGNS)


def stream_top_publishers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    base = run_folder(spark, "stream_top_publishers")
    drain(J.start_top_publishers(wire_stream(spark, root), f"{base}/out", f"{base}/checkpoint", trigger=None))
    return read_slices(spark, f"{base}/out", TOP)


def stream_hourly_clicks(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    base = run_folder(spark, "stream_hourly_clicks")
    drain(J.start_hourly_clicks(wire_stream(spark, root), f"{base}/out", f"{base}/checkpoint", trigger=None))
    return read_slices(spark, f"{base}/out", HOURS, "dates").drop("dates")


def stream_rejects_quarantine(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    base = run_folder(spark, "stream_quarantine")
    drain(J.start_rejects_quarantine(wire_stream(spark, root), f"{base}/quarantine", f"{base}/checkpoint", trigger=None))
    return read_or_empty(spark, f"{base}/quarantine", _REJECTS)


def stream_republish_clean_events(
    spark: SparkSession, root: str, bootstrap_servers: str | None = None, topic: str = "clean-events"
) -> DataFrame:
    """Publish the accepted events to a topic of their own and return the messages.

    All replicas of a broker must acknowledge each message; without a broker, a folder
    of files stands in for the topic.
    """
    C.start(spark)
    base = run_folder(spark, "stream_republish")
    target = {"bootstrap_servers": bootstrap_servers, "topic": topic} if bootstrap_servers else {"folder": f"{base}/topic"}
    drain(J.start_republish(wire_stream(spark, root), f"{base}/checkpoint", **target, trigger=None))
    return J.clean_messages(C.wire(spark, root)) if bootstrap_servers else read_or_empty(spark, f"{base}/topic", _MESSAGES)


def stream_dedupe_within_watermark(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    base = run_folder(spark, "stream_dedupe")
    drain(J.start_dedupe(wire_stream(spark, root), f"{base}/out", f"{base}/checkpoint", trigger=None))
    return spark.read.parquet(f"{base}/out")


# Plain-SQL statements of the drained results (see adpulse.plans.sql).
_DW = "WITH " + DECODED_WIRE_CTE

STREAM_KPI_RUNNING_TOTALS_SQL = (
    _DW
    + """
SELECT count(*) AS messages, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified,
       CAST(COALESCE(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend
FROM decoded"""
)

STREAM_CAMPAIGN_PERFORMANCE_SQL = (
    _DW
    + """
SELECT campaign_id, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions
FROM decoded GROUP BY campaign_id"""
)

STREAM_TOP_PUBLISHERS_BY_SPEND_SQL = (
    _DW
    + """
SELECT CAST(row_number() OVER (ORDER BY spend DESC, publisher_id) AS INTEGER) AS rank, publisher_id, spend
FROM (SELECT publisher_id, CAST(COALESCE(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS DOUBLE) AS spend
      FROM decoded WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
ORDER BY spend DESC, publisher_id LIMIT 10"""
)

STREAM_HOURLY_CLICKS_SQL = (
    _DW
    + """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS clicks
FROM decoded WHERE event_time IS NOT NULL AND custom_track = 'click' GROUP BY 1"""
)

SCHEDULED_INGEST_AND_VERIFY_SQL = (
    "WITH "
    + FACTS_FROM_WIRE_CTE
    + """
SELECT (SELECT count(*) FROM job) AS job_rows, count(*) AS fact_rows,
       CAST(COALESCE(sum(clicks), 0) AS BIGINT) AS total_clicks,
       CAST(COALESCE(sum(conversion), 0) AS BIGINT) AS total_conversions,
       COALESCE(CAST(round(sum(CAST(spend_hour AS DECIMAL(24,6))), 0) AS DOUBLE), 0.0) AS total_spend,
       count(*) > 0 AS passed
FROM facts"""
)
