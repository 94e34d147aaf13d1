"""Hourly rollup of tracking events into facts, and company enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.measures import hourly_measures
from adpulse.functions.wire import TS_PATTERN
from adpulse.schemas import FACT_COLUMNS, LIVE_SOURCE


def hour_keys(time_col: str = "event_time") -> list[Column]:
    """UTC date and hour (0-23) of the event time, then the four ids."""
    t = F.col(time_col)
    return [
        F.to_date(t).alias("dates"),
        F.hour(t).alias("hours"),
        F.col("job_id"),
        F.col("campaign_id"),
        F.col("group_id"),
        F.col("publisher_id"),
    ]


def hourly_rollup(events: DataFrame) -> DataFrame:
    """One row per (dates, hours, job, campaign, group, publisher) with measures.

    NULL is a key value of its own, so undecodable messages share the
    all-NULL key.  One hash aggregate: partial sums per task, then a single
    shuffle on the six keys, which spreads a hot job across hours and
    publishers.
    """
    return events.groupBy(*hour_keys()).agg(*hourly_measures())


def job_company_map(job: DataFrame) -> DataFrame:
    """(job_id, company_id) of every job row; no other column is read."""
    return job.select(F.col("id").cast("bigint").alias("job_id"), F.col("company_id").cast("int"))


def enrich_company(facts: DataFrame, job: DataFrame) -> DataFrame:
    """Add ``company_id`` of the fact's job; unknown or NULL jobs get NULL.

    Campaign and group stay as the events carried them.  ``job.id`` must be
    unique.  The join runs after aggregation; Spark broadcasts the map if its size
    is below the session's threshold and splits hot jobs otherwise.
    """
    mapping = job_company_map(job).withColumnRenamed("job_id", "_job_id")
    joined = facts.drop("company_id").join(mapping, facts["job_id"].cast("bigint") == mapping["_job_id"], "left")
    return joined.drop("_job_id")


def write_clock(clock: Column | None = None) -> Column:
    """The write clock as ``yyyy-MM-dd HH:mm:ss`` (one value per query)."""
    return F.date_format(clock if clock is not None else F.current_timestamp(), TS_PATTERN)


def finish_facts(enriched: DataFrame, clock: Column | None = None, source: str = LIVE_SOURCE) -> DataFrame:
    """Tag lineage, stamp the write clock and order the 15 fact columns."""
    return enriched.withColumn("sources", F.lit(source)).withColumn("updated_at", write_clock(clock)).select(*FACT_COLUMNS)


def events_to_facts(events: DataFrame, job: DataFrame, clock: Column | None = None) -> DataFrame:
    """Decoded events -> enriched hourly facts in the 15-column layout."""
    return finish_facts(enrich_company(hourly_rollup(events), job), clock)
