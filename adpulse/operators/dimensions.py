"""The job catalogue over time: edits, states as of a moment, key pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adpulse.operators.changelog import latest_per_key
from adpulse.operators.rollup import job_company_map

# Among edits of one job at the same instant, the state with the greatest
# company (NULL lowest) wins; campaign and group only break exact ties.
_EDIT_TIE_ORDER = ["company_id", "campaign_id", "group_id"]


def edit_states(edits: DataFrame) -> DataFrame:
    """One state per (job_id, edited_at); repeated deliveries count once."""
    e = edits.select("job_id", "edited_at", "company_id", "campaign_id", "group_id")
    return latest_per_key(e, ["job_id", "edited_at"], _EDIT_TIE_ORDER)


def apply_job_edits(job: DataFrame, edits: DataFrame) -> DataFrame:
    """Each job's latest state: its newest edit, else its catalogue row.

    An edit replaces campaign, group and company together (NULL included);
    jobs found only in the edits are inserted.  ``edited_at`` is the time of
    the chosen edit, NULL for unedited jobs.
    """
    newest = latest_per_key(
        edits.select("job_id", "edited_at", *_EDIT_TIE_ORDER), ["job_id"], ["edited_at", *_EDIT_TIE_ORDER]
    ).select(F.col("job_id").alias("id"), "campaign_id", "group_id", "company_id", "edited_at")
    untouched = job.join(newest.select(F.col("id").alias("_edited")), job["id"] == F.col("_edited"), "left_anti")
    untouched = untouched.select(
        F.col("id").cast("bigint"), "campaign_id", "group_id", "company_id", F.lit(None).cast("timestamp").alias("edited_at")
    )
    return untouched.unionByName(newest)


def job_history(job: DataFrame, edits: DataFrame) -> DataFrame:
    """Each job's states with the periods ``[valid_from, valid_to)`` in which they held.

    The catalogue row is the state before the first edit (``valid_from`` NULL), and the
    last state is open-ended (``valid_to`` NULL).  Edits that change nothing begin no
    period.
    """
    state = ["campaign_id", "group_id", "company_id"]
    before = job.select(F.col("id").cast("bigint"), F.lit(None).cast("timestamp").alias("valid_from"), *state)
    after = edit_states(edits).select(F.col("job_id").alias("id"), F.col("edited_at").alias("valid_from"), *state)
    w = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    states = before.unionByName(after).withColumn("_before", F.lag(F.struct(*state)).over(w))
    begun = states.where(~F.struct(*state).eqNullSafe(F.col("_before")))
    return begun.select("id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), *state)


def company_states(job: DataFrame, edits: DataFrame) -> DataFrame:
    """(job_id, states) of every job: its companies in order, each with the time it began.

    The catalogue row comes first, with no time.  An array is as long as its job has edits.
    """
    before = job_company_map(job).withColumn("since", F.lit(None).cast("timestamp"))
    after = edit_states(edits).select("job_id", "company_id", F.col("edited_at").alias("since"))
    states = F.sort_array(F.collect_list(F.struct("since", F.col("company_id").cast("int").alias("company_id"))))
    return before.unionByName(after).groupBy("job_id").agg(states.alias("states"))


def company_as_of(rows: DataFrame, time_col: str, job: DataFrame, edits: DataFrame) -> DataFrame:
    """Add or replace ``company_id``: the company the row's job had at ``time_col``.

    An exact as-of join that reads each table once and pairs a row with one row of its
    job, whose states are searched for the last that had begun.  Unknown jobs have
    no company, and a row without a time gets the one of the catalogue.
    """
    states = company_states(job, edits).toDF("_job", "_states")
    joined = rows.withColumn("_t", F.to_timestamp(time_col)).join(states, F.col("job_id").cast("bigint") == F.col("_job"), "left")
    begun = F.filter("_states", lambda s: s["since"].isNull() | (s["since"] <= F.col("_t")))
    company = F.try_element_at(begun, F.lit(-1))["company_id"]
    return joined.withColumn("company_id", company).drop("_t", "_job", "_states")


def dimension_key_pools(job: DataFrame, publishers: DataFrame) -> DataFrame:
    """Producer key pools: value and its weight (job rows carrying it).

    Jobs, campaigns and non-NULL groups are weighted by job count;
    publishers are distinct ids with weight 1.  NULL is never pooled.
    """

    def pool(name: str, col: str) -> DataFrame:
        return (
            job.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("bigint").alias("value"))
            .agg(F.count(F.lit(1)).alias("entries"))
            .select(F.lit(name).alias("pool"), "value", "entries")
        )

    pubs = (
        publishers.where(F.col("id").isNotNull())
        .select(F.col("id").cast("bigint").alias("value"))
        .distinct()
        .select(F.lit("publisher").alias("pool"), "value", F.lit(1).cast("bigint").alias("entries"))
    )
    return pool("job", "id").unionByName(pool("campaign", "campaign_id")).unionByName(pool("group", "group_id")).unionByName(pubs)


POOL_NAMES = ["job", "campaign", "group", "publisher"]


def require_pools(pools: DataFrame) -> None:
    """Fail when any key pool is empty (reads one row per pool)."""
    present = {r["pool"] for r in pools.groupBy("pool").count().collect()}
    missing = [p for p in POOL_NAMES if p not in present]
    if missing:
        raise ValueError(f"empty key pool(s): {', '.join(missing)}")
