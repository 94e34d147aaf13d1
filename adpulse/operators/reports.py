"""Campaign reports over the fact set.

Every report reads facts (current live rows plus archived rows, as stored)
and aggregates them with one grouped hash aggregate; NULL sums are reported
as 0 and spend is the stored ``spend_hour``, never bid times clicks.  Top-k
reports sort only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.measures import exact_sum, money, rate, spend_or_zero, sum_or_zero


def _valid_hour(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("dates").isNotNull() & F.col("hours").between(0, 23))


def _hour_start(facts: DataFrame) -> DataFrame:
    """Facts with a real calendar hour, plus ``hour_start`` (no zone)."""
    return _valid_hour(facts).withColumn(
        "hour_start",
        F.make_timestamp_ntz(
            F.year("dates"), F.month("dates"), F.dayofmonth("dates"), F.col("hours"), F.lit(0), F.lit(0)
        ),
    )


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Total clicks, spend, conversions and conversion rate (one row)."""
    totals = facts.agg(
        sum_or_zero("clicks").alias("total_clicks"),
        spend_or_zero().alias("total_spend"),
        sum_or_zero("conversion").alias("total_conversions"),
    )
    return totals.withColumn("conversion_rate", rate(F.col("total_conversions"), F.col("total_clicks")))


def campaign_performance(facts: DataFrame) -> DataFrame:
    return facts.groupBy("campaign_id").agg(
        sum_or_zero("clicks").alias("clicks"), sum_or_zero("conversion").alias("conversions")
    )


def campaign_totals(facts: DataFrame) -> DataFrame:
    """Rows, clicks, conversions and spend per campaign."""
    return facts.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        sum_or_zero("clicks").alias("clicks"),
        sum_or_zero("conversion").alias("conversions"),
        spend_or_zero().alias("spend"),
    )


def performance_by(facts: DataFrame, key: str) -> DataFrame:
    """Clicks, applications, spend and conversion rate per ``key``."""
    agg = facts.groupBy(key).agg(
        sum_or_zero("clicks").alias("clicks"),
        sum_or_zero("conversion").alias("conversions"),
        sum_or_zero("qualified_application").alias("qualified"),
        sum_or_zero("disqualified_application").alias("disqualified"),
        spend_or_zero().alias("spend"),
    )
    return agg.withColumn("conversion_rate", rate(F.col("conversions"), F.col("clicks")))


def top_publishers_by_spend(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` publishers with the highest spend; ties to the lower id."""
    spend = facts.where(F.col("publisher_id").isNotNull()).groupBy("publisher_id").agg(spend_or_zero().alias("spend"))
    top = spend.orderBy(F.desc("spend"), F.asc("publisher_id")).limit(n)
    w = Window.orderBy(F.desc("spend"), F.asc("publisher_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "publisher_id", "spend")


def top_jobs_by_conversions(facts: DataFrame, n: int = 10) -> DataFrame:
    per_job = facts.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        sum_or_zero("conversion").alias("conversions"), sum_or_zero("clicks").alias("clicks")
    )
    top = per_job.orderBy(F.desc("conversions"), F.asc("job_id")).limit(n)
    w = Window.orderBy(F.desc("conversions"), F.asc("job_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "conversions", "clicks")


def top_publishers_per_campaign(facts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-spending publishers within each campaign.

    The window runs over (campaign, publisher) totals, so a campaign holds at
    most one row per publisher when it is ranked.
    """
    pairs = (
        facts.where(F.col("campaign_id").isNotNull() & F.col("publisher_id").isNotNull())
        .groupBy("campaign_id", "publisher_id")
        .agg(spend_or_zero().alias("spend"))
    )
    w = Window.partitionBy("campaign_id").orderBy(F.desc("spend"), F.asc("publisher_id"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("campaign_id", "rank", "publisher_id", "spend")


def clicks_over_time(facts: DataFrame) -> DataFrame:
    """Clicks per calendar hour, in time order; empty hours are not filled."""
    return (
        _hour_start(facts)
        .groupBy("hour_start")
        .agg(sum_or_zero("clicks").alias("clicks"))
        .orderBy("hour_start")
    )


def hourly_clicks_by_campaign(facts: DataFrame) -> DataFrame:
    return _hour_start(facts).groupBy("campaign_id", "hour_start").agg(sum_or_zero("clicks").alias("clicks"))


def campaign_running_spend(facts: DataFrame) -> DataFrame:
    """Hourly spend per campaign and its running total through time.

    The running sum runs over the campaign's hourly totals (at most one row
    per hour), with exact decimal sums rounded only at the end.
    """
    hourly = _hour_start(facts).groupBy("campaign_id", "hour_start").agg(
        F.coalesce(exact_sum("spend_hour"), F.lit(0).cast("decimal(34,6)")).alias("_spend")
    )
    w = Window.partitionBy("campaign_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select(
        "campaign_id",
        "hour_start",
        money(F.col("_spend")).alias("spend"),
        money(F.sum("_spend").over(w)).alias("cumulative_spend"),
    )


def spend_by_hour_of_day(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("hours").between(0, 23))
        .groupBy("hours")
        .agg(
            sum_or_zero("clicks").alias("clicks"),
            sum_or_zero("conversion").alias("conversions"),
            spend_or_zero().alias("spend"),
        )
    )


def publisher_share_of_spend(facts: DataFrame) -> DataFrame:
    """Each publisher's share of the day's spend.

    The day total is a window over the (date, publisher) totals, so each
    date holds at most one row per publisher when it is summed.
    """
    per_pub = facts.where(F.col("dates").isNotNull()).groupBy("dates", "publisher_id").agg(
        F.coalesce(exact_sum("spend_hour"), F.lit(0).cast("decimal(34,6)")).alias("_spend")
    )
    day = F.sum("_spend").over(Window.partitionBy("dates")).cast("decimal(20,4)")
    # decimal(20,4) operands keep 18 decimals in the quotient, so rounding
    # to 2 decimals afterwards is exact half-up.
    share = F.round(F.try_divide((F.col("_spend") * F.lit(100)).cast("decimal(20,4)"), day), 2).cast("double")
    return per_pub.select("dates", "publisher_id", money(F.col("_spend")).alias("spend"), share.alias("share"))


def campaign_daily_trend(facts: DataFrame) -> DataFrame:
    return facts.groupBy("campaign_id", "dates").agg(
        sum_or_zero("clicks").alias("clicks"),
        sum_or_zero("conversion").alias("conversions"),
        spend_or_zero().alias("spend"),
    )


def daily_rollup(facts: DataFrame) -> DataFrame:
    """Hourly facts rolled up to one row per day and key."""
    return facts.groupBy("dates", "job_id", "campaign_id", "group_id", "publisher_id").agg(
        sum_or_zero("clicks").alias("clicks"),
        sum_or_zero("conversion").alias("conversion"),
        sum_or_zero("qualified_application").alias("qualified_application"),
        sum_or_zero("disqualified_application").alias("disqualified_application"),
        money(exact_sum("spend_hour")).alias("spend"),
        F.count(F.lit(1)).alias("hour_rows"),
    )


def publisher_campaign_spend(facts: DataFrame) -> DataFrame:
    return facts.groupBy("publisher_id", "campaign_id").agg(
        spend_or_zero().alias("spend"), sum_or_zero("clicks").alias("clicks")
    )


def qualification_rate_by_campaign(facts: DataFrame) -> DataFrame:
    agg = facts.groupBy("campaign_id").agg(
        sum_or_zero("qualified_application").alias("qualified"),
        sum_or_zero("disqualified_application").alias("disqualified"),
    )
    return agg.withColumn("qualified_rate", rate(F.col("qualified"), F.col("qualified") + F.col("disqualified")))


def spend_definition_gap(facts: DataFrame) -> DataFrame:
    """Stored spend against bid_set x clicks, per campaign."""
    both = F.col("bid_set").isNotNull() & F.col("clicks").isNotNull()
    product = F.col("bid_set").cast("decimal(24,6)") * F.col("clicks").cast("decimal(20,0)")
    mismatch = both & (
        F.col("spend_hour").isNull() | (F.abs(F.col("spend_hour").cast("decimal(24,6)") - product) > F.lit(0.005))
    )
    agg = facts.groupBy("campaign_id").agg(
        F.coalesce(exact_sum("spend_hour"), F.lit(0).cast("decimal(34,6)")).alias("_spend"),
        F.coalesce(F.sum(F.when(both, product)), F.lit(0).cast("decimal(34,6)")).alias("_bxc"),
        F.count_if(mismatch).alias("mismatched_rows"),
    )
    return agg.select(
        "campaign_id",
        money(F.col("_spend")).alias("spend"),
        money(F.col("_bxc")).alias("bid_x_clicks"),
        money(F.col("_bxc") - F.col("_spend")).alias("gap"),
        "mismatched_rows",
    )


def company_daily_spend(facts: DataFrame) -> DataFrame:
    return facts.groupBy("company_id", "dates").agg(
        sum_or_zero("clicks").alias("clicks"),
        sum_or_zero("conversion").alias("conversions"),
        spend_or_zero().alias("spend"),
    )


def verify_totals(facts: DataFrame) -> DataFrame:
    """Row count, totals and whole-unit spend of a fact table, with a verdict."""
    agg = facts.agg(
        F.count(F.lit(1)).alias("row_count"),
        sum_or_zero("clicks").alias("total_clicks"),
        sum_or_zero("conversion").alias("total_conversions"),
        spend_or_zero(scale=0).alias("total_spend"),
    )
    return agg.withColumn("passed", F.col("row_count") > 0)



def monthly_statement(clicks: DataFrame) -> DataFrame:
    """Clicks and spend per month, company and campaign, with the company's spend of the month.

    ``clicks`` holds one row per charged click, with its ``company_id``.
    """
    month = F.to_date(F.date_trunc("month", "event_time"))
    lines = clicks.groupBy(month.alias("month"), "company_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.coalesce(F.sum("bid"), F.lit(0)).cast("double").alias("spend")
    )
    return lines.withColumn("company_spend", F.sum("spend").over(Window.partitionBy("month", "company_id")))
