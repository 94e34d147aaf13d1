"""Dashboard and campaign reports over the fact set.

The fact set is the current live rows of the changelog plus every archived
row, as stored (see :func:`adpulse.operators.changelog.unified_facts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.measures import CLICK, is_track
from adpulse.operators import reports as R
from adpulse.operators.changelog import current_facts, unified_facts
from adpulse.operators.decode import dedupe_events
from adpulse.operators.dimensions import company_as_of
from adpulse.plans import common as C
from adpulse.plans.sql import DECODED_WIRE_CTE, UNIFIED_FACTS_CTE, money2, ratio2


def facts(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return unified_facts(C.changelog(spark, root), C.history(spark, root))


_W = "WITH " + UNIFIED_FACTS_CTE


def _sum0(c: str) -> str:
    return f"CAST(COALESCE(sum({c}), 0) AS BIGINT)"


def _spend0(c: str = "spend_hour") -> str:
    return f"COALESCE({money2(c)}, 0.0)"


def _hour_start() -> str:
    return "(CAST(dates AS TIMESTAMP) + to_hours(hours))"


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.kpi_summary(facts(spark, root))


KPI_SUMMARY_SQL = (
    _W
    + f"""
SELECT total_clicks, total_spend, total_conversions, {ratio2('total_conversions', 'total_clicks')} AS conversion_rate
FROM (SELECT {_sum0('clicks')} AS total_clicks, {_spend0()} AS total_spend, {_sum0('conversion')} AS total_conversions FROM facts)"""
)


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.campaign_performance(facts(spark, root))


CAMPAIGN_PERFORMANCE_SQL = (
    _W + f"SELECT campaign_id, {_sum0('clicks')} AS clicks, {_sum0('conversion')} AS conversions FROM facts GROUP BY campaign_id"
)


def _performance_sql(key: str) -> str:
    return (
        _W
        + f"""
SELECT {key}, clicks, conversions, qualified, disqualified, spend, {ratio2('conversions', 'clicks')} AS conversion_rate
FROM (SELECT {key}, {_sum0('clicks')} AS clicks, {_sum0('conversion')} AS conversions,
             {_sum0('qualified_application')} AS qualified, {_sum0('disqualified_application')} AS disqualified,
             {_spend0()} AS spend
      FROM facts GROUP BY {key})"""
    )


def company_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.performance_by(facts(spark, root), "company_id")


COMPANY_PERFORMANCE_SQL = _performance_sql("company_id")


def job_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.performance_by(facts(spark, root), "job_id")


JOB_PERFORMANCE_SQL = _performance_sql("job_id")


def publisher_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.performance_by(facts(spark, root), "publisher_id")


PUBLISHER_PERFORMANCE_SQL = _performance_sql("publisher_id")


def top_publishers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.top_publishers_by_spend(facts(spark, root), 10)


TOP_PUBLISHERS_BY_SPEND_SQL = (
    _W
    + f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, publisher_id) AS INTEGER) AS rank, publisher_id, spend
FROM (SELECT publisher_id, {_spend0()} AS spend FROM facts WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
ORDER BY spend DESC, publisher_id LIMIT 10"""
)


def top_jobs_by_conversions(spark: SparkSession, root: str) -> DataFrame:
    return R.top_jobs_by_conversions(facts(spark, root), 10)


TOP_JOBS_BY_CONVERSIONS_SQL = (
    _W
    + f"""
SELECT CAST(row_number() OVER (ORDER BY conversions DESC, job_id) AS INTEGER) AS rank, job_id, conversions, clicks
FROM (SELECT job_id, {_sum0('conversion')} AS conversions, {_sum0('clicks')} AS clicks FROM facts
      WHERE job_id IS NOT NULL GROUP BY job_id)
ORDER BY conversions DESC, job_id LIMIT 10"""
)


def top_publishers_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    return R.top_publishers_per_campaign(facts(spark, root), 3)


TOP_PUBLISHERS_PER_CAMPAIGN_SQL = (
    _W
    + f"""
SELECT campaign_id, rank, publisher_id, spend FROM (
  SELECT campaign_id, publisher_id, spend,
         CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY spend DESC, publisher_id) AS INTEGER) AS rank
  FROM (SELECT campaign_id, publisher_id, {_spend0()} AS spend FROM facts
        WHERE campaign_id IS NOT NULL AND publisher_id IS NOT NULL GROUP BY campaign_id, publisher_id))
WHERE rank <= 3"""
)


def clicks_over_time(spark: SparkSession, root: str) -> DataFrame:
    return R.clicks_over_time(facts(spark, root))


CLICKS_OVER_TIME_SQL = (
    _W
    + f"""
SELECT {_hour_start()} AS hour_start, {_sum0('clicks')} AS clicks FROM facts
WHERE dates IS NOT NULL AND hours BETWEEN 0 AND 23 GROUP BY 1 ORDER BY 1"""
)


def hourly_clicks_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_clicks_by_campaign(facts(spark, root))


HOURLY_CLICKS_BY_CAMPAIGN_SQL = (
    _W
    + f"""
SELECT campaign_id, {_hour_start()} AS hour_start, {_sum0('clicks')} AS clicks FROM facts
WHERE dates IS NOT NULL AND hours BETWEEN 0 AND 23 GROUP BY 1, 2"""
)


def campaign_running_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.campaign_running_spend(facts(spark, root))


CAMPAIGN_RUNNING_SPEND_SQL = (
    _W
    + f"""
SELECT campaign_id, hour_start, CAST(round(s, 2) AS DOUBLE) AS spend,
       CAST(round(sum(s) OVER (PARTITION BY campaign_id ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_spend
FROM (SELECT campaign_id, {_hour_start()} AS hour_start, COALESCE(sum(CAST(spend_hour AS DECIMAL(24,6))), 0) AS s
      FROM facts WHERE dates IS NOT NULL AND hours BETWEEN 0 AND 23 GROUP BY 1, 2)"""
)


def spend_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return R.spend_by_hour_of_day(facts(spark, root))


SPEND_BY_HOUR_OF_DAY_SQL = (
    _W
    + f"""
SELECT hours, {_sum0('clicks')} AS clicks, {_sum0('conversion')} AS conversions, {_spend0()} AS spend
FROM facts WHERE hours BETWEEN 0 AND 23 GROUP BY hours"""
)


def publisher_share_of_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.publisher_share_of_spend(facts(spark, root))


PUBLISHER_SHARE_OF_SPEND_SQL = (
    _W
    + """
SELECT dates, publisher_id, CAST(round(s, 2) AS DOUBLE) AS spend,
       CASE WHEN d = 0 THEN NULL ELSE CAST(round(CAST(s * 100 AS DECIMAL(38,18)) / d, 2) AS DOUBLE) END AS share
FROM (SELECT dates, publisher_id, s, sum(s) OVER (PARTITION BY dates) AS d
      FROM (SELECT dates, publisher_id, COALESCE(sum(CAST(spend_hour AS DECIMAL(24,6))), 0) AS s
            FROM facts WHERE dates IS NOT NULL GROUP BY 1, 2))"""
)


def campaign_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.campaign_daily_trend(facts(spark, root))


CAMPAIGN_DAILY_TREND_SQL = (
    _W
    + f"""
SELECT campaign_id, dates, {_sum0('clicks')} AS clicks, {_sum0('conversion')} AS conversions, {_spend0()} AS spend
FROM facts GROUP BY campaign_id, dates"""
)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_rollup(facts(spark, root))


DAILY_ROLLUP_SQL = (
    _W
    + f"""
SELECT dates, job_id, campaign_id, group_id, publisher_id, {_sum0('clicks')} AS clicks, {_sum0('conversion')} AS conversion,
       {_sum0('qualified_application')} AS qualified_application, {_sum0('disqualified_application')} AS disqualified_application,
       {money2('spend_hour')} AS spend, count(*) AS hour_rows
FROM facts GROUP BY dates, job_id, campaign_id, group_id, publisher_id"""
)


def publisher_campaign_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.publisher_campaign_spend(facts(spark, root))


PUBLISHER_CAMPAIGN_SPEND_SQL = (
    _W
    + f"""
SELECT publisher_id, campaign_id, {_spend0()} AS spend, {_sum0('clicks')} AS clicks FROM facts GROUP BY publisher_id, campaign_id"""
)


def qualification_rate_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return R.qualification_rate_by_campaign(facts(spark, root))


QUALIFICATION_RATE_BY_CAMPAIGN_SQL = (
    _W
    + f"""
SELECT campaign_id, qualified, disqualified, {ratio2('qualified', 'qualified + disqualified')} AS qualified_rate
FROM (SELECT campaign_id, {_sum0('qualified_application')} AS qualified, {_sum0('disqualified_application')} AS disqualified
      FROM facts GROUP BY campaign_id)"""
)


def spend_definition_gap(spark: SparkSession, root: str) -> DataFrame:
    return R.spend_definition_gap(facts(spark, root))


SPEND_DEFINITION_GAP_SQL = (
    _W
    + """
SELECT campaign_id, CAST(round(s, 2) AS DOUBLE) AS spend, CAST(round(b, 2) AS DOUBLE) AS bid_x_clicks,
       CAST(round(b - s, 2) AS DOUBLE) AS gap, mismatched_rows
FROM (SELECT campaign_id,
             COALESCE(sum(CAST(spend_hour AS DECIMAL(24,6))), 0) AS s,
             COALESCE(sum(CASE WHEN bid_set IS NOT NULL AND clicks IS NOT NULL
                               THEN CAST(bid_set AS DECIMAL(24,6)) * clicks END), 0) AS b,
             count(*) FILTER (WHERE bid_set IS NOT NULL AND clicks IS NOT NULL AND (spend_hour IS NULL
                   OR abs(CAST(spend_hour AS DECIMAL(24,6)) - CAST(bid_set AS DECIMAL(24,6)) * clicks) > 0.005)) AS mismatched_rows
      FROM facts GROUP BY campaign_id)"""
)


def company_daily_spend_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per company, crediting each fact to its job's company
    at the time the fact was written."""
    C.start(spark)
    current = current_facts(C.changelog(spark, root))
    credited = company_as_of(current, "updated_at", C.job(spark, root), C.job_edits(spark, root))
    return R.company_daily_spend(credited)


def monthly_company_statement(spark: SparkSession, root: str) -> DataFrame:
    """Charge each click once, to the company that had the job when it was clicked."""
    C.start(spark)
    events = dedupe_events(C.decoded(spark, root, "timestamp"))
    clicks = events.where(is_track(CLICK) & F.col("event_time").isNotNull()).select("job_id", "campaign_id", "bid", "event_time")
    return R.monthly_statement(company_as_of(clicks, "event_time", C.job(spark, root), C.job_edits(spark, root)))


MONTHLY_COMPANY_STATEMENT_SQL = (
    "WITH "
    + DECODED_WIRE_CTE
    + """,
charged AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY create_time ORDER BY "timestamp", "partition", "offset") AS nth FROM decoded)
  WHERE (create_time IS NULL OR nth = 1) AND custom_track = 'click' AND event_time IS NOT NULL
),
states AS (
  SELECT id AS job_id, CAST(-9e17 AS BIGINT) AS since, company_id FROM job
  UNION ALL
  SELECT job_id, epoch_us(edited_at), max(company_id) FROM job_edits GROUP BY ALL
),
lines AS (
  SELECT CAST(date_trunc('month', c.event_time) AS DATE) AS month, s.company_id, c.campaign_id, count(*) AS clicks,
         CAST(coalesce(sum(c.bid), 0) AS DOUBLE) AS spend
  FROM charged c ASOF LEFT JOIN states s ON c.job_id = s.job_id AND epoch_us(c.event_time) >= s.since GROUP BY ALL
)
SELECT *, sum(spend) OVER (PARTITION BY month, company_id) AS company_spend FROM lines"""
)
