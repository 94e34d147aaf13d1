"""Data checks on dimensions and facts, and validation of archived facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import HISTORY_COLUMNS


def job_dimension_quality(job: DataFrame) -> DataFrame:
    """Size, repeated ids and missing campaign, group or company of ``job``.

    Rows are first reduced per id (one shuffle, pre-aggregated per task),
    then summed into a single row.
    """
    per_id = job.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("campaign_id").isNull()).alias("_nc"),
        F.count_if(F.col("group_id").isNull()).alias("_ng"),
        F.count_if(F.col("company_id").isNull()).alias("_nco"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(F.col("id").isNotNull()).alias("distinct_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("_n") > 1)).alias("repeated_ids"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("bigint").alias("null_campaign"),
        F.coalesce(F.sum("_ng"), F.lit(0)).cast("bigint").alias("null_group"),
        F.coalesce(F.sum("_nco"), F.lit(0)).cast("bigint").alias("null_company"),
    )


def fact_history_quality(history: DataFrame) -> DataFrame:
    """One row of counts of the known defects of archived facts."""
    product = F.col("bid_set").cast("decimal(24,6)") * F.col("clicks").cast("decimal(20,0)")
    measured = F.col("bid_set").isNotNull() & F.col("clicks").isNotNull() & F.col("spend_hour").isNotNull()
    return history.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(
            F.col("conversion").isNull() | F.col("qualified_application").isNull() | F.col("disqualified_application").isNull()
        ).alias("null_counts"),
        F.count_if(F.col("clicks").isNull()).alias("no_click_measures"),
        F.count_if(~F.coalesce(F.col("hours").between(0, 23), F.lit(False))).alias("bad_hours"),
        F.count_if(F.col("clicks") < 0).alias("negative_clicks"),
        F.count_if(measured & (F.abs(F.col("spend_hour").cast("decimal(24,6)") - product) > F.lit(0.005))).alias(
            "spend_mismatch"
        ),
        F.count_if(F.col("impressions").isNull()).alias("null_impressions"),
    )


_COUNT_COLUMNS = ["clicks", "conversion", "qualified_application", "disqualified_application", "impressions"]


def history_reject_reason() -> F.Column:
    """First failed load rule of an archived fact, NULL when it loads."""
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in _COUNT_COLUMNS])
    return (
        F.when(F.col("dates").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(F.col("hours").between(0, 23), F.lit(False)), F.lit("bad_hour"))
        .when(negative, F.lit("negative_count"))
    )


def validate_history(history: DataFrame) -> DataFrame:
    """All 16 archived columns unchanged plus ``reason`` (NULL = loaded)."""
    return history.select(*HISTORY_COLUMNS).withColumn("reason", history_reject_reason())


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
