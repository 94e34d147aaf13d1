"""All dashboard panels from the one fact table that the tracking jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import reports as R
from adpulse.operators.changelog import CURRENT_ROW_ORDER, latest_per_key
from adpulse.plans import common as C
from adpulse.plans.facts import check_facts
from adpulse.plans.ingest import BUILD_FACT_STORE_SQL, build_fact_store
from adpulse.plans.sql import money2, ratio2
from adpulse.schemas import CHANGELOG_SCHEMA, FACT_KEYS
from adpulse.session import run_folder
from adpulse.sources import jdbc


def read_facts(
    spark: SparkSession, store: str | None = None, url: str | None = None, table: str = "hourly_facts", properties: dict | None = None
) -> DataFrame:
    """The facts in a store or, with a ``url``, in a database table.

    Of rows that a stream has written, which carry a ``batch_id``, only the newest of
    each key is a fact.
    """
    rows = jdbc.read_table(spark, url, table, properties=properties) if url else spark.read.parquet(store)
    known = [f for f in CHANGELOG_SCHEMA.fields if f.name in rows.columns]
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in known])
    if "batch_id" not in rows.columns:
        return rows
    streamed = latest_per_key(rows.where("batch_id is not null"), FACT_KEYS, CURRENT_ROW_ORDER)
    return streamed.unionByName(rows.where("batch_id is null"))


def panels(facts: DataFrame) -> DataFrame:
    """One row per plotted value: panel, measure, id, hour_start, value."""

    def panel(name: str, figures: DataFrame, id_: str | None = None, hour: str | None = None) -> DataFrame:
        measures = [c for c in figures.columns if c not in (id_, hour, "rank")]
        rows = figures.select(
            (F.col(id_) if id_ else F.lit(None)).cast("int").alias("id"),
            (F.col(hour) if hour else F.lit(None)).cast("timestamp_ntz").alias("hour_start"),
            *[F.col(m).cast("double").alias(m) for m in measures],
        )
        rows = rows.unpivot(["id", "hour_start"], measures, "measure", "value")
        return rows.select(F.lit(name).alias("panel"), "measure", "id", "hour_start", "value")

    return (
        panel("kpi", R.kpi_summary(facts))
        .unionByName(panel("campaign_performance", R.campaign_performance(facts), "campaign_id"))
        .unionByName(panel("top_publishers_by_spend", R.top_publishers_by_spend(facts), "publisher_id"))
        .unionByName(panel("clicks_over_time", R.clicks_over_time(facts), hour="hour_start"))
    )


def refresh_dashboard(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    url: str | None = None,
    table: str = "hourly_facts",
    properties: dict | None = None,
) -> DataFrame:
    """Refresh every panel from a fact store or a database table; fail when it is empty.

    Without either, a store is first built from the tables under ``root``.
    """
    C.start(spark)
    base = run_folder(spark, "dashboard")
    if store is None and url is None:
        store = f"{base}/facts"
        build_fact_store(spark, root, store)
    facts = read_facts(spark, store, url, table, properties).persist()
    try:
        check_facts(facts)
        panels(facts).write.parquet(f"{base}/panels")
    finally:
        facts.unpersist()
    return spark.read.parquet(f"{base}/panels")


REFRESH_DASHBOARD_SQL = f"""
WITH stored AS ({BUILD_FACT_STORE_SQL}),
kpi AS (
  SELECT coalesce(sum(clicks), 0) AS clicks, coalesce({money2("spend_hour")}, 0) AS spend, coalesce(sum(conversion), 0) AS conversions
  FROM stored
),
publishers AS (
  SELECT publisher_id, coalesce({money2("spend_hour")}, 0) AS spend FROM stored
  WHERE publisher_id IS NOT NULL GROUP BY publisher_id ORDER BY spend DESC, publisher_id LIMIT 10
),
plotted(panel, measure, id, hour_start, value) AS (
  SELECT 'kpi', 'total_clicks', NULL, NULL, CAST(clicks AS DOUBLE) FROM kpi
  UNION ALL SELECT 'kpi', 'total_spend', NULL, NULL, spend FROM kpi
  UNION ALL SELECT 'kpi', 'total_conversions', NULL, NULL, conversions FROM kpi
  UNION ALL SELECT 'kpi', 'conversion_rate', NULL, NULL, {ratio2("conversions", "clicks")} FROM kpi
  UNION ALL SELECT 'campaign_performance', 'clicks', campaign_id, NULL, coalesce(sum(clicks), 0) FROM stored GROUP BY campaign_id
  UNION ALL SELECT 'campaign_performance', 'conversions', campaign_id, NULL, coalesce(sum(conversion), 0) FROM stored GROUP BY campaign_id
  UNION ALL SELECT 'top_publishers_by_spend', 'spend', publisher_id, NULL, spend FROM publishers
  UNION ALL SELECT 'clicks_over_time', 'clicks', NULL, CAST(dates AS TIMESTAMP) + to_hours(CAST(hours AS BIGINT)), coalesce(sum(clicks), 0)
            FROM stored WHERE dates IS NOT NULL AND hours BETWEEN 0 AND 23 GROUP BY dates, hours
)
SELECT panel, measure, CAST(id AS INTEGER) AS id, CAST(hour_start AS TIMESTAMP) AS hour_start, CAST(value AS DOUBLE) AS value FROM plotted"""
