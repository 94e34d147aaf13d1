"""Jobs over the job catalogue, its edits and the publisher table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import dimensions as D
from adpulse.operators.quality import fact_history_quality as history_checks
from adpulse.operators.quality import job_dimension_quality as job_checks
from adpulse.operators.rollup import job_company_map
from adpulse.plans import common as C
from adpulse.schemas import JOB_SCHEMA
from adpulse.session import run_folder, shared_root


def read_job_company_map(spark: SparkSession, root: str) -> DataFrame:
    """(job_id, company_id) of every job row, reading only those columns."""
    C.start(spark)
    return job_company_map(C.job(spark, root))


READ_JOB_COMPANY_MAP_SQL = "SELECT id AS job_id, company_id FROM job"


def apply_job_edits(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the edit log into a copy of the job catalogue, in place.

    The catalogue copy lives in the shared folder; each application reads
    it, merges the edits, cuts the lineage with a reliable checkpoint and
    overwrites the same location.  Applying the same edits again leaves it
    unchanged.
    """
    C.start(spark)
    path = run_folder(spark, "job_catalogue")
    C.job(spark, root).select(*JOB_SCHEMA.fieldNames()).withColumn(
        "edited_at", F.lit(None).cast("timestamp")
    ).write.mode("overwrite").parquet(path)
    return upsert_job_catalogue(spark, path, C.job_edits(spark, root))


def upsert_job_catalogue(spark: SparkSession, path: str, edits: DataFrame) -> DataFrame:
    """Merge ``edits`` into the catalogue stored at ``path`` and rewrite it."""
    catalogue = spark.read.parquet(path)
    merged = D.apply_job_edits(catalogue.select(*JOB_SCHEMA.fieldNames()), _with_prior(catalogue, edits))
    shared_root(spark)
    merged.checkpoint(eager=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _with_prior(catalogue: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits plus the edits already applied to the catalogue (its state).

    Keeping the applied state as an edit makes a second application of the
    same log a no-op.
    """
    prior = catalogue.where(F.col("edited_at").isNotNull()).select(
        F.col("id").alias("job_id"), "campaign_id", "group_id", "company_id", "edited_at"
    )
    return edits.select("job_id", "campaign_id", "group_id", "company_id", "edited_at").unionByName(prior)


APPLY_JOB_EDITS_SQL = r"""
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY edited_at DESC, company_id DESC NULLS LAST,
                                 campaign_id DESC NULLS LAST, group_id DESC NULLS LAST) AS _rn
    FROM job_edits) WHERE _rn = 1)
SELECT id, campaign_id, group_id, company_id, CAST(NULL AS TIMESTAMPTZ) AS edited_at FROM job
WHERE id NOT IN (SELECT job_id FROM e)
UNION ALL
SELECT job_id AS id, campaign_id, group_id, company_id, edited_at FROM e
"""


def enrich_company_as_of_write(spark: SparkSession, root: str) -> DataFrame:
    """Every changelog row with the company its job had when it was written."""
    C.start(spark)
    return D.company_as_of(C.changelog(spark, root), "updated_at", C.job(spark, root), C.job_edits(spark, root))


def dimension_key_pools(spark: SparkSession, root: str) -> DataFrame:
    """The producer's key pools; fails when a pool is empty."""
    C.start(spark)
    pools = D.dimension_key_pools(C.job(spark, root), C.publishers(spark, root))
    D.require_pools(pools)
    return pools


DIMENSION_KEY_POOLS_SQL = r"""
SELECT 'job' AS pool, id AS value, count(*) AS entries FROM job WHERE id IS NOT NULL GROUP BY id
UNION ALL SELECT 'campaign', CAST(campaign_id AS BIGINT), count(*) FROM job WHERE campaign_id IS NOT NULL GROUP BY campaign_id
UNION ALL SELECT 'group', CAST(group_id AS BIGINT), count(*) FROM job WHERE group_id IS NOT NULL GROUP BY group_id
UNION ALL SELECT DISTINCT 'publisher', id, CAST(1 AS BIGINT) FROM master_publisher WHERE id IS NOT NULL
"""


def job_dimension_quality(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return job_checks(C.job(spark, root))


JOB_DIMENSION_QUALITY_SQL = r"""
SELECT count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM job WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) FILTER (WHERE campaign_id IS NULL) AS null_campaign,
       count(*) FILTER (WHERE group_id IS NULL) AS null_group,
       count(*) FILTER (WHERE company_id IS NULL) AS null_company
FROM job
"""


def fact_history_quality(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return history_checks(C.history(spark, root))


FACT_HISTORY_QUALITY_SQL = r"""
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE conversion IS NULL OR qualified_application IS NULL OR disqualified_application IS NULL) AS null_counts,
       count(*) FILTER (WHERE clicks IS NULL) AS no_click_measures,
       count(*) FILTER (WHERE hours IS NULL OR hours NOT BETWEEN 0 AND 23) AS bad_hours,
       count(*) FILTER (WHERE clicks < 0) AS negative_clicks,
       count(*) FILTER (WHERE bid_set IS NOT NULL AND clicks IS NOT NULL AND spend_hour IS NOT NULL
                        AND abs(CAST(spend_hour AS DECIMAL(24,6)) - CAST(bid_set AS DECIMAL(24,6)) * clicks) > 0.005) AS spend_mismatch,
       count(*) FILTER (WHERE impressions IS NULL) AS null_impressions
FROM fact_history
"""


def job_history(spark: SparkSession, root: str) -> DataFrame:
    """The states of every job with their validity periods, from the catalogue and its edits."""
    C.start(spark)
    return D.job_history(C.job(spark, root), C.job_edits(spark, root))


JOB_HISTORY_SQL = """
WITH states AS (
  SELECT id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, campaign_id, group_id, company_id FROM job
  UNION ALL
  SELECT job_id, edited_at, campaign_id, group_id, company_id FROM job_edits
  QUALIFY row_number() OVER (PARTITION BY job_id, edited_at ORDER BY company_id DESC NULLS LAST,
                             campaign_id DESC NULLS LAST, group_id DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(campaign_id) OVER w AS c, lag(group_id) OVER w AS g, lag(company_id) OVER w AS o
  FROM states WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to,
       campaign_id, group_id, company_id
FROM marked
WHERE n = 1 OR campaign_id IS DISTINCT FROM c OR group_id IS DISTINCT FROM g OR company_id IS DISTINCT FROM o"""
