"""Plain-SQL statements of what the jobs compute, over the source tables.

They serve as independent checks: each statement is written for a SQL
engine that exposes the tables as views under their names (``tracking_wire``,
``job``, ``fact_changelog``, ...), without using this library.  Rounding is
written in integer form so it is exact half-up (away from zero).
"""

from __future__ import annotations

# Decoded messages: one row per message, typed fields or NULL, strict time.
DECODED_WIRE_CTE = r"""
raw AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS s
  FROM tracking_wire
),
valid AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN s IS NOT NULL AND json_valid(s) THEN s END AS s
  FROM raw
),
obj AS (
  SELECT *, COALESCE(json_type(s) = 'OBJECT', false) AS is_obj
  FROM valid
),
fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(s, '$.create_time') END AS t_create_time,
    CASE WHEN is_obj THEN json_type(s, '$.bid') END AS t_bid,
    CASE WHEN is_obj THEN json_type(s, '$.campaign_id') END AS t_campaign_id,
    CASE WHEN is_obj THEN json_type(s, '$.custom_track') END AS t_custom_track,
    CASE WHEN is_obj THEN json_type(s, '$.group_id') END AS t_group_id,
    CASE WHEN is_obj THEN json_type(s, '$.job_id') END AS t_job_id,
    CASE WHEN is_obj THEN json_type(s, '$.publisher_id') END AS t_publisher_id,
    CASE WHEN is_obj THEN json_type(s, '$.ts') END AS t_ts
  FROM obj
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp", value, is_obj,
    CASE WHEN t_create_time = 'VARCHAR' THEN json_extract_string(s, '$.create_time') END AS create_time,
    CASE WHEN t_bid IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.bid')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(s, '$.bid')::INTEGER END AS bid,
    CASE WHEN t_campaign_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.campaign_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(s, '$.campaign_id')::INTEGER END AS campaign_id,
    CASE WHEN t_custom_track = 'VARCHAR' THEN json_extract_string(s, '$.custom_track') END AS custom_track,
    CASE WHEN t_group_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.group_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(s, '$.group_id')::INTEGER END AS group_id,
    CASE WHEN t_job_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.job_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(s, '$.job_id')::INTEGER END AS job_id,
    CASE WHEN t_publisher_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.publisher_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(s, '$.publisher_id')::INTEGER END AS publisher_id,
    CASE WHEN t_ts = 'VARCHAR' THEN json_extract_string(s, '$.ts') END AS ts,
    (COALESCE(t_create_time NOT IN ('NULL', 'VARCHAR'), false)
     OR COALESCE(t_custom_track NOT IN ('NULL', 'VARCHAR'), false)
     OR COALESCE(t_ts NOT IN ('NULL', 'VARCHAR'), false)
     OR COALESCE(t_bid NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
     OR COALESCE(t_campaign_id NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
     OR COALESCE(t_group_id NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
     OR COALESCE(t_job_id NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
     OR COALESCE(t_publisher_id NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
     OR COALESCE(t_bid IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.bid')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647, false)
     OR COALESCE(t_campaign_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.campaign_id')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647, false)
     OR COALESCE(t_group_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.group_id')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647, false)
     OR COALESCE(t_job_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.job_id')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647, false)
     OR COALESCE(t_publisher_id IN ('BIGINT', 'UBIGINT') AND json_extract(s, '$.publisher_id')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647, false)
    ) AS has_bad_field
  FROM fields
),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value, is_obj, has_bad_field,
         create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id,
         CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM typed
)
"""

# Exact half-up rounding of scale * n / d to 2 decimals for integer n and d.
def _ratio2(n: str, d: str, scale: int = 1) -> str:
    k = 200 * scale
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign(({n}) * ({d})) * "
        f"CAST(({k} * abs(CAST(({n}) AS HUGEINT)) + abs(({d}))) // (2 * abs(CAST(({d}) AS HUGEINT))) AS DOUBLE) / 100 END)"
    )


# Hourly facts from every decoded message (company from the catalogue).
FACTS_FROM_WIRE_CTE = (
    DECODED_WIRE_CTE
    + r""",
rolled AS (
  SELECT CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
         job_id, campaign_id, group_id, publisher_id,
         CAST(count(*) FILTER (WHERE custom_track = 'unqualified') AS BIGINT) AS disqualified_application,
         CAST(count(*) FILTER (WHERE custom_track = 'qualified') AS BIGINT) AS qualified_application,
         CAST(count(*) FILTER (WHERE custom_track = 'conversion') AS BIGINT) AS conversion,
         CAST(sum(bid) FILTER (WHERE custom_track = 'click') AS BIGINT) AS bid_sum,
         CAST(count(bid) FILTER (WHERE custom_track = 'click') AS BIGINT) AS bid_n,
         CAST(count(*) FILTER (WHERE custom_track = 'click') AS BIGINT) AS clicks
  FROM decoded
  GROUP BY ALL
),
facts AS (
  SELECT r.job_id, r.dates, r.hours, r.disqualified_application, r.qualified_application, r.conversion,
         j.company_id, r.group_id, r.campaign_id, r.publisher_id,
         """
    + _ratio2("r.bid_sum", "r.bid_n")
    + r""" AS bid_set,
         r.clicks,
         CAST(r.bid_sum AS DOUBLE) AS spend_hour,
         'Kafka-Streaming' AS sources
  FROM rolled r LEFT JOIN job j ON CAST(r.job_id AS BIGINT) = j.id
)
"""
)

BATCH_TRACKING_TO_FACTS_SQL = "WITH " + FACTS_FROM_WIRE_CTE + "SELECT * FROM facts"

# Current changelog rows: the newest emitted row of every key.
CURRENT_FACTS_CTE = r"""
current_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY job_id, dates, hours, campaign_id, group_id, publisher_id
      ORDER BY batch_id DESC NULLS LAST, updated_at DESC NULLS LAST, clicks DESC NULLS LAST,
               conversion DESC NULLS LAST, qualified_application DESC NULLS LAST,
               disqualified_application DESC NULLS LAST, spend_hour DESC NULLS LAST,
               company_id DESC NULLS LAST, bid_set DESC NULLS LAST) AS _rn
    FROM fact_changelog) WHERE _rn = 1
)
"""

COMPACT_CURRENT_FACTS_SQL = "WITH " + CURRENT_FACTS_CTE + "SELECT * FROM current_rows"

# The fact set the reports read: current live rows plus archived rows.
UNIFIED_FACTS_CTE = (
    CURRENT_FACTS_CTE
    + r""",
facts AS (
  SELECT job_id, dates, hours, disqualified_application, qualified_application, conversion, company_id,
         group_id, campaign_id, publisher_id, bid_set, clicks, spend_hour, sources, updated_at, batch_id,
         CAST(NULL AS BIGINT) AS history_id
  FROM current_rows
  UNION ALL
  SELECT job_id, dates, hours, disqualified_application, qualified_application, conversion, company_id,
         group_id, campaign_id, publisher_id, bid_set, clicks, spend_hour, sources,
         CAST(NULL AS VARCHAR) AS updated_at, CAST(NULL AS BIGINT) AS batch_id, id AS history_id
  FROM fact_history
)
"""
)

UNIFIED_FACTS_SQL = "WITH " + UNIFIED_FACTS_CTE + "SELECT * FROM facts"


def money2(expr: str) -> str:
    """Exact sum of a double money column rounded half-up to 2 decimals."""
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(24,6))), 2) AS DOUBLE)"


def ratio2(n: str, d: str) -> str:
    """100 * n / d rounded half-up to 2 decimals, NULL when d is 0."""
    return _ratio2(n, d, 100)
