"""Jobs that build, collapse, combine and check hourly fact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import changelog as CL
from adpulse.operators.decode import dedupe_events
from adpulse.operators.quality import row_counts, validate_history
from adpulse.operators.reports import verify_totals
from adpulse.operators.rollup import events_to_facts
from adpulse.plans import common as C
from adpulse.plans.sql import CURRENT_FACTS_CTE, FACTS_FROM_WIRE_CTE, money2
from adpulse.schemas import CHANGELOG_SCHEMA, FACT_SCHEMA, HISTORY_SCHEMA, UNIFIED_SCHEMA
from adpulse.session import run_folder
from adpulse.sources import tables as T
from adpulse.sources.slices import read_slices, replace_slices


def batch_tracking_to_facts(spark: SparkSession, root: str) -> DataFrame:
    """Roll every tracking message up into hourly facts, written by date."""
    C.start(spark)
    facts = events_to_facts(C.decoded(spark, root), C.job(spark, root))
    out = run_folder(spark, "hourly_facts")
    T.write_partitioned(facts, out)
    return T.read_partitioned(spark, out, FACT_SCHEMA)


def dedup_hourly_facts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly facts that count each event id once (producer retries dropped)."""
    C.start(spark)
    events = dedupe_events(C.decoded(spark, root, "timestamp"))
    return events_to_facts(events, C.job(spark, root))


DEDUP_HOURLY_FACTS_SQL = (
    "WITH "
    + FACTS_FROM_WIRE_CTE.replace(
        "FROM decoded\n  GROUP BY ALL",
        """FROM (SELECT * FROM decoded WHERE create_time IS NULL
        UNION ALL
        SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY create_time
               ORDER BY "timestamp", "partition", "offset") AS _rn FROM decoded WHERE create_time IS NOT NULL)
        WHERE _rn = 1)
  GROUP BY ALL""",
    )
    + "SELECT * FROM facts"
)


def restate_dates(
    spark: SparkSession,
    wire: DataFrame,
    job: DataFrame,
    fact_path: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Recompute facts for event dates in [first, last] and replace them.

    Every message with such a date counts, whatever its arrival time.  Only
    the date partitions in the range are overwritten, and a date without any
    message ends up empty; other dates and the NULL-date partition stay untouched.
    Running it twice gives the same table.
    """
    from adpulse.operators.decode import decode_wire

    events = decode_wire(wire).where(F.col("event_time").isNotNull())
    day = F.to_date("event_time")
    if first is not None:
        events = events.where(day >= F.lit(first))
    if last is not None:
        events = events.where(day <= F.lit(last))
    written = Observation("restated dates")
    facts = events_to_facts(events, job).observe(written, F.collect_set("dates").alias("dates"))
    T.write_partitioned(facts, fact_path, mode="overwrite")

    def read() -> DataFrame:
        table = T.read_partitioned(spark, fact_path, FACT_SCHEMA).where(F.col("dates").isNotNull())
        if first is not None:
            table = table.where(F.col("dates") >= F.lit(first))
        return table if last is None else table.where(F.col("dates") <= F.lit(last))

    table = read()
    # A write replaces only the dates that it holds rows for.
    stale = {r["dates"] for r in table.select("dates").distinct().collect()} - set(written.get["dates"])
    for day in sorted(stale):
        table.drop("dates").limit(0).coalesce(1).write.mode("overwrite").parquet(f"{fact_path}/dates={day}")
    spark.catalog.refreshByPath(fact_path)
    return read()


def restate_fact_dates(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Restate the chosen event dates of a fact table from all messages.

    The table starts as the current facts of the stored changelog; the
    restated date range is then replaced from the raw messages.
    """
    C.start(spark)
    path = run_folder(spark, "restated_facts")
    T.write_partitioned(CL.current_facts_without_batch(C.changelog(spark, root)), path)
    return restate_dates(spark, C.wire(spark, root), C.job(spark, root), path, first, last)


RESTATE_FACT_DATES_SQL = "WITH " + FACTS_FROM_WIRE_CTE + "SELECT * FROM facts WHERE dates IS NOT NULL"


def compact_current_facts(spark: SparkSession, root: str) -> DataFrame:
    """Newest changelog row per hourly key, written by date."""
    C.start(spark)
    current = CL.current_facts(C.changelog(spark, root))
    out = run_folder(spark, "current_facts")
    T.write_partitioned(current, out)
    return T.read_partitioned(spark, out, CHANGELOG_SCHEMA)


#: Micro-batches of one run: a day of the 10-second trigger.
BATCHES_PER_RUN = 8_640
_RUNS = "run long, changelog_rows long, new_keys long, replaced_keys long, table_rows long, total_clicks long"


def maintain_current_facts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge new changelog batches into a stored table of current facts, a day's batches at a time.

    Each run reads only its own batches and the stored dates that they touch, and
    readers of ``store`` see it change at once.  Runs that ``store`` already holds are
    skipped, except the latest, which may have grown.  Returns a row for each run.
    """
    C.start(spark)
    store = store or run_folder(spark, "maintained_facts")
    log = C.changelog(spark, root)
    run_of = F.floor(F.col("batch_id") / BATCHES_PER_RUN)
    done = read_slices(spark, store, CHANGELOG_SCHEMA, "dates").agg(
        F.max(run_of).alias("run"), F.count(F.lit(1)).alias("keys"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks")
    ).first()
    keys, clicks, out = done["keys"], done["clicks"], []
    new = log if done["run"] is None else log.where(F.col("batch_id") >= done["run"] * BATCHES_PER_RUN)
    for run in sorted(r["run"] for r in new.select(run_of.alias("run")).distinct().collect()):
        rows = log.where((F.col("batch_id") >= run * BATCHES_PER_RUN) & (F.col("batch_id") < (run + 1) * BATCHES_PER_RUN))
        touched = rows.select(F.col("dates").alias("_date")).distinct()
        stored = read_slices(spark, store, CHANGELOG_SCHEMA, "dates").join(touched, F.col("dates").eqNullSafe(F.col("_date")), "left_semi")
        read, merged = Observation("rows read"), Observation("keys merged")
        facts = CL.merge_current_facts(stored, rows.observe(read, F.count(F.lit(1)).alias("rows"))).observe(
            merged,
            F.count_if(F.col("_before").isNull()).alias("new"),
            F.count_if("_replaced").alias("replaced"),
            F.sum(F.col("clicks") - F.coalesce("_before.clicks", F.lit(0))).alias("clicks"),
        )
        replace_slices(facts.select(*CHANGELOG_SCHEMA.names), store, "dates")
        keys, clicks = keys + merged.get["new"], clicks + merged.get["clicks"]
        out.append((run, read.get["rows"], merged.get["new"], merged.get["replaced"], keys, clicks))
    return spark.createDataFrame(out, _RUNS)


_KEY_SQL = "job_id, dates, hours, campaign_id, group_id, publisher_id"
MAINTAIN_CURRENT_FACTS_SQL = f"""
WITH ranked AS (
  SELECT *, batch_id // {BATCHES_PER_RUN} AS run,
         row_number() OVER (PARTITION BY batch_id // {BATCHES_PER_RUN}, {_KEY_SQL}
                            ORDER BY batch_id DESC, updated_at DESC, clicks DESC) AS newest
  FROM fact_changelog
),
states AS (
  SELECT run, clicks, row_number() OVER w AS nth, lag(clicks, 1, 0) OVER w AS before
  FROM ranked WHERE newest = 1 WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY run)
),
runs AS (
  SELECT run, count(*) FILTER (WHERE nth = 1) AS new_keys, count(*) FILTER (WHERE nth > 1) AS replaced_keys,
         sum(clicks - before) AS added FROM states GROUP BY run
)
SELECT run, (SELECT count(*) FROM ranked WHERE ranked.run = runs.run) AS changelog_rows, new_keys, replaced_keys,
       CAST(sum(new_keys) OVER (ORDER BY run) AS BIGINT) AS table_rows, CAST(sum(added) OVER (ORDER BY run) AS BIGINT) AS total_clicks
FROM runs"""


def unified_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current live facts plus archived facts, written by date."""
    C.start(spark)
    facts = CL.unified_facts(C.changelog(spark, root), C.history(spark, root))
    out = run_folder(spark, "unified_facts")
    T.write_partitioned(facts, out)
    return T.read_partitioned(spark, out, UNIFIED_SCHEMA)


def changelog_overcount(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return CL.overcount(C.changelog(spark, root))


CHANGELOG_OVERCOUNT_SQL = (
    "WITH "
    + CURRENT_FACTS_CTE
    + f""",
raw_t AS (SELECT count(*) AS raw_rows, CAST(COALESCE(sum(clicks), 0) AS BIGINT) AS raw_clicks,
                 CAST(COALESCE(sum(conversion), 0) AS BIGINT) AS raw_conversions,
                 COALESCE({money2('spend_hour')}, 0.0) AS raw_spend FROM fact_changelog),
cur_t AS (SELECT count(*) AS current_rows, CAST(COALESCE(sum(clicks), 0) AS BIGINT) AS current_clicks,
                 CAST(COALESCE(sum(conversion), 0) AS BIGINT) AS current_conversions,
                 COALESCE({money2('spend_hour')}, 0.0) AS current_spend FROM current_rows)
SELECT raw_rows, current_rows, raw_clicks, current_clicks, raw_conversions, current_conversions, raw_spend, current_spend
FROM raw_t, cur_t"""
)


def reconcile_changelog_with_wire(spark: SparkSession, root: str) -> DataFrame:
    """Stored current facts against a fresh rollup of the raw messages."""
    C.start(spark)
    stored = CL.current_facts(C.changelog(spark, root))
    fresh = events_to_facts(C.decoded(spark, root), C.job(spark, root))
    return CL.reconcile(stored, fresh)


def reconcile_bucketed_store(
    spark: SparkSession, root: str, table: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Facts in a bucketed store against a fresh rollup of the raw messages.

    Only the fresh side is shuffled, however large the store has grown.  Without
    ``table``, a catalog table of facts, one is first filled with the current facts of the
    changelog; it gets as many buckets as the session has shuffle partitions.
    """
    C.start(spark)
    if table is None:
        path = run_folder(spark, "bucketed_facts")
        table = f"facts_{path.rsplit('/', 1)[-1]}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        T.write_bucketed(CL.current_facts(C.changelog(spark, root)), table, path, buckets)
    fresh = events_to_facts(C.decoded(spark, root), C.job(spark, root))
    return CL.reconcile(spark.table(table), T.with_fact_key(fresh), "fact_key")


RECONCILE_CHANGELOG_WITH_WIRE_SQL = (
    "WITH "
    + FACTS_FROM_WIRE_CTE
    + ", "
    + CURRENT_FACTS_CTE
    + r"""
SELECT COALESCE(s.job_id, f.job_id) AS job_id, COALESCE(s.dates, f.dates) AS dates, COALESCE(s.hours, f.hours) AS hours,
       COALESCE(s.campaign_id, f.campaign_id) AS campaign_id, COALESCE(s.group_id, f.group_id) AS group_id,
       COALESCE(s.publisher_id, f.publisher_id) AS publisher_id,
       CASE WHEN f._f IS NULL THEN 'stored_only' WHEN s._s IS NULL THEN 'fresh_only'
            WHEN s.clicks IS NOT DISTINCT FROM f.clicks AND s.conversion IS NOT DISTINCT FROM f.conversion
             AND s.qualified_application IS NOT DISTINCT FROM f.qualified_application
             AND s.disqualified_application IS NOT DISTINCT FROM f.disqualified_application
             AND s.spend_hour IS NOT DISTINCT FROM f.spend_hour THEN 'match' ELSE 'differs' END AS status,
       s.clicks AS stored_clicks, f.clicks AS fresh_clicks, s.spend_hour AS stored_spend, f.spend_hour AS fresh_spend
FROM (SELECT *, true AS _s FROM current_rows) s
FULL OUTER JOIN (SELECT *, true AS _f FROM facts) f
  ON s.job_id IS NOT DISTINCT FROM f.job_id AND s.dates IS NOT DISTINCT FROM f.dates AND s.hours IS NOT DISTINCT FROM f.hours
 AND s.campaign_id IS NOT DISTINCT FROM f.campaign_id AND s.group_id IS NOT DISTINCT FROM f.group_id
 AND s.publisher_id IS NOT DISTINCT FROM f.publisher_id"""
)


def replay_batch_idempotent(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Write the logged deliveries to a sink that keeps the last one of each micro-batch.

    First deliveries are written together, then second ones and so on; each write
    replaces the slices of its batches, so the number of writes is that of the most
    replayed batch.
    """
    C.start(spark)
    log = C.changelog(spark, root)
    sink = sink or run_folder(spark, "replayed_changelog")
    known = CL.deliveries(log)
    for n in range(1, (known.agg(F.max("delivery")).first()[0] or 0) + 1):
        rows = log.join(known.where(F.col("delivery") == n), ["batch_id", "updated_at"], "left_semi")
        replace_slices(rows.select(*CHANGELOG_SCHEMA.names).dropDuplicates(), sink, "batch_id")
    return read_slices(spark, sink, CHANGELOG_SCHEMA, "batch_id")


REPLAY_BATCH_IDEMPOTENT_SQL = r"""
SELECT DISTINCT c.* FROM fact_changelog c
JOIN (SELECT batch_id, max(updated_at) AS m FROM fact_changelog GROUP BY batch_id) l
  ON c.batch_id = l.batch_id AND c.updated_at = l.m
"""


def verify_facts(spark: SparkSession, root: str) -> DataFrame:
    """Check the stored changelog: print its row count and totals, fail when it is empty."""
    C.start(spark)
    return check_facts(C.changelog(spark, root))


def check_facts(facts: DataFrame) -> DataFrame:
    """One row of totals of any fact table; an empty table is an error."""
    totals = verify_totals(facts)
    row = totals.first()
    print(
        f"facts: {row['row_count']} rows, {row['total_clicks']} clicks, "
        f"{row['total_conversions']} conversions, spend {row['total_spend']:.0f}"
    )
    if not row["passed"]:
        raise RuntimeError("the fact table is empty")
    return facts.sparkSession.createDataFrame([row], totals.schema)


VERIFY_FACTS_SQL = f"""
SELECT count(*) AS row_count, CAST(COALESCE(sum(clicks), 0) AS BIGINT) AS total_clicks,
       CAST(COALESCE(sum(conversion), 0) AS BIGINT) AS total_conversions,
       COALESCE(CAST(round(sum(CAST(spend_hour AS DECIMAL(24,6))), 0) AS DOUBLE), 0.0) AS total_spend,
       count(*) > 0 AS passed
FROM fact_changelog
"""


def check_job_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Count the job catalogue; an unreadable table fails the job."""
    C.start(spark)
    job = C.job(spark, root)
    return job.agg(F.count(F.lit(1)).alias("job_rows"))


CHECK_JOB_DIMENSION_SQL = "SELECT count(*) AS job_rows FROM job"


def load_fact_history(
    spark: SparkSession, root: str, csv: str | None = None, store: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Validate archived facts, load the good rows and quarantine the rest.

    The facts come from the CSV files at ``csv`` or else from the history table.
    Loaded rows are appended to the fact store, which may hold those of other jobs;
    rejected rows go to the quarantine table with their reason.  The result lists
    every input row with its reason (NULL when loaded).
    """
    C.start(spark)
    base = run_folder(spark, "history_load")
    if csv:
        history = T.read_history_csv(spark, csv)
    else:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(T.table_path(root, T.FACT_HISTORY))
    judged = validate_history(history)
    T.write_store(T.store_rows(judged.where(F.col("reason").isNull())), store or f"{base}/facts", "history", mode="append")
    T.write_partitioned(judged.where(F.col("reason").isNotNull()), quarantine or f"{base}/quarantine", by="reason", mode="append")
    return judged


LOAD_FACT_HISTORY_SQL = r"""
SELECT *, CASE WHEN dates IS NULL THEN 'bad_date'
               WHEN hours IS NULL OR hours NOT BETWEEN 0 AND 23 THEN 'bad_hour'
               WHEN clicks < 0 OR conversion < 0 OR qualified_application < 0 OR disqualified_application < 0
                    OR impressions < 0 THEN 'negative_count' END AS reason
FROM fact_history
"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    C.start(spark)
    return row_counts({name: T.read_table(spark, root, name) for name in T.SOURCE_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in T.SOURCE_TABLES
)

