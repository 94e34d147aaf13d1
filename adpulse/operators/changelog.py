"""The append-only fact changelog: current rows, replays and the fact set.

A streaming rollup in update mode re-emits the cumulative row of every key
it touches, so summing the raw changelog counts events again and again.
The operators here collapse it to one current row per key, make replayed
micro-batches harmless, and combine live and archived facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.measures import exact_sum, money, sum_or_zero
from adpulse.operators.joins import null_safe_on
from adpulse.schemas import CHANGELOG_COLUMNS, FACT_KEYS, HISTORY_COLUMNS, UNIFIED_COLUMNS

# Order that picks the current row of a key: newest micro-batch, then the
# latest write, then the largest measures (NULL lowest).
CURRENT_ROW_ORDER = [
    "batch_id",
    "updated_at",
    "clicks",
    "conversion",
    "qualified_application",
    "disqualified_application",
    "spend_hour",
    "company_id",
]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (NULL keys group).

    Written as a grouped ``max`` over a struct whose leading fields are the
    order, so every task pre-reduces its rows before the shuffle; a key
    with many versions never reaches one task in full.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return picked.select(*keys, "_latest.*").select(*df.columns)


def current_facts(changelog: DataFrame) -> DataFrame:
    """Newest emitted row of every hourly key, all 16 columns unchanged."""
    return latest_per_key(changelog.select(*CHANGELOG_COLUMNS), FACT_KEYS, CURRENT_ROW_ORDER)


def current_facts_without_batch(changelog: DataFrame) -> DataFrame:
    return current_facts(changelog).drop("batch_id")


def replay_safe(changelog: DataFrame) -> DataFrame:
    """What an idempotent sink holds after every delivery of the log.

    Rows with the same ``batch_id`` and ``updated_at`` are one delivery; for
    each ``batch_id`` only the delivery with the greatest ``updated_at``
    stays, and exact repeats collapse.
    """
    last = changelog.groupBy(F.col("batch_id").alias("_batch")).agg(F.max("updated_at").alias("_last"))
    kept = changelog.join(
        last, (F.col("batch_id") == F.col("_batch")) & (F.col("updated_at") == F.col("_last")), "left_semi"
    )
    return kept.select(*CHANGELOG_COLUMNS).dropDuplicates()


def deliveries(changelog: DataFrame) -> DataFrame:
    """Each delivery of each micro-batch: batch_id, updated_at and its number, from 1."""
    written = Window.partitionBy("batch_id").orderBy("updated_at")
    return changelog.select("batch_id", "updated_at").distinct().withColumn("delivery", F.row_number().over(written))


def merge_current_facts(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Current facts after ``rows`` of the changelog are merged into ``stored`` ones.

    Adds ``_before`` (the stored row of the key, NULL for a new key) and ``_replaced``.
    """
    rest = [c for c in CHANGELOG_COLUMNS if c not in FACT_KEYS and c not in CURRENT_ROW_ORDER]
    row = F.struct(*CURRENT_ROW_ORDER, *rest)
    both = stored.select(*CHANGELOG_COLUMNS, F.lit(True).alias("_stored")).unionByName(
        rows.select(*CHANGELOG_COLUMNS, F.lit(False).alias("_stored"))
    )
    merged = both.groupBy(*FACT_KEYS).agg(F.max(row).alias("_latest"), F.max(F.when(F.col("_stored"), row)).alias("_before"))
    replaced = F.col("_before").isNotNull() & (F.col("_latest") != F.col("_before"))
    return merged.select(*FACT_KEYS, "_latest.*", "_before", replaced.alias("_replaced"))


def unified_facts(changelog: DataFrame, history: DataFrame) -> DataFrame:
    """Current live facts plus every archived fact, in the live layout.

    Live rows keep ``updated_at`` and ``batch_id`` and have no
    ``history_id``; archived rows carry their id as ``history_id``.
    ``impressions`` is dropped and values stay as stored.
    """
    live = current_facts(changelog).withColumn("history_id", F.lit(None).cast("bigint"))
    archived = history.select(*HISTORY_COLUMNS).select(
        *[F.col(c) for c in UNIFIED_COLUMNS if c in HISTORY_COLUMNS and c != "id"],
        F.lit(None).cast("string").alias("updated_at"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.col("id").alias("history_id"),
    )
    return live.select(*UNIFIED_COLUMNS).unionByName(archived.select(*UNIFIED_COLUMNS))


def overcount(changelog: DataFrame) -> DataFrame:
    """Raw changelog totals next to the totals of its current rows."""

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            sum_or_zero("clicks").alias(f"{prefix}_clicks"),
            sum_or_zero("conversion").alias(f"{prefix}_conversions"),
            F.coalesce(money(exact_sum("spend_hour")), F.lit(0.0)).alias(f"{prefix}_spend"),
        )

    raw = totals(changelog, "raw")
    cur = totals(current_facts(changelog), "current")
    return raw.crossJoin(cur).select(
        "raw_rows",
        "current_rows",
        "raw_clicks",
        "current_clicks",
        "raw_conversions",
        "current_conversions",
        "raw_spend",
        "current_spend",
    )


def reconcile(stored: DataFrame, fresh: DataFrame, key: str | None = None) -> DataFrame:
    """Key-by-key comparison of stored current facts with a fresh rollup.

    ``key`` names one column of both that stands for all key columns and is never NULL,
    such as the one that a bucketed store is laid out by.
    """
    measures = ["clicks", "conversion", "qualified_application", "disqualified_application", "spend_hour"]
    keys = [*FACT_KEYS, key] if key else FACT_KEYS
    s = stored.select(*keys, *measures, F.lit(True).alias("_s"))
    f = fresh.select(*keys, *[F.col(m).alias(f"f_{m}") for m in measures], F.lit(True).alias("_f"))
    joined = s.join(f, s[key] == f[key] if key else null_safe_on(s, f, FACT_KEYS), "full_outer")
    same = None
    for m in measures:
        term = joined[m].eqNullSafe(joined[f"f_{m}"])
        same = term if same is None else same & term
    status = (
        F.when(joined["_f"].isNull(), F.lit("stored_only"))
        .when(joined["_s"].isNull(), F.lit("fresh_only"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        *[F.coalesce(s[k], f[k]).alias(k) for k in FACT_KEYS],
        status.alias("status"),
        s["clicks"].alias("stored_clicks"),
        f["f_clicks"].alias("fresh_clicks"),
        s["spend_hour"].alias("stored_spend"),
        f["f_spend_hour"].alias("fresh_spend"),
    ).select("job_id", "dates", "hours", "campaign_id", "group_id", "publisher_id", "status",
             "stored_clicks", "fresh_clicks", "stored_spend", "fresh_spend")
