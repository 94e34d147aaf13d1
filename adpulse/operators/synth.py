"""Seeded synthesis of tracking events drawn from the dimension tables.

Every random draw is a hash of (seed, field, event id), so equal parameters
give equal rows at any partitioning.  Keys are drawn independently and with
replacement from pools indexed 0..size-1; each event joins its drawn index,
so no pool is ever collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.measures import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from adpulse.functions.wire import TS_PATTERN
from adpulse.schemas import EVENT_COLUMNS
from adpulse.session import shared_root

# The producer's event-type mix (weights in percent) and bid values.
TRACK_WEIGHTS = [(CLICK, 70), (CONVERSION, 10), (QUALIFIED, 10), (UNQUALIFIED, 10)]
BIDS = [0, 1]

DEFAULT_START = dt.datetime(2026, 3, 2, 0, 0, 0)
DEFAULT_SPAN = dt.timedelta(days=28)

_POS_BITS = 33


def draw(seed: int, field: str, modulus: int | Column) -> Column:
    """Uniform integer in [0, modulus) from (seed, field, id)."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), m.cast("bigint"))


def dense_index(df: DataFrame, order: list[str], name: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 in ``order`` (which must be unique), distributed.

    A global sort range-partitions the rows; each row's position within its
    sorted partition comes from ``monotonically_increasing_id`` and the
    partition's start from the row counts of earlier partitions (one row
    per partition).  The sorted rows are checkpointed so both uses see the
    same partitioning.
    """
    tagged = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mono", _POS_BITS)).withColumn(
        "_pos", F.col("_mono").bitwiseAND((1 << _POS_BITS) - 1)
    )
    shared_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.col("_pos"))
        .drop("_mono", "_part", "_pos", "_start")
    )


def key_pools(job: DataFrame, publishers: DataFrame) -> dict[str, DataFrame]:
    """Indexed pools: one entry per job row for jobs, campaigns and non-NULL
    groups (so values are weighted by job count); distinct publisher ids."""
    rows = job.select(F.col("id").cast("bigint").alias("_id"), "campaign_id", "group_id")
    return {
        "job_id": dense_index(rows.where(F.col("_id").isNotNull()).select(F.col("_id").alias("value"), F.col("_id").alias("_tie")), ["value", "_tie"]),
        "campaign_id": dense_index(
            rows.where(F.col("campaign_id").isNotNull() & F.col("_id").isNotNull()).select(F.col("campaign_id").cast("bigint").alias("value"), F.col("_id").alias("_tie")),
            ["value", "_tie"],
        ),
        "group_id": dense_index(
            rows.where(F.col("group_id").isNotNull() & F.col("_id").isNotNull()).select(F.col("group_id").cast("bigint").alias("value"), F.col("_id").alias("_tie")),
            ["value", "_tie"],
        ),
        "publisher_id": dense_index(
            publishers.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("value")).distinct().withColumn("_tie", F.lit(0)),
            ["value", "_tie"],
        ),
    }


def uuid_text(seed: int) -> Column:
    """Unique id text in UUID layout: hash digits, version 1, event id tail."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("create_time"), F.col("id").cast("string")))
    tail = F.lpad(F.lower(F.hex(F.col("id"))), 12, "0")
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("1"), F.substring(h, 14, 3)), F.substring(h, 17, 4), tail
    )


def synthesize_events(
    spark: SparkSession,
    job: DataFrame,
    publishers: DataFrame,
    n: int = 1_000_000,
    seed: int = 42,
    start: dt.datetime = DEFAULT_START,
    span: dt.timedelta = DEFAULT_SPAN,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` tracking events with the producer's distributions.

    Fails when any key pool is empty.  Times are UTC wall clock.
    """
    pools = key_pools(job, publishers)
    sizes = {k: p.count() for k, p in pools.items()}
    empty = [k for k, s in sizes.items() if s == 0]
    if empty:
        raise ValueError(f"empty key pool(s): {', '.join(empty)}")
    events = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    u = draw(seed, "custom_track", 100)
    track = None
    bound = 0
    for label, weight in TRACK_WEIGHTS:
        bound += weight
        track = F.when(u < bound, F.lit(label)) if track is None else track.when(u < bound, F.lit(label))
    span_s = int(span.total_seconds())
    t0 = F.lit(start).cast("timestamp_ntz")
    ts = F.date_format(t0 + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), draw(seed, "ts", span_s)), TS_PATTERN)
    events = events.select(
        "id",
        uuid_text(seed).alias("create_time"),
        F.element_at(F.array(*[F.lit(b) for b in BIDS]), (draw(seed, "bid", len(BIDS)) + 1).cast("int")).alias("bid"),
        track.alias("custom_track"),
        ts.alias("ts"),
        *[draw(seed, k, sizes[k]).alias(f"_{k}") for k in pools],
    )
    for k, pool in pools.items():
        p = pool.select(F.col("idx").alias(f"_{k}"), F.col("value").cast("int").alias(k))
        events = events.join(p, f"_{k}", "left")
    return events.select(*EVENT_COLUMNS)
