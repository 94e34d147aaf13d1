"""The streaming changelog on a hand-made stream, one file per micro-batch.

Job, publisher and event rows are made up for the test: job 9 is missing from
the catalogue, e9 is delivered twice, e10 arrives hours late and one message
is not JSON.
"""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from adpulse.operators.changelog import current_facts
from adpulse.plans import streams
from adpulse.plans.streams import drain
from adpulse.schemas import FACT_SCHEMA, WIRE_SCHEMA
from adpulse.sources.slices import read_slices
from adpulse.sources.wire import arrivals, file_wire_stream
from adpulse.streaming import jobs as J
from adpulse.streaming.state import state_for_small_batches
from tests.helpers import event, write_batches


def ev(ct, time, job, track, bid):
    keys = {1: (1, 10, 1), 2: (2, None, 1), 9: (3, 30, 2)}[job]
    return event(ct, f"2024-01-01 {time}", job, track, bid, *keys)


BATCHES = [
    [ev("e1", "09:05:00", 1, "click", 1), ev("e2", "09:10:00", 1, "click", 0),
     ev("e3", "09:20:00", 1, "conversion", 1), ev("e4", "09:30:00", 2, "qualified", 1)],
    [ev("e5", "09:50:00", 1, "click", 1), ev("e6", "09:55:00", 9, "unqualified", 0),
     ev("e7", "09:59:59", 2, "click", None), ev("e8", "10:00:00", 1, "view", 1)],
    [ev("e9", "12:00:00", 1, "click", 1)],
    [ev("e9", "12:00:00", 1, "click", 1)],
    [ev("e10", "09:30:00", 1, "click", 1), "not json"],
]

# (batch, hour, job, clicks, bid_set, spend, conversion, qualified, disqualified, company)
KEEP = [
    (0, 9, 1, 2, 0.5, 1.0, 1, 0, 0, 100),
    (0, 9, 2, 0, None, None, 0, 1, 0, 200),
    (1, 9, 1, 3, 0.67, 2.0, 1, 0, 0, 100),
    (1, 9, 2, 1, None, None, 0, 1, 0, 200),
    (1, 9, 9, 0, None, None, 0, 0, 1, None),
    (1, 10, 1, 0, None, None, 0, 0, 0, 100),
    (2, 12, 1, 1, 1.0, 1.0, 0, 0, 0, 100),
    (3, 12, 1, 2, 1.0, 2.0, 0, 0, 0, 100),
    (4, 9, 1, 4, 0.75, 3.0, 1, 0, 0, 100),
    (4, None, None, 0, None, None, 0, 0, 0, None),
]


@pytest.fixture()
def job(spark):
    return spark.createDataFrame(
        [(1, 1, 10, 100), (2, 2, None, 200), (3, 1, 30, 100)], "id bigint, campaign_id int, group_id int, company_id int"
    )


def ordinal_rows(changelog):
    """Changelog rows with batch ids renumbered 0.. in order (no-data
    batches that only advance the watermark leave gaps)."""
    rows = changelog.collect()
    ids = sorted({r["batch_id"] for r in rows})
    pos = {b: i for i, b in enumerate(ids)}
    return sorted(
        (
            (pos[r["batch_id"]], r["hours"], r["job_id"], r["clicks"], r["bid_set"], r["spend_hour"], r["conversion"],
             r["qualified_application"], r["disqualified_application"], r["company_id"])
            for r in rows
        ),
        key=repr,
    )


def test_live_panels_and_upsert(spark, scratch, job):
    topic = os.path.join(scratch, "topic")
    write_batches(topic, BATCHES)

    def stream():
        return file_wire_stream(spark, topic, max_files_per_trigger=1)

    drain(J.start_running_totals(stream(), f"{scratch}/totals", f"{scratch}/ck1", trigger=None))
    t = read_slices(spark, f"{scratch}/totals", streams.TOTALS).first()
    assert (t["messages"], t["clicks"], t["conversions"], t["qualified"], t["disqualified"], t["spend"]) == (12, 7, 1, 1, 1, 5.0)
    drain(J.start_current_facts_upsert(stream(), lambda: job, f"{scratch}/current", f"{scratch}/ck2", trigger=None))
    cur = read_slices(spark, f"{scratch}/current", FACT_SCHEMA, "dates")
    assert cur.count() == 6
    assert cur.agg(F.sum("clicks")).first()[0] == 7
    drain(J.start_top_publishers(stream(), f"{scratch}/top", f"{scratch}/ck3", trigger=None))
    top = [(r["rank"], r["publisher_id"], r["spend"]) for r in read_slices(spark, f"{scratch}/top", streams.TOP).orderBy("rank").collect()]
    assert top == [(1, 1, 5.0), (2, 2, 0.0)]
    drain(J.start_hourly_clicks(stream(), f"{scratch}/hours", f"{scratch}/ck4", trigger=None))
    hours = sorted((r["hour_start"].hour, r["clicks"]) for r in read_slices(spark, f"{scratch}/hours", streams.HOURS, "dates").collect())
    assert hours == [(9, 5), (12, 2)]
    drain(J.start_rejects_quarantine(stream(), f"{scratch}/quarantine", f"{scratch}/ck5", trigger=None))
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["not_json"]
    drain(J.start_dedupe(stream(), f"{scratch}/dedupe", f"{scratch}/ck6", trigger=None))
    kept = [r["create_time"] for r in spark.read.parquet(f"{scratch}/dedupe").collect()]
    assert sorted(kept, key=str) == sorted([None, *(f"e{i}" for i in range(1, 11))], key=str)


def test_late_messages_are_dropped_between_slices(spark, data_dir):
    from adpulse.plans import facts

    root = os.path.join(data_dir, "sf0.01")
    kept = streams.stream_tracking_drop_late(spark, root).agg(F.sum("clicks")).first()[0]
    timed = facts.batch_tracking_to_facts(spark, root).where("dates is not null").agg(F.sum("clicks")).first()[0]
    assert 0.9 * timed < kept < timed


def test_messages_arrive_slice_by_slice(spark, scratch):
    row = dict.fromkeys(WIRE_SCHEMA.fieldNames())
    wire = spark.createDataFrame([{**row, "offset": n} for n in range(5)], WIRE_SCHEMA)
    slice_ = F.when(F.col("offset") < 4, F.col("offset") % 2)
    seen = [
        (name, sorted(r["offset"] for r in part.collect()), spark.read.parquet(f"{scratch}/a/topic").count())
        for name, part in arrivals(wire, slice_, f"{scratch}/a")
    ]
    assert seen == [("0", [0, 2], 2), ("1", [1, 3], 4)]
    assert [(name, part.count()) for name, part in arrivals(wire.limit(0), slice_, f"{scratch}/b")] == [(None, 0)]


def test_slices_are_written_without_sorting_all_messages(spark, scratch, monkeypatch):
    """A task that sorts its messages by slice holds more memory the more messages it reads."""
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        seen.append(int(spark.conf.get(name)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    usual = spark.conf.get(name)
    wire = spark.createDataFrame([dict.fromkeys(WIRE_SCHEMA.fieldNames())], WIRE_SCHEMA)
    assert [part.count() for _, part in arrivals(wire, F.lit("a"), scratch)] == [1]
    assert seen[0] > 1 and spark.conf.get(name) == usual


def test_a_slice_arrives_in_files_that_many_tasks_share(spark, scratch):
    rows = spark.range(0, 120_000, 1, 1).withColumnRenamed("id", "offset")
    wire = rows.select(*[F.col("offset") if f.name == "offset" else F.lit(None).cast(f.dataType).alias(f.name) for f in WIRE_SCHEMA])
    [(_, part)] = arrivals(wire, F.lit("a"), scratch)
    assert len(part.inputFiles()) == 3 and part.distinct().count() == 120_000


def test_small_batches_keep_their_state_in_few_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    try:
        for wanted, most in ((1000, 2 * spark.sparkContext.defaultParallelism), (1, 1)):
            spark.conf.set(name, wanted)
            with state_for_small_batches(spark):
                assert int(spark.conf.get(name)) == most
            assert int(spark.conf.get(name)) == wanted
    finally:
        spark.conf.set(name, usual)
