"""Physical plans: pruned scans, one shuffle per rollup, checked broadcasts, no Python."""

import os

from adpulse.operators.changelog import current_facts
from adpulse.operators.decode import decode_wire, judged_events
from adpulse.operators.rollup import events_to_facts
from adpulse.operators.reports import verify_totals
from adpulse.plans import audits, catalogue, facts
from adpulse.plans import common as C
from adpulse.sources import tables
from adpulse.streaming.jobs import clean_messages


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_reads_only_position_and_value(spark, data_dir):
    df = decode_wire(C.wire(spark, os.path.join(data_dir, "sf0.01")))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text or (
        "key:" not in text.split("ReadSchema:")[1].split(">")[0]
    )


def test_flagship_plan_shape(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = events_to_facts(C.decoded(spark, root), C.job(spark, root))
        text = plan_text(facts)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in text
    assert "partial_count" in text or "partial_sum" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_current_rows_preaggregate(spark, data_dir):
    text = plan_text(current_facts(C.changelog(spark, os.path.join(data_dir, "sf0.01"))))
    assert "partial_max" in text


def test_each_message_is_parsed_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    jobs = [
        audits.dedupe_tracking_events,
        audits.duplicate_event_audit,
        audits.inactive_jobs,
        audits.job_activity_span,
        audits.late_event_audit,
        audits.reject_rate_by_partition,
        audits.unknown_track_types,
        audits.approx_ingest_lag_percentiles,
    ]
    plans = [job(spark, root) for job in jobs] + [judged_events(C.wire(spark, root)).where("reason is null"), clean_messages(C.wire(spark, root))]
    for df in plans:
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("from_json") == 1 and text.count("Relation") <= 2, text


def test_as_of_company_reads_each_table_once(spark, data_dir):
    df = catalogue.enrich_company_as_of_write(spark, os.path.join(data_dir, "sf0.01"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 3


def test_bucketed_store_is_not_shuffled(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    current = current_facts(C.changelog(spark, root))
    table = f"facts_{os.path.basename(scratch).replace('-', '_')}"
    early = current.dates < "2024-01-15"
    for part in (current.where(early), current.where(~early | early.isNull())):  # two appends
        tables.write_bucketed(part, table, f"{scratch}/facts", 8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compared = facts.reconcile_bucketed_store(spark, root, table)
        text = plan_text(compared)
        assert "Bucketed: true" in text and text.count("Exchange hashpartitioning(fact_key") == 1, text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert compared.where("status <> 'fresh_only'").count() == current.count()
