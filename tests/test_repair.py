"""State audits and late repairs of the tracking stream."""

import pytest
from pyspark.sql import functions as F

from adpulse.plans import common as C
from adpulse.plans import facts, repair, streams
from adpulse.schemas import FACT_SCHEMA
from adpulse.session import run_folder
from adpulse.sources.slices import read_slices


def rows_of(df):
    return sorted(map(tuple, df.drop("updated_at").collect()), key=repr)


def test_late_messages_are_kept_aside_and_repaired(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    C.start(spark)
    streamed, late = repair.run_keeping_late(spark, root, f"{scratch}/run")
    decoded = C.decoded(spark, root).where("event_time is not null")
    clicks = lambda df: df.agg(F.sum("clicks")).first()[0]
    assert late.count() > 0 and late.distinct().count() == late.count()
    assert clicks(streamed) + late.where("custom_track = 'click'").count() == decoded.where("custom_track = 'click'").count()

    corrected = repair.repair_late_facts(spark, root, f"{scratch}/facts")
    assert corrected.agg(F.sum("late_messages")).first()[0] == late.count()
    whole = facts.batch_tracking_to_facts(spark, root).where("dates is not null")
    assert rows_of(read_slices(spark, f"{scratch}/facts", FACT_SCHEMA, "dates")) == rows_of(whole)


def test_audit_finds_a_changelog_that_lost_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    base = run_folder(spark, "audit_test")
    changelog = streams.run_in_slices(spark, root, base, slices=2)
    spark.read.parquet(changelog).where("job_id is null or job_id <> 1001").write.parquet(f"{base}/damaged")
    with pytest.raises(RuntimeError, match="differ"):
        repair.audit_stream_state(spark, root, f"{base}/checkpoint", f"{base}/damaged")
    assert repair.audit_stream_state(spark, root, f"{base}/checkpoint", changelog).count() > 0
