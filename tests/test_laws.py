"""Laws and brute-force checks for jobs whose result has no single SQL form."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import functions as F

from adpulse.operators.changelog import current_facts
from adpulse.operators.dimensions import company_as_of
from adpulse.plans import audits, catalogue, facts, publish, reports
from adpulse.plans import common as C
from adpulse.sources.tables import read_history_csv


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_current_facts_ignore_copies_and_order(spark, sf):
    log = C.changelog(spark, sf)
    noisy = log.unionByName(log.limit(50)).orderBy(F.rand(7))
    a = sorted(map(tuple, current_facts(log).collect()), key=repr)
    b = sorted(map(tuple, current_facts(noisy).collect()), key=repr)
    assert a == b
    assert current_facts(log).agg(F.sum("clicks")).first()[0] <= log.agg(F.sum("clicks")).first()[0]


def test_replay_sink_law(spark, sf):
    out = facts.replay_batch_idempotent(spark, sf)
    keys = ["batch_id", "job_id", "dates", "hours", "campaign_id", "group_id", "publisher_id"]
    assert out.count() == out.select(keys).distinct().count()
    log = C.changelog(spark, sf)
    again = facts.CL.replay_safe(log.unionByName(log.where(F.col("batch_id") < 5)))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)


def test_approx_active_jobs_within_bound(spark, sf):
    got = {r["dates"]: (r["clicks"], r["active_jobs"]) for r in audits.approx_active_jobs_per_day(spark, sf).collect()}
    d = C.decoded(spark, sf).where((F.col("custom_track") == "click") & F.col("job_id").isNotNull() & F.col("event_time").isNotNull())
    exact = d.groupBy(F.to_date("event_time").alias("dates")).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("job_id").alias("j"))
    for r in exact.collect():
        clicks, est = got[r["dates"]]
        assert clicks == r["n"]
        assert abs(est - r["j"]) <= max(0.05 * r["j"], 1)


def test_approx_distinct_events_within_bound(spark, sf):
    got = {(r["dates"], r["hours"]): r for r in audits.approx_distinct_events_per_hour(spark, sf).collect()}
    d = C.decoded(spark, sf).where(F.col("event_time").isNotNull())
    exact = d.groupBy(F.to_date("event_time").alias("dates"), F.hour("event_time").alias("hours")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("create_time").alias("k")
    )
    for r in exact.collect():
        g = got[(r["dates"], r["hours"])]
        assert g["messages"] == r["n"]
        assert abs(g["distinct_events"] - r["k"]) <= max(0.02 * r["k"], 1)


def test_lag_percentiles_are_near_true_ranks(spark, sf):
    got = {r["dates"]: r for r in audits.approx_ingest_lag_percentiles(spark, sf).collect()}
    d = C.decoded(spark, sf, "timestamp").where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6
    per_day = {}
    for r in d.select(F.to_date("event_time").alias("dates"), lag.alias("lag")).collect():
        per_day.setdefault(r["dates"], []).append(r["lag"])
    for day, lags in per_day.items():
        lags.sort()
        assert got[day]["messages"] == len(lags)
        for q, col in [(0.5, "p50_lag"), (0.95, "p95_lag"), (0.99, "p99_lag")]:
            v = got[day][col]
            rank = sum(1 for x in lags if x <= v) / len(lags)
            assert v in lags and abs(rank - q) <= 0.01 + 1 / len(lags)


def test_company_as_of_matches_brute_force(spark, sf):
    rows = C.changelog(spark, sf)
    got = company_as_of(rows, "updated_at", C.job(spark, sf), C.job_edits(spark, sf)).collect()
    jobs = {r["id"]: r["company_id"] for r in C.job(spark, sf).collect()}
    edits = {}
    for e in C.job_edits(spark, sf).collect():
        edits.setdefault(e["job_id"], []).append(e)

    def company(job_id, when):
        if job_id is None:
            return None
        before = [e for e in edits.get(job_id, []) if e["edited_at"] <= when]
        if not before:
            return jobs.get(job_id)
        last = max(e["edited_at"] for e in before)
        tied = [e["company_id"] for e in before if e["edited_at"] == last]
        known = [c for c in tied if c is not None]
        return max(known) if known else None

    for r in got:
        when = dt.datetime.strptime(r["updated_at"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        assert r["company_id"] == company(r["job_id"], when.replace(tzinfo=None) if _naive(edits) else when)


def _naive(edits):
    for v in edits.values():
        return v[0]["edited_at"].tzinfo is None
    return True


def test_company_daily_spend_keeps_clicks(spark, sf):
    out = reports.company_daily_spend_as_of(spark, sf)
    total = current_facts(C.changelog(spark, sf)).agg(F.sum("clicks")).first()[0]
    assert out.agg(F.sum("clicks")).first()[0] == total


def test_apply_job_edits_twice_changes_nothing(spark, sf, scratch):
    path = os.path.join(scratch, "catalogue")
    C.job(spark, sf).withColumn("edited_at", F.lit(None).cast("timestamp")).write.parquet(path)
    first = sorted(map(tuple, catalogue.upsert_job_catalogue(spark, path, C.job_edits(spark, sf)).collect()), key=repr)
    second = sorted(map(tuple, catalogue.upsert_job_catalogue(spark, path, C.job_edits(spark, sf)).collect()), key=repr)
    assert first == second


def test_restate_is_idempotent_and_leaves_other_dates(spark, sf, scratch):
    from adpulse.schemas import FACT_SCHEMA
    from adpulse.sources.tables import read_partitioned, write_partitioned

    path = os.path.join(scratch, "facts")
    write_partitioned(current_facts(C.changelog(spark, sf)).drop("batch_id"), path)
    before_other = read_partitioned(spark, path, FACT_SCHEMA).where(F.col("dates") != F.lit(dt.date(2026, 3, 5))).drop("updated_at")
    snap = sorted(map(tuple, before_other.collect()), key=repr)
    day = dt.date(2026, 3, 5)
    a = facts.restate_dates(spark, C.wire(spark, sf), C.job(spark, sf), path, day, day).drop("updated_at")
    a_rows = sorted(map(tuple, a.collect()), key=repr)
    b = facts.restate_dates(spark, C.wire(spark, sf), C.job(spark, sf), path, day, day).drop("updated_at")
    assert a_rows == sorted(map(tuple, b.collect()), key=repr)
    after_other = read_partitioned(spark, path, FACT_SCHEMA).where(F.col("dates") != F.lit(day)).drop("updated_at")
    assert sorted(map(tuple, after_other.collect()), key=repr) == snap


def test_synthesis_is_seeded_and_follows_the_mix(spark, sf):
    from adpulse.operators.synth import synthesize_events

    job, pubs = C.job(spark, sf), C.publishers(spark, sf)
    a = synthesize_events(spark, job, pubs, n=100_000, seed=3, partitions=4)
    b = synthesize_events(spark, job, pubs, n=100_000, seed=3, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    shares = {r["custom_track"]: r["count"] / 100_000 for r in a.groupBy("custom_track").count().collect()}
    for label, weight in [("click", 0.7), ("conversion", 0.1), ("qualified", 0.1), ("unqualified", 0.1)]:
        assert abs(shares[label] - weight) <= 0.01
    assert abs(a.agg(F.avg("bid")).first()[0] - 0.5) <= 0.01
    assert a.select("create_time").distinct().count() == 100_000
    ids = {r["id"] for r in job.select("id").collect()}
    assert {r["job_id"] for r in a.select("job_id").distinct().collect()} <= ids
    assert a.where(F.col("group_id").isNull() | F.col("publisher_id").isNull()).count() == 0


def test_synthesis_fails_on_empty_pool(spark, sf):
    from adpulse.operators.synth import synthesize_events

    with pytest.raises(ValueError):
        synthesize_events(spark, C.job(spark, sf).limit(0), C.publishers(spark, sf), n=10)


def test_published_messages_decode_back(spark, sf):
    published = publish.publish_tracking_events(spark, sf)
    assert published.count() == C.wire(spark, sf).where(F.col("value").isNotNull()).count() - audits.split_rejects(
        spark, sf
    ).where(F.col("reason").isin("empty", "not_json")).where(F.col("value").isNotNull()).count()


# Archived facts in text form, made up for the test; they carry a NULL-count
# row, a row without click measures, fractional spend and a spend that is
# not bid times clicks.
HISTORY_CSV = """id,job_id,dates,hours,disqualified_application,qualified_application,conversion,company_id,group_id,campaign_id,publisher_id,bid_set,clicks,impressions,spend_hour,sources
1,1,2023-12-30,8,1,0,2,100,10,1,1,2,40,,80,History
2,1,2023-12-30,9,,,,100,10,1,2,1.5,3,,4.5,History
3,2,2023-12-30,9,0,1,1,200,,2,1,,,,,History
4,2,2023-12-31,0,,,,200,,2,2,2,7,,0,History
5,3,2023-12-31,23,,,,100,30,3,3,0,2,,0,History
"""


def test_reports_on_archived_csv(spark, scratch):
    from adpulse.operators import reports as R

    path = os.path.join(scratch, "history.csv")
    with open(path, "w") as f:
        f.write(HISTORY_CSV)
    hist = read_history_csv(spark, path)
    facts_ = hist.drop("impressions", "id")
    k = R.kpi_summary(facts_).first()
    assert (k["total_clicks"], k["total_spend"], k["total_conversions"], k["conversion_rate"]) == (52, 84.5, 3, 5.77)
    assert R.verify_totals(facts_).first()["total_spend"] == 85.0
    camp = sorted(tuple(r) for r in R.campaign_performance(facts_).collect())
    assert camp == [(1, 43, 2), (2, 7, 1), (3, 2, 0)]
    top = [(r["publisher_id"], r["spend"]) for r in R.top_publishers_by_spend(facts_, 3).orderBy("rank").collect()]
    assert top == [(1, 80.0), (2, 4.5), (3, 0.0)]
    empty = hist.limit(0).drop("impressions", "id")
    e = R.kpi_summary(empty).first()
    assert (e["total_clicks"], e["total_spend"], e["total_conversions"], e["conversion_rate"]) == (0, 0.0, 0, None)
    assert R.verify_totals(empty).first()["passed"] is False


def test_sketch_error_at_every_group_size(spark):
    from adpulse.operators.audits import sketch_distinct

    # Made-up values: group g has 10^g distinct ids, each of them twice.
    sizes = [spark.range(2 * 10**g).select(F.lit(g).alias("g"), (F.col("id") % 10**g).cast("string").alias("v")) for g in range(7)]
    df = reduce(lambda a, b: a.unionByName(b), sizes)
    got = {r["g"]: (r["n"], r["d"]) for r in sketch_distinct(df, ["g"], "v", 16, "n", "d").collect()}
    for r in df.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("v").alias("d")).collect():
        n, d = got[r["g"]]
        assert n == r["n"]
        assert abs(d - r["d"]) <= (0.02 * r["d"] if r["d"] > 1000 else 0)


def test_restating_empties_dates_without_messages(spark, scratch):
    """Facts of two dates are stored; only one of them still has messages (all made up)."""
    from adpulse.plans.facts import restate_dates
    from adpulse.sources import tables as T
    from tests.helpers import event, wire_df

    job = spark.createDataFrame([(1, 1, 10, 100)], "id bigint, campaign_id int, group_id int, company_id int")
    day = lambda d, clicks: [event(f"{d}{i}", f"2024-01-0{d} 09:00:00", 1, "click", 1) for i in range(clicks)]
    path = f"{scratch}/facts"
    restate_dates(spark, wire_df(spark, day(1, 1) + day(2, 2) + day(3, 3)), job, path)
    first, last = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    for _ in range(2):
        found = restate_dates(spark, wire_df(spark, day(3, 5)), job, path, first, last)
        assert [(r["dates"].day, r["clicks"]) for r in found.collect()] == [(3, 5)]
    stored = T.read_partitioned(spark, path, found.schema)
    assert sorted((r["dates"].day, r["clicks"]) for r in stored.collect()) == [(1, 1), (3, 5)]


def test_checking_an_empty_fact_table_fails(spark, capsys):
    from adpulse.plans.facts import check_facts

    facts = spark.createDataFrame([(3, 1, 2.5)], "clicks bigint, conversion bigint, spend_hour double")
    assert check_facts(facts).first()["total_clicks"] == 3
    assert "3 clicks" in capsys.readouterr().out
    with pytest.raises(RuntimeError):
        check_facts(facts.limit(0))
