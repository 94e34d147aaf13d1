"""Jobs that write to a database or a named store, on made-up rows and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators.dimensions import job_history
from adpulse.schemas import HISTORY_SCHEMA
from adpulse.sources.tables import read_history_csv, write_history_csv


@pytest.fixture()
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_text_survives_csv_files(spark, scratch):
    texts = [None, "", " two  spaces ", 'a "quoted", word', "back\\slash\\", "two\nlines", "NULL"]
    row = dict.fromkeys(HISTORY_SCHEMA.fieldNames())
    rows = [{**row, "id": i, "dates": dt.date(2024, 1, 1), "spend_hour": 0.1 + 0.2, "sources": t} for i, t in enumerate(texts)]
    write_history_csv(spark.createDataFrame(rows, HISTORY_SCHEMA), f"{scratch}/csv")
    found = read_history_csv(spark, f"{scratch}/csv").orderBy("id").collect()
    assert [r["sources"] for r in found] == [t or None for t in texts]
    assert {r["spend_hour"] for r in found} == {0.1 + 0.2}


def test_job_history_joins_equal_states(spark):
    job = spark.createDataFrame([(1, 1, None, 10), (2, 1, 1, 20)], "id bigint, campaign_id int, group_id int, company_id int")
    day = lambda d: dt.datetime(2024, 1, d)
    edits = [(1, 1, None, 10, day(2)), (1, 1, None, 11, day(3)), (1, 1, None, 12, day(3)), (1, 1, None, 12, day(4)), (3, 2, 2, None, day(5))]
    edits = spark.createDataFrame(edits, "job_id bigint, campaign_id int, group_id int, company_id int, edited_at timestamp")
    found = job_history(job, edits).select("id", F.day("valid_from"), F.day("valid_to"), "company_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 3, None, 12), (1, None, 3, 10), (2, None, None, 20), (3, 5, None, None)]
