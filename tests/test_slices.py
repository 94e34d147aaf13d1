"""Tables with atomic slices: what readers see before, between and after commits."""

from pyspark.sql import functions as F

from adpulse.plans import common as C
from adpulse.plans import facts
from adpulse.schemas import CHANGELOG_SCHEMA
from adpulse.sources.slices import commit_slices, read_slices, replace_slices, write_slices


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_commit_switches_readers_at_once(spark, scratch):
    make = lambda rows: spark.createDataFrame(rows, "day string, n int")
    schema, path = make([("x", 1)]).schema, f"{scratch}/table"
    assert read_slices(spark, path, schema, "day").count() == 0
    replace_slices(make([("a", 1), ("a", 2), (None, 3)]), path, "day")
    before = read_slices(spark, path, schema, "day")
    # The writer stops here: what it wrote is not part of the table yet.
    folder = write_slices(make([("a", 9), ("b", 5)]), path)
    assert rows_of(read_slices(spark, path, schema, "day")) == rows_of(before) == [("a", 1), ("a", 2), (None, 3)]
    commit_slices(spark, path, folder, schema, "day")
    assert rows_of(read_slices(spark, path, schema, "day")) == [("a", 9), ("b", 5), (None, 3)]
    assert rows_of(before) == [("a", 1), ("a", 2), (None, 3)]  # planned earlier, still readable


def test_whole_table_is_one_slice(spark, scratch):
    path, rows = f"{scratch}/panel", spark.range(3)
    replace_slices(rows, path)
    replace_slices(rows.limit(0), path)
    assert read_slices(spark, path, rows.schema).count() == 0


def test_maintained_facts_equal_a_full_compaction(spark, data_dir, scratch):
    root, store = f"{data_dir}/sf0.001", f"{scratch}/current"
    runs = facts.maintain_current_facts(spark, root, store).collect()
    stored = read_slices(spark, store, CHANGELOG_SCHEMA, "dates")
    once = rows_of(stored)
    assert once == rows_of(facts.CL.current_facts(C.changelog(spark, root)).select(stored.columns))
    again = facts.maintain_current_facts(spark, root, store).collect()
    assert [(r["run"], r["new_keys"], r["replaced_keys"], r["table_rows"]) for r in again] == [(runs[-1]["run"], 0, 0, len(once))]
    assert rows_of(read_slices(spark, store, CHANGELOG_SCHEMA, "dates")) == once
