"""Parquet tables of the tracking domain.

A table named ``name`` under a folder ``root`` is ``{root}/{name}.parquet``
(a single file or a folder of part files).  Readers only declare the plan;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import FACT_KEYS, HISTORY_SCHEMA, STORE_SCHEMA

# Tables the jobs read.
TRACKING_WIRE = "tracking_wire"
JOB = "job"
MASTER_PUBLISHER = "master_publisher"
FACT_CHANGELOG = "fact_changelog"
FACT_HISTORY = "fact_history"
JOB_EDITS = "job_edits"
SOURCE_TABLES = [TRACKING_WIRE, JOB, MASTER_PUBLISHER, FACT_CHANGELOG, FACT_HISTORY, JOB_EDITS]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Historical facts in text form: header row, an empty field or empty text is NULL.

    Quotes within text are doubled and text may hold line breaks, so a file is read
    by one task; export a long history as several files.
    """
    rows = (
        spark.read.schema(HISTORY_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .options(escape='"', multiLine=True)
        .csv(path)
    )
    return rows.withColumn("sources", F.nullif("sources", F.lit("")))


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write historical facts as the files that :func:`read_history_csv` reads."""
    columns = [F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields]
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    history.select(*columns).write.options(header=True, dateFormat="yyyy-MM-dd", escape='"', **keep_spaces).csv(path)


def write_partitioned(df: DataFrame, path: str, by: str = "dates", mode: str = "overwrite", spread: list[str] | None = None) -> None:
    """Write a table partitioned by one column.

    Rows are range-partitioned on the partition column and then on
    ``spread`` columns (default: every other key column present), so each
    task holds a contiguous run of dates and writes few files, while a hot
    date is still split across several tasks.  With ``mode='overwrite'``
    only the partitions present in ``df`` are replaced (dynamic partition
    overwrite).
    """
    spread = spread if spread is not None else [c for c in FACT_KEYS if c in df.columns and c != by]
    (
        df.repartitionByRange(by, *spread)
        .sortWithinPartitions(by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table back with its declared schema and order."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(c) for c in schema.fieldNames()])


def write_store(facts: DataFrame, store: str, load: str, mode: str = "overwrite") -> None:
    """Write facts of :data:`STORE_SCHEMA` into a shared store as the part named ``load``.

    Each load has its own folder, partitioned by date, so no load touches the rows of
    another.  ``overwrite`` replaces the dates that ``facts`` has rows for.
    """
    write_partitioned(facts.select(*STORE_SCHEMA.fieldNames()), f"{store}/load={load}", mode=mode)


def store_rows(history: DataFrame) -> DataFrame:
    """Historical facts in the layout of a fact store; their id is kept as ``history_id``."""
    rows = history.withColumnRenamed("id", "history_id").withColumn("updated_at", F.lit(None).cast("string"))
    return rows.select(*STORE_SCHEMA.fieldNames())


def with_fact_key(facts: DataFrame) -> DataFrame:
    """Add ``fact_key``: the six key columns as one text that is never NULL."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("-")) for k in FACT_KEYS]
    return facts.withColumn("fact_key", F.concat_ws("|", *parts))


def write_bucketed(facts: DataFrame, table: str, path: str, buckets: int) -> None:
    """Append facts to a catalog table bucketed by ``fact_key``; it is created with files at ``path``.

    Joins and groupings on ``fact_key`` then read the table without shuffling it, if it has
    at least as many buckets as the session has shuffle partitions.  Rows are first brought
    together by bucket, so each append adds one file a bucket.
    """
    (
        with_fact_key(facts)
        .repartition(buckets, "fact_key")
        .write.mode("append")
        .bucketBy(buckets, "fact_key")
        .sortBy("fact_key")
        .option("path", path)
        .saveAsTable(table)
    )
