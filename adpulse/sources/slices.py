"""Parquet tables whose slices are replaced at once, under running readers.

A table is split into slices by one column, such as the date or the micro-batch.  New
content of some slices is first written to a folder of its own; one small commit file
that names them then switches readers over.  A crash before the commit leaves the table
as it was, and a reader that has begun keeps the files it planned to read.

``{path}/data/folder=...`` holds the writes, ``{path}/commits`` the log.  Each table has
one writer at a time.  Folders that no slice uses any more are left in place; delete them
once no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_LOG = "version bigint, folder string, slice string"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG).json(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _slice(by: str | None):
    return (F.col(by) if by else F.lit(None)).cast("string")


def write_slices(rows: DataFrame, path: str) -> str:
    """Write rows that no reader sees before :func:`commit_slices`; return their folder."""
    folder = f"w{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/data/folder={folder}")
    return folder


def commit_slices(spark: SparkSession, path: str, folder: str, schema: StructType, by: str | None = None) -> None:
    """Let the slices in ``folder`` replace those of earlier commits."""
    if by is None:
        slices = spark.range(1).select(_slice(None).alias("slice"))
    else:
        written = spark.read.schema(schema).parquet(f"{path}/data/folder={folder}")
        slices = written.select(_slice(by).alias("slice")).distinct()
    log = _log(spark, path)
    last = log.agg(F.max("version")).first()[0] if log is not None else None
    entry = slices.select(F.lit((last or 0) + 1).alias("version"), F.lit(folder).alias("folder"), "slice")
    entry.coalesce(1).write.mode("append").json(f"{path}/commits")  # one file, so it appears as a whole


def replace_slices(rows: DataFrame, path: str, by: str | None = None) -> None:
    """Replace every slice that ``rows`` has rows for; without ``by``, the whole table."""
    commit_slices(rows.sparkSession, path, write_slices(rows, path), rows.schema, by)


def read_slices(spark: SparkSession, path: str, schema: StructType, by: str | None = None) -> DataFrame:
    """The newest committed content of every slice; an empty table before the first commit."""
    log = _log(spark, path)
    live = log.groupBy("slice").agg(F.max_by("folder", "version").alias("folder")) if log is not None else None
    folders = [r["folder"] for r in live.select("folder").distinct().collect()] if log is not None else []
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{path}/data/folder={folder}" for folder in folders]
    stored = StructType([*schema.fields]).add("folder", StringType())
    rows = spark.read.schema(stored).option("basePath", f"{path}/data").parquet(*paths)
    current = live.select(F.col("folder").alias("_folder"), F.col("slice").alias("_slice"))
    same = (F.col("folder") == F.col("_folder")) & _slice(by).eqNullSafe(F.col("_slice"))
    return rows.join(current, same, "left_semi").drop("folder")
