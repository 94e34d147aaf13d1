"""Shared plumbing of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.decode import decode_wire, decode_wire_keeping
from adpulse.session import pin_utc
from adpulse.sources import tables as T


def start(spark: SparkSession) -> None:
    """Settings every job relies on: UTC wall-clock times."""
    pin_utc(spark)


def wire(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.TRACKING_WIRE)


def decoded(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    w = wire(spark, root)
    return decode_wire_keeping(w, *extra) if extra else decode_wire(w)


def job(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.JOB)


def changelog(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.FACT_CHANGELOG)


def history(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.FACT_HISTORY)


def job_edits(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.JOB_EDITS)


def publishers(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.MASTER_PUBLISHER)
