"""Runnable jobs: each reads the tables under a folder and returns its result.

Every job takes ``(spark, root)``, where ``root`` holds the tables as
``{root}/{name}.parquet``.  Jobs that must persist output write it under the
session's shared checkpoint folder and return the written table.
"""
