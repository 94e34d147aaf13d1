"""Numbering rows within each value of a column, however frequent a value is."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_by_length(rows: DataFrame, counts: dict[int, int], order: list[str]) -> DataFrame:
    """Add ``__number``, counting rows from 0 within each value of the column ``length``.

    ``counts`` has the number of rows of each length.  A length is dealt to shares whose
    number grows with the square root of its rows, as do the rows in each share; a row's
    number is its place in its share plus the rows of the shares before.  ``order`` must
    tell all rows apart, so that a repeated task gives the same numbers.
    """
    shares = [isqrt(counts.get(length, 0)) // 4 + 1 for length in range(max(counts, default=0) + 1)]
    dealt = F.pmod(F.xxhash64(*order), F.get(F.expr(f"array({', '.join(map(str, shares))})"), F.col("length").cast("int")))
    rows = rows.withColumn("__share", dealt.cast("int"))
    keys = ["length", "__share"]
    before = Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    base = rows.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__base"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    numbered = rows.withColumn("__number", within).join(base, keys)
    return numbered.withColumn("__number", F.col("__number") + F.col("__base")).drop("__share", "__base")
