"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Equality on several columns where NULL equals NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
