"""Keyed aggregation without windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_sum(df: DataFrame, key: str | list[str], col: str, out: str | None = None
                ) -> DataFrame:
    """One final row per key with the sum of `col` (combined map-side before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(col).alias(out or col))
