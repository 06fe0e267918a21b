"""Reporting the shape of each source as read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extracted_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source: its name, column count and row count.

    The counts form one plan of single-row aggregations, one job for all sources.
    """
    parts = [
        df.agg(
            F.lit(name).alias("source"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
