"""Repeats are removed after one shuffle, in memory bounded by a shuffle partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from rainfare import queries


def steps_before_the_shuffle(df) -> list[str]:
    """Plan lines between the scan of the trips and the first exchange above it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    scan = next(at for at, line in enumerate(lines) if "FileScan" in line and "trips.parquet" in line)
    shuffle = max(at for at in range(scan) if "Exchange" in lines[at])
    return lines[shuffle:scan]


QUERIES = [
    "dedupe_trips",
    "cleaning_summary",
    "stage_row_counts",
    "clean_trips",
    "fare_quantiles_by_borough",
    "processed_trips",
    "trip_metrics",
    "trip_rule_checks",
    "weather_coverage_check",
]


@pytest.mark.parametrize("name", QUERIES)
def test_records_are_not_grouped_before_the_shuffle(spark, sf001, name):
    steps = steps_before_the_shuffle(getattr(queries, name)(spark, sf001))
    assert not [line for line in steps if "Aggregate" in line]
