"""Implausible distances against repeated fits with numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.operators.distances import implausible_distances
from rainfare.operators.effects import least_squares
from tests.rows import trip, trips_df


def fact(spark, rows):
    """Trips of (vendor, distance, fare, minutes, rate code)."""
    trips = [trip(VendorID=v, trip_distance=d, fare_amount=f, extra=m, RatecodeID=r) for v, d, f, m, r in rows]
    return trips_df(spark, trips).withColumn("trip_duration_minutes", F.col("extra"))


def test_absurd_distances_do_not_hide_smaller_errors(spark):
    rng = np.random.default_rng(3)
    fare, minutes = rng.uniform(5, 60, 300), rng.uniform(3, 50, 300)
    distance = 0.5 + 0.2 * fare + 0.05 * minutes + rng.normal(0, 0.2, 300)
    distance[:4] = [90_000.0, 90_000.0, 400.0, 25.0]
    fare[1], minutes[1] = fare[0], minutes[0]
    left = np.ones(300, bool)
    while True:
        x = np.column_stack([np.ones(300), fare, minutes])
        fit, *_ = np.linalg.lstsq(x[left], distance[left], rcond=None)
        off = np.abs(distance - x @ fit)
        far = left & (off > 3 * np.sqrt((off[left] ** 2).sum() / (left.sum() - 3)))
        if not far.any():
            break
        left &= ~far
    rows = [(i, *map(float, v), 1.0) for i, v in enumerate(zip(distance, fare, minutes, strict=True))]
    nan, inf = float("nan"), float("inf")
    rows += [(900, 7e4, 9.0, 9.0, 2.0), (901, nan, 9.0, 9.0, 1.0), (902, 9.0, inf, 9.0, 1.0), (903, 7e4, 9.0, 0.0, 1.0)]
    rows += [(904, 7e4, 9.0, 1440.0, 1.0), (905, None, 9.0, 9.0, 1.0), (906, 7e4, 9.0, 9.0, None)]
    found = {r.VendorID: r.expected_distance for r in implausible_distances(fact(spark, rows)).collect()}
    assert {0, 1, 2, 3} <= set(found)
    assert found == {int(i): pytest.approx((x @ fit)[i]) for i in np.flatnonzero(~left)}


@pytest.mark.parametrize("rows", [[], [(1, 1.0, 5.0, 5.0, 1.0)] * 9, [(i, i**2.0, i * 2.0, i**3.0, 1.0) for i in range(1, 4)]])
def test_no_rows_without_a_unique_fit(spark, rows):
    assert implausible_distances(fact(spark, rows)).count() == 0


def test_a_fit_does_not_gather_its_rows_in_one_task(spark):
    rows = spark.range(9).selectExpr("1 as every", "double(id) as x", "double(id * id) as y").checkpoint()
    plan = least_squares(rows, "every", "y", ["x"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
