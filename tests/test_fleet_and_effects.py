"""Trips under way, zone balance, exact medians and revenue effects against plain counts and numpy."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest

from rainfare.operators.effects import revenue_weather_effects
from rainfare.operators.fleet import exact_medians, fleet_balance, peak_trips_underway
from rainfare.schemas import DAILY_SCHEMA
from tests.rows import D, TS, trip, trips_df

DIM = "date date, precip double"


def test_trips_underway_by_hand(spark):
    spans = [
        (TS(2024, 1, 1, 23, 50), TS(2024, 1, 2, 0, 10)),
        (TS(2024, 1, 1, 23, 55), TS(2024, 1, 2, 0, 0)),  # ends at midnight: not under way on the 2nd
        (TS(2024, 1, 2, 0, 10), TS(2024, 1, 2, 0, 20)),  # begins as the first one ends
        (TS(2024, 1, 3, 8), TS(2024, 1, 4, 8)),  # a full day: a clock fault
        (TS(2024, 1, 3, 9, 0, 0, 500), TS(2024, 1, 3, 9, 0, 0, 900)),
        (TS(2024, 1, 3, 9, 0, 0, 700), TS(2024, 1, 3, 9, 1)),
        (TS(2024, 1, 5), TS(2024, 1, 5)),
        (TS(2024, 1, 5), None),
    ]
    fact = trips_df(spark, [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b) for a, b in spans])
    dim = spark.createDataFrame([(D(2024, 1, 2), 0.7), (D(2024, 1, 9), 1.0)], DIM)
    assert sorted(tuple(r) for r in peak_trips_underway(fact, dim).collect()) == [
        (D(2024, 1, 1), 2, TS(2024, 1, 1, 23, 55), None),
        (D(2024, 1, 2), 1, TS(2024, 1, 2), 0.7),
        (D(2024, 1, 3), 2, TS(2024, 1, 3, 9, 0, 0, 700), None),
    ]


def test_fleet_balance_by_hand(spark):
    trips = [
        trip(PULocationID=1, DOLocationID=2, tpep_pickup_datetime=TS(2024, 1, 1, 23, 50), tpep_dropoff_datetime=TS(2024, 1, 2, 0, 5)),
        trip(PULocationID=1, DOLocationID=1, tpep_pickup_datetime=TS(2024, 1, 2, 0, 5), tpep_dropoff_datetime=TS(2024, 1, 2, 0, 6)),
        trip(PULocationID=None, DOLocationID=2, tpep_pickup_datetime=TS(2024, 1, 1, 1), tpep_dropoff_datetime=None),
    ]
    days = [(D(2024, 1, 1), 0.0, "LOW"), (D(2024, 1, 2), 0.9, "HIGH"), (D(2024, 1, 3), 2.0, "HIGH"), (D(2024, 1, 4), None, "LOW")]
    days = spark.createDataFrame(days, "pickup_date date, precip double, precipitation_severity string")
    assert sorted(tuple(r) for r in fleet_balance(trips_df(spark, trips), days).collect()) == [
        (1, 0, 1, 1, 0, 0, 0.0, 0.0),
        (1, 23, 0, 0, 1, 0, 0.0, -1.0),
        (2, 0, 0, 1, 0, 0, 0.5, 0.0),
    ]


def test_exact_medians_with_one_group_of_most_rows(spark):
    rng = random.Random(1)
    rows = [(0 if rng.random() < 0.7 else rng.randrange(1, 40), round(rng.lognormvariate(2, 1), 3)) for _ in range(4001)]
    rows += [(50, 1e-9), (50, 1e12), (51, 3.0), (52, 4.0), (52, 4.0), (52, 9.0)]
    groups = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    found = exact_medians(spark.createDataFrame(rows, "k int, v double"), ["k"], "v").collect()
    assert {r.k: (r.n, r["median"]) for r in found} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def daily_row(day, borough, revenue, temp, precip):
    return (day, borough, 1, 1.0, 1.0, revenue, 1.0, temp, precip)


def test_revenue_effects_equal_numpy(spark):
    rng = np.random.default_rng(2)
    days = [D(2024, 1, n) for n in range(1, 32)]
    rows, expected = [], {}
    for borough in ("A", "B ", None):
        x = np.column_stack([np.ones(31), rng.gamma(1, 3, 31), rng.normal(5, 6, 31), [d.weekday() >= 5 for d in days]])
        y = 1e6 + x @ [0, -2e3, 150, 9e3] + rng.normal(0, 5e3, 31)
        fit, *_ = np.linalg.lstsq(x, y, rcond=None)
        expected[borough] = [31, *fit, 1 - ((y - x @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()]
        rows += [daily_row(d, borough, *map(float, v)) for d, v in zip(days, zip(y, x[:, 2], x[:, 1], strict=True), strict=True)]
    weekdays = [d for d in days if d.weekday() < 5]
    rows += [daily_row(d, "no weekend", float(n), n * 1.1, n % 3 * 0.1) for n, d in enumerate(weekdays)]
    rows += [daily_row(d, "one line", float(n), n * 0.3, n * 0.1) for n, d in enumerate(days)]
    rows += [daily_row(d, "few", 1.0, 2.0 * n, n**2 * 1.0) for n, d in enumerate(days[3:6])]
    rows += [daily_row(d, "even", 8.1, n % 7 * 1.3, n % 5 * 0.1) for n, d in enumerate(days)]
    rows += [daily_row(None, "A", 1.0, 1.0, 1.0), daily_row(days[0], "A", 1.0, None, 1.0), daily_row(days[0], "unknown", 1.0, 1.0, None)]
    found = {r[0]: list(r)[1:] for r in revenue_weather_effects(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()}
    for borough, values in expected.items():
        assert found.pop(borough) == pytest.approx(values, rel=1e-9)
    even = found.pop("even")
    assert even[:2] == [31, pytest.approx(8.1)] and even[2:5] == pytest.approx([0, 0, 0], abs=1e-9) and even[5] is None
    assert found == {"no weekend": [len(weekdays)] + [None] * 5, "one line": [31] + [None] * 5, "few": [3] + [None] * 5}
