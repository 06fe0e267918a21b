"""Vendor gaps against a plain walk over all stamps, and p-values against every relabelling."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from rainfare.operators.effects import revenue_loss_significance
from rainfare.operators.outages import feed_outages
from rainfare.schemas import MART_SCHEMA
from tests.rows import D, TS

HOUR = dt.timedelta(hours=1)


def test_gaps_equal_a_walk_over_all_stamps(spark):
    start, end = TS(2024, 1, 1), TS(2024, 1, 15)
    rng = random.Random(3)
    trips = [(1, start + dt.timedelta(microseconds=rng.randrange(14 * 86_400_000_000))) for _ in range(3000)]
    trips = [t for t in trips if not TS(2024, 1, 5, 3, 20) < t[1] < TS(2024, 1, 6, 1)] + [(2, TS(2024, 1, 3, 5, 30))] * 40
    trips += [(1, start - HOUR), (1, end)]
    fact = spark.createDataFrame(trips, "VendorID long, tpep_pickup_datetime timestamp_ntz")
    dim = spark.createDataFrame([(D(2024, 1, 14),), (D(2024, 1, 1),)], "date date")
    hours = [start + n * HOUR for n in range(14 * 24)]
    expected = {}
    for vendor in (1, 2):
        own = sorted(at for v, at in trips if v == vendor and start <= at < end)
        counts = dict.fromkeys(((h.weekday(), h.hour) for h in hours), 0)
        for at in own:
            counts[at.weekday(), at.hour] += 1
        for a, b in zip([start, *own], [*own, end], strict=True):
            shares = [max(dt.timedelta(0), min(b, h + HOUR) - max(a, h)) / HOUR for h in hours]
            usual = sum(s * counts[h.weekday(), h.hour] / 2 for s, h in zip(shares, hours, strict=True) if s)
            if usual >= 10:
                expected[vendor, a, b] = usual
    found = {tuple(r)[:3]: r.expected_trips for r in feed_outages(fact, dim).collect()}
    assert found == pytest.approx(expected) and len(found) >= 3
    assert feed_outages(fact, dim.limit(0)).count() == 0


def test_significance_equals_all_relabellings(spark):
    rng = np.random.default_rng(4)
    rows, revenue = [], rng.normal(100, 20, 13)
    revenue[:4] -= 25
    for n, amount in enumerate(revenue):
        severity, precip = ("HIGH", 0.9) if n < 4 else ("LOW", 0.0)
        rows.append((D(2024, 1, n + 1), None, float(amount), precip, severity))
        rows.append((D(2024, 1, n + 1), "even", 50.1, precip, severity))
        rows.append((D(2024, 1, n + 1), "dry", 50.1, 0.0, "LOW"))
    rows.append((D(2024, 2, 1), "even", 9e9, None, "LOW"))

    def apart(wet):
        chosen = np.isin(np.arange(13), wet)
        return abs(revenue[chosen].mean() - revenue[~chosen].mean())

    observed = apart(range(4))
    share = np.mean([apart(wet) >= observed * (1 - 1e-9) for wet in combinations(range(13), 4)])
    found = {r[0]: r for r in revenue_loss_significance(spark.createDataFrame(rows, MART_SCHEMA)).collect()}
    assert set(found) == {None, "even"}
    assert found[None].p_value == pytest.approx(share, abs=0.005)
    assert found[None].loss == pytest.approx(1 - revenue[:4].mean() / revenue[4:].mean())
    assert (found["even"].wet_days, found["even"].dry_days, found["even"].p_value) == (4, 9, 1.0)
