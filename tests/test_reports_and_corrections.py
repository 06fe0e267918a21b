"""Trip reports: standing ones, late ones and withdrawn ones, worked out by hand."""

from __future__ import annotations

import itertools
import os

import pytest

from rainfare.operators import weather
from rainfare.operators.reports import late_record_report, suspected_repeat_trips
from rainfare.plans.corrections import ReportStore
from rainfare.schemas import REPORT_SCHEMA
from tests.compare import assert_same_rows, spark_rows
from tests.rows import D, TS, docs_df, golden_zones, trip, trips_df

FIRST, SECOND = TS(2024, 1, 1, 10), TS(2024, 1, 2, 10)


def report(report_id, trip_id, received_at, voided=False, pickup=FIRST, amount=25.0, **values):
    dropoff = pickup.replace(minute=20)
    return (report_id, trip_id, received_at, voided) + trip(
        tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, total_amount=amount, **values
    )


REPORTS = [
    report(1, 1, TS(2024, 1, 1, 11)),
    report(2, 1, TS(2024, 1, 1, 11), amount=30.0),  # the same second: the greater id stands
    report(3, 2, TS(2024, 1, 1, 12)),
    report(4, 2, TS(2024, 1, 2, 12), pickup=SECOND, amount=40.0),  # moved to the next day, late for neither
    report(5, 3, TS(2024, 1, 1, 12), amount=7.0),
    report(6, 3, TS(2024, 1, 2, 6, 0, 1), voided=True),  # withdrawn a second after publication
    report(7, 4, TS(2024, 1, 2, 6), amount=11.0),  # in time to the second
    report(8, 4, TS(2024, 1, 3, 18), trip_distance=0.0),  # corrected to a record that the filter rejects
    report(9, 5, TS(2024, 1, 5, 6), voided=True, pickup=SECOND),  # withdrawn, never reported before
    report(10, 6, TS(2024, 1, 1, 13), voided=True),
    report(11, 6, TS(2024, 1, 2, 18), voided=None, amount=5.0),  # brought back
]


def reports_df(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_late_records_by_hand(spark):
    expected = [
        # In time: trips 1 (30), 2 (25), 3 (7) and 4 (11). In the end: trips 1 (30) and 6 (5).
        (D(2024, 1, 1), 3, (1 / 3600 + 36 + 12) / 3, 36.0, 73.0, 35.0, -38.0),
        (D(2024, 1, 2), 1, 48.0, 48.0, 40.0, 40.0, 0.0),
    ]
    found = sorted(tuple(r) for r in late_record_report(reports_df(spark, REPORTS)).collect())
    assert [row[:2] + row[3:] for row in found] == [row[:2] + row[3:] for row in expected]
    assert [row[2] for row in found] == pytest.approx([row[2] for row in expected])


def test_any_split_and_order_of_reports_gives_the_same_tables(spark, scratch):
    dim = weather.weather_dim(weather.weather_days(docs_df(spark, [])))
    halves = [REPORTS[::2], REPORTS[1::2]]
    found = []
    for number, order in enumerate(itertools.permutations(halves)):
        store = ReportStore(spark, os.path.join(scratch, str(number)), golden_zones(spark), dim)
        for rows in (*order, order[0]):
            store.apply(reports_df(spark, rows))
        found.append((spark_rows(store.processed()), spark_rows(store.daily())))
        changes = store.versions.manifest().count()
        store.apply(reports_df(spark, REPORTS))
        assert store.versions.manifest().count() == changes
    present = {(r[0], r[1], r[found[0][0].columns.index("pickup_date")]) for r in found[0][0].rows}
    assert present == {(1, 2, D(2024, 1, 1)), (2, 4, D(2024, 1, 2)), (6, 11, D(2024, 1, 1))}
    revenue = {r[0]: r[found[0][1].columns.index("daily_revenue")] for r in found[0][1].rows}
    assert revenue == {D(2024, 1, 1): 35.0, D(2024, 1, 2): 40.0}
    for ours, other in zip(*found, strict=True):
        assert_same_rows(ours, other)


def test_suspected_repeats_by_hand(spark):
    rows = [trip(total_amount=20.0), trip(total_amount=25.0, payment_type=2), trip(passenger_count=3.0), trip(PULocationID=None)]
    (ride,) = suspected_repeat_trips(trips_df(spark, rows)).collect()
    assert (ride.n_records, ride.counted_revenue, ride.excess_revenue) == (3, 70.0, 45.0)
