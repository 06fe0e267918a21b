"""Repeat removal, filling, filtering and per-trip metrics on hand-built trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rainfare.operators import cleaning, metrics
from tests.rows import TS, golden_trips, trip, trips_df


def test_clean_keeps_seven_of_twelve(spark):
    clean = cleaning.clean_trips(golden_trips(spark)).collect()
    assert len(clean) == 7
    vendors = sorted(r.VendorID for r in clean)
    assert vendors == [0, 0, 1, 1, 2, 2, 2]


def test_null_and_zero_twins_both_survive(spark):
    clean = cleaning.clean_trips(golden_trips(spark)).where(F.col("trip_distance") == 2.0).collect()
    assert len(clean) == 2
    assert {(r.VendorID, r.passenger_count, r.total_amount) for r in clean} == {(0, 0.0, 0.0)}


def test_cleaning_is_not_idempotent(spark):
    once = cleaning.clean_trips(golden_trips(spark))
    assert once.count() == 7
    assert cleaning.clean_trips(once).count() == 6


def test_repeats_with_nan_and_negative_zero_collapse(spark):
    nan = float("nan")
    rows = [trip(extra=-0.0), trip(extra=0.0), trip(tip_amount=nan), trip(tip_amount=nan)]
    deduped = cleaning.dedupe_trips(trips_df(spark, rows)).collect()
    assert sorted(r.n_copies for r in deduped) == [2, 2]


def test_dedupe_counts_sum_to_rows(spark):
    df = golden_trips(spark)
    assert cleaning.dedupe_trips(df).agg(F.sum("n_copies")).first()[0] == df.count()


def test_quarantine_reasons_cover_rejected_rows(spark):
    rows = cleaning.quarantine_invalid_trips(golden_trips(spark)).collect()
    assert sorted(r.reason for r in rows) == ["bad_distance", "bad_distance", "bad_distance", "bad_fare"]
    both = trips_df(spark, [trip(trip_distance=None, fare_amount=0.0)])
    assert cleaning.quarantine_invalid_trips(both).first().reason == "bad_distance_and_fare"
    kept = cleaning.clean_trips(golden_trips(spark)).count()
    distinct = golden_trips(spark).distinct().count()
    assert len(rows) + kept == distinct


def test_cleaning_summary(spark):
    r = cleaning.cleaning_summary(golden_trips(spark)).first()
    assert (r.raw_rows, r.duplicate_rows, r.invalid_rows, r.clean_rows) == (12, 1, 4, 7)
    assert abs(r.valid_share - 7 / 11) < 1e-12


def test_early_filter_equals_dedupe_fill_filter(spark):
    df = golden_trips(spark)
    plain = cleaning.fill_defaults(df.distinct()).where("trip_distance > 0 AND fare_amount > 0")
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(
        map(tuple, cleaning.clean_trips(df).collect()), key=str
    )


def test_metrics_on_golden_rows(spark):
    m = {
        (r.tpep_pickup_datetime, r.trip_distance): r
        for r in metrics.trip_metrics(cleaning.clean_trips(golden_trips(spark))).collect()
    }
    first = m[(TS(2023, 1, 1, 8), 5.0)]
    assert (first.trip_duration_minutes, first.avg_speed_mph, first.fare_per_mile) == (30.0, 10.0, 4.0)
    assert (first.pickup_hour, first.pickup_day_of_week, first.pickup_month) == (8, 1, 1)
    fraction = m[(TS(2023, 1, 1, 12, 0, 0, 900000), 0.01)]
    assert fraction.trip_duration_minutes == 1 / 60
    assert abs(fraction.avg_speed_mph - 36.0) < 1e-9
    zero = m[(TS(2023, 1, 2, 9), 2.0)]
    assert zero.trip_duration_minutes == 0.0 and zero.avg_speed_mph == 0.0
    backwards = m[(TS(2023, 1, 3, 10), 1.0)]
    assert backwards.trip_duration_minutes == -2.0 and backwards.avg_speed_mph == 0.0
    open_ended = m[(TS(2023, 1, 4, 11), 3.0)]
    assert open_ended.trip_duration_minutes is None and open_ended.avg_speed_mph == 0.0
    no_pickup = m[(None, 4.0)]
    assert no_pickup.pickup_hour is None and no_pickup.trip_duration_minutes is None


def test_duration_is_wall_clock_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = trips_df(
            spark,
            [trip(tpep_pickup_datetime=TS(2024, 3, 10, 1, 30), tpep_dropoff_datetime=TS(2024, 3, 10, 3, 30))],
        )
        assert metrics.trip_metrics(df).first().trip_duration_minutes == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sunday_is_day_one(spark):
    df = trips_df(spark, [trip(tpep_pickup_datetime=TS(2024, 1, 7, 23, 59)), trip(tpep_pickup_datetime=TS(2024, 1, 13, 0, 1))])
    days = sorted(r.pickup_day_of_week for r in metrics.trip_metrics(df).collect())
    assert days == [1, 7]
    assert dt.date(2024, 1, 7).isoweekday() == 7
