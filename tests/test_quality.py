"""Data-quality reports, each with a passing and a failing case."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare.operators import quality
from tests.rows import D, TS, golden_trips, trip, trips_df, zones_df


def test_null_rates(spark):
    df = trips_df(spark, [trip(), trip(VendorID=None), trip(trip_distance=float("nan"))])
    rates = {r.column_name: r for r in quality.null_rates(df).collect()}
    assert len(rates) == 19
    assert rates["VendorID"].null_count == 1 and math.isclose(rates["VendorID"].null_rate, 1 / 3)
    assert rates["VendorID"].within_limit is False
    assert rates["trip_distance"].null_count == 0 and rates["trip_distance"].within_limit is True


def test_outliers(spark):
    rows = [trip(fare_amount=10.0 + (i % 3)) for i in range(30)] + [trip(fare_amount=500.0), trip(fare_amount=None)]
    fact = trips_df(spark, rows).withColumn("trip_duration_minutes", F.lit(10.0))
    summary = {r.column_name: r for r in quality.outlier_summary(fact).collect()}
    assert summary["fare_amount"].n_outliers == 1
    assert summary["trip_distance"].n_outliers == 0
    flagged = quality.outlier_rows(fact).collect()
    assert [r.outlier_columns for r in flagged] == [["fare_amount"]]
    assert sum("fare_amount" in r.outlier_columns for r in flagged) == summary["fare_amount"].n_outliers


def test_rule_checks(spark):
    nan = float("nan")
    df = trips_df(spark, [trip(), trip(total_amount=nan), trip(tpep_dropoff_datetime=TS(2023, 1, 1, 7)), trip(trip_distance=None)])
    rules = {r.rule: (r.n_checked, r.n_violations) for r in quality.rule_checks(df).collect()}
    assert rules == {
        "positive_distance": (4, 1),
        "positive_fare": (4, 0),
        "positive_duration": (4, 1),
        "nonnegative_total": (4, 1),
    }


def test_schema_check(spark):
    good = trips_df(spark, [trip()])
    rows = {r.column_name: r for r in quality.schema_check(good).collect()}
    assert len(rows) == 19 and all(r.present and r.n_bad == 0 for r in rows.values())
    bad = good.drop("airport_fee").withColumn("VendorID", F.lit("x1").cast("string")).withColumn(
        "payment_type", F.lit(2.5)
    )
    rows = {r.column_name: r for r in quality.schema_check(bad).collect()}
    assert rows["airport_fee"].present is False and rows["airport_fee"].n_bad is None
    assert rows["VendorID"].actual_type == "string" and rows["VendorID"].n_bad == 1
    assert rows["payment_type"].actual_type == "double" and rows["payment_type"].n_bad == 1


def test_missing_required(spark):
    df = trips_df(spark, [trip(), trip(PULocationID=None, total_amount=None), trip(trip_distance=float("nan"))])
    rows = quality.missing_required(df).collect()
    assert [r.missing for r in rows] == [["PULocationID", "total_amount"]]


def test_unexpected_codes(spark):
    df = trips_df(spark, [trip(), trip(VendorID=6), trip(VendorID=6, RatecodeID=99.0, store_and_fwd_flag="y"), trip(RatecodeID=None)])
    got = {(r.column_name, r.value): r.n_rows for r in quality.unexpected_values(df).collect()}
    assert got == {("VendorID", "6"): 2, ("RatecodeID", "99"): 1, ("store_and_fwd_flag", "y"): 1}


def test_orphans(spark):
    df = trips_df(spark, [trip(PULocationID=1, DOLocationID=57), trip(PULocationID=57, DOLocationID=2), trip(PULocationID=None)])
    zones = zones_df(spark, [(1, "A", None, None), (2, "B", None, None)])
    got = {(r.column_name, r.location_id): r.n_rows for r in quality.orphan_keys(df, zones).collect()}
    assert got == {("DOLocationID", 57): 1, ("PULocationID", 57): 1}


def test_zone_key_check(spark):
    zones = zones_df(spark, [(1, "A", None, None), (2, "Eastmere ", None, None), (3, None, None, None),
                             (4, " n/A", None, None), (5, "Unknown", None, None), (5, "B", None, None), (6, "", None, None)])
    got = {(r.LocationID, r.issue): r.n_rows for r in quality.zone_key_check(zones).collect()}
    assert got == {
        (2, "padded_borough"): 1,
        (3, "missing_borough"): 1,
        (4, "padded_borough"): 1,
        (4, "placeholder_borough"): 1,
        (5, "repeated_id"): 2,
        (5, "placeholder_borough"): 2,
        (6, "missing_borough"): 1,
    }


def test_weather_coverage(spark):
    clean = trips_df(spark, [trip(tpep_pickup_datetime=TS(2024, 1, 1, 5)), trip(tpep_pickup_datetime=TS(2024, 1, 2, 5)),
                             trip(tpep_pickup_datetime=TS(2024, 1, 3, 5))])
    dim = spark.createDataFrame([(D(2024, 1, 1), 1.0, 0.0, 0.2, 7), (D(2024, 1, 2), 1.0, 0.0, None, 7)],
                                "date date, temp_max double, temp_min double, precip double, doc_id bigint")
    days = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 1),), (D(2024, 1, 2),), (None,)], "date date")
    got = {r.pickup_date: (r.n_trips, r.has_weather, r.has_precip, r.n_responses) for r in quality.weather_coverage(clean, dim, days).collect()}
    assert got == {D(2024, 1, 1): (1, True, True, 2), D(2024, 1, 2): (1, True, False, 1), D(2024, 1, 3): (1, False, False, 0)}


def test_schema_check_reads_golden_rows_clean(spark):
    assert quality.schema_check(golden_trips(spark)).where("n_bad > 0").count() == 0
    assert isinstance(quality.schema_check(golden_trips(spark)).schema["n_bad"].dataType, T.LongType)


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 0.0), (3, None), (None, -1.0)], "k int, v double")
    assert sorted(r.k or 0 for r in quality.check_positive(df, "v").collect()) == [0, 2, 3]
    assert [r.v for r in quality.check_not_null(df, "k").collect()] == [-1.0]
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    missing = quality.check_relationship(df, ["k"], parent, "id").collect()
    assert [(r.column_name, r.key, r.n_rows) for r in missing] == [("k", 3, 1)]
