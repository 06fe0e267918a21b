"""Sums that lose no digits or values, extra columns, and inputs stored in other forms."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from rainfare import queries
from rainfare.functions import exact_mean, exact_stddev, exact_sum
from rainfare.operators.cleaning import clean_trips, dedupe_trips
from rainfare.operators.quality import outlier_summary, schema_check
from rainfare.plans.job import AGGREGATE_TABLES
from rainfare.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from rainfare.sources import read_trips, read_zones
from tests.rows import trip, trips_df


def _stats(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.agg(exact_sum("x"), exact_mean("x"), exact_stddev("x")).first()


def test_third_places_count(spark):
    total, mean, deviation = _stats(spark, [0.333, 0.333, 0.333])
    assert total == pytest.approx(0.999, abs=1e-12)
    assert mean == pytest.approx(0.333, abs=1e-12)
    assert deviation == pytest.approx(0.0, abs=1e-9)


def test_infinite_and_huge_values_show(spark):
    assert _stats(spark, [1.0, math.inf])[0] == math.inf
    assert _stats(spark, [1e20, 1e20])[0] == 2e20


def test_whole_cents_add_exactly(spark):
    assert _stats(spark, [0.1] * 10)[0] == 1.0


def test_extra_columns_do_not_keep_repeats(spark):
    plain = trips_df(spark, [trip(), trip(), trip(VendorID=None)])
    extra = plain.withColumn("row_id", F.monotonically_increasing_id())
    assert sorted(clean_trips(extra).collect()) == sorted(clean_trips(plain).collect())
    assert dedupe_trips(extra).count() == 2
    assert clean_trips(extra).columns == TRIP_COLUMNS


def test_numbers_as_text_are_usable(spark):
    df = trips_df(spark, [trip(), trip()]).withColumn("passenger_count", F.lit("1"))
    bad = {r.column_name: r.n_bad for r in schema_check(df).collect()}
    assert bad["passenger_count"] == 0
    df = df.withColumn("passenger_count", F.lit("one"))
    assert {r.column_name: r.n_bad for r in schema_check(df).collect()}["passenger_count"] == 2


def test_long_column_reads_as_double(spark, scratch):
    df = trips_df(spark, [trip(passenger_count=2.0)])
    df.withColumn("passenger_count", F.col("passenger_count").cast("bigint")).write.parquet(f"{scratch}/trips")
    read = read_trips(spark, f"{scratch}/trips")
    assert read.schema["passenger_count"].dataType == TRIP_SCHEMA["passenger_count"].dataType
    assert read.first().passenger_count == 2.0


def test_doubled_quotes_in_csv(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('LocationID,Borough,Zone,service_zone\n1,Eastmere,"The ""Old"" Port, North",Core Zone\n')
    assert read_zones(spark, path, fmt="csv").first().Zone == 'The "Old" Port, North'


def test_job_exports_every_table(spark, sf001):
    job = queries.job(spark, sf001, "export_all")
    counts = job.run()
    for name in ["trips_processed", *AGGREGATE_TABLES, "daily_weather_impact"]:
        assert spark.read.parquet(job.path("exports", name)).count() == counts[name]


def test_one_huge_fare_is_an_outlier_and_not_an_error(spark):
    fares = spark.range(20_000).select((F.col("id") % 50 + 0.25).alias("fare_amount"))
    huge = fares.union(spark.createDataFrame([(1e15,)], "fare_amount double"))
    (row,) = outlier_summary(huge, ["fare_amount"]).collect()
    assert row.n_outliers == 1
    assert row["stddev"] == pytest.approx(1e15 / 20_001**0.5, rel=1e-6)


def test_sums_need_no_decimal_for_each_value(spark, capsys):
    cents = spark.range(1000).select((F.col("id") / 100).alias("x"))
    total = cents.agg(exact_sum("x").alias("total"))
    assert total.first()[0] == 4995.0
    total.explain()
    assert "decimal(18,2)" not in capsys.readouterr().out
