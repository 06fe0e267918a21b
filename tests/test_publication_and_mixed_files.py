"""A mart that fails its tests stays unpublished; trip files of differing types read as one table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rainfare.plans.publication import publish_if_sound
from rainfare.schemas import MART_SCHEMA, TRIP_COLUMNS
from rainfare.sources.mixed_files import read_mixed_trips
from rainfare.sources.readers import SchemaMismatchError
from tests.compare import assert_same_rows, spark_rows
from tests.rows import D, TS, golden_trips, trip, trips_df

GOOD = [(D(2024, 1, 1), "A", 10.0, 0.7, "HIGH"), (D(2024, 1, 1), None, 5.5, None, "LOW")]


def test_only_a_sound_mart_replaces_the_published_one(spark, scratch):
    database = f"gate_{os.path.basename(scratch).replace('-', '_')}".lower()

    def publish(rows, amounts):
        mart, fact = spark.createDataFrame(rows, MART_SCHEMA), spark.createDataFrame([(a,) for a in amounts], "total_amount double")
        return {r.test: r.n_failures for r in publish_if_sound(spark, mart, fact, database, "mart", scratch).collect()}

    assert set(publish(GOOD, [10.0, 5.5]).values()) == {0}
    published = spark_rows(spark.table(f"{database}.mart"))
    bad = [*GOOD, GOOD[1], (D(2024, 1, 2), "B", None, 0.0, "low"), (D(2024, 1, 3), "B", 0.0, 0.0, None)]
    assert publish(bad, [15.0]) == {
        "revenue_not_null": 1,
        "revenue_positive": 1,
        "severity_accepted": 2,
        "day_borough_unique": 1,
        "revenue_matches_trips": 1,
    }
    assert_same_rows(spark.table(f"{database}.mart"), published)
    publish(GOOD[:1], [10.0])
    assert spark.table(f"{database}.mart").count() == 1


def test_files_of_other_types_and_spelling(spark, scratch):
    trips = golden_trips(spark)
    other = trips.withColumns({"PULocationID": F.col("PULocationID").cast("int"), "payment_type": F.col("payment_type").cast("double")})
    trips.write.parquet(f"{scratch}/a")
    other.withColumnRenamed("airport_fee", "Airport_fee").select(*reversed(other.columns)).write.parquet(f"{scratch}/b")
    found = read_mixed_trips(spark, scratch)
    assert found.dtypes == trips.dtypes
    assert sorted(map(str, found.collect())) == sorted(2 * [str(row) for row in trips.collect()])


def test_a_file_that_would_lose_something_stops_the_read(spark, scratch):
    trips = trips_df(spark, [trip(), trip(tpep_pickup_datetime=TS(2024, 2, 1))])
    trips.write.parquet(f"{scratch}/a/ok")
    trips.drop("airport_fee").write.parquet(f"{scratch}/a/missing")
    with pytest.raises(SchemaMismatchError, match="airport_fee"):
        read_mixed_trips(spark, f"{scratch}/a")
    trips.withColumn("VendorID", F.lit(1.5)).write.parquet(f"{scratch}/b")
    with pytest.raises(Exception, match="VendorID"):
        read_mixed_trips(spark, f"{scratch}/b").select(TRIP_COLUMNS).collect()
    trips.withColumn("fare_amount", F.lit(2**53 + 1)).write.parquet(f"{scratch}/c")
    with pytest.raises(Exception, match="fare_amount"):
        read_mixed_trips(spark, f"{scratch}/c").collect()
