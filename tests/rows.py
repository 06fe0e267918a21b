"""Small hand-built trip, zone and weather rows for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rainfare.schemas import TRIP_COLUMNS, TRIP_SCHEMA, WEATHER_DOC_SCHEMA, ZONE_SCHEMA

TS = dt.datetime
D = dt.date

_DEFAULTS = dict(
    VendorID=1,
    tpep_pickup_datetime=TS(2023, 1, 1, 8, 0, 0),
    tpep_dropoff_datetime=TS(2023, 1, 1, 8, 30, 0),
    passenger_count=1.0,
    trip_distance=5.0,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=1,
    DOLocationID=2,
    payment_type=1,
    fare_amount=20.0,
    extra=0.0,
    mta_tax=0.5,
    tip_amount=0.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=25.0,
    congestion_surcharge=0.0,
    airport_fee=0.0,
)


def trip(**values) -> tuple:
    row = {**_DEFAULTS, **values}
    return tuple(row[c] for c in TRIP_COLUMNS)


def trips_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def zones_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def doc(doc_id, fetched_at, time, tmax, tmin, precip) -> tuple:
    units = ("iso8601", "°C", "°C", "mm")
    daily = None if time is ... else (time, tmax, tmin, precip)
    return (doc_id, fetched_at, 40.7, -74.0, 10.0, "Etc/GMT+5", -18000, 0.5, units, daily)


def docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, WEATHER_DOC_SCHEMA)


def golden_trips(spark: SparkSession) -> DataFrame:
    """Twelve trips covering repeats, NULLs, clock faults, NaN and bad amounts."""
    nan = float("nan")
    rows = [
        trip(),
        trip(),
        trip(VendorID=None, tpep_pickup_datetime=TS(2023, 1, 2, 9), tpep_dropoff_datetime=TS(2023, 1, 2, 9),
             passenger_count=None, trip_distance=2.0, PULocationID=2, fare_amount=10.0, total_amount=None),
        trip(VendorID=0, tpep_pickup_datetime=TS(2023, 1, 2, 9), tpep_dropoff_datetime=TS(2023, 1, 2, 9),
             passenger_count=0.0, trip_distance=2.0, PULocationID=2, fare_amount=10.0, total_amount=0.0),
        trip(VendorID=2, tpep_pickup_datetime=TS(2023, 1, 3, 10), tpep_dropoff_datetime=TS(2023, 1, 3, 9, 58),
             trip_distance=1.0, PULocationID=99, fare_amount=5.0, total_amount=-5.0),
        trip(VendorID=2, tpep_pickup_datetime=TS(2023, 1, 4, 11), tpep_dropoff_datetime=None,
             trip_distance=3.0, PULocationID=1, fare_amount=9.0, total_amount=12.0),
        trip(VendorID=2, tpep_pickup_datetime=None, tpep_dropoff_datetime=None, trip_distance=4.0,
             PULocationID=None, fare_amount=8.0, total_amount=9.0),
        trip(tpep_pickup_datetime=TS(2023, 1, 1, 12, 0, 0, 900000), tpep_dropoff_datetime=TS(2023, 1, 1, 12, 0, 1, 100000),
             trip_distance=0.01, fare_amount=3.0, total_amount=4.0),
        trip(tpep_pickup_datetime=TS(2023, 1, 1, 13), tpep_dropoff_datetime=TS(2023, 1, 1, 13, 10),
             trip_distance=0.0, fare_amount=6.0, total_amount=7.0),
        trip(tpep_pickup_datetime=TS(2023, 1, 1, 13), tpep_dropoff_datetime=TS(2023, 1, 1, 13, 10),
             trip_distance=None, fare_amount=6.0, total_amount=7.0),
        trip(tpep_pickup_datetime=TS(2023, 1, 1, 13), tpep_dropoff_datetime=TS(2023, 1, 1, 13, 10),
             trip_distance=nan, fare_amount=6.0, total_amount=7.0),
        trip(tpep_pickup_datetime=TS(2023, 1, 1, 13), tpep_dropoff_datetime=TS(2023, 1, 1, 13, 10),
             trip_distance=2.0, fare_amount=-6.0, total_amount=7.0),
    ]
    return trips_df(spark, rows)


def golden_zones(spark: SparkSession) -> DataFrame:
    return zones_df(spark, [(1, "Alpha", "A zone", "Core Zone"), (2, "Beta", "B zone", "Outer Zone")])


def golden_weather_dim(spark: SparkSession) -> DataFrame:
    rows = [(D(2023, 1, 1), 5.0, -1.0, 0.1, 1), (D(2023, 1, 2), 6.0, 0.0, 0.5, 1), (D(2023, 1, 3), 7.0, 1.0, 0.6, 1)]
    return spark.createDataFrame(rows, "date date, temp_max double, temp_min double, precip double, doc_id bigint")
