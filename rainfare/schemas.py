"""Declared schemas of the three inputs and the column lists derived from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a trip record, in stored order, with their declared types.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# A report of an identified trip: when it arrived, whether it withdraws the trip, and the trip.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("voided", T.BooleanType()),
        *TRIP_SCHEMA.fields,
    ]
)

# Zone lookup: one row per taxi zone.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# The "daily" block of a weather response: four arrays aligned by position.
WEATHER_DAILY_TYPE = T.StructType(
    [
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    ]
)
WEATHER_UNITS_TYPE = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m_max", T.StringType()),
        T.StructField("temperature_2m_min", T.StringType()),
        T.StructField("precipitation_sum", T.StringType()),
    ]
)
# One saved daily-weather response.
WEATHER_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("daily_units", WEATHER_UNITS_TYPE),
        T.StructField("daily", WEATHER_DAILY_TYPE),
    ]
)

# Columns the metrics step adds to a cleaned trip, in order.
METRIC_COLUMNS = [
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "avg_speed_mph",
    "fare_per_mile",
]
# Columns the enrichment step adds after the metrics, in order.
ENRICH_COLUMNS = ["pickup_borough", "pickup_date", "temp_max", "temp_min", "precip"]
PROCESSED_COLUMNS = TRIP_COLUMNS + METRIC_COLUMNS + ENRICH_COLUMNS

# Stored forms of the processed fact, the daily aggregates and the weather-impact mart.
_OTHER_TYPES = {
    "pickup_hour": T.IntegerType(),
    "pickup_day_of_week": T.IntegerType(),
    "pickup_month": T.IntegerType(),
    "pickup_borough": T.StringType(),
    "pickup_date": T.DateType(),
    "trip_count": T.LongType(),
    "precipitation_severity": T.StringType(),
}


def _stored(*names: str) -> list[T.StructField]:
    """Fields of the given names, doubles unless listed above."""
    return [T.StructField(name, _OTHER_TYPES.get(name, T.DoubleType())) for name in names]


PROCESSED_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, *_stored(*METRIC_COLUMNS, *ENRICH_COLUMNS)])
DAILY_SCHEMA = T.StructType(
    _stored(
        "pickup_date",
        "pickup_borough",
        "trip_count",
        "avg_distance",
        "avg_fare",
        "daily_revenue",
        "avg_duration",
        "avg_temp_max",
        "avg_precip",
    )
)
MART_SCHEMA = T.StructType(
    _stored("pickup_date", "pickup_borough", "total_revenue", "avg_precip", "precipitation_severity")
)
