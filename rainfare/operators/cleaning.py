"""Trip cleaning: exact-repeat removal, default filling and validity filtering.

The cleaning order is: remove exact repeats over all columns, then replace
NULL (and NaN) by 0 in five columns, then keep trips whose distance and fare
are both above zero. Because repeats go first, two records that differ only
as NULL versus 0 both survive.

The filter is applied *before* the repeat removal in the plan. That is
equivalent: the filter reads only distance and fare, equal records agree on
it, and a value that filling would turn into 0 fails it either way. Filtering
first lets the comparison reach the Parquet scan and shrinks the one
fact-sized shuffle of the job, the all-column distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions import is_positive
from rainfare.schemas import TRIP_COLUMNS

# NULL (and NaN) in these columns become 0 after repeats are removed.
FILL_DEFAULTS = {
    "VendorID": 0,
    "passenger_count": 0.0,
    "trip_distance": 0.0,
    "fare_amount": 0.0,
    "total_amount": 0.0,
}


def distance_ok() -> Column:
    """Distance above zero once NULL and NaN count as 0; never NULL."""
    return F.coalesce(is_positive("trip_distance"), F.lit(False))


def fare_ok() -> Column:
    """Fare above zero once NULL and NaN count as 0; never NULL."""
    return F.coalesce(is_positive("fare_amount"), F.lit(False))


# Equal records agree on these columns, and few other records do.
TOGETHER = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def repeats_together(trips: DataFrame) -> DataFrame:
    """The same rows, dealt out so that equal records meet in one task.

    Nearly all records are distinct, so grouping them before the shuffle as well would keep every
    row of a scan task in memory and save nothing. After it, a task holds one shuffle partition.
    Many copies of one record share one entry there.
    """
    return trips.repartition(*TOGETHER)


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Distinct records over the declared columns, with ``n_copies``, the times each was reported.

    Grouping treats NULL as equal to NULL, NaN as equal to NaN and -0.0 as 0.0.
    """
    return repeats_together(trips).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Distinct records over the declared columns."""
    return repeats_together(trips.select(*TRIP_COLUMNS)).distinct()


def fill_defaults(trips: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace NULL, and NaN in double columns, by the given defaults."""
    return trips.na.fill(defaults or FILL_DEFAULTS)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Repeat-free, filled trips with positive distance and fare.

    Nothing else is removed: zero passengers, negative totals or durations and
    stamps outside the expected period all stay.
    """
    return fill_defaults(distinct_trips(keep_valid(trips)))


def keep_valid(trips: DataFrame) -> DataFrame:
    """Rows whose distance and fare are numbers above zero.

    A plain conjunction, so the ``> 0`` comparisons reach the Parquet reader
    as pushed filters; a NULL result drops the row like a false one.
    """
    return trips.where(is_positive("trip_distance") & is_positive("fare_amount"))


def rejection_reason() -> Column:
    """Why cleaning rejects a record, or NULL when it keeps it."""
    d, f = distance_ok(), fare_ok()
    return (
        F.when(~d & ~f, F.lit("bad_distance_and_fare"))
        .when(~d, F.lit("bad_distance"))
        .when(~f, F.lit("bad_fare"))
    )


def quarantine_invalid_trips(trips: DataFrame) -> DataFrame:
    """Distinct records that cleaning rejects, with raw values and a ``reason``."""
    rejected = trips.where(~(distance_ok() & fare_ok()))
    return rejected.select(*TRIP_COLUMNS).distinct().withColumn("reason", rejection_reason())


def cleaning_summary(trips: DataFrame) -> DataFrame:
    """One row: raw_rows, duplicate_rows, invalid_rows, clean_rows and valid_share.

    Everything comes from a single grouping of the records, one shuffle.
    """
    groups = dedupe_trips(trips).select(
        "n_copies", (distance_ok() & fare_ok()).alias("kept")
    )
    totals = groups.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if("kept").alias("clean_rows"),
    )
    return totals.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("distinct_rows") - F.col("clean_rows")).alias("invalid_rows"),
        "clean_rows",
        F.try_divide(F.col("clean_rows").cast("double"), F.col("distinct_rows")).alias(
            "valid_share"
        ),
    )
