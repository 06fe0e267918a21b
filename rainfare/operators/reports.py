"""Reports of identified trips: which one stands, and what late ones change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions import exact_sum
from rainfare.operators.aggregates import MONEY_SCALE
from rainfare.operators.cleaning import distance_ok, fare_ok
from rainfare.operators.metrics import DROPOFF, PICKUP

# Hour of the next day at which a day's figures are first published.
PUBLICATION_HOUR = 6
# Columns that identify a ride when its records differ in a detail.
RIDE_COLUMNS = ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance"]


def exact_seconds(stamp: Column) -> Column:
    """Wall-clock seconds of a zone-less stamp with their fraction, as a decimal."""
    fraction = F.date_format(stamp, "SSSSSS").cast("decimal(6,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.unix_timestamp(stamp).cast("decimal(18,0)") + fraction


def late_record_report(reports: DataFrame, hour: int = PUBLICATION_HOUR) -> DataFrame:
    """Per pickup date: late reports, their delay, and revenue at first publication and in the end.

    A trip stands as its latest report. A report stood at its own day's first publication if it had
    arrived by then and the trip's next one had not, so one ordering of each trip's reports
    answers both moments.
    """
    day = F.to_date(PICKUP)
    following = F.lead("received_at").over(Window.partitionBy("trip_id").orderBy("received_at", "report_id"))
    counts = ~F.coalesce("voided", F.lit(False)) & distance_ok() & fare_ok()
    stated = reports.select(
        day.alias("pickup_date"),
        (F.date_add(day, 1).cast("timestamp_ntz") + F.expr(f"interval '{hour}' hour")).alias("published"),
        "received_at",
        following.alias("following"),
        F.when(counts, F.coalesce(F.nanvl("total_amount", F.lit(0.0)), F.lit(0.0))).alias("amount"),
    )
    late = F.col("received_at") > F.col("published")
    stood = ~late & (F.col("following").isNull() | (F.col("following") > F.col("published")))
    delay = F.when(late, (exact_seconds(F.col("received_at")) - exact_seconds(F.col("published"))).cast("double") / 3600)
    revenue = {
        "first_revenue": exact_sum(F.when(stood, F.col("amount")), MONEY_SCALE),
        "final_revenue": exact_sum(F.when(F.col("following").isNull(), F.col("amount")), MONEY_SCALE),
    }
    days = stated.groupBy("pickup_date").agg(
        F.count_if(late).alias("n_late"),
        F.avg(delay).alias("mean_delay_hours"),
        F.max(delay).alias("max_delay_hours"),
        *[F.round(F.coalesce(amount, F.lit(0.0)), 2).alias(name) for name, amount in revenue.items()],
    )
    return days.withColumn("revenue_change", F.round(F.col("final_revenue") - F.col("first_revenue"), 2))


def suspected_repeat_trips(clean: DataFrame) -> DataFrame:
    """Rides that several cleaned records describe, with the revenue counted too much."""
    rides = clean.groupBy(*RIDE_COLUMNS).agg(
        F.count("*").alias("n_records"),
        exact_sum("total_amount", MONEY_SCALE).alias("counted_revenue"),
        F.max("total_amount").alias("greatest"),
    )
    repeated = rides.where("n_records > 1")
    return repeated.withColumn("excess_revenue", F.col("counted_revenue") - F.col("greatest")).drop("greatest")
