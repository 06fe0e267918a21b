"""Aggregates over the processed trip fact.

Every aggregate here is a hash aggregation: partial aggregates are built in
each task before the shuffle, so a key holding a large share of all trips (a
busy day, borough or zone) only sends one small buffer per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions import exact_mean, exact_stddev, exact_sum, mean_minutes

# Decimal places used when adding up money and miles, and weather measures.
MONEY_SCALE = 2
WEATHER_SCALE = 4
# Decimal places of the stored mean precipitation, so a day's exact 0.1 stays 0.1.
PRECIP_DECIMALS = 6


def trip_count():
    return F.count(F.lit(1))


def daily_aggregations(fact: DataFrame) -> DataFrame:
    """Trips, revenue, averages and weather per pickup date and pickup borough.

    A NULL date or borough forms its own group; boroughs compare exactly.
    Averages skip NULLs; ``avg_precip`` is rounded to six decimals.
    """
    return fact.groupBy("pickup_date", "pickup_borough").agg(
        trip_count().alias("trip_count"),
        exact_mean("trip_distance", MONEY_SCALE).alias("avg_distance"),
        exact_mean("fare_amount", MONEY_SCALE).alias("avg_fare"),
        exact_sum("total_amount", MONEY_SCALE).alias("daily_revenue"),
        mean_minutes("trip_duration_minutes").alias("avg_duration"),
        exact_mean("temp_max", WEATHER_SCALE).alias("avg_temp_max"),
        F.round(exact_mean("precip", WEATHER_SCALE), PRECIP_DECIMALS).alias("avg_precip"),
    )


def hourly_patterns(fact: DataFrame) -> DataFrame:
    """Trip count, mean fare and sample fare deviation per pickup hour and weekday.

    ``fare_stddev`` is the sample deviation from exact cent sums, NULL for a
    single-trip group.
    """
    return fact.groupBy("pickup_hour", "pickup_day_of_week").agg(
        trip_count().alias("trip_count"),
        exact_mean("fare_amount", MONEY_SCALE).alias("avg_fare"),
        exact_stddev("fare_amount", MONEY_SCALE).alias("fare_stddev"),
    )


def vendor_performance(fact: DataFrame) -> DataFrame:
    """Trips, mean distance and fare, and revenue per vendor (unknown vendors are 0)."""
    return fact.groupBy("VendorID").agg(
        trip_count().alias("total_trips"),
        exact_mean("trip_distance", MONEY_SCALE).alias("avg_distance"),
        exact_mean("fare_amount", MONEY_SCALE).alias("avg_fare"),
        exact_sum("total_amount", MONEY_SCALE).alias("total_revenue"),
    )


def aggregate_trips(fact: DataFrame) -> dict[str, DataFrame]:
    """The three published aggregates of one processed fact, by table name."""
    return {
        "daily_aggregations": daily_aggregations(fact),
        "hourly_patterns": hourly_patterns(fact),
        "vendor_performance": vendor_performance(fact),
    }


def aggregate_bundle(fact: DataFrame) -> DataFrame:
    """Size of each aggregate: table_name, n_rows and n_trips (its summed trip count).

    The three aggregates read one fact, so the plan scans it once per aggregate
    and never repeats the cleaning; each row's n_trips equals the fact's rows.
    """
    sizes = []
    for name, agg in aggregate_trips(fact).items():
        trips_col = "trip_count" if "trip_count" in agg.columns else "total_trips"
        sizes.append(
            agg.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.coalesce(F.sum(trips_col), F.lit(0)).cast("bigint").alias("n_trips"),
            )
        )
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out


def vw_daily_revenue(daily: DataFrame) -> DataFrame:
    """Revenue per date and borough, ordered by date with a NULL date last."""
    return (
        daily.groupBy("pickup_date", "pickup_borough")
        .agg(exact_sum("daily_revenue", MONEY_SCALE).alias("total_revenue"))
        .orderBy(F.col("pickup_date").asc_nulls_last())
    )


def vw_vendor_summary(vendors: DataFrame) -> DataFrame:
    """Vendor id, trips and revenue of the vendor aggregate."""
    return vendors.select("VendorID", "total_trips", "total_revenue")


def borough_summary(fact: DataFrame) -> DataFrame:
    """Trips, mean distance and fare, and revenue per pickup borough (NULL its own group)."""
    return fact.groupBy("pickup_borough").agg(
        trip_count().alias("total_trips"),
        exact_mean("trip_distance", MONEY_SCALE).alias("avg_distance"),
        exact_mean("fare_amount", MONEY_SCALE).alias("avg_fare"),
        exact_sum("total_amount", MONEY_SCALE).alias("total_revenue"),
    )


def zone_daily_revenue(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup zone and date, every zone included."""
    return fact.groupBy("PULocationID", "pickup_date").agg(
        trip_count().alias("trip_count"),
        exact_sum("total_amount", MONEY_SCALE).alias("revenue"),
        exact_mean("fare_amount", MONEY_SCALE).alias("avg_fare"),
    )


# Level names of the drill-down rollup, by Spark's grouping id of
# (pickup_borough, pickup_date, pickup_hour).
_LEVEL_BY_GROUPING_ID = {0: "hour", 1: "day", 3: "borough", 7: "total"}


def revenue_drilldown(fact: DataFrame) -> DataFrame:
    """Trips and revenue at total, borough, day and hour level in one rollup.

    The grouping id tells a subtotal from a group whose borough is NULL. A rollup copies its
    input once per level, so trips are summed per hour first and only that small table is copied.
    """
    hours = fact.groupBy("pickup_borough", "pickup_date", "pickup_hour").agg(
        trip_count().alias("trips"), exact_sum("total_amount", MONEY_SCALE).alias("amount")
    )
    rolled = hours.rollup("pickup_borough", "pickup_date", "pickup_hour").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trip_count"),
        exact_sum("amount", MONEY_SCALE).alias("revenue"),
    )
    level = F.lit(None).cast("string")
    for gid, name in _LEVEL_BY_GROUPING_ID.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(
        level.alias("level"),
        "pickup_borough",
        "pickup_date",
        "pickup_hour",
        "trip_count",
        "revenue",
    )


def fare_quantiles_by_borough(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare median and 90th percentile, and median duration, per borough.

    ``percentile_approx`` is a mergeable sketch, so a borough holding most
    trips is summarised in parts before the shuffle; relative rank error is
    about 1 / ``accuracy``. ``n`` is the exact row count.
    """
    fares = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (
        fact.groupBy("pickup_borough")
        .agg(
            trip_count().alias("n"),
            fares.alias("_fares"),
            F.percentile_approx("trip_duration_minutes", 0.5, accuracy).alias("duration_p50"),
        )
        .select(
            "pickup_borough",
            "n",
            F.col("_fares")[0].alias("fare_p50"),
            F.col("_fares")[1].alias("fare_p90"),
            "duration_p50",
        )
    )
