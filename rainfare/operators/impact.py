"""Weather-impact analyses of daily revenue.

The analyses work on *days*: revenue summed over all boroughs of a pickup
date, with that date's precipitation and band. Days whose precipitation is
unknown are left out. The *baseline* is the mean revenue of the 'LOW' days.

Global figures such as the baseline are scalar subqueries: Spark computes
them once and feeds the single value into the main plan, with no cross join
and no round trip through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rainfare.functions import exact_mean, exact_sum, severity_band
from rainfare.operators.aggregates import MONEY_SCALE
from rainfare.operators.marts import HIGH_PRECIP, MEDIUM_PRECIP

BANDS = ["LOW", "MEDIUM", "HIGH"]


def day_revenue_weather(mart: DataFrame) -> DataFrame:
    """One row per known pickup date: day_revenue over all boroughs, precip and band.

    The precipitation of a date is the same on all its borough rows.
    """
    return (
        mart.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(
            exact_sum("total_revenue", MONEY_SCALE).alias("day_revenue"),
            F.max("avg_precip").alias("precip"),
            F.max("precipitation_severity").alias("precipitation_severity"),
        )
    )


def scored_days(days: DataFrame) -> DataFrame:
    """Days with known precipitation, the population of the impact analyses."""
    return days.where(F.col("precip").isNotNull())


def dry_day_baseline(days: DataFrame) -> Column:
    """Mean day revenue of the 'LOW' days, as a scalar subquery (NULL without any)."""
    low = scored_days(days).where(F.col("precipitation_severity") == "LOW")
    return low.agg(exact_mean("day_revenue", MONEY_SCALE)).scalar()


def weather_impact_scores(days: DataFrame) -> DataFrame:
    """Per day: revenue, precipitation, band and impact_score = 1 - revenue / baseline.

    The score is NULL when there is no 'LOW' day or the baseline is 0.
    """
    baseline = dry_day_baseline(days)
    return scored_days(days).select(
        "pickup_date",
        "day_revenue",
        "precip",
        "precipitation_severity",
        (1 - F.try_divide(F.col("day_revenue"), baseline)).alias("impact_score"),
    )


def revenue_loss_by_severity(days: DataFrame) -> DataFrame:
    """Per band: days, mean day revenue and the share lost against the baseline."""
    baseline = dry_day_baseline(days)
    per_band = scored_days(days).groupBy("precipitation_severity").agg(
        F.count(F.lit(1)).alias("n_days"),
        exact_mean("day_revenue", MONEY_SCALE).alias("avg_day_revenue"),
    )
    return per_band.withColumn(
        "share_lost", 1 - F.try_divide(F.col("avg_day_revenue"), baseline)
    )


def revenue_waterfall(days: DataFrame) -> DataFrame:
    """Three steps LOW, MEDIUM, HIGH: days, revenue, loss against the baseline, running loss.

    loss = days x baseline - revenue; both losses are NULL without a baseline.
    """
    spark = days.sparkSession
    steps = spark.range(1, len(BANDS) + 1).select(
        F.col("id").cast("int").alias("step"),
        F.element_at(F.array(*[F.lit(b) for b in BANDS]), F.col("id").cast("int")).alias(
            "precipitation_severity"
        ),
    )
    per_band = scored_days(days).groupBy("precipitation_severity").agg(
        F.count(F.lit(1)).alias("n_days"),
        exact_sum("day_revenue", MONEY_SCALE).alias("revenue"),
    )
    baseline = dry_day_baseline(days)
    joined = steps.join(F.broadcast(per_band), "precipitation_severity", "left").select(
        "step",
        "precipitation_severity",
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    loss = joined.withColumn("loss", F.col("n_days") * baseline - F.col("revenue"))
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loss.withColumn("cumulative_loss", F.sum("loss").over(running))


def borough_sensitivity(mart: DataFrame) -> DataFrame:
    """Per borough: mean daily revenue in each band and the drop from LOW to HIGH days."""
    rated = mart.where(F.col("pickup_date").isNotNull() & F.col("avg_precip").isNotNull())
    wide = rated.groupBy("pickup_borough").agg(
        *[
            exact_mean(
                F.when(F.col("precipitation_severity") == band, F.col("total_revenue")),
                MONEY_SCALE,
            ).alias(f"{band.lower()}_avg")
            for band in BANDS
        ]
    )
    return wide.withColumn(
        "drop_low_to_high", 1 - F.try_divide(F.col("high_avg"), F.col("low_avg"))
    )


def revenue_precip_trend(days: DataFrame) -> DataFrame:
    """One row: n, Pearson correlation, least-squares slope and intercept, and r2.

    Each statistic is NULL when undefined (fewer than two days, or no spread in
    x; for the correlation and r2 also in y), never NaN or an error. Spread is
    judged by least and greatest value, so a constant series has exactly none.
    """
    scored = scored_days(days)
    x, y = F.col("precip"), F.col("day_revenue")
    stats = scored.where(x.isNotNull() & ~F.isnan(x) & y.isNotNull() & ~F.isnan(y)).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("together"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (F.min(x) < F.max(x)).alias("x_varies"),
        (F.min(y) < F.max(y)).alias("y_varies"),
    )
    slope = F.when(F.col("x_varies"), F.try_divide("together", "var_x"))
    both_vary = F.col("x_varies") & F.col("y_varies")
    corr = F.when(both_vary, F.try_divide(F.col("together"), F.sqrt(F.col("var_x") * F.col("var_y"))))
    return stats.select(
        "n",
        corr.alias("correlation"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        (corr * corr).alias("r2"),
    )


def revenue_precip_quadrants(days: DataFrame) -> DataFrame:
    """Each day as wet/dry and high/low against the mean day (both strict)."""
    scored = scored_days(days)
    means = scored.agg(F.avg("precip").alias("p"), F.avg("day_revenue").alias("r"))
    mean_precip = means.select("p").scalar()
    mean_revenue = means.select("r").scalar()
    wet = F.when(F.col("precip") > mean_precip, F.lit("wet")).otherwise(F.lit("dry"))
    high = F.when(F.col("day_revenue") > mean_revenue, F.lit("high")).otherwise(F.lit("low"))
    return scored.select(
        "pickup_date", "day_revenue", "precip", F.concat_ws("_", wet, high).alias("quadrant")
    )


def hourly_weather_impact(
    fact: DataFrame, high: float = HIGH_PRECIP, medium: float = MEDIUM_PRECIP
) -> DataFrame:
    """Per pickup hour: revenue per HIGH day, per LOW day, and their ratio.

    Trips are first summed per date, hour and band (at most 24 rows a day)
    and that small table is checkpointed, so the day counts and the hourly
    figures read it instead of deriving the trips again.
    """
    banded = fact.where(F.col("pickup_date").isNotNull() & F.col("precip").isNotNull())
    per_day_hour = banded.groupBy(
        "pickup_date", "pickup_hour", severity_band("precip", high, medium).alias("band")
    ).agg(exact_sum("total_amount", MONEY_SCALE).alias("revenue"))
    per_day_hour = per_day_hour.checkpoint()
    day_counts = per_day_hour.agg(
        F.count_distinct(F.when(F.col("band") == "HIGH", F.col("pickup_date"))).alias("h"),
        F.count_distinct(F.when(F.col("band") == "LOW", F.col("pickup_date"))).alias("l"),
    )
    high_days = day_counts.select("h").scalar()
    low_days = day_counts.select("l").scalar()
    per_hour = per_day_hour.groupBy("pickup_hour").agg(
        F.sum(F.when(F.col("band") == "HIGH", F.col("revenue"))).cast("double").alias("hr"),
        F.sum(F.when(F.col("band") == "LOW", F.col("revenue"))).cast("double").alias("lr"),
    )
    per_high = F.try_divide(F.coalesce("hr", F.lit(0.0)), F.nullif(high_days, F.lit(0)))
    per_low = F.try_divide(F.coalesce("lr", F.lit(0.0)), F.nullif(low_days, F.lit(0)))
    return per_hour.select(
        "pickup_hour",
        high_days.alias("high_days"),
        low_days.alias("low_days"),
        per_high.alias("revenue_per_high_day"),
        per_low.alias("revenue_per_low_day"),
        F.try_divide(per_high, per_low).alias("ratio"),
    )


def out_of_period_trips(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date outside the span the weather covers."""
    span = dim.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    outside = fact.where((F.col("pickup_date") < lo) | (F.col("pickup_date") > hi))
    return outside.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("n_trips"),
        exact_sum("total_amount", MONEY_SCALE).alias("revenue"),
    )


def trip_weather_impact_score(
    fact: DataFrame, high: float = HIGH_PRECIP, medium: float = MEDIUM_PRECIP
) -> DataFrame:
    """Per processed trip: how far its charge falls short of a dry-weather trip.

    The dry-weather level is the mean total_amount of trips on 'LOW' days with
    the same pickup hour and weekday (at most 168 cells, so the lookup is
    bounded by construction and broadcast). ``weather_impact_score`` is
    1 - total_amount / that mean, mirroring the day-level impact score; NULL
    when the cell has no dry trips or its mean is 0. Trips on days of unknown
    precipitation are scored too, with a NULL band. The columns used are stored
    once, as the mean and the scores each read them.
    """
    band = F.when(F.col("precip").isNotNull(), severity_band("precip", high, medium))
    used = [
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "VendorID",
        "PULocationID",
        "pickup_borough",
        "pickup_date",
        "pickup_hour",
        "pickup_day_of_week",
        "total_amount",
        "precip",
    ]
    banded = fact.select(*used, band.alias("precipitation_severity")).checkpoint()
    dry = (
        banded.where(F.col("precipitation_severity") == "LOW")
        .groupBy("pickup_hour", "pickup_day_of_week")
        .agg(exact_mean("total_amount", MONEY_SCALE).alias("dry_mean_total"))
    )
    scored = banded.join(F.broadcast(dry), ["pickup_hour", "pickup_day_of_week"], "left")
    return scored.select(
        *used,
        "precipitation_severity",
        "dry_mean_total",
        (1 - F.try_divide(F.col("total_amount"), F.col("dry_mean_total"))).alias(
            "weather_impact_score"
        ),
    )


def zone_weather_sensitivity(
    fact: DataFrame, high: float = HIGH_PRECIP, medium: float = MEDIUM_PRECIP
) -> DataFrame:
    """Per pickup zone: mean daily zone revenue on LOW, MEDIUM and HIGH days, and the drop.

    Revenue is first summed per zone and day (partial aggregation absorbs a
    busy zone), then each zone-day is banded by its day's precipitation.
    Days of unknown precipitation are left out. ``drop_low_to_high`` is
    1 - high_avg / low_avg, NULL when either is missing or low_avg is 0.
    """
    known = fact.where(F.col("pickup_date").isNotNull() & F.col("precip").isNotNull())
    zone_days = known.groupBy(
        "PULocationID", "pickup_date", severity_band("precip", high, medium).alias("band")
    ).agg(exact_sum("total_amount", MONEY_SCALE).alias("revenue"))
    wide = zone_days.groupBy("PULocationID").agg(
        *[
            exact_mean(F.when(F.col("band") == band, F.col("revenue")), MONEY_SCALE).alias(
                f"{band.lower()}_avg"
            )
            for band in BANDS
        ]
    )
    return wide.withColumn(
        "drop_low_to_high", 1 - F.try_divide(F.col("high_avg"), F.col("low_avg"))
    )


def demand_by_band_hour(
    fact: DataFrame, high: float = HIGH_PRECIP, medium: float = MEDIUM_PRECIP
) -> DataFrame:
    """Per pickup hour and precipitation band: trips and revenue, in total and per band day.

    ``n_days`` counts the dates in the band over all hours, so hours without
    trips on some days still divide by every day of the band.
    """
    known = fact.where(F.col("pickup_date").isNotNull() & F.col("precip").isNotNull())
    per_day_hour = known.groupBy(
        "pickup_date", "pickup_hour", severity_band("precip", high, medium).alias("band")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount", MONEY_SCALE).alias("revenue"),
    ).checkpoint()
    days = per_day_hour.groupBy("band").agg(F.count_distinct("pickup_date").alias("n_days"))
    per_hour = per_day_hour.groupBy("pickup_hour", "band").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("revenue")
    )
    joined = per_hour.join(F.broadcast(days), "band")
    return joined.select(
        "pickup_hour",
        F.col("band").alias("precipitation_severity"),
        "n_days",
        "trips",
        "revenue",
        F.try_divide(F.col("trips").cast("double"), F.col("n_days")).alias("trips_per_day"),
        F.try_divide(F.col("revenue"), F.col("n_days")).alias("revenue_per_day"),
    )


def vendor_weather_share(
    fact: DataFrame, high: float = HIGH_PRECIP, medium: float = MEDIUM_PRECIP
) -> DataFrame:
    """Per vendor: revenue on LOW and on HIGH days, its share of each, and the shift.

    Trips on days of unknown precipitation are left out. ``share_low`` and
    ``share_high`` divide by all vendors' revenue in the band (scalar
    subqueries over the small per-vendor table); ``share_shift`` is
    share_high - share_low, positive for a vendor that gains share in heavy
    weather. Shares are NULL when the band's total is 0 or missing.
    """
    known = fact.where(F.col("precip").isNotNull())
    band = severity_band("precip", high, medium)
    per_vendor = known.groupBy("VendorID").agg(
        exact_sum(F.when(band == "LOW", F.col("total_amount")), MONEY_SCALE).alias("low"),
        exact_sum(F.when(band == "HIGH", F.col("total_amount")), MONEY_SCALE).alias("high"),
    )
    totals = per_vendor.agg(F.sum("low").alias("tl"), F.sum("high").alias("th"))
    total_low = totals.select(F.col("tl").cast("double")).scalar()
    total_high = totals.select(F.col("th").cast("double")).scalar()
    low = F.coalesce(F.col("low"), F.lit(0)).cast("double")
    high_rev = F.coalesce(F.col("high"), F.lit(0)).cast("double")
    share_low = F.try_divide(low, F.nullif(total_low, F.lit(0.0)))
    share_high = F.try_divide(high_rev, F.nullif(total_high, F.lit(0.0)))
    return per_vendor.select(
        "VendorID",
        low.alias("low_revenue"),
        high_rev.alias("high_revenue"),
        share_low.alias("share_low"),
        share_high.alias("share_high"),
        (share_high - share_low).alias("share_shift"),
    )
