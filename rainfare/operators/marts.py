"""Marts and reshaped views built from the published aggregates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions import exact_sum, severity_band
from rainfare.operators.aggregates import MONEY_SCALE

# Precipitation bounds of the severity bands used by the weather-impact mart.
HIGH_PRECIP = 0.5
MEDIUM_PRECIP = 0.1
# Bounds and surcharge rate of the pricing-opportunity view.
PRICING_HIGH_PRECIP = 5.0
PRICING_MEDIUM_PRECIP = 1.0
PRICING_RATE = 0.15

MART_COLUMNS = [
    "pickup_date",
    "pickup_borough",
    "total_revenue",
    "avg_precip",
    "precipitation_severity",
]


def daily_weather_impact(
    daily: DataFrame, high: float = HIGH_PRECIP, medium: float = MEDIUM_PRECIP
) -> DataFrame:
    """Revenue and precipitation per date and borough, with a severity band.

    One row per daily aggregate row; ``total_revenue`` is its daily revenue.
    Missing precipitation is banded 'LOW'.
    """
    return daily.select(
        "pickup_date",
        "pickup_borough",
        F.col("daily_revenue").alias("total_revenue"),
        "avg_precip",
        severity_band("avg_precip", high, medium).alias("precipitation_severity"),
    )


def pricing_opportunity(
    daily: DataFrame,
    high: float = PRICING_HIGH_PRECIP,
    medium: float = PRICING_MEDIUM_PRECIP,
    rate: float = PRICING_RATE,
) -> DataFrame:
    """The mart with wider bands and ``estimated_pricing_opportunity`` = rate x revenue."""
    mart = daily_weather_impact(daily, high, medium)
    return mart.withColumn(
        "estimated_pricing_opportunity", F.lit(rate) * F.col("total_revenue")
    )


def monthly_pricing_opportunity(pricing: DataFrame, rate: float = PRICING_RATE) -> DataFrame:
    """Rows, revenue and pricing opportunity per month ('YYYY-MM') and band.

    Revenue is summed exactly and the opportunity is ``rate`` times that sum,
    the same value as adding up the per-row opportunities without rounding.
    """
    dated = pricing.where(F.col("pickup_date").isNotNull())
    summed = dated.groupBy(
        F.date_format("pickup_date", "yyyy-MM").alias("month"), "precipitation_severity"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_sum("total_revenue", MONEY_SCALE).alias("total_revenue"),
    )
    return summed.withColumn(
        "estimated_pricing_opportunity", F.lit(rate) * F.col("total_revenue")
    )


def mart_slice(
    mart: DataFrame,
    boroughs: Iterable[str] = (),
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    min_precip: float | None = None,
) -> DataFrame:
    """Mart rows in the given boroughs (all if empty), date range and precipitation floor.

    The date range is inclusive; a NULL in a filtered column excludes the row.
    """
    cond = F.lit(True)
    wanted = list(boroughs)
    if wanted:
        cond = cond & F.col("pickup_borough").isin(wanted)
    if start is not None:
        cond = cond & (F.col("pickup_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("pickup_date") <= F.lit(end).cast("date"))
    if min_precip is not None:
        cond = cond & (F.col("avg_precip") >= F.lit(min_precip))
    return mart.where(cond)


def hourly_fare_matrix(hourly: DataFrame) -> DataFrame:
    """Mean fare with pickup hours as rows and weekdays d1 (Sunday) to d7 as columns."""
    days = list(range(1, 8))
    wide = hourly.groupBy("pickup_hour").pivot("pickup_day_of_week", days).agg(F.max("avg_fare"))
    return wide.select("pickup_hour", *[F.col(str(d)).alias(f"d{d}") for d in days])


def nonpositive_values(mart: DataFrame, column: str = "total_revenue") -> DataFrame:
    """Mart rows whose revenue (or another ``column``) is NULL or not above zero."""
    c = F.col(column)
    return mart.where(c.isNull() | (c <= 0))
