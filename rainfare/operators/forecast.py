"""Daily borough revenue forecast from calendar and weather.

A multiplicative profile model fitted with plain aggregations:

    predicted = borough level x weekday factor x precipitation-band factor

* borough level: the borough's mean daily revenue over the training days
  (the overall training mean for a borough never seen in training);
* weekday factor: training revenue over the revenue the borough levels
  expect, pooled over boroughs for each day of week;
* band factor: the same ratio per precipitation band, after the weekday
  factor is applied.

The feature rows (one per borough and day) are checkpointed once, so the
fitting aggregations read them instead of re-deriving them from the trips.
Pooling the ratios over boroughs weights them by revenue, so a sparse,
low-revenue borough cannot distort the shared factors. Each fitted table is
bounded by construction (one row per borough, seven weekdays, three bands)
and is broadcast back to the rows to predict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions import severity_band
from rainfare.operators.marts import HIGH_PRECIP, MEDIUM_PRECIP

TRAIN_START = dt.date(2024, 1, 1)
FORECAST_START = dt.date(2024, 3, 1)
FORECAST_END = dt.date(2024, 3, 31)


def forecast_features(
    daily: DataFrame,
    start: dt.date = TRAIN_START,
    end: dt.date = FORECAST_END,
    high: float = HIGH_PRECIP,
    medium: float = MEDIUM_PRECIP,
) -> DataFrame:
    """Daily borough rows in [start, end] with weekday and precipitation band."""
    rows = daily.where(
        F.col("pickup_date").isNotNull()
        & F.col("pickup_borough").isNotNull()
        & F.col("pickup_date").between(F.lit(start), F.lit(end))
    )
    return rows.select(
        "pickup_date",
        "pickup_borough",
        F.col("daily_revenue").alias("revenue"),
        F.dayofweek("pickup_date").alias("dow"),
        severity_band("avg_precip", high, medium).alias("band"),
    )


def _ratio(group: str, frame: DataFrame, expected: str, name: str) -> DataFrame:
    return frame.groupBy(group).agg(
        F.try_divide(F.sum("revenue"), F.nullif(F.sum(expected), F.lit(0.0))).alias(name)
    )


def revenue_forecast(
    daily: DataFrame,
    start: dt.date = TRAIN_START,
    split: dt.date = FORECAST_START,
    end: dt.date = FORECAST_END,
) -> DataFrame:
    """Predicted revenue for each daily borough row from ``split`` to ``end``.

    Trains on the rows from ``start`` up to the day before ``split``; March
    revenue is never an input. Columns: pickup_date, pickup_borough,
    predicted_revenue (never NULL).
    """
    rows = forecast_features(daily, start, end).checkpoint()
    train = rows.where(F.col("pickup_date") < F.lit(split))
    target = rows.where(F.col("pickup_date") >= F.lit(split))

    levels = train.groupBy("pickup_borough").agg(F.avg("revenue").alias("level"))
    overall = train.agg(F.avg("revenue")).scalar()

    with_level = train.join(F.broadcast(levels), "pickup_borough")
    weekday = _ratio("dow", with_level, "level", "f_dow")
    with_weekday = with_level.join(F.broadcast(weekday), "dow").withColumn(
        "expected", F.col("level") * F.col("f_dow")
    )
    bands = _ratio("band", with_weekday, "expected", "f_band")

    scored = (
        target.join(F.broadcast(levels), "pickup_borough", "left")
        .join(F.broadcast(weekday), "dow", "left")
        .join(F.broadcast(bands), "band", "left")
    )
    predicted = (
        F.coalesce(F.col("level"), overall, F.lit(0.0))
        * F.coalesce(F.col("f_dow"), F.lit(1.0))
        * F.coalesce(F.col("f_band"), F.lit(1.0))
    )
    return scored.select(
        "pickup_date",
        "pickup_borough",
        F.coalesce(predicted, F.lit(0.0)).alias("predicted_revenue"),
    )
