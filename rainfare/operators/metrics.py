"""Per-trip derived metrics: duration, calendar parts, speed and fare per mile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions import guarded_ratio, whole_seconds_between

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Add six metric columns to cleaned trips; all other columns are unchanged.

    * ``trip_duration_minutes``: whole seconds from pickup to dropoff over 60,
      each stamp's fraction of a second dropped first; NULL if a stamp is NULL.
    * ``pickup_hour`` 0-23, ``pickup_day_of_week`` 1 (Sunday) to 7,
      ``pickup_month`` 1-12, all of the pickup stamp.
    * ``avg_speed_mph``: miles per hour when the duration is above zero, else 0.0.
    * ``fare_per_mile``: fare over distance when the distance is above zero, else 0.0.
    """
    with_duration = trips.withColumns(
        {
            "trip_duration_minutes": whole_seconds_between(PICKUP, DROPOFF) / 60,
            "pickup_hour": F.hour(PICKUP),
            "pickup_day_of_week": F.dayofweek(PICKUP),
            "pickup_month": F.month(PICKUP),
        }
    )
    return with_duration.withColumns(
        {
            "avg_speed_mph": guarded_ratio(
                "trip_distance", F.col("trip_duration_minutes") / 60
            ),
            "fare_per_mile": guarded_ratio("fare_amount", "trip_distance"),
        }
    )
