"""Trips whose distance contradicts their fare and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.effects import least_squares

COLUMNS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID", "PULocationID", "DOLocationID",
    "trip_distance", "fare_amount", "trip_duration_minutes",
]
MEASURES = ["fare_amount", "trip_duration_minutes"]
STANDARD_RATE = 1
# Distances this close to the expected one are never reported, however well the others fit.
LEAST_DIFFERENCE = 0.001


def implausible_distances(fact: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Standard-fare trips far from the distance that their fare and duration suggest.

    A few absurd distances bend a fit towards themselves and hide smaller errors. So the trips
    that lie too far off are left out and the rest is fitted anew, until a fit leaves out none.
    ``expected_distance`` comes from that last fit. Only the figures of a fit reach the driver.
    No rows are returned if a fit has fewer than four trips or isn't unique.
    """
    finite = [F.abs(F.col(name)) < float("inf") for name in ("trip_distance", "fare_amount")]
    timed = (F.col("trip_duration_minutes") > 0) & (F.col("trip_duration_minutes") < 1440)
    standard = fact.where((F.col("RatecodeID") == STANDARD_RATE) & finite[0] & finite[1] & timed)
    trips = standard.select(*COLUMNS, F.lit(1).alias("all_trips")).checkpoint()
    kept = F.lit(True)
    while True:
        rest = trips.where(kept)
        fit = least_squares(rest, "all_trips", "trip_distance", MEASURES).first()
        if fit is None or fit["n"] < 4 or fit["intercept"] is None:
            return trips.where("false").select(*COLUMNS, F.lit(0.0).alias("expected_distance"))
        expected = F.lit(fit["intercept"]) + sum(F.col(name) * fit[name] for name in MEASURES)
        difference = F.abs(F.col("trip_distance") - expected)
        squares = rest.agg(F.sum(difference * difference)).first()[0]
        limit = max(deviations * (squares / (fit["n"] - 3)) ** 0.5, LEAST_DIFFERENCE)
        if rest.where(difference > limit).isEmpty():
            return trips.where(~kept).select(*COLUMNS, expected.alias("expected_distance"))
        kept = kept & (difference <= limit)
