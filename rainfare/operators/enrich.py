"""Lookup joins that enrich trips with the pickup borough and the day's weather.

Both lookups are left joins on a key that must be unique on the lookup side,
so they never repeat or drop a trip. Before joining, one small job measures the
lookup: a repeated key is an error, and the lookup is broadcast only when its
row count is under a cap. Past the cap the join falls back to a shuffle join,
where adaptive execution can still split a hot key such as a busy zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.metrics import PICKUP

# Largest lookup, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


class RepeatedKeyError(ValueError):
    """A lookup table holds the same key on more than one row."""


def lookup_stats(lookup: DataFrame, key: str) -> tuple[int, int]:
    """Row count and the largest number of rows sharing one non-NULL key."""
    per_key = lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(F.sum("n").alias("rows"), F.max("n").alias("most")).first()
    return int(row["rows"] or 0), int(row["most"] or 0)


def checked_lookup(
    lookup: DataFrame,
    key: str,
    what: str = "lookup",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    unique_by_construction: bool = False,
) -> DataFrame:
    """The lookup, marked for broadcast if small enough; raises on a repeated key.

    A lookup built by grouping on its key cannot repeat it; for such a lookup
    only the row count is measured.
    """
    if unique_by_construction:
        rows, most = lookup.count(), 1
    else:
        rows, most = lookup_stats(lookup, key)
    if most > 1:
        raise RepeatedKeyError(f"{what}: key {key!r} repeats on up to {most} rows")
    return F.broadcast(lookup) if rows <= max_broadcast_rows else lookup


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone id (as bigint) and its borough exactly as stored, as ``pickup_borough``."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("_zone_id"),
        F.col("Borough").alias("pickup_borough"),
    )


def checked_zones(zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The zone-to-borough lookup after its key and size checks."""
    return checked_lookup(zone_lookup(zones), "_zone_id", "zones", max_broadcast_rows)


def checked_weather(
    dim: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, unique_by_construction: bool = False
) -> DataFrame:
    """The date-to-weather lookup after its key and size checks."""
    w = dim.select(F.col("date").alias("_weather_date"), "temp_max", "temp_min", "precip")
    return checked_lookup(
        w, "_weather_date", "weather", max_broadcast_rows, unique_by_construction
    )


def with_pickup_borough(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Add ``pickup_borough``: the zone's Borough, NULL if the id is NULL or unknown.

    ``zone_table`` is a lookup from ``checked_zones``.
    """
    return trips.join(
        zone_table, trips["PULocationID"] == zone_table["_zone_id"], "left"
    ).drop("_zone_id")


def with_day_weather(trips: DataFrame, weather_table: DataFrame) -> DataFrame:
    """Add ``pickup_date`` and that date's temp_max, temp_min and precip (NULL if none).

    ``weather_table`` is a lookup from ``checked_weather``.
    """
    dated = trips.withColumn("pickup_date", F.to_date(PICKUP))
    return dated.join(
        weather_table, dated["pickup_date"] == weather_table["_weather_date"], "left"
    ).drop("_weather_date")


def enrich_trips(trips: DataFrame, zone_table: DataFrame, weather_table: DataFrame) -> DataFrame:
    """Trips with pickup_borough, pickup_date, temp_max, temp_min and precip appended."""
    return with_day_weather(with_pickup_borough(trips, zone_table), weather_table)
