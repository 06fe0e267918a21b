"""The chain of derived frames from the raw inputs to the processed trip fact."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from rainfare.operators import aggregates, cleaning, enrich, marts, metrics, weather
from rainfare.plans.parallel import concurrently
from rainfare.sources.folder import TripSources


class TripFrames:
    """Lazily built stages of the trip job over one set of sources.

    Each stage is a DataFrame built from the previous one; nothing runs until
    an action, except the small size and key checks of the lookup joins, which
    run side by side when the fact is first built.
    """

    def __init__(self, sources: TripSources, max_broadcast_rows: int = enrich.MAX_BROADCAST_ROWS):
        self.sources = sources
        self.spark = sources.spark
        self.max_broadcast_rows = max_broadcast_rows

    @property
    def trips(self) -> DataFrame:
        return self.sources.trips

    @property
    def zones(self) -> DataFrame:
        return self.sources.zones

    @cached_property
    def weather_days(self) -> DataFrame:
        return weather.weather_days(self.sources.weather_docs)

    @cached_property
    def weather_dim(self) -> DataFrame:
        return weather.weather_dim(self.weather_days)

    @cached_property
    def clean_trips(self) -> DataFrame:
        return cleaning.clean_trips(self.trips)

    @cached_property
    def trip_metrics(self) -> DataFrame:
        return metrics.trip_metrics(self.clean_trips)

    @cached_property
    def zone_table(self) -> DataFrame:
        """The checked zone lookup; a repeated zone id raises here."""
        return enrich.checked_zones(self.zones, self.max_broadcast_rows)

    @cached_property
    def weather_table(self) -> DataFrame:
        """The checked weather lookup (one row per date by construction)."""
        return enrich.checked_weather(
            self.weather_dim, self.max_broadcast_rows, unique_by_construction=True
        )

    @cached_property
    def trips_processed(self) -> DataFrame:
        zone_table, weather_table = concurrently(
            lambda: self.zone_table, lambda: self.weather_table
        )
        return enrich.enrich_trips(self.trip_metrics, zone_table, weather_table)

    def daily_aggregations(self, fact: DataFrame | None = None) -> DataFrame:
        return aggregates.daily_aggregations(self.trips_processed if fact is None else fact)

    def mart(self, fact: DataFrame | None = None) -> DataFrame:
        return marts.daily_weather_impact(self.daily_aggregations(fact))
