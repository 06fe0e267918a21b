"""The three inputs of the job, located by path and read lazily."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rainfare.sources.readers import read_trips, read_weather_docs, read_zones


@dataclass
class TripSources:
    """Paths and formats of the trip, zone and weather inputs.

    Each input is read once per instance and the DataFrame reused, so derived
    frames share one logical scan of each source.
    """

    spark: SparkSession
    trips_path: str
    zones_path: str
    weather_path: str
    zones_format: str = "parquet"
    weather_format: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> TripSources:
        """Inputs stored as trips.parquet, zones.parquet and weather_docs.parquet in a folder."""
        return cls(
            spark,
            os.path.join(folder, "trips.parquet"),
            os.path.join(folder, "zones.parquet"),
            os.path.join(folder, "weather_docs.parquet"),
        )

    @cached_property
    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.trips_path)

    @cached_property
    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.zones_path, self.zones_format)

    @cached_property
    def weather_docs(self) -> DataFrame:
        return read_weather_docs(self.spark, self.weather_path, self.weather_format)
