"""Sources: lazy readers for trips, zones, weather responses and published tables."""

from rainfare.sources.readers import (
    SchemaMismatchError,
    conform,
    read_table,
    read_trips,
    read_weather_docs,
    read_zones,
    readable_as,
)
from rainfare.sources.folder import TripSources

__all__ = [
    "SchemaMismatchError",
    "TripSources",
    "conform",
    "read_table",
    "read_trips",
    "read_weather_docs",
    "read_zones",
    "readable_as",
]
