"""rainfare: taxi-trip revenue and weather analytics on Apache Spark.

The library reads trip records, a zone lookup and saved daily-weather
responses; cleans and enriches the trips; publishes daily, hourly and
per-vendor summaries and a precipitation-impact mart; and offers the
analyses and data-quality reports built on them. Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

from rainfare.schemas import TRIP_COLUMNS, TRIP_SCHEMA, WEATHER_DOC_SCHEMA, ZONE_SCHEMA

__all__ = ["TRIP_COLUMNS", "TRIP_SCHEMA", "WEATHER_DOC_SCHEMA", "ZONE_SCHEMA"]
