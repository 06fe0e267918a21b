"""The whole batch job: read, clean, enrich, publish tables, views, mart and exports.

Stages and where their output goes, under one output root:

    raw/<source>            Parquet snapshots of the inputs as read
    tables/<name>           published tables (catalog tables in the job's database)
    exports/<name>          Parquet copies of published tables for reporting tools

The fact is written once and read back for the aggregates, so the one
fact-sized shuffle of the job, the all-column repeat removal, runs once per
run. Inputs are validated before anything is written: a zone lookup that
repeats an id fails the run and leaves earlier published objects unchanged.
Every write replaces its target, so a rerun, or a run restarted after a stop,
ends with the same objects and rows as one clean run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators import aggregates, marts
from rainfare.operators import weather as weather_ops
from rainfare.operators.cleaning import quarantine_invalid_trips
from rainfare.plans import sinks
from rainfare.plans.frames import TripFrames
from rainfare.plans.parallel import concurrently
from rainfare.schemas import PROCESSED_COLUMNS
from rainfare.sources.folder import TripSources

AGGREGATE_TABLES = ["daily_aggregations", "hourly_patterns", "vendor_performance"]
VIEWS = ["vw_daily_revenue", "vw_vendor_summary"]
MART_TABLE = "daily_weather_impact"
PUBLISHED = ["trips_processed", *AGGREGATE_TABLES, *VIEWS, MART_TABLE]


@dataclass
class TripWeatherJob:
    """One configured run of the batch job over a set of sources."""

    sources: TripSources
    output_root: str
    database: str = "trip_weather"
    # Partitioning the fact by pickup date costs a second fact-sized shuffle
    # (to gather each day into few files); the batch job reads the whole fact,
    # so it is off by default. Date-bounded consumers can turn it on.
    partition_processed: bool = False

    @property
    def spark(self):
        return self.sources.spark

    @cached_property
    def frames(self) -> TripFrames:
        return TripFrames(self.sources)

    def path(self, *parts: str) -> str:
        return os.path.join(self.output_root, *parts)

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # Validation and snapshots

    def validate_inputs(self) -> None:
        """Fail before any write when the zone lookup repeats an id."""
        self.frames.zone_table

    def snapshot_raw_sources(self) -> dict[str, int]:
        """Overwrite one Parquet copy per source; rows counted by reading the copy back.

        Weather is stored flattened with its raw date text.
        """
        flat_weather = weather_ops.weather_days(self.sources.weather_docs, parse_dates=False)
        copies = {
            "trips": self.sources.trips,
            "zones": self.sources.zones,
            "weather": flat_weather.select("date", "temp_max", "temp_min", "precip"),
        }

        def copy(name: str) -> int:
            sinks.overwrite_parquet(copies[name], self.path("raw", name))
            return self.spark.read.parquet(self.path("raw", name)).count()

        names = list(copies)
        return dict(zip(names, concurrently(*[lambda n=n: copy(n) for n in names])))

    # Published objects

    def _ensure_database(self) -> None:
        sinks.ensure_database(self.spark, self.database, self.path("warehouse"))

    def publish_processed(self) -> int:
        """Write the trip fact as a table, optionally partitioned by pickup date."""
        self.validate_inputs()
        self._ensure_database()
        partition_by = ["pickup_date"] if self.partition_processed else []
        return sinks.replace_table(
            self.spark,
            self.frames.trips_processed,
            self.qualified("trips_processed"),
            self.path("tables", "trips_processed"),
            partition_by,
        )

    def processed(self) -> DataFrame:
        """The published fact with its columns in their declared order."""
        return self.table("trips_processed").select(*PROCESSED_COLUMNS)

    def publish_aggregates(
        self, names: list[str] | None = None, export: bool = True, from_sources: bool = False
    ) -> dict[str, int]:
        """Replace the aggregate tables built from the published fact; export each.

        ``from_sources`` aggregates the trips straight from the sources: for one table that
        saves writing the fact.
        """
        if from_sources:
            self.validate_inputs()
            self._ensure_database()
        fact = self.frames.trips_processed if from_sources else self.processed()
        built = aggregates.aggregate_trips(fact)

        def publish(name: str) -> int:
            n = sinks.replace_table(
                self.spark, built[name], self.qualified(name), self.path("tables", name)
            )
            if export:
                self.export(name)
            return n

        chosen = names or AGGREGATE_TABLES
        return dict(zip(chosen, concurrently(*[lambda n=n: publish(n) for n in chosen])))

    def create_views(self, names: list[str] | None = None) -> list[str]:
        return sinks.create_views(self.spark, self.database, names or VIEWS)

    def publish_mart(self, export: bool = True) -> int:
        """Materialize the weather-impact mart from the published daily aggregates."""
        mart = marts.daily_weather_impact(self.table("daily_aggregations"))
        n = sinks.replace_table(
            self.spark, mart, self.qualified(MART_TABLE), self.path("tables", MART_TABLE)
        )
        if export:
            self.export(MART_TABLE)
        return n

    def export(self, name: str, folder: str | None = None) -> DataFrame:
        """Copy a published table or view to ``folder`` (default: exports/<name>)."""
        target = folder or self.path("exports", name)
        return sinks.export_table(self.spark, self.qualified(name), target)

    def publish_quarantine(self) -> int:
        """Write the distinct records cleaning rejects, with reasons, to their own table."""
        self._ensure_database()
        return sinks.replace_table(
            self.spark,
            quarantine_invalid_trips(self.sources.trips),
            self.qualified("quarantined_trips"),
            self.path("tables", "quarantined_trips"),
        )

    def list_published(self) -> DataFrame:
        return sinks.list_tables(self.spark, self.database)

    def run(self) -> dict[str, int]:
        """The whole job; returns the rows of each published object, read back."""
        self.validate_inputs()
        self._ensure_database()
        self.frames.trips_processed
        _, n_processed = concurrently(self.snapshot_raw_sources, self.publish_processed)
        counts = {"trips_processed": n_processed}
        self.export("trips_processed")
        counts.update(self.publish_aggregates())
        self.create_views()
        for view in VIEWS:
            counts[view] = self.table(view).count()
        counts[MART_TABLE] = self.publish_mart()
        return {name: counts[name] for name in PUBLISHED}


def counts_frame(spark, counts: dict[str, int], key: str = "table_name") -> DataFrame:
    """A small report frame of (name, n_rows) pairs."""
    return spark.createDataFrame(list(counts.items()), f"{key} string, n_rows bigint").select(
        key, F.col("n_rows").cast("bigint")
    )
