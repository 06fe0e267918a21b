"""Processed trips kept current from reports that add, correct and withdraw trips.

``ReportStore`` holds the standing report of every trip, its latest by time of arrival and then by
report id, under the pickup day that this report states. Withdrawn trips keep their standing
report too, so an older report that arrives later can't bring them back. A batch replaces the
standing reports it supersedes; the days they leave and the days they enter are written anew,
with the processed trips and the daily tables that follow, and published together (see
``day_versions``). A batch that changes nothing writes nothing, so batches may be split, ordered
and repeated in any way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare.operators import cleaning, enrich, metrics
from rainfare.operators.aggregates import daily_aggregations
from rainfare.plans.day_versions import DAY, DayVersions
from rainfare.schemas import DAILY_SCHEMA, PROCESSED_SCHEMA, REPORT_SCHEMA, TRIP_COLUMNS

STANDING_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, T.StructField(DAY, T.DateType())])
IDENTIFIED_SCHEMA = T.StructType([REPORT_SCHEMA["trip_id"], REPORT_SCHEMA["report_id"], *PROCESSED_SCHEMA.fields])


def standing_reports(reports: DataFrame) -> DataFrame:
    """The latest report of each trip, by ``received_at`` and then ``report_id``."""
    rest = [name for name in reports.columns if name not in ("trip_id", "received_at", "report_id")]
    latest = F.max(F.struct("received_at", "report_id", *rest)).alias("latest")
    return reports.groupBy("trip_id").agg(latest).select("trip_id", "latest.*").select(*reports.columns)


@dataclass
class ReportStore:
    """Trip tables kept current by trip id. One writer at a time may change a store."""

    spark: SparkSession
    root: str
    zones: DataFrame
    weather_dim: DataFrame

    @cached_property
    def versions(self) -> DayVersions:
        return DayVersions(self.spark, self.root)

    @cached_property
    def lookups(self) -> tuple[DataFrame, DataFrame]:
        return enrich.checked_zones(self.zones), enrich.checked_weather(self.weather_dim, unique_by_construction=True)

    def standing(self, days=None) -> DataFrame:
        """The standing report of every trip, withdrawn ones included."""
        return self.versions.read("standing_reports", STANDING_SCHEMA, days)

    def processed(self) -> DataFrame:
        """One row per trip that is present, with the id of its standing report."""
        return self.versions.read("identified_trips", IDENTIFIED_SCHEMA)

    def daily(self) -> DataFrame:
        return self.versions.read("daily_aggregations", DAILY_SCHEMA)

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of reports and renew the days it changes."""
        arriving = standing_reports(batch.to(REPORT_SCHEMA)).withColumn(DAY, F.to_date("tpep_pickup_datetime"))
        known = self.standing().select("trip_id", "received_at", "report_id", F.col(DAY).alias("left_day"))
        known = known.withColumnsRenamed({"received_at": "known_at", "report_id": "known_id"})
        later = F.col("received_at") > F.col("known_at")
        tied = (F.col("received_at") == F.col("known_at")) & (F.col("report_id") > F.col("known_id"))
        newer = F.col("known_id").isNull() | later | tied
        changes = arriving.join(known, "trip_id", "left").where(newer).checkpoint()
        touched = changes.select(F.explode(F.array(DAY, F.when(F.col("known_id").isNotNull(), F.col("left_day")))).alias(DAY))
        # Pickup stamps are never NULL, so a NULL day only means that a trip is new. The list is
        # bounded by the calendar.
        days = [row[0] for row in touched.where(F.col(DAY).isNotNull()).distinct().collect()]
        if not days:
            return
        kept = self.standing(days).join(changes.select("trip_id"), "trip_id", "left_anti")
        version, names = self.versions.new_version(), STANDING_SCHEMA.fieldNames()
        self.versions.write("standing_reports", kept.select(names).unionByName(changes.select(names)), version)
        self._publish(version, days)

    def _publish(self, version: str, days: list) -> None:
        entries = [(day, version) for day in days]
        standing = self.versions.read_versions("standing_reports", STANDING_SCHEMA, entries)
        present = standing.where(~F.coalesce("voided", F.lit(False))).select("trip_id", "report_id", *TRIP_COLUMNS)
        clean = cleaning.fill_defaults(cleaning.keep_valid(present))
        fact = enrich.enrich_trips(metrics.trip_metrics(clean), *self.lookups)
        self.versions.write("identified_trips", fact, version)
        written = self.versions.read_versions("identified_trips", IDENTIFIED_SCHEMA, entries)
        self.versions.write_small("daily_aggregations", daily_aggregations(written), version)
        self.versions.publish(version, dict.fromkeys(days, ""))
