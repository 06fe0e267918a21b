"""Tables stored day by day, of which a manifest names the valid version of each day.

    <table>/version=<v>/pickup_date=<d>/    the rows of a day, as one change wrote them
    <table>/version=<v>/                    the same for small tables, all days in one file
    manifest/                               one small file per change: which days it replaced

A change writes the days it touches into folders of its own, for all tables, and publishes them
together by adding one file to the manifest. Until that file is there, readers see the earlier
version of every day; a change that stops halfway leaves only folders that nothing names. Days
that a change doesn't touch keep their files. A change may also add rows to days of a table whose
rows never change each other: such a day then consists of several versions. Replaced versions stay on disk, so that a reader
who began earlier can finish; storage rules may remove them once no reader needs them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rainfare.plans.sinks import balanced_for

DAY = "pickup_date"
VERSION = "version"
MANIFEST_SCHEMA = "revision long, pickup_date date, version string, state string, adds boolean"


def on_days(df: DataFrame, days: Iterable[dt.date | None], column: str = DAY) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``days`` (a None entry matches NULL)."""
    days = list(days)
    known = [d for d in days if d is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(days):
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def read_or_empty(spark: SparkSession, path: str | list[str], schema: T.StructType | str, **options) -> DataFrame:
    """A Parquet dataset; empty before its first write."""
    try:
        return spark.read.schema(schema).options(**options).parquet(*([path] if isinstance(path, str) else path))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


@dataclass
class DayVersions:
    """The versions of some tables below one root. One change may run at a time."""

    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def manifest(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("manifest"), MANIFEST_SCHEMA)

    def valid(self) -> DataFrame:
        """One row per day: its latest version and state, and all ``parts``, oldest first.

        The parts are the last version that replaced the day and those that added to it since.
        """
        replaced = F.coalesce(F.max(F.when(~F.coalesce("adds", F.lit(False)), F.col("revision"))), F.lit(0))
        days = self.manifest().groupBy(DAY).agg(
            F.max(F.struct("revision", "version", "state")).alias("latest"),
            F.sort_array(F.collect_list(F.struct("revision", "version"))).alias("all"),
            replaced.alias("replaced"),
        )
        parts = F.filter("all", lambda part: part["revision"] >= F.col("replaced"))["version"]
        return days.select(DAY, "latest.version", "latest.state", parts.alias("parts"))

    def read(
        self, table: str, schema: T.StructType, days: Iterable[dt.date | None] | None = None, in_parts: bool = False
    ) -> DataFrame:
        """The valid rows of a table, of all days or some. A filter on the date opens only its files.

        ``in_parts`` tells that changes may add to the days of this table.
        """
        valid = self.valid()
        rows = (valid if days is None else on_days(valid, days)).collect()
        entries = [(row[DAY], part) for row in rows for part in (row["parts"] if in_parts else [row[VERSION]])]
        return self.read_versions(table, schema, entries)

    def read_versions(self, table: str, schema: T.StructType, entries: list[tuple[dt.date | None, str]]) -> DataFrame:
        """The rows of the given days in the given versions."""
        by_version: dict[str, list[dt.date | None]] = {}
        for day, version in entries:
            by_version.setdefault(version, []).append(day)
        if not by_version:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())])
        folders = [self.path(table, f"{VERSION}={version}") for version in by_version]
        rows = read_or_empty(self.spark, folders, stored, basePath=self.path(table))

        def chosen(version: str, days: list[dt.date | None]):
            known = [d for d in days if d is not None]
            day = F.col(DAY).isin(known) if known else F.lit(False)
            return (F.col(VERSION) == version) & (day | F.col(DAY).isNull() if None in days else day)

        cond = reduce(lambda a, b: a | b, [chosen(*item) for item in by_version.items()])
        return rows.where(cond).select(*schema.fieldNames())

    def new_version(self) -> str:
        return uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame, version: str, by_day: bool = False) -> None:
        """Write days of a table into the folder of a version that nothing names yet.

        Rows that come from files of one day each (``by_day``) need no shuffle to make few files.
        """
        rows = rows if by_day else balanced_for(rows, [DAY])
        rows.write.option("compression", "zstd").partitionBy(DAY).parquet(self.path(table, f"{VERSION}={version}"))

    def write_small(self, table: str, rows: DataFrame, version: str) -> None:
        """The same for a table of few rows a day: a folder per day would cost more than it saves."""
        rows.coalesce(1).write.parquet(self.path(table, f"{VERSION}={version}"))

    def publish(self, version: str, states: dict[dt.date | None, str], grown: Collection[dt.date | None] = ()) -> None:
        """Make ``version`` valid for the given days, with one new file in the manifest.

        It replaces their earlier versions, or adds to them on the ``grown`` days.
        """
        last = self.manifest().agg(F.max("revision")).first()[0] or 0
        rows = [(last + 1, day, version, state, day in grown) for day, state in states.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("manifest"))
