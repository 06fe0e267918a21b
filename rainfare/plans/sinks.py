"""Sinks: Parquet folders, catalog tables, views and exports.

Every write replaces its target (Spark's ``overwrite`` mode), so running a
step twice leaves one copy of its rows, never an appended second one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def balanced_for(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without this, every task writes a file for every partition value it
    holds. The rebalance hint lets adaptive execution gather each value into
    few tasks, split values that are too large (a busy day) and merge small
    ones, so files stay few and evenly sized.
    """
    return df.hint("rebalance", *partition_by)


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet folder, replacing whatever the folder held."""
    if partition_by:
        df = balanced_for(df, partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the job's own database, storing managed data under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
) -> int:
    """Replace catalog table ``name`` with ``df`` stored at ``path``; return its rows.

    The table is external: dropping or replacing it in the catalog never
    depends on a leftover managed folder. The count is read back from the
    published table.
    """
    if partition_by:
        df = balanced_for(df, partition_by)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name).count()


def export_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Copy a published table or view to a Parquet folder and return the copy.

    The folder is replaced, never appended to; missing parents are created.
    """
    overwrite_parquet(spark.table(name), folder)
    return spark.read.parquet(folder)


def daily_revenue_view_sql(database: str) -> str:
    """SQL of the view of revenue per date and borough, in date order."""
    return f"""
        CREATE OR REPLACE VIEW `{database}`.vw_daily_revenue AS
        SELECT pickup_date, pickup_borough,
               SUM(daily_revenue) AS total_revenue
        FROM `{database}`.daily_aggregations
        GROUP BY pickup_date, pickup_borough
        ORDER BY pickup_date ASC NULLS LAST"""


def vendor_summary_view_sql(database: str) -> str:
    """SQL of the view of trips and revenue per vendor."""
    return f"""
        CREATE OR REPLACE VIEW `{database}`.vw_vendor_summary AS
        SELECT VendorID, total_trips, total_revenue
        FROM `{database}`.vendor_performance"""


VIEW_SQL = {"vw_daily_revenue": daily_revenue_view_sql, "vw_vendor_summary": vendor_summary_view_sql}


def create_views(spark: SparkSession, database: str, names: Iterable[str] = tuple(VIEW_SQL)) -> list[str]:
    """Create or replace the summary views (both by default); return their names."""
    for name in names:
        spark.sql(VIEW_SQL[name](database))
    return list(names)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Every table and view in ``database``: name (lower case) and kind."""
    entries = [
        (t.name.lower(), "view" if t.tableType == "VIEW" else "table")
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    ]
    return spark.createDataFrame(entries, "name string, kind string")
