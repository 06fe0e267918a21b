"""Publishing the weather-impact mart only after it has passed its tests.

A candidate is written to a folder of its own and tested there. The published name is a catalog
view over one such folder; replacing the view is a single catalog change, so readers see either
the earlier mart or the new one. A candidate that fails a test, or a run that stops, leaves the
view and the files behind it as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions import exact_sum
from rainfare.operators.aggregates import MONEY_SCALE
from rainfare.plans import sinks

SEVERITIES = ["HIGH", "MEDIUM", "LOW"]
# Largest difference between the revenue of the mart and of the trips, in dollars.
TOLERANCE = 0.01


def mart_tests(mart: DataFrame, fact: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Failures of each test of the mart: test, n_failures and passed."""
    revenue, severity = F.col("total_revenue"), F.col("precipitation_severity")
    accepted = F.coalesce(severity.isin(SEVERITIES), F.lit(False))
    # Grouped by key first, so repeated keys are counted in the same pass as the other failures.
    keys = mart.groupBy("pickup_date", "pickup_borough").agg(
        F.count("*").alias("rows"),
        F.count_if(revenue.isNull()).alias("revenue_not_null"),
        F.count_if(~F.isnan(revenue) & (revenue > 0)).alias("positive"),
        F.count_if(~accepted).alias("severity_accepted"),
    )
    failures = keys.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("revenue_not_null", "severity_accepted")],
        F.coalesce(F.sum(F.expr("rows - revenue_not_null - positive")), F.lit(0)).alias("revenue_positive"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("day_borough_unique"),
    )
    shown = mart.agg(F.coalesce(exact_sum(revenue, MONEY_SCALE), F.lit(0.0)).alias("shown"))
    earned = fact.agg(F.coalesce(exact_sum("total_amount", MONEY_SCALE), F.lit(0.0)).alias("earned"))
    # A sum that is not a number equals nothing, so it fails too.
    near = F.abs(shown.scalar() - earned.scalar()) <= tolerance
    wide = failures.withColumn("revenue_matches_trips", F.when(near, 0).otherwise(1).cast("long"))
    names = ["revenue_not_null", "revenue_positive", "severity_accepted", "day_borough_unique", "revenue_matches_trips"]
    results = F.array(*[F.struct(F.lit(name).alias("test"), F.col(name).alias("n_failures")) for name in names])
    tests = wide.select(F.explode(results).alias("result")).select("result.*")
    return tests.withColumn("passed", F.col("n_failures") == 0)


def publish_if_sound(
    spark: SparkSession, mart: DataFrame, fact: DataFrame, database: str, name: str, folder: str
) -> DataFrame:
    """Write ``mart`` aside, test it, and point the view ``database.name`` to it if all tests pass.

    Returns the test results, which are the same whether the mart was published or not.
    """
    candidate = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    mart.write.parquet(candidate)
    written = spark.read.schema(mart.schema).parquet(candidate)
    results = mart_tests(written, fact).collect()
    if all(row["passed"] for row in results):
        sinks.ensure_database(spark, database, f"{folder.rstrip('/')}/warehouse")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{candidate}`")
    return spark.createDataFrame(results, "test string, n_failures bigint, passed boolean")
