"""Stretches without any trip from a vendor although many are usual then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions import hour_start
from rainfare.operators.metrics import PICKUP

# A gap is reported from this many usual trips on.
LEAST_EXPECTED = 10.0


def feed_outages(fact: DataFrame, weather_dim: DataFrame, least: float = LEAST_EXPECTED) -> DataFrame:
    """Gaps between a vendor's successive pickups in which at least ``least`` trips are usual.

    The period runs over all dates of ``weather_dim``; its start and end count as stamps. The usual
    number in an hour is the vendor's mean over all such hours of the week. Gaps are found within
    each hour, and between hours from their first and last stamps, so that a vendor with most of
    the trips is never ordered in one task.
    """
    first, last = weather_dim.agg(F.min("date"), F.max("date")).first()
    start, end = F.lit(first).cast("timestamp_ntz"), F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    inside = (F.col("at") >= start) & (F.col("at") < end)
    stamps = (
        fact.select("VendorID", F.col(PICKUP).alias("at")).where(inside)
        .groupBy("VendorID", "at").agg(F.count("*").alias("n"))
        .withColumn("hour", hour_start("at"))
        .checkpoint()
    )
    per_hour = stamps.groupBy("VendorID", "hour").agg(F.sum("n").alias("n"), F.min("at").alias("low"), F.max("at").alias("high"))
    hours = F.explode(F.sequence(start, end - F.expr("interval 1 hour"), F.expr("interval 1 hour"))).alias("hour")
    vendors = per_hour.select("VendorID").distinct()
    week = [F.dayofweek("hour"), F.hour("hour")]
    # One row per vendor and hour of the period: its usual trips, and those of all hours before.
    grid = vendors.select("VendorID", hours).join(per_hour, ["VendorID", "hour"], "left")
    usual = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("VendorID", *week)) / F.count("*").over(
        Window.partitionBy("VendorID", *week)
    )
    grid = grid.withColumn("usual", usual)
    in_order = Window.partitionBy("VendorID").orderBy("hour")
    before = F.sum("usual").over(in_order) - F.col("usual")
    earlier = F.last("high", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    grid = grid.select("*", before.alias("before"), earlier.alias("earlier")).checkpoint()

    within = stamps.select("VendorID", F.col("at").alias("a"), F.lead("at").over(Window.partitionBy("VendorID", "hour").orderBy("at")).alias("b"))
    between = grid.where("low is not null").select("VendorID", F.coalesce("earlier", start).alias("a"), F.col("low").alias("b"))
    closing = per_hour.groupBy("VendorID").agg(F.max("high").alias("a")).withColumn("b", end)
    gaps = within.where("b is not null").union(between).union(closing)

    share = {
        at: (F.minute(at) * 60 + F.date_format(at, "ss.SSSSSS").cast("double")) / 3600 for at in ("a", "b")
    }
    # Usual trips from the start of the period up to both ends of a gap, a part of an hour by its
    # share. The end of the period lies in no hour of it: it is the end of the last one.
    for at in ("a", "b"):
        moment = F.when(F.col(at) == end, end - F.expr("interval 1 hour")).otherwise(hour_start(at))
        gaps = gaps.withColumn(f"hour_{at}", moment).join(
            grid.select("VendorID", *[F.col(name).alias(f"{name}_{at}") for name in ("hour", "usual", "before")]),
            ["VendorID", f"hour_{at}"],
        )
        part = F.when(F.col(at) == end, F.lit(1.0)).otherwise(share[at])
        gaps = gaps.withColumn(f"upto_{at}", F.col(f"before_{at}") + F.col(f"usual_{at}") * part)
    expected = F.col("upto_b") - F.col("upto_a")
    found = gaps.select("VendorID", F.col("a").alias("gap_start"), F.col("b").alias("gap_end"), expected.alias("expected_trips"))
    return found.where((F.col("expected_trips") >= least) & (F.col("gap_end") > F.col("gap_start")))
