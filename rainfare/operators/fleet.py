"""Where vehicles are and how fast they move: trips under way, zone balance, route speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions import hour_start, severity_band
from rainfare.operators.metrics import DROPOFF, PICKUP

# Trips that last this many hours or more are taken for clock faults.
MAX_TRIP_HOURS = 24


def peak_trips_underway(fact: DataFrame, weather_dim: DataFrame, max_hours: int = MAX_TRIP_HOURS) -> DataFrame:
    """The most trips under way at one moment of each date, and the earliest such moment.

    A trip counts from its pickup stamp up to, but not at, its dropoff stamp. One that passes
    midnight starts anew on each later date. Starts and ends are added up per moment, then per
    minute; the running sum of the few minutes of a date gives each minute's opening number, so
    that a busy date is worked on minute by minute and never gathered in one task.
    """
    trips = fact.select(F.col(PICKUP).alias("start"), F.col(DROPOFF).alias("stop"))
    trips = trips.where((F.col("stop") > F.col("start")) & (F.col("stop") < F.col("start") + F.expr(f"interval '{max_hours}' hour")))
    dates = F.explode(F.sequence(F.to_date("start"), F.to_date("stop")))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    parts = (
        trips.withColumn("trip_date", dates)
        .where(F.col("stop") > midnight)
        .withColumn("start", F.greatest("start", midnight))
    )
    ends_today = F.to_date("stop") == F.col("trip_date")
    changes = F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
        F.when(ends_today, F.struct(F.col("stop").alias("moment"), F.lit(-1).alias("change"))),
    )
    moments = (
        parts.select("trip_date", F.explode(changes).alias("event"))
        .where("event is not null")
        .groupBy("trip_date", F.col("event.moment").alias("moment"))
        .agg(F.sum("event.change").alias("change"))
        .withColumn("minute", hour_start("moment", with_minute=True))
        .checkpoint()
    )
    earlier = Window.partitionBy("trip_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("trip_date", "minute").agg(F.sum("change").alias("change"))
    opening = minutes.select("trip_date", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening"))
    so_far = F.sum("change").over(Window.partitionBy("trip_date", "minute").orderBy("moment"))
    running = moments.withColumn("so_far", so_far).join(opening, ["trip_date", "minute"])
    peak = F.min(F.struct((-F.col("opening") - F.col("so_far")).alias("n"), "moment")).alias("peak")
    days = running.groupBy("trip_date").agg(peak)
    weather = weather_dim.select(F.col("date").alias("trip_date"), "precip")
    return days.join(weather, "trip_date", "left").select(
        "trip_date", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.moment").alias("peak_at"), "precip"
    )


def fleet_balance(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and hour on heavy-precipitation and on dry days.

    ``days`` has one row per date with its precipitation and severity; dates with unknown
    precipitation are neither wet nor dry. The net figures are per day of the kind, all of its
    days counted, and NULL if there are none.
    """
    kinds = days.where(F.col("precip").isNotNull() & F.col("precipitation_severity").isin("HIGH", "LOW"))
    kinds = kinds.select(F.col("pickup_date").alias("date"), (F.col("precipitation_severity") == "HIGH").alias("wet"))
    kinds = kinds.checkpoint()
    visits = F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.col(PICKUP).alias("at"), F.lit(False).alias("arrival")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.col(DROPOFF).alias("at"), F.lit(True).alias("arrival")),
    )
    # Counted per date first: that table is small, whatever the number of trips.
    hourly = (
        fact.select(F.explode(visits).alias("visit")).select("visit.*")
        .where("location_id is not null and at is not null")
        .groupBy("location_id", F.hour("at").alias("hour_of_day"), F.to_date("at").alias("date"))
        .agg(F.count_if("arrival").alias("arrivals"), F.count_if(~F.col("arrival")).alias("departures"))
    )
    totals = hourly.join(F.broadcast(kinds), "date").groupBy("location_id", "hour_of_day").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("wet") == wet, F.col(column))), F.lit(0)).alias(f"{name}_{column}")
            for name, wet in (("wet", True), ("dry", False))
            for column in ("departures", "arrivals")
        ]
    )
    n_days = kinds.agg(F.count_if("wet").alias("wet"), F.count_if(~F.col("wet")).alias("dry")).first()

    def per_day(name: str):
        net = F.col(f"{name}_arrivals") - F.col(f"{name}_departures")
        return F.try_divide(net.cast("double"), F.lit(n_days[name])).alias(f"{name}_net_per_day")

    return totals.select("*", per_day("wet"), per_day("dry"))


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Row count ``n`` and exact ``median`` of a positive column per group.

    Values are first counted in cells of about half a percent's width. Only the one or two cells
    that hold a group's middle are sorted, so that a group with most of the rows is never
    gathered in one task. ``rows`` is read twice and should be stored.
    """
    celled = rows.select(*keys, F.col(value).alias("value"), F.floor(F.log(value) * 200).alias("cell"))
    cells = celled.groupBy(*keys, "cell").agg(F.count("*").alias("size"))
    whole = Window.partitionBy(*keys)
    ranked = cells.select(
        "*",
        F.sum("size").over(whole).alias("n"),
        (F.sum("size").over(whole.orderBy("cell")) - F.col("size")).alias("before"),
    )
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = ranked.where((F.col("before") < high) & (F.col("before") + F.col("size") >= low))
    counted = celled.groupBy(*keys, "cell", "value").agg(F.count("*").alias("copies"))
    found = counted.join(middle.drop("size"), [*keys, "cell"])
    upto = F.col("before") + F.sum("copies").over(Window.partitionBy(*keys, "cell").orderBy("value"))
    found = found.withColumn("upto", upto)
    # The lower and the upper middle row may lie in different cells.
    lower = F.min(F.when(F.col("upto") >= low, F.col("value")))
    upper = F.min(F.when(F.col("upto") >= high, F.col("value")))
    return found.groupBy(*keys).agg(F.max("n").alias("n"), ((lower + upper) / 2).alias("median"))


def route_slowdown(fact: DataFrame) -> DataFrame:
    """Median speed of each route on heavy-precipitation and dry days, and the share lost."""
    band = severity_band("precip")
    usable = F.col("PULocationID").isNotNull() & F.col("precip").isNotNull() & (F.col("avg_speed_mph") > 0)
    trips = (
        fact.where(usable & band.isin("HIGH", "LOW"))
        .select("PULocationID", "DOLocationID", (band == "HIGH").alias("wet"), "avg_speed_mph")
        .checkpoint()
    )
    medians = exact_medians(trips, ["PULocationID", "DOLocationID", "wet"], "avg_speed_mph")
    routes = medians.groupBy("PULocationID", "DOLocationID").agg(
        F.max(F.when(F.col("wet"), F.col("n"))).alias("wet_trips"),
        F.max(F.when(~F.col("wet"), F.col("n"))).alias("dry_trips"),
        F.max(F.when(F.col("wet"), F.col("median"))).alias("wet_speed"),
        F.max(F.when(~F.col("wet"), F.col("median"))).alias("dry_speed"),
    )
    both = routes.where("wet_trips is not null and dry_trips is not null")
    return both.withColumn("slowdown", 1 - F.col("wet_speed") / F.col("dry_speed"))
