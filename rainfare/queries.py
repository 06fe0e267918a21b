"""Named queries over a folder of source tables.

Each function takes a Spark session and a folder holding ``trips.parquet``,
``zones.parquet`` and ``weather_docs.parquet`` and returns a DataFrame. Most
are lazy; the ones that publish tables, views or exports run their writes
first and return what they read back. Published objects go under a fresh run
folder inside the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for durable intermediate data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators import aggregates, cleaning, distances, effects, fleet, impact, marts, outages, quality, reports
from rainfare.operators import forecast as forecasting
from rainfare.operators import weather as weather_ops
from rainfare.plans.frames import TripFrames
from rainfare.plans.job import TripWeatherJob, counts_frame
from rainfare.plans.publication import publish_if_sound
from rainfare.plans.workspace import new_run
from rainfare.sources.extract import extracted_counts
from rainfare.sources.folder import TripSources
from rainfare.sources.readers import read_trip_reports


def frames(spark: SparkSession, source_dir: str) -> TripFrames:
    """The derived stages of the job over the inputs in ``source_dir``."""
    return TripFrames(TripSources.from_folder(spark, source_dir))


# Reading and flattening


def read_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records read with the declared 19-column schema, every row kept."""
    return frames(spark, source_dir).trips


def weather_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per weather response and array position."""
    return frames(spark, source_dir).weather_days


def weather_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """One weather row per date, the latest fetched response winning."""
    return frames(spark, source_dir).weather_dim


# Cleaning and enrichment


def dedupe_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trip records with the number of times each was reported."""
    return cleaning.dedupe_trips(frames(spark, source_dir).trips)


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat-free trips with defaults filled and positive distance and fare."""
    return frames(spark, source_dir).clean_trips


def trip_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trips with duration, calendar parts, speed and fare per mile."""
    return frames(spark, source_dir).trip_metrics


def processed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip-level fact, lazily: metrics plus pickup borough and the day's weather."""
    return frames(spark, source_dir).trips_processed


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, repeats removed, invalid rows removed and the valid share."""
    return cleaning.cleaning_summary(frames(spark, source_dir).trips)


# Aggregates and marts (lazy forms)


def borough_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, averages and revenue per pickup borough."""
    return aggregates.borough_summary(frames(spark, source_dir).trips_processed)


def zone_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone and date."""
    return aggregates.zone_daily_revenue(frames(spark, source_dir).trips_processed)


def revenue_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue at total, borough, day and hour level."""
    return aggregates.revenue_drilldown(frames(spark, source_dir).trips_processed)


def aggregate_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and trip counts of the three aggregates built from one fact."""
    return aggregates.aggregate_bundle(frames(spark, source_dir).trips_processed)


def fare_quantiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate fare median and 90th percentile and median duration per borough."""
    return aggregates.fare_quantiles_by_borough(frames(spark, source_dir).trips_processed)


def hourly_fare_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fare by pickup hour (rows) and weekday (columns d1-d7)."""
    fact = frames(spark, source_dir).trips_processed
    return marts.hourly_fare_matrix(aggregates.hourly_patterns(fact))


def mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather-impact mart, lazily, straight from the processed fact."""
    return frames(spark, source_dir).mart()


def pricing_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily borough revenue with bands at 5.0 and 1.0 and a 15% pricing opportunity."""
    return marts.pricing_opportunity(frames(spark, source_dir).daily_aggregations())


def monthly_pricing_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pricing opportunity per month and band."""
    return marts.monthly_pricing_opportunity(pricing_opportunity(spark, source_dir))


def mart_slice(
    spark: SparkSession,
    source_dir: str,
    boroughs: tuple[str, ...] = (),
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 3, 31),
    min_precip: float = 0.5,
) -> DataFrame:
    """Mart rows for some boroughs (all by default), a date range and a precipitation floor."""
    return marts.mart_slice(mart(spark, source_dir), boroughs, start, end, min_precip)


def nonpositive_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows whose revenue is NULL or not above zero."""
    return marts.nonpositive_values(mart(spark, source_dir))


# Weather-impact analyses


def day_revenue_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per pickup date over all boroughs, with precipitation and band."""
    return impact.day_revenue_weather(mart(spark, source_dir))


def _days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day table, checkpointed once: one row per date, read by several subqueries."""
    return day_revenue_weather(spark, source_dir).checkpoint()


def weather_impact_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day impact score: shortfall of revenue against the typical dry day."""
    return impact.weather_impact_scores(_days(spark, source_dir))


def revenue_loss_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days, mean day revenue and share lost per precipitation band."""
    return impact.revenue_loss_by_severity(_days(spark, source_dir))


def revenue_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss per band against the dry-day baseline and its running total."""
    return impact.revenue_waterfall(_days(spark, source_dir))


def borough_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borough by band mean daily revenue and the drop from dry to heavy days."""
    return impact.borough_sensitivity(mart(spark, source_dir))


def revenue_precip_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation and least-squares trend of day revenue against precipitation."""
    return impact.revenue_precip_trend(_days(spark, source_dir))


def revenue_precip_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day placed as wetter or drier and richer or poorer than the mean day."""
    return impact.revenue_precip_quadrants(_days(spark, source_dir))


def hourly_weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per hour on heavy-precipitation days against dry days."""
    return impact.hourly_weather_impact(frames(spark, source_dir).trips_processed)


def out_of_period_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup date outside the span the weather covers."""
    f = frames(spark, source_dir)
    return impact.out_of_period_trips(f.trips_processed, f.weather_dim)


def trip_weather_impact_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-trip weather impact score against dry-day trips of the same hour and weekday."""
    return impact.trip_weather_impact_score(frames(spark, source_dir).trips_processed)


def zone_weather_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone: mean daily revenue by precipitation band and the dry-to-heavy drop."""
    return impact.zone_weather_sensitivity(frames(spark, source_dir).trips_processed)


def demand_by_band_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup hour and precipitation band, also per band day."""
    return impact.demand_by_band_hour(frames(spark, source_dir).trips_processed)


def vendor_weather_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's share of revenue on dry against heavy-precipitation days."""
    return impact.vendor_weather_share(frames(spark, source_dir).trips_processed)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """March daily borough revenue forecast from January and February."""
    return forecasting.revenue_forecast(frames(spark, source_dir).daily_aggregations())


# Data-quality reports


def trip_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count and rate of every trip column against a 1% limit."""
    return quality.null_rates(frames(spark, source_dir).trips)


def trip_outlier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-sigma bounds and outlier counts of the main trip measures."""
    return quality.outlier_summary(frames(spark, source_dir).trips_processed)


def outlier_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed trips with a measure outside its three-sigma bounds."""
    return quality.outlier_rows(frames(spark, source_dir).trips_processed)


def trip_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations and valid share of each business rule over distinct records."""
    return quality.rule_checks(cleaning.distinct_trips(frames(spark, source_dir).trips))


def trip_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each declared trip column: present, its stored type and unconvertible values."""
    f = frames(spark, source_dir)
    return quality.schema_check(spark.read.parquet(f.sources.trips_path))


def trips_missing_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records lacking a value the job needs, with the missing names."""
    return quality.missing_required(frames(spark, source_dir).trips)


def unexpected_code_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded trip values outside their accepted sets, with counts."""
    return quality.unexpected_values(frames(spark, source_dir).trips)


def orphan_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone ids used by trips but missing from the zone lookup."""
    f = frames(spark, source_dir)
    return quality.orphan_keys(f.trips, f.zones)


def zone_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated ids and unusable borough values of the zone lookup."""
    return quality.zone_key_check(frames(spark, source_dir).zones)


def weather_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each trip day, whether usable weather exists and how many responses cover it."""
    f = frames(spark, source_dir)
    return quality.weather_coverage(f.clean_trips, f.weather_dim, f.weather_days)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts at each stage of the batch job."""
    return quality.stage_row_counts(frames(spark, source_dir))


def flatten_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather responses flattened with raw date text, as the snapshot stores them."""
    docs = frames(spark, source_dir).sources.weather_docs
    return weather_ops.weather_days(docs, parse_dates=False).select(
        "date", "temp_max", "temp_min", "precip"
    )


# Published tables, views and exports. Each call runs in a fresh folder and
# database under the session's shared checkpoint folder.


def job(spark: SparkSession, source_dir: str, label: str) -> TripWeatherJob:
    """A batch job over the inputs in ``source_dir`` with its own output folder."""
    root, database = new_run(spark, label)
    return TripWeatherJob(TripSources.from_folder(spark, source_dir), root, database)


def trips_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip fact, written as a published table and read back."""
    run = job(spark, source_dir, "trips_processed")
    run.publish_processed()
    return run.processed()


def _published_aggregate(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    run = job(spark, source_dir, name)
    run.publish_aggregates([name], export=False, from_sources=True)
    return run.table(name)


def daily_aggregations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue, averages and weather per pickup day and borough, as a published table."""
    return _published_aggregate(spark, source_dir, "daily_aggregations")


def hourly_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip count and fare level per pickup hour and weekday, as a published table."""
    return _published_aggregate(spark, source_dir, "hourly_patterns")


def vendor_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, averages and revenue per vendor, as a published table."""
    return _published_aggregate(spark, source_dir, "vendor_performance")


def _published_view(spark: SparkSession, source_dir: str, view: str, table: str) -> DataFrame:
    run = job(spark, source_dir, view)
    run.publish_aggregates([table], export=False, from_sources=True)
    run.create_views([view])
    return run.table(view)


def vw_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view of revenue per day and borough, in date order."""
    return _published_view(spark, source_dir, "vw_daily_revenue", "daily_aggregations")


def vw_vendor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view of trips and revenue per vendor."""
    return _published_view(spark, source_dir, "vw_vendor_summary", "vendor_performance")


def daily_weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship mart, materialized from the published daily aggregates and exported."""
    run = job(spark, source_dir, "daily_weather_impact")
    run.publish_aggregates(["daily_aggregations"], export=False, from_sources=True)
    run.publish_mart()
    return run.table("daily_weather_impact")


def publish_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three aggregates and two views; rows per loaded table."""
    run = job(spark, source_dir, "publish_aggregates")
    run.publish_processed()
    counts = run.publish_aggregates()
    run.create_views()
    return counts_frame(spark, counts)


def trip_weather_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole batch job; rows of each published table and view, read back."""
    return counts_frame(spark, job(spark, source_dir, "trip_weather_etl").run())


def list_published_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and kinds of the objects the batch job publishes in its database."""
    run = job(spark, source_dir, "list_published_tables")
    run.run()
    return run.list_published()


def export_published_table(
    spark: SparkSession, source_dir: str, name: str = "daily_weather_impact"
) -> DataFrame:
    """Run the job, export one published object to Parquet, and read the copy back."""
    run = job(spark, source_dir, "export_published_table")
    run.run()
    return run.export(name)


def snapshot_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite a Parquet copy of each source; rows per copy, read back."""
    counts = job(spark, source_dir, "snapshot_raw_sources").snapshot_raw_sources()
    return counts_frame(spark, counts, key="source")


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's column and row count as read, weather flattened."""
    f = frames(spark, source_dir)
    flat = flatten_weather(spark, source_dir)
    return extracted_counts({"trips": f.trips, "zones": f.zones, "weather": flat})


def quarantine_invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trip records that cleaning rejects, with reasons, from their own table."""
    run = job(spark, source_dir, "quarantine_invalid_trips")
    run.publish_quarantine()
    return run.table("quarantined_trips")


# Fleet, speed and revenue effects. Those that read the trips several times read a stored fact.


def peak_trips_underway(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most trips under way at one moment of each date, with its precipitation."""
    f = frames(spark, source_dir)
    return fleet.peak_trips_underway(f.trips_processed, f.weather_dim)


def fleet_balance_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and arrivals per zone and hour on heavy-precipitation and dry days."""
    fact = trips_processed(spark, source_dir)
    days = impact.day_revenue_weather(marts.daily_weather_impact(aggregates.daily_aggregations(fact)))
    return fleet.fleet_balance(fact, days)


def route_slowdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much slower each route is driven on heavy-precipitation days than on dry days."""
    return fleet.route_slowdown(frames(spark, source_dir).trips_processed)


def revenue_weather_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per borough by precipitation, temperature and weekend, each on its own."""
    return effects.revenue_weather_effects(frames(spark, source_dir).daily_aggregations())


def suspected_repeat_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides that several cleaned records describe, with the revenue counted too much."""
    return reports.suspected_repeat_trips(frames(spark, source_dir).clean_trips)


def implausible_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard-fare trips whose distance contradicts their fare and duration."""
    return distances.implausible_distances(frames(spark, source_dir).trips_processed)


def late_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date: reports after its first publication, and the revenue they changed."""
    return reports.late_record_report(read_trip_reports(spark, f"{source_dir.rstrip('/')}/trip_reports.parquet"))


def gated_mart_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the weather-impact mart, test it, and publish it if every test passes."""
    run = job(spark, source_dir, "gated_mart_publish")
    run.publish_processed()
    fact = run.processed()
    mart = marts.daily_weather_impact(aggregates.daily_aggregations(fact))
    return publish_if_sound(spark, mart, fact, run.database, "daily_weather_impact", run.path("marts"))


def feed_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches without any trip from a vendor although at least ten are usual then."""
    f = frames(spark, source_dir)
    return outages.feed_outages(f.trips_processed, f.weather_dim)


def revenue_loss_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each borough's revenue loss on heavy-precipitation days and its p-value."""
    return effects.revenue_loss_significance(mart(spark, source_dir))
