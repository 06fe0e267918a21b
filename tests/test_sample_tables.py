"""Properties of queries over the sample tables that have no reference SQL."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from rainfare import queries
from rainfare.operators import forecast


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_borough_means(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    daily = queries.frames(spark, folder).daily_aggregations()
    rows = forecast.forecast_features(daily)
    predicted = queries.revenue_forecast(spark, folder)
    march = rows.where(F.col("pickup_date") >= F.lit(forecast.FORECAST_START))
    assert predicted.count() == march.count()
    assert predicted.where(F.col("predicted_revenue").isNull()).count() == 0
    train = rows.where(F.col("pickup_date") < F.lit(forecast.FORECAST_START))
    means = {r.pickup_borough: r.m for r in train.groupBy("pickup_borough").agg(F.avg("revenue").alias("m")).collect()}
    overall = train.agg(F.avg("revenue")).first()[0]
    truth = {(r.pickup_date, r.pickup_borough): r.revenue for r in march.collect()}
    model_mae = sum(abs(truth[(r.pickup_date, r.pickup_borough)] - r.predicted_revenue) for r in predicted.collect()) / len(truth)
    base_mae = sum(abs(v - means.get(b, overall)) for (d, b), v in truth.items()) / len(truth)
    assert model_mae <= base_mae


def test_quantiles_within_rank_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fact = queries.processed_trips(spark, folder)
    fares = {}
    for r in fact.select("pickup_borough", "fare_amount").collect():
        fares.setdefault(r.pickup_borough, []).append(r.fare_amount)
    for r in queries.fare_quantiles_by_borough(spark, folder).collect():
        values = sorted(fares[r.pickup_borough])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} does not occur"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_stage_counts_are_consistent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    stages = {r.stage: r.n_rows for r in queries.stage_row_counts(spark, folder).collect()}
    summary = queries.cleaning_summary(spark, folder).first()
    assert stages["raw_trips"] == summary.raw_rows
    assert stages["distinct_trips"] == summary.raw_rows - summary.duplicate_rows
    assert stages["clean_trips"] == stages["processed_trips"] == summary.clean_rows
    bundle = {r.table_name: r.n_trips for r in queries.aggregate_bundle(spark, folder).collect()}
    assert set(bundle.values()) == {stages["processed_trips"]}


def test_trip_scores_cover_every_processed_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = queries.trip_weather_impact_score(spark, folder)
    assert scores.count() == queries.processed_trips(spark, folder).count()
    dry = scores.where(F.col("precipitation_severity") == "LOW").agg(
        F.avg("weather_impact_score")
    ).first()[0]
    assert abs(dry) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from rainfare.operators import aggregates, cleaning, enrich, metrics, weather
    from rainfare.sources import read_trips, read_weather_docs, read_zones

    folder = os.path.join(data_root, "sf0.01")
    trips = read_trips(spark, os.path.join(folder, "trips.parquet"))
    zones = enrich.checked_zones(read_zones(spark, os.path.join(folder, "zones.parquet")))
    docs = read_weather_docs(spark, os.path.join(folder, "weather_docs.parquet"), fmt="parquet")
    dim = enrich.checked_weather(weather.weather_dim(weather.weather_days(docs)))
    results = []
    for layout in (trips.coalesce(1), trips.repartition(7), trips.repartition(13, "PULocationID")):
        fact = enrich.enrich_trips(metrics.trip_metrics(cleaning.clean_trips(layout)), zones, dim)
        rows = [
            sorted(map(tuple, agg.collect()), key=str)
            for agg in aggregates.aggregate_trips(fact).values()
        ]
        results.append(rows)
    assert results[0] == results[1] == results[2]
