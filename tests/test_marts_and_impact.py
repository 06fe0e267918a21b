"""Marts, weather bands and the day-level impact analyses."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rainfare.functions import severity_band
from rainfare.operators import aggregates, cleaning, enrich, impact, marts, metrics
from tests.rows import D, golden_trips, golden_weather_dim, golden_zones


def golden_fact(spark):
    clean = metrics.trip_metrics(cleaning.clean_trips(golden_trips(spark)))
    return enrich.enrich_trips(
        clean, enrich.checked_zones(golden_zones(spark)), enrich.checked_weather(golden_weather_dim(spark))
    )


def test_golden_mart(spark):
    mart = marts.daily_weather_impact(aggregates.daily_aggregations(golden_fact(spark)))
    got = {(r.pickup_date, r.pickup_borough): (r.total_revenue, r.avg_precip, r.precipitation_severity) for r in mart.collect()}
    assert got == {
        (D(2023, 1, 1), "Alpha"): (29.0, 0.1, "LOW"),
        (D(2023, 1, 2), "Beta"): (0.0, 0.5, "MEDIUM"),
        (D(2023, 1, 3), None): (-5.0, 0.6, "HIGH"),
        (D(2023, 1, 4), "Alpha"): (12.0, None, "LOW"),
        (None, None): (9.0, None, "LOW"),
    }


def test_golden_vendors_and_hours(spark):
    fact = golden_fact(spark)
    vendors = {r.VendorID: (r.total_trips, r.total_revenue) for r in aggregates.vendor_performance(fact).collect()}
    assert vendors == {0: (2, 0.0), 1: (2, 29.0), 2: (3, 16.0)}
    hourly = aggregates.hourly_patterns(fact).collect()
    assert len(hourly) == 6
    assert {(r.pickup_hour, r.pickup_day_of_week): r.fare_stddev for r in hourly}[(9, 2)] == 0.0
    assert sum(r.fare_stddev is None for r in hourly) == 5


def test_mean_of_repeated_tenths_stays_on_the_bound(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "A", 0.1)] * 3, "d date, b string, p double")
    df = df.select(
        F.col("d").alias("pickup_date"), F.col("b").alias("pickup_borough"),
        F.lit(1.0).alias("trip_distance"), F.lit(1.0).alias("fare_amount"), F.lit(1.0).alias("total_amount"),
        F.lit(1.0).alias("trip_duration_minutes"), F.lit(1.0).alias("temp_max"), F.col("p").alias("precip"),
    )
    row = marts.daily_weather_impact(aggregates.daily_aggregations(df)).first()
    assert row.avg_precip == 0.1 and row.precipitation_severity == "LOW"


def test_band_bounds_are_strict(spark):
    df = spark.createDataFrame([(0.1,), (0.10001,), (0.5,), (0.50001,), (None,)], "p double")
    bands = [r.b for r in df.select(severity_band("p").alias("b")).collect()]
    assert bands == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW"]


def test_view_orders_dates_with_null_last(spark):
    daily = aggregates.daily_aggregations(golden_fact(spark))
    dates = [r.pickup_date for r in aggregates.vw_daily_revenue(daily).collect()]
    assert dates[-1] is None and dates[:-1] == sorted(dates[:-1])


def test_drilldown_levels_sum_to_total(spark):
    rows = aggregates.revenue_drilldown(golden_fact(spark)).collect()
    total = [r for r in rows if r.level == "total"][0]
    for level in ("borough", "day", "hour"):
        part = [r for r in rows if r.level == level]
        assert sum(r.trip_count for r in part) == total.trip_count
        assert math.isclose(sum(r.revenue for r in part), total.revenue)
    null_borough = [r for r in rows if r.level == "borough" and r.pickup_borough is None]
    assert null_borough and null_borough[0].trip_count == 2


def _days(spark, rows):
    return spark.createDataFrame(rows, "pickup_date date, day_revenue double, precip double, precipitation_severity string")


def test_impact_scores_and_loss(spark):
    days = _days(spark, [
        (D(2024, 1, 1), 100.0, 0.0, "LOW"), (D(2024, 1, 2), 300.0, 0.0, "LOW"),
        (D(2024, 1, 3), 100.0, 2.0, "HIGH"), (D(2024, 1, 4), 50.0, None, "LOW"),
    ])
    scores = {r.pickup_date: r.impact_score for r in impact.weather_impact_scores(days).collect()}
    assert scores == {D(2024, 1, 1): 0.5, D(2024, 1, 2): -0.5, D(2024, 1, 3): 0.5}
    loss = {r.precipitation_severity: (r.n_days, r.avg_day_revenue, r.share_lost) for r in impact.revenue_loss_by_severity(days).collect()}
    assert loss == {"LOW": (2, 200.0, 0.0), "HIGH": (1, 100.0, 0.5)}
    fall = impact.revenue_waterfall(days).orderBy("step").collect()
    assert [(r.step, r.precipitation_severity, r.n_days, r.revenue) for r in fall] == [
        (1, "LOW", 2, 400.0), (2, "MEDIUM", 0, 0.0), (3, "HIGH", 1, 100.0)]
    assert [r.loss for r in fall] == [0.0, 0.0, 100.0]
    assert [r.cumulative_loss for r in fall] == [0.0, 0.0, 100.0]


def test_no_dry_day_means_no_baseline(spark):
    days = _days(spark, [(D(2024, 1, 3), 100.0, 2.0, "HIGH")])
    assert impact.weather_impact_scores(days).first().impact_score is None
    fall = impact.revenue_waterfall(days).collect()
    assert all(r.loss is None and r.cumulative_loss is None for r in fall)


def test_trend_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 20, 40).round(1)
    y = (5000 - 80 * x + rng.normal(0, 300, 40)).round(2)
    days = _days(spark, [(D(2024, 1, 1 + i % 28), float(a), float(b), "LOW") for i, (b, a) in enumerate(zip(x, y))])
    r = impact.revenue_precip_trend(days).first()
    slope, intercept = np.polyfit(x, y, 1)
    corr = np.corrcoef(x, y)[0, 1]
    assert r.n == 40
    assert math.isclose(r.slope, slope, rel_tol=1e-9)
    assert math.isclose(r.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(r.correlation, corr, rel_tol=1e-9)
    assert math.isclose(r.r2, corr * corr, rel_tol=1e-9)


def test_trend_is_null_without_spread(spark):
    one = impact.revenue_precip_trend(_days(spark, [(D(2024, 1, 1), 10.0, 1.0, "HIGH")])).first()
    assert one.n == 1 and one.slope is None and one.correlation is None
    flat = impact.revenue_precip_trend(_days(spark, [(D(2024, 1, 1), 10.0, 1.0, "HIGH"), (D(2024, 1, 2), 20.0, 1.0, "HIGH")])).first()
    assert flat.slope is None and flat.intercept is None and flat.r2 is None
    level = impact.revenue_precip_trend(_days(spark, [(D(2024, 1, 1), 10.0, 1.0, "HIGH"), (D(2024, 1, 2), 10.0, 2.0, "HIGH")])).first()
    assert level.slope == 0.0 and level.intercept == 10.0 and level.correlation is None


def test_quadrants(spark):
    days = _days(spark, [(D(2024, 1, 1), 100.0, 0.0, "LOW"), (D(2024, 1, 2), 300.0, 4.0, "HIGH"), (D(2024, 1, 3), 200.0, 2.0, "HIGH")])
    q = {r.pickup_date: r.quadrant for r in impact.revenue_precip_quadrants(days).collect()}
    assert q == {D(2024, 1, 1): "dry_low", D(2024, 1, 2): "wet_high", D(2024, 1, 3): "dry_low"}


def test_sensitivity_and_matrix(spark):
    mart = spark.createDataFrame(
        [(D(2024, 1, 1), "A", 100.0, 0.0, "LOW"), (D(2024, 1, 2), "A", 50.0, 1.0, "HIGH"), (D(2024, 1, 3), "B", 10.0, 0.2, "MEDIUM")],
        "pickup_date date, pickup_borough string, total_revenue double, avg_precip double, precipitation_severity string",
    )
    s = {r.pickup_borough: (r.low_avg, r.medium_avg, r.high_avg, r.drop_low_to_high) for r in impact.borough_sensitivity(mart).collect()}
    assert s == {"A": (100.0, None, 50.0, 0.5), "B": (None, 10.0, None, None)}
    hourly = spark.createDataFrame([(8, 1, 10.0), (8, 7, 12.0), (9, 2, 5.0)], "pickup_hour int, pickup_day_of_week int, avg_fare double")
    m = {r.pickup_hour: r for r in marts.hourly_fare_matrix(hourly).collect()}
    assert (m[8].d1, m[8].d2, m[8].d7) == (10.0, None, 12.0) and m[9].d2 == 5.0


def test_mart_slice_excludes_nulls_in_filtered_columns(spark):
    mart = marts.daily_weather_impact(aggregates.daily_aggregations(golden_fact(spark)))
    rows = marts.mart_slice(mart, ["Alpha", "Beta"], "2023-01-01", "2023-01-04", 0.1).collect()
    assert {(r.pickup_date, r.pickup_borough) for r in rows} == {(D(2023, 1, 1), "Alpha"), (D(2023, 1, 2), "Beta")}
    everything = marts.mart_slice(mart).count()
    assert everything == mart.count()
