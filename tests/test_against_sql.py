"""Queries against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from rainfare import queries, queries_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (queries.weather_days, queries_sql.WEATHER_DAYS_SQL),
    (queries.weather_dim, queries_sql.WEATHER_DIM_SQL),
    (queries.dedupe_trips, queries_sql.DEDUPE_TRIPS_SQL),
    (queries.clean_trips, queries_sql.CLEAN_TRIPS_SQL),
    (queries.trip_metrics, queries_sql.TRIP_METRICS_SQL),
    (queries.processed_trips, queries_sql.TRIPS_PROCESSED_SQL),
    (queries.borough_summary, queries_sql.BOROUGH_SUMMARY_SQL),
    (queries.zone_daily_revenue, queries_sql.ZONE_DAILY_REVENUE_SQL),
    (queries.revenue_drilldown, queries_sql.REVENUE_DRILLDOWN_SQL),
    (queries.aggregate_bundle, queries_sql.AGGREGATE_BUNDLE_SQL),
    (queries.mart, queries_sql.DAILY_WEATHER_IMPACT_SQL),
    (queries.pricing_opportunity, queries_sql.PRICING_OPPORTUNITY_SQL),
    (queries.monthly_pricing_opportunity, queries_sql.MONTHLY_PRICING_OPPORTUNITY_SQL),
    (queries.mart_slice, queries_sql.MART_SLICE_SQL),
    (queries.hourly_fare_matrix, queries_sql.HOURLY_FARE_MATRIX_SQL),
    (queries.nonpositive_values, queries_sql.NONPOSITIVE_VALUES_SQL),
    (queries.day_revenue_weather, queries_sql.DAY_REVENUE_WEATHER_SQL),
    (queries.weather_impact_scores, queries_sql.WEATHER_IMPACT_SCORES_SQL),
    (queries.revenue_loss_by_severity, queries_sql.REVENUE_LOSS_BY_SEVERITY_SQL),
    (queries.revenue_waterfall, queries_sql.REVENUE_WATERFALL_SQL),
    (queries.borough_sensitivity, queries_sql.BOROUGH_SENSITIVITY_SQL),
    (queries.revenue_precip_quadrants, queries_sql.REVENUE_PRECIP_QUADRANTS_SQL),
    (queries.hourly_weather_impact, queries_sql.HOURLY_WEATHER_IMPACT_SQL),
    (queries.out_of_period_trips, queries_sql.OUT_OF_PERIOD_TRIPS_SQL),
    (queries.zone_weather_sensitivity, queries_sql.ZONE_WEATHER_SENSITIVITY_SQL),
    (queries.trips_processed, queries_sql.TRIPS_PROCESSED_SQL),
    (queries.daily_aggregations, queries_sql.DAILY_AGGREGATIONS_SQL),
    (queries.hourly_patterns, queries_sql.HOURLY_PATTERNS_SQL),
    (queries.vendor_performance, queries_sql.VENDOR_PERFORMANCE_SQL),
    (queries.vw_daily_revenue, queries_sql.VW_DAILY_REVENUE_SQL),
    (queries.vw_vendor_summary, queries_sql.VW_VENDOR_SUMMARY_SQL),
    (queries.daily_weather_impact, queries_sql.DAILY_WEATHER_IMPACT_SQL),
    (queries.demand_by_band_hour, queries_sql.DEMAND_BY_BAND_HOUR_SQL),
    (queries.read_trips, queries_sql.READ_TRIPS_SQL),
    (queries.extract_sources, queries_sql.EXTRACT_SOURCES_SQL),
    (queries.snapshot_raw_sources, queries_sql.SNAPSHOT_RAW_SOURCES_SQL),
    (queries.cleaning_summary, queries_sql.CLEANING_SUMMARY_SQL),
    (queries.stage_row_counts, queries_sql.STAGE_ROW_COUNTS_SQL),
    (queries.trip_null_rates, queries_sql.TRIP_NULL_RATES_SQL),
    (queries.trip_rule_checks, queries_sql.TRIP_RULE_CHECKS_SQL),
    (queries.trips_missing_required, queries_sql.TRIPS_MISSING_REQUIRED_SQL),
    (queries.unexpected_code_values, queries_sql.UNEXPECTED_CODE_VALUES_SQL),
    (queries.orphan_location_ids, queries_sql.ORPHAN_LOCATION_IDS_SQL),
    (queries.zone_key_check, queries_sql.ZONE_KEY_CHECK_SQL),
    (queries.weather_coverage_check, queries_sql.WEATHER_COVERAGE_CHECK_SQL),
    (queries.quarantine_invalid_trips, queries_sql.QUARANTINE_INVALID_TRIPS_SQL),
    (queries.publish_aggregates, queries_sql.PUBLISH_AGGREGATES_SQL),
    (queries.trip_weather_etl, queries_sql.TRIP_WEATHER_ETL_SQL),
    (queries.gated_mart_publish, queries_sql.GATED_MART_PUBLISH_SQL),
    (queries.late_record_report, queries_sql.LATE_RECORD_REPORT_SQL),
    (queries.fleet_balance_by_weather, queries_sql.FLEET_BALANCE_BY_WEATHER_SQL),
    (queries.peak_trips_underway, queries_sql.PEAK_TRIPS_UNDERWAY_SQL),
    (queries.route_slowdown, queries_sql.ROUTE_SLOWDOWN_SQL),
    (queries.suspected_repeat_trips, queries_sql.SUSPECTED_REPEAT_TRIPS_SQL),
    (queries.list_published_tables, queries_sql.LIST_PUBLISHED_TABLES_SQL),
    (queries.export_published_table, queries_sql.EXPORT_PUBLISHED_TABLE_SQL),
    (queries.trip_weather_impact_score, queries_sql.TRIP_WEATHER_IMPACT_SCORE_SQL),
    (queries.trip_outlier_summary, queries_sql.TRIP_OUTLIER_SUMMARY_SQL),
    (queries.outlier_trips, queries_sql.OUTLIER_TRIPS_SQL),
    (queries.revenue_precip_trend, queries_sql.REVENUE_PRECIP_TREND_SQL),
    (queries.vendor_weather_share, queries_sql.VENDOR_WEATHER_SHARE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(query(spark, folder), duckdb_rows(sql, folder))


EXACT = [
    (queries.daily_aggregations, queries_sql.DAILY_AGGREGATIONS_SQL),
    (queries.hourly_patterns, queries_sql.HOURLY_PATTERNS_SQL),
    (queries.vendor_performance, queries_sql.VENDOR_PERFORMANCE_SQL),
    (queries.borough_summary, queries_sql.BOROUGH_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_aggregates_match_sql_bit_for_bit(spark, data_root, query, sql):
    folder = os.path.join(data_root, "sf0.01")
    assert_same_rows(query(spark, folder), duckdb_rows(sql, folder), rel=0.0)
