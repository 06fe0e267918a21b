"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL can state.

Each constant computes the same rows as the query of the same name over views
named ``trips``, ``zones``, ``weather_docs`` and ``trip_reports``. Tests run both and compare.
Sums and means of money follow the library: exact decimal sums, one final
rounding to double.
"""

from __future__ import annotations

# Decimal sum and mean of a column, as the library computes them.


def _sum(col: str, scale: int = 2) -> str:
    return f"CAST(SUM(TRY_CAST({col} AS DECIMAL(18,{scale}))) AS DOUBLE)"


def _mean(col: str, scale: int = 2) -> str:
    fixed = f"TRY_CAST({col} AS DECIMAL(18,{scale}))"
    return f"(CAST(SUM({fixed}) AS DOUBLE) / NULLIF(COUNT({fixed}), 0))"


def _band(col: str, high: float = 0.5, medium: float = 0.1) -> str:
    return (
        f"CASE WHEN {col} > {high} THEN 'HIGH' WHEN {col} > {medium} THEN 'MEDIUM' "
        "ELSE 'LOW' END"
    )


def _stddev(col: str, scale: int = 2) -> str:
    x = f"TRY_CAST({col} AS DECIMAL(18,{scale}))"
    spread = f"(COUNT({x}) * SUM({x} * {x}) - SUM({x}) * SUM({x}))"
    return (
        f"CASE WHEN COUNT({x}) > 1 THEN sqrt(CAST({spread} AS DOUBLE) "
        f"/ CAST(COUNT({x}) * (COUNT({x}) - 1) AS DOUBLE)) END"
    )


_MEAN_MINUTES = (
    "(CAST(SUM(CAST(ROUND(trip_duration_minutes * 60) AS BIGINT)) AS DOUBLE) "
    "/ NULLIF(COUNT(trip_duration_minutes) * 60, 0))"
)

_TRIP_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee"
)

WEATHER_DAYS_CTE = """
weather_days AS (
  SELECT w.doc_id,
         CAST(p.pos AS INTEGER) AS pos,
         w.fetched_at,
         CASE WHEN regexp_full_match(w.daily."time"[p.pos + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(w.daily."time"[p.pos + 1] AS DATE) END AS date,
         CAST(w.daily.temperature_2m_max[p.pos + 1] AS DOUBLE) AS temp_max,
         CAST(w.daily.temperature_2m_min[p.pos + 1] AS DOUBLE) AS temp_min,
         CAST(w.daily.precipitation_sum[p.pos + 1] AS DOUBLE) AS precip
  FROM weather_docs w,
       LATERAL (SELECT unnest(range(greatest(len(w.daily."time"), len(w.daily.temperature_2m_max),
                                              len(w.daily.temperature_2m_min),
                                              len(w.daily.precipitation_sum)))) AS pos) p
  WHERE w.daily."time" IS NOT NULL AND w.daily.temperature_2m_max IS NOT NULL
    AND w.daily.temperature_2m_min IS NOT NULL AND w.daily.precipitation_sum IS NOT NULL
)"""

WEATHER_DIM_CTE = """
weather_dim AS (
  SELECT date, temp_max, temp_min, precip, doc_id FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn
    FROM weather_days WHERE date IS NOT NULL) ranked
  WHERE rn = 1
)"""

CLEAN_TRIPS_CTE = f"""
clean_trips AS (
  SELECT COALESCE(VendorID, 0) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0.0 ELSE passenger_count END AS passenger_count,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END AS total_amount,
         congestion_surcharge, airport_fee
  FROM (SELECT DISTINCT {_TRIP_COLUMNS} FROM trips) d
  WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)
)"""

TRIP_METRICS_CTE = """
trip_seconds AS (
  SELECT *, CAST(epoch(date_trunc('second', tpep_dropoff_datetime))
               - epoch(date_trunc('second', tpep_pickup_datetime)) AS BIGINT) AS _secs
  FROM clean_trips
),
trip_metrics AS (
  SELECT * EXCLUDE (_secs, _dur), _dur AS trip_duration_minutes,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
         CASE WHEN _dur > 0 THEN trip_distance / (_dur / 60) ELSE 0.0 END AS avg_speed_mph,
         CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE 0.0 END AS fare_per_mile
  FROM (SELECT *, CAST(_secs AS DOUBLE) / 60 AS _dur FROM trip_seconds) s
)"""

TRIPS_PROCESSED_CTE = """
trips_processed AS (
  SELECT t.*, z.Borough AS pickup_borough, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
         w.temp_max, w.temp_min, w.precip
  FROM trip_metrics t
  LEFT JOIN zones z ON t.PULocationID = z.LocationID
  LEFT JOIN weather_dim w ON CAST(t.tpep_pickup_datetime AS DATE) = w.date
)"""

DAILY_AGGREGATIONS_CTE = f"""
daily_aggregations AS (
  SELECT pickup_date, pickup_borough, COUNT(*) AS trip_count,
         {_mean('trip_distance')} AS avg_distance,
         {_mean('fare_amount')} AS avg_fare,
         {_sum('total_amount')} AS daily_revenue,
         {_MEAN_MINUTES} AS avg_duration,
         {_mean('temp_max', 4)} AS avg_temp_max,
         ROUND({_mean('precip', 4)}, 6) AS avg_precip
  FROM trips_processed GROUP BY pickup_date, pickup_borough
)"""

DAILY_WEATHER_IMPACT_CTE = f"""
daily_weather_impact AS (
  SELECT pickup_date, pickup_borough, daily_revenue AS total_revenue, avg_precip,
         {_band('avg_precip')} AS precipitation_severity
  FROM daily_aggregations
)"""

DAY_REVENUE_WEATHER_CTE = f"""
day_revenue_weather AS (
  SELECT pickup_date, {_sum('total_revenue')} AS day_revenue, MAX(avg_precip) AS precip,
         MAX(precipitation_severity) AS precipitation_severity
  FROM daily_weather_impact WHERE pickup_date IS NOT NULL GROUP BY pickup_date
),
scored_days AS (SELECT * FROM day_revenue_weather WHERE precip IS NOT NULL),
baseline AS (
  SELECT {_mean('day_revenue')} AS baseline FROM scored_days WHERE precipitation_severity = 'LOW'
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_PROCESSED_CHAIN = (
    WEATHER_DAYS_CTE,
    WEATHER_DIM_CTE,
    CLEAN_TRIPS_CTE,
    TRIP_METRICS_CTE,
    TRIPS_PROCESSED_CTE,
)
_MART_CHAIN = _PROCESSED_CHAIN + (DAILY_AGGREGATIONS_CTE, DAILY_WEATHER_IMPACT_CTE)
_DAYS_CHAIN = _MART_CHAIN + (DAY_REVENUE_WEATHER_CTE,)

WEATHER_DAYS_SQL = _with(WEATHER_DAYS_CTE) + "SELECT * FROM weather_days"
WEATHER_DIM_SQL = _with(WEATHER_DAYS_CTE, WEATHER_DIM_CTE) + "SELECT * FROM weather_dim"
CLEAN_TRIPS_SQL = _with(CLEAN_TRIPS_CTE) + "SELECT * FROM clean_trips"
DEDUPE_TRIPS_SQL = f"SELECT {_TRIP_COLUMNS}, COUNT(*) AS n_copies FROM trips GROUP BY ALL"
TRIP_METRICS_SQL = _with(CLEAN_TRIPS_CTE, TRIP_METRICS_CTE) + "SELECT * FROM trip_metrics"
TRIPS_PROCESSED_SQL = _with(*_PROCESSED_CHAIN) + "SELECT * FROM trips_processed"
DAILY_AGGREGATIONS_SQL = _with(*_PROCESSED_CHAIN, DAILY_AGGREGATIONS_CTE) + (
    "SELECT * FROM daily_aggregations"
)
DAILY_WEATHER_IMPACT_SQL = _with(*_MART_CHAIN) + "SELECT * FROM daily_weather_impact"
HOURLY_PATTERNS_SQL = _with(*_PROCESSED_CHAIN) + f"""
SELECT pickup_hour, pickup_day_of_week, COUNT(*) AS trip_count,
       {_mean('fare_amount')} AS avg_fare, {_stddev('fare_amount')} AS fare_stddev
FROM trips_processed GROUP BY pickup_hour, pickup_day_of_week"""
VENDOR_PERFORMANCE_SQL = _with(*_PROCESSED_CHAIN) + f"""
SELECT VendorID, COUNT(*) AS total_trips, {_mean('trip_distance')} AS avg_distance,
       {_mean('fare_amount')} AS avg_fare, {_sum('total_amount')} AS total_revenue
FROM trips_processed GROUP BY VendorID"""
VW_DAILY_REVENUE_SQL = _with(*_PROCESSED_CHAIN, DAILY_AGGREGATIONS_CTE) + f"""
SELECT pickup_date, pickup_borough, {_sum('daily_revenue')} AS total_revenue
FROM daily_aggregations GROUP BY pickup_date, pickup_borough ORDER BY pickup_date NULLS LAST"""
VW_VENDOR_SUMMARY_SQL = _with(*_PROCESSED_CHAIN) + f"""
SELECT VendorID, COUNT(*) AS total_trips, {_sum('total_amount')} AS total_revenue
FROM trips_processed GROUP BY VendorID"""
BOROUGH_SUMMARY_SQL = _with(*_PROCESSED_CHAIN) + f"""
SELECT pickup_borough, COUNT(*) AS total_trips, {_mean('trip_distance')} AS avg_distance,
       {_mean('fare_amount')} AS avg_fare, {_sum('total_amount')} AS total_revenue
FROM trips_processed GROUP BY pickup_borough"""
ZONE_DAILY_REVENUE_SQL = _with(*_PROCESSED_CHAIN) + f"""
SELECT PULocationID, pickup_date, COUNT(*) AS trip_count, {_sum('total_amount')} AS revenue,
       {_mean('fare_amount')} AS avg_fare
FROM trips_processed GROUP BY PULocationID, pickup_date"""
REVENUE_DRILLDOWN_SQL = _with(*_PROCESSED_CHAIN) + f"""
SELECT CASE GROUPING(pickup_borough, pickup_date, pickup_hour)
         WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'borough' ELSE 'total' END AS level,
       pickup_borough, pickup_date, pickup_hour, COUNT(*) AS trip_count,
       {_sum('total_amount')} AS revenue
FROM trips_processed GROUP BY ROLLUP (pickup_borough, pickup_date, pickup_hour)"""
AGGREGATE_BUNDLE_SQL = _with(*_PROCESSED_CHAIN) + """
SELECT 'daily_aggregations' AS table_name,
       (SELECT COUNT(*) FROM (SELECT DISTINCT pickup_date, pickup_borough FROM trips_processed)) AS n_rows,
       (SELECT COUNT(*) FROM trips_processed) AS n_trips
UNION ALL
SELECT 'hourly_patterns',
       (SELECT COUNT(*) FROM (SELECT DISTINCT pickup_hour, pickup_day_of_week FROM trips_processed)),
       (SELECT COUNT(*) FROM trips_processed)
UNION ALL
SELECT 'vendor_performance',
       (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID FROM trips_processed)),
       (SELECT COUNT(*) FROM trips_processed)"""
DAY_REVENUE_WEATHER_SQL = _with(*_DAYS_CHAIN) + "SELECT * FROM day_revenue_weather"
PRICING_OPPORTUNITY_SQL = _with(*_PROCESSED_CHAIN, DAILY_AGGREGATIONS_CTE) + f"""
SELECT pickup_date, pickup_borough, daily_revenue AS total_revenue, avg_precip,
       {_band('avg_precip', 5.0, 1.0)} AS precipitation_severity,
       0.15 * daily_revenue AS estimated_pricing_opportunity
FROM daily_aggregations"""
MONTHLY_PRICING_OPPORTUNITY_SQL = _with(*_PROCESSED_CHAIN, DAILY_AGGREGATIONS_CTE) + f"""
SELECT strftime(pickup_date, '%Y-%m') AS month, {_band('avg_precip', 5.0, 1.0)} AS precipitation_severity,
       COUNT(*) AS n_rows, {_sum('daily_revenue')} AS total_revenue,
       0.15 * {_sum('daily_revenue')} AS estimated_pricing_opportunity
FROM daily_aggregations WHERE pickup_date IS NOT NULL GROUP BY 1, 2"""
WEATHER_IMPACT_SCORES_SQL = _with(*_DAYS_CHAIN) + """
SELECT pickup_date, day_revenue, precip, precipitation_severity,
       1 - day_revenue / NULLIF((SELECT baseline FROM baseline), 0) AS impact_score
FROM scored_days"""
REVENUE_LOSS_BY_SEVERITY_SQL = _with(*_DAYS_CHAIN) + f"""
SELECT precipitation_severity, COUNT(*) AS n_days, {_mean('day_revenue')} AS avg_day_revenue,
       1 - {_mean('day_revenue')} / NULLIF((SELECT baseline FROM baseline), 0) AS share_lost
FROM scored_days GROUP BY precipitation_severity"""
REVENUE_WATERFALL_SQL = _with(*_DAYS_CHAIN) + f"""
, steps AS (SELECT * FROM (VALUES (1, 'LOW'), (2, 'MEDIUM'), (3, 'HIGH')) s(step, precipitation_severity)),
per_band AS (
  SELECT s.step, s.precipitation_severity, COUNT(d.pickup_date) AS n_days,
         COALESCE({_sum('d.day_revenue')}, 0.0) AS revenue
  FROM steps s LEFT JOIN scored_days d ON d.precipitation_severity = s.precipitation_severity
  GROUP BY s.step, s.precipitation_severity
)
SELECT CAST(step AS INTEGER) AS step, precipitation_severity, n_days, revenue,
       n_days * (SELECT baseline FROM baseline) - revenue AS loss,
       SUM(n_days * (SELECT baseline FROM baseline) - revenue) OVER (ORDER BY step) AS cumulative_loss
FROM per_band"""
BOROUGH_SENSITIVITY_SQL = _with(*_MART_CHAIN) + f"""
, rated AS (SELECT * FROM daily_weather_impact WHERE pickup_date IS NOT NULL AND avg_precip IS NOT NULL),
by_band AS (
  SELECT pickup_borough,
         {_mean("CASE WHEN precipitation_severity = 'LOW' THEN total_revenue END")} AS low_avg,
         {_mean("CASE WHEN precipitation_severity = 'MEDIUM' THEN total_revenue END")} AS medium_avg,
         {_mean("CASE WHEN precipitation_severity = 'HIGH' THEN total_revenue END")} AS high_avg
  FROM rated GROUP BY pickup_borough
)
SELECT *, 1 - high_avg / NULLIF(low_avg, 0) AS drop_low_to_high FROM by_band"""
REVENUE_PRECIP_QUADRANTS_SQL = _with(*_DAYS_CHAIN) + """
SELECT pickup_date, day_revenue, precip,
       CASE WHEN precip > (SELECT AVG(precip) FROM scored_days) THEN 'wet' ELSE 'dry' END || '_' ||
       CASE WHEN day_revenue > (SELECT AVG(day_revenue) FROM scored_days) THEN 'high' ELSE 'low' END
         AS quadrant
FROM scored_days"""
HOURLY_WEATHER_IMPACT_SQL = _with(*_PROCESSED_CHAIN) + f"""
, banded AS (
  SELECT pickup_hour, pickup_date, total_amount, {_band('precip')} AS band
  FROM trips_processed WHERE pickup_date IS NOT NULL AND precip IS NOT NULL
),
days AS (
  SELECT COUNT(DISTINCT CASE WHEN band = 'HIGH' THEN pickup_date END) AS high_days,
         COUNT(DISTINCT CASE WHEN band = 'LOW' THEN pickup_date END) AS low_days
  FROM banded
),
per_hour AS (
  SELECT pickup_hour,
         {_sum("CASE WHEN band = 'HIGH' THEN total_amount END")} AS high_rev,
         {_sum("CASE WHEN band = 'LOW' THEN total_amount END")} AS low_rev
  FROM banded GROUP BY pickup_hour
)
SELECT pickup_hour, high_days, low_days,
       COALESCE(high_rev, 0.0) / NULLIF(high_days, 0) AS revenue_per_high_day,
       COALESCE(low_rev, 0.0) / NULLIF(low_days, 0) AS revenue_per_low_day,
       (COALESCE(high_rev, 0.0) / NULLIF(high_days, 0))
         / NULLIF(COALESCE(low_rev, 0.0) / NULLIF(low_days, 0), 0) AS ratio
FROM per_hour, days"""
MART_SLICE_SQL = _with(*_MART_CHAIN) + """
SELECT * FROM daily_weather_impact
WHERE pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND avg_precip >= 0.5"""
HOURLY_FARE_MATRIX_SQL = _with(*_PROCESSED_CHAIN) + f"""
, hourly AS (
  SELECT pickup_hour, pickup_day_of_week, {_mean('fare_amount')} AS avg_fare
  FROM trips_processed GROUP BY pickup_hour, pickup_day_of_week
)
SELECT pickup_hour,
       MAX(CASE WHEN pickup_day_of_week = 1 THEN avg_fare END) AS d1,
       MAX(CASE WHEN pickup_day_of_week = 2 THEN avg_fare END) AS d2,
       MAX(CASE WHEN pickup_day_of_week = 3 THEN avg_fare END) AS d3,
       MAX(CASE WHEN pickup_day_of_week = 4 THEN avg_fare END) AS d4,
       MAX(CASE WHEN pickup_day_of_week = 5 THEN avg_fare END) AS d5,
       MAX(CASE WHEN pickup_day_of_week = 6 THEN avg_fare END) AS d6,
       MAX(CASE WHEN pickup_day_of_week = 7 THEN avg_fare END) AS d7
FROM hourly GROUP BY pickup_hour"""
NONPOSITIVE_VALUES_SQL = _with(*_MART_CHAIN) + """
SELECT * FROM daily_weather_impact WHERE total_revenue IS NULL OR total_revenue <= 0"""
OUT_OF_PERIOD_TRIPS_SQL = _with(*_PROCESSED_CHAIN) + f"""
SELECT pickup_date, COUNT(*) AS n_trips, {_sum('total_amount')} AS revenue
FROM trips_processed
WHERE pickup_date < (SELECT MIN(date) FROM weather_dim) OR pickup_date > (SELECT MAX(date) FROM weather_dim)
GROUP BY pickup_date"""
ZONE_WEATHER_SENSITIVITY_SQL = _with(*_PROCESSED_CHAIN) + f"""
, zone_days AS (
  SELECT PULocationID, pickup_date, {_band('precip')} AS band, {_sum('total_amount')} AS revenue
  FROM trips_processed WHERE pickup_date IS NOT NULL AND precip IS NOT NULL
  GROUP BY PULocationID, pickup_date, band
),
wide AS (
  SELECT PULocationID,
         {_mean("CASE WHEN band = 'LOW' THEN revenue END")} AS low_avg,
         {_mean("CASE WHEN band = 'MEDIUM' THEN revenue END")} AS medium_avg,
         {_mean("CASE WHEN band = 'HIGH' THEN revenue END")} AS high_avg
  FROM zone_days GROUP BY PULocationID
)
SELECT *, 1 - high_avg / NULLIF(low_avg, 0) AS drop_low_to_high FROM wide"""
DEMAND_BY_BAND_HOUR_SQL = _with(*_PROCESSED_CHAIN) + f"""
, banded AS (
  SELECT pickup_date, pickup_hour, total_amount, {_band('precip')} AS band
  FROM trips_processed WHERE pickup_date IS NOT NULL AND precip IS NOT NULL
),
days AS (SELECT band, COUNT(DISTINCT pickup_date) AS n_days FROM banded GROUP BY band),
per_hour AS (
  SELECT pickup_hour, band, COUNT(*) AS trips, {_sum('total_amount')} AS revenue
  FROM banded GROUP BY pickup_hour, band
)
SELECT p.pickup_hour, p.band AS precipitation_severity, d.n_days, p.trips, p.revenue,
       CAST(p.trips AS DOUBLE) / d.n_days AS trips_per_day, p.revenue / d.n_days AS revenue_per_day
FROM per_hour p JOIN days d ON p.band = d.band"""

_VALID_DISTANCE = "COALESCE(trip_distance > 0 AND NOT isnan(trip_distance), false)"
_VALID_FARE = "COALESCE(fare_amount > 0 AND NOT isnan(fare_amount), false)"
_ALL_TRIP_COLUMNS = [c.strip() for c in _TRIP_COLUMNS.split(",")]

READ_TRIPS_SQL = f"SELECT {_TRIP_COLUMNS} FROM trips"

SOURCE_COUNTS_CTE = """
source_counts AS (
  SELECT 'trips' AS source, 19 AS n_columns, (SELECT COUNT(*) FROM trips) AS n_rows
  UNION ALL SELECT 'zones', 4, (SELECT COUNT(*) FROM zones)
  UNION ALL SELECT 'weather', 4, (SELECT COUNT(*) FROM weather_days)
)"""
EXTRACT_SOURCES_SQL = _with(WEATHER_DAYS_CTE, SOURCE_COUNTS_CTE) + "SELECT * FROM source_counts"
SNAPSHOT_RAW_SOURCES_SQL = _with(WEATHER_DAYS_CTE, SOURCE_COUNTS_CTE) + (
    "SELECT source, n_rows FROM source_counts"
)

CLEANING_SUMMARY_SQL = f"""
WITH distinct_trips AS (SELECT DISTINCT {_TRIP_COLUMNS} FROM trips),
counts AS (
  SELECT (SELECT COUNT(*) FROM trips) AS raw_rows,
         (SELECT COUNT(*) FROM distinct_trips) AS distinct_rows,
         (SELECT COUNT(*) FROM distinct_trips WHERE {_VALID_DISTANCE} AND {_VALID_FARE}) AS clean_rows
)
SELECT raw_rows, raw_rows - distinct_rows AS duplicate_rows, distinct_rows - clean_rows AS invalid_rows,
       clean_rows, CAST(clean_rows AS DOUBLE) / NULLIF(distinct_rows, 0) AS valid_share
FROM counts"""

STAGE_ROW_COUNTS_SQL = _with(*_PROCESSED_CHAIN) + f"""
, distinct_trips AS (SELECT DISTINCT {_TRIP_COLUMNS} FROM trips)
SELECT 'raw_trips' AS stage, (SELECT COUNT(*) FROM trips) AS n_rows
UNION ALL SELECT 'distinct_trips', (SELECT COUNT(*) FROM distinct_trips)
UNION ALL SELECT 'clean_trips', (SELECT COUNT(*) FROM clean_trips)
UNION ALL SELECT 'processed_trips', (SELECT COUNT(*) FROM trips_processed)
UNION ALL SELECT 'zones', (SELECT COUNT(*) FROM zones)
UNION ALL SELECT 'weather_days', (SELECT COUNT(*) FROM weather_days)
UNION ALL SELECT 'weather_dates', (SELECT COUNT(*) FROM weather_dim)"""

TRIP_NULL_RATES_SQL = "WITH total AS (SELECT COUNT(*) AS n FROM trips)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, null_count, CAST(null_count AS DOUBLE) / NULLIF(n, 0) AS null_rate, "
    f"CAST(null_count AS DOUBLE) / NULLIF(n, 0) < 0.01 AS within_limit "
    f"FROM (SELECT COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM trips), total"
    for c in _ALL_TRIP_COLUMNS
)

_RULES = {
    "positive_distance": _VALID_DISTANCE,
    "positive_fare": _VALID_FARE,
    "positive_duration": "COALESCE(tpep_dropoff_datetime > tpep_pickup_datetime, false)",
    "nonnegative_total": "COALESCE(total_amount >= 0 AND NOT isnan(total_amount), false)",
}
TRIP_RULE_CHECKS_SQL = (
    f"WITH d AS (SELECT DISTINCT {_TRIP_COLUMNS} FROM trips), n AS (SELECT COUNT(*) AS n FROM d)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{rule}' AS rule, n AS n_checked, n_violations, "
        f"1 - CAST(n_violations AS DOUBLE) / NULLIF(n, 0) AS valid_share "
        f"FROM (SELECT COUNT(*) FILTER (WHERE NOT {cond}) AS n_violations FROM d), n"
        for rule, cond in _RULES.items()
    )
)

_REQUIRED = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
TRIPS_MISSING_REQUIRED_SQL = f"""
SELECT {_TRIP_COLUMNS},
       list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED)}], lambda x: x IS NOT NULL) AS missing
FROM trips WHERE {" OR ".join(f"{c} IS NULL" for c in _REQUIRED)}"""


def _code_text(col: str) -> str:
    return (
        f"CASE WHEN NOT isnan({col}) AND {col} = floor({col}) AND abs({col}) < 9.0e18 "
        f"THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"
    )


UNEXPECTED_CODE_VALUES_SQL = """
SELECT 'VendorID' AS column_name, CAST(VendorID AS VARCHAR) AS value, COUNT(*) AS n_rows
FROM trips WHERE VendorID IS NOT NULL AND VendorID NOT IN (1, 2) GROUP BY 2
UNION ALL
SELECT 'RatecodeID', """ + _code_text("RatecodeID") + """, COUNT(*)
FROM trips WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL
SELECT 'payment_type', CAST(payment_type AS VARCHAR), COUNT(*)
FROM trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL
SELECT 'store_and_fwd_flag', store_and_fwd_flag, COUNT(*)
FROM trips WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y', 'N') GROUP BY 2"""

ORPHAN_LOCATION_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS location_id, COUNT(*) AS n_rows FROM trips "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL) "
    f"GROUP BY {c}"
    for c in ("PULocationID", "DOLocationID")
)

ZONE_KEY_CHECK_SQL = """
WITH per_id AS (
  SELECT LocationID, COUNT(*) AS n_rows,
         bool_or(Borough IS NULL OR trim(Borough) = '') AS missing,
         bool_or(COALESCE(Borough <> trim(Borough), false)) AS padded,
         bool_or(COALESCE(lower(trim(Borough)) IN ('n/a', 'unknown'), false)) AS placeholder
  FROM zones GROUP BY LocationID
)
SELECT LocationID, 'repeated_id' AS issue, n_rows FROM per_id WHERE n_rows > 1
UNION ALL SELECT LocationID, 'missing_borough', n_rows FROM per_id WHERE missing
UNION ALL SELECT LocationID, 'padded_borough', n_rows FROM per_id WHERE padded
UNION ALL SELECT LocationID, 'placeholder_borough', n_rows FROM per_id WHERE placeholder"""

WEATHER_COVERAGE_CHECK_SQL = _with(WEATHER_DAYS_CTE, WEATHER_DIM_CTE, CLEAN_TRIPS_CTE) + """
, trip_days AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS n_trips
  FROM clean_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
),
responses AS (SELECT date, COUNT(*) AS n FROM weather_days WHERE date IS NOT NULL GROUP BY date)
SELECT t.pickup_date, t.n_trips, w.date IS NOT NULL AS has_weather,
       COALESCE(w.precip IS NOT NULL, false) AS has_precip, COALESCE(r.n, 0) AS n_responses
FROM trip_days t
LEFT JOIN weather_dim w ON t.pickup_date = w.date
LEFT JOIN responses r ON t.pickup_date = r.date"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT * EXCLUDE (d_ok, f_ok),
       CASE WHEN NOT d_ok AND NOT f_ok THEN 'bad_distance_and_fare'
            WHEN NOT d_ok THEN 'bad_distance' ELSE 'bad_fare' END AS reason
FROM (SELECT DISTINCT {_TRIP_COLUMNS}, {_VALID_DISTANCE} AS d_ok, {_VALID_FARE} AS f_ok FROM trips) d
WHERE NOT (d_ok AND f_ok)"""

_PUBLISHED_COUNTS_CTE = """
published_counts AS (
  SELECT (SELECT COUNT(*) FROM trips_processed) AS n_fact,
         (SELECT COUNT(*) FROM (SELECT DISTINCT pickup_date, pickup_borough FROM trips_processed)) AS n_daily,
         (SELECT COUNT(*) FROM (SELECT DISTINCT pickup_hour, pickup_day_of_week FROM trips_processed)) AS n_hourly,
         (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID FROM trips_processed)) AS n_vendor
)"""
PUBLISH_AGGREGATES_SQL = _with(*_PROCESSED_CHAIN, _PUBLISHED_COUNTS_CTE) + """
SELECT 'daily_aggregations' AS table_name, n_daily AS n_rows FROM published_counts
UNION ALL SELECT 'hourly_patterns', n_hourly FROM published_counts
UNION ALL SELECT 'vendor_performance', n_vendor FROM published_counts"""
TRIP_WEATHER_ETL_SQL = _with(*_PROCESSED_CHAIN, _PUBLISHED_COUNTS_CTE) + """
SELECT 'trips_processed' AS table_name, n_fact AS n_rows FROM published_counts
UNION ALL SELECT 'daily_aggregations', n_daily FROM published_counts
UNION ALL SELECT 'hourly_patterns', n_hourly FROM published_counts
UNION ALL SELECT 'vendor_performance', n_vendor FROM published_counts
UNION ALL SELECT 'vw_daily_revenue', n_daily FROM published_counts
UNION ALL SELECT 'vw_vendor_summary', n_vendor FROM published_counts
UNION ALL SELECT 'daily_weather_impact', n_daily FROM published_counts"""
LIST_PUBLISHED_TABLES_SQL = """
SELECT * FROM (VALUES ('trips_processed', 'table'), ('daily_aggregations', 'table'),
  ('hourly_patterns', 'table'), ('vendor_performance', 'table'), ('daily_weather_impact', 'table'),
  ('vw_daily_revenue', 'view'), ('vw_vendor_summary', 'view')) AS t(name, kind)"""
EXPORT_PUBLISHED_TABLE_SQL = DAILY_WEATHER_IMPACT_SQL

TRIP_WEATHER_IMPACT_SCORE_SQL = _with(*_PROCESSED_CHAIN) + f"""
, banded AS (
  SELECT *, CASE WHEN precip IS NOT NULL THEN {_band('precip')} END AS precipitation_severity
  FROM trips_processed
),
dry AS (
  SELECT pickup_hour, pickup_day_of_week, {_mean('total_amount')} AS dry_mean_total
  FROM banded WHERE precipitation_severity = 'LOW' GROUP BY pickup_hour, pickup_day_of_week
)
SELECT b.tpep_pickup_datetime, b.tpep_dropoff_datetime, b.VendorID, b.PULocationID, b.pickup_borough,
       b.pickup_date, b.pickup_hour, b.pickup_day_of_week, b.total_amount, b.precip,
       b.precipitation_severity, d.dry_mean_total,
       1 - b.total_amount / NULLIF(d.dry_mean_total, 0) AS weather_impact_score
FROM banded b
LEFT JOIN dry d ON b.pickup_hour = d.pickup_hour AND b.pickup_day_of_week = d.pickup_day_of_week"""


def _outlier_stats(col: str) -> tuple[str, str]:
    if col == "trip_duration_minutes":
        secs = "CAST(ROUND(trip_duration_minutes * 60) AS BIGINT)"
        return _MEAN_MINUTES, f"({_stddev(secs, 0)}) / 60"
    return _mean(col), _stddev(col)


_OUTLIER_COLUMNS = ["trip_distance", "fare_amount", "total_amount", "trip_duration_minutes"]
OUTLIER_BOUNDS_CTE = "\nbounds AS (\n  SELECT " + ",\n         ".join(
    f"{m} AS {c}__mean, {sd} AS {c}__stddev"
    for c in _OUTLIER_COLUMNS
    for m, sd in [_outlier_stats(c)]
) + "\n  FROM trips_processed\n)"


def _outside_sql(col: str) -> str:
    lower = f"({col}__mean - 3.0 * {col}__stddev)"
    upper = f"({col}__mean + 3.0 * {col}__stddev)"
    return f"COALESCE({col} < {lower} OR {col} > {upper}, false)"


TRIP_OUTLIER_SUMMARY_SQL = _with(*_PROCESSED_CHAIN, OUTLIER_BOUNDS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}__mean AS mean, {c}__stddev AS stddev, "
    f"{c}__mean - 3.0 * {c}__stddev AS lower, {c}__mean + 3.0 * {c}__stddev AS upper, "
    f"(SELECT COUNT(*) FROM trips_processed, bounds WHERE {_outside_sql(c)}) AS n_outliers FROM bounds"
    for c in _OUTLIER_COLUMNS
)
OUTLIER_TRIPS_SQL = _with(*_PROCESSED_CHAIN, OUTLIER_BOUNDS_CTE) + f"""
, flagged AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, PULocationID,
         trip_distance, fare_amount, total_amount, trip_duration_minutes,
         list_filter([{", ".join(f"CASE WHEN {_outside_sql(c)} THEN '{c}' END" for c in _OUTLIER_COLUMNS)}],
                     lambda x: x IS NOT NULL) AS outlier_columns
  FROM trips_processed, bounds
)
SELECT * FROM flagged WHERE len(outlier_columns) > 0"""

_TX = "TRY_CAST(precip AS DECIMAL(18,4))"
_TY = "TRY_CAST(day_revenue AS DECIMAL(18,2))"
REVENUE_PRECIP_TREND_SQL = _with(*_DAYS_CHAIN) + f"""
, sums AS (
  SELECT COUNT(*) AS n, SUM({_TX}) AS sx, SUM({_TY}) AS sy, SUM({_TX} * {_TX}) AS sxx,
         SUM({_TY} * {_TY}) AS syy, SUM({_TX} * {_TY}) AS sxy,
         {_mean(_TX, 4)} AS mean_x, {_mean(_TY)} AS mean_y
  FROM scored_days WHERE {_TX} IS NOT NULL AND {_TY} IS NOT NULL
),
spreads AS (
  SELECT n, mean_x, mean_y,
         CAST(n * sxx - sx * sx AS DOUBLE) AS spread_x,
         CAST(n * syy - sy * sy AS DOUBLE) AS spread_y,
         CAST(n * sxy - sx * sy AS DOUBLE) AS co_spread
  FROM sums
),
fitted AS (
  SELECT *, co_spread / CASE WHEN spread_x > 0 THEN spread_x END AS slope,
         co_spread / CASE WHEN spread_x > 0 AND spread_y > 0 THEN sqrt(spread_x * spread_y) END AS correlation
  FROM spreads
)
SELECT n, correlation, slope, mean_y - slope * mean_x AS intercept, correlation * correlation AS r2
FROM fitted"""

VENDOR_WEATHER_SHARE_SQL = _with(*_PROCESSED_CHAIN) + f"""
, per_vendor AS (
  SELECT VendorID,
         SUM(TRY_CAST(CASE WHEN {_band('precip')} = 'LOW' THEN total_amount END AS DECIMAL(18,2))) AS low,
         SUM(TRY_CAST(CASE WHEN {_band('precip')} = 'HIGH' THEN total_amount END AS DECIMAL(18,2))) AS high
  FROM trips_processed WHERE precip IS NOT NULL GROUP BY VendorID
),
totals AS (SELECT CAST(SUM(low) AS DOUBLE) AS tl, CAST(SUM(high) AS DOUBLE) AS th FROM per_vendor),
shares AS (
  SELECT VendorID, CAST(COALESCE(low, 0) AS DOUBLE) AS low_revenue,
         CAST(COALESCE(high, 0) AS DOUBLE) AS high_revenue,
         CAST(COALESCE(low, 0) AS DOUBLE) / NULLIF(tl, 0.0) AS share_low,
         CAST(COALESCE(high, 0) AS DOUBLE) / NULLIF(th, 0.0) AS share_high
  FROM per_vendor, totals
)
SELECT *, share_high - share_low AS share_shift FROM shares"""

SUSPECTED_REPEAT_TRIPS_SQL = _with(CLEAN_TRIPS_CTE) + f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       COUNT(*) AS n_records, {_sum('total_amount')} AS counted_revenue,
       {_sum('total_amount')} - MAX(total_amount) AS excess_revenue
FROM clean_trips GROUP BY ALL HAVING COUNT(*) > 1"""

ROUTE_SLOWDOWN_SQL = _with(*_PROCESSED_CHAIN) + f"""
, banded AS (
  SELECT PULocationID, DOLocationID, avg_speed_mph, {_band('precip')} AS band FROM trips_processed
  WHERE PULocationID IS NOT NULL AND precip IS NOT NULL AND avg_speed_mph > 0
), routes AS (
  SELECT PULocationID, DOLocationID, COUNT(*) FILTER (band = 'HIGH') AS wet_trips,
         COUNT(*) FILTER (band = 'LOW') AS dry_trips,
         quantile_cont(avg_speed_mph, 0.5) FILTER (band = 'HIGH') AS wet_speed,
         quantile_cont(avg_speed_mph, 0.5) FILTER (band = 'LOW') AS dry_speed
  FROM banded GROUP BY PULocationID, DOLocationID
)
SELECT *, 1 - wet_speed / dry_speed AS slowdown FROM routes WHERE wet_trips > 0 AND dry_trips > 0"""

FLEET_BALANCE_BY_WEATHER_SQL = _with(*_DAYS_CHAIN) + """
, kinds AS (
  SELECT pickup_date AS date, precipitation_severity = 'HIGH' AS wet FROM day_revenue_weather
  WHERE precip IS NOT NULL AND precipitation_severity <> 'MEDIUM'
), visits AS (
  SELECT PULocationID AS location_id, tpep_pickup_datetime AS stamp, 0 AS arrival FROM trips_processed
  UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 1 FROM trips_processed
), n AS (SELECT COUNT(*) FILTER (wet) AS wet, COUNT(*) FILTER (NOT wet) AS dry FROM kinds), totals AS (
  SELECT location_id, CAST(hour(stamp) AS INTEGER) AS hour_of_day,
         COUNT(*) FILTER (wet AND arrival = 0) AS wet_departures, COUNT(*) FILTER (wet AND arrival = 1) AS wet_arrivals,
         COUNT(*) FILTER (NOT wet AND arrival = 0) AS dry_departures,
         COUNT(*) FILTER (NOT wet AND arrival = 1) AS dry_arrivals
  FROM visits JOIN kinds ON CAST(stamp AS DATE) = date WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT totals.*, (wet_arrivals - wet_departures) / NULLIF(n.wet, 0) AS wet_net_per_day,
       (dry_arrivals - dry_departures) / NULLIF(n.dry, 0) AS dry_net_per_day FROM totals, n"""

# Trips under way are counted anew at every pickup and midnight: slow, but plain.
PEAK_TRIPS_UNDERWAY_SQL = _with(*_PROCESSED_CHAIN) + """
, spans AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trips_processed
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 24 HOUR
), moments AS (
  SELECT DISTINCT a AS stamp FROM spans
  UNION SELECT date_trunc('day', b) FROM spans WHERE CAST(a AS DATE) < CAST(b AS DATE) AND b > date_trunc('day', b)
), counted AS (SELECT stamp, COUNT(*) AS n FROM moments JOIN spans ON a <= stamp AND stamp < b GROUP BY stamp), days AS (
  SELECT CAST(stamp AS DATE) AS trip_date, MAX(n) AS peak_trips, arg_min(stamp, (-n, stamp)) AS peak_at FROM counted GROUP BY ALL
)
SELECT days.*, precip FROM days LEFT JOIN weather_dim ON trip_date = date"""

# The state at a day's publication is looked up among the reports received by then.
LATE_RECORD_REPORT_SQL = """
WITH stated AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS day,
         CAST(tpep_pickup_datetime AS DATE) + INTERVAL 30 HOUR AS published,
         CASE WHEN COALESCE(voided, false) OR NOT COALESCE(trip_distance > 0 AND NOT isnan(trip_distance)
              AND fare_amount > 0 AND NOT isnan(fare_amount), false) OR isnan(COALESCE(total_amount, 0)) THEN 0
              ELSE COALESCE(total_amount, 0) END AS amount
  FROM trip_reports
), days AS (
  SELECT day, published, COUNT(*) FILTER (received_at > published) AS n_late,
         AVG(epoch_us(received_at) - epoch_us(published)) FILTER (received_at > published) / 3.6e9 AS mean_delay_hours,
         MAX(epoch_us(received_at) - epoch_us(published)) FILTER (received_at > published) / 3.6e9 AS max_delay_hours
  FROM stated GROUP BY ALL
), early AS (
  SELECT day, SUM(amount) AS revenue FROM (
    SELECT d.day, arg_max(s.day, (s.received_at, s.report_id)) AS own, arg_max(amount, (s.received_at, s.report_id)) AS amount
    FROM (SELECT DISTINCT day, published, trip_id FROM stated) d
    JOIN stated s ON s.trip_id = d.trip_id AND s.received_at <= d.published GROUP BY d.day, s.trip_id)
  WHERE own = day GROUP BY day
), final AS (
  SELECT day, SUM(amount) AS revenue FROM (
    SELECT arg_max(day, (received_at, report_id)) AS day, arg_max(amount, (received_at, report_id)) AS amount
    FROM stated GROUP BY trip_id) GROUP BY day
)
SELECT day AS pickup_date, n_late, mean_delay_hours, max_delay_hours,
       ROUND(COALESCE(early.revenue, 0), 2) AS first_revenue, ROUND(COALESCE(final.revenue, 0), 2) AS final_revenue,
       ROUND(ROUND(COALESCE(final.revenue, 0), 2) - ROUND(COALESCE(early.revenue, 0), 2), 2) AS revenue_change
FROM days LEFT JOIN early USING (day) LEFT JOIN final USING (day)"""

GATED_MART_PUBLISH_SQL = _with(*_MART_CHAIN) + f"""
, keys AS (SELECT COUNT(*) AS n FROM daily_weather_impact GROUP BY pickup_date, pickup_borough), results AS (
  SELECT 'revenue_not_null' AS test, COUNT(*) AS n_failures FROM daily_weather_impact WHERE total_revenue IS NULL
  UNION ALL SELECT 'revenue_positive', COUNT(*) FROM daily_weather_impact WHERE total_revenue <= 0
  UNION ALL SELECT 'severity_accepted', COUNT(*) FROM daily_weather_impact
    WHERE precipitation_severity IS NULL OR precipitation_severity NOT IN ('LOW', 'MEDIUM', 'HIGH')
  UNION ALL SELECT 'day_borough_unique', COALESCE(SUM(n - 1), 0) FROM keys
  UNION ALL SELECT 'revenue_matches_trips', CASE WHEN abs(
    (SELECT {_sum('total_revenue')} FROM daily_weather_impact)
    - (SELECT {_sum('total_amount')} FROM trips_processed)) > 0.01 THEN 1 ELSE 0 END
)
SELECT test, CAST(n_failures AS BIGINT) AS n_failures, n_failures = 0 AS passed FROM results"""

# One row per trip present: its latest report, treated like any other trip but never merged.
TRIP_CORRECTION_LOAD_SQL = _with(
    WEATHER_DAYS_CTE,
    WEATHER_DIM_CTE,
    """
standing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, report_id DESC) AS rn
                 FROM trip_reports) WHERE rn = 1 AND NOT COALESCE(voided, false)
)""",
    CLEAN_TRIPS_CTE.replace("FROM (SELECT DISTINCT ", "FROM (SELECT trip_id, report_id, ")
    .replace("FROM trips)", "FROM standing)")
    .replace("SELECT COALESCE(VendorID", "SELECT trip_id, report_id, COALESCE(VendorID"),
    TRIP_METRICS_CTE,
    TRIPS_PROCESSED_CTE,
) + "SELECT * FROM trips_processed"
