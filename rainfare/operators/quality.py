"""Data-quality reports on trips, the zone lookup and weather coverage.

Column-wise checks are computed in one aggregation pass over the input and
then unpivoted to one row per column or rule, so a check over many columns
still reads the data once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare.functions import exact_mean, exact_stddev, mean_minutes, names_where
from rainfare.operators.cleaning import dedupe_trips, distance_ok, fare_ok
from rainfare.operators.enrich import checked_lookup
from rainfare.schemas import TRIP_SCHEMA

NULL_RATE_LIMIT = 0.01
OUTLIER_K = 3.0
OUTLIER_COLUMNS = ["trip_distance", "fare_amount", "total_amount", "trip_duration_minutes"]
REQUIRED_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
# Accepted values of the coded trip columns.
ACCEPTED_CODES: dict[str, list] = {
    "VendorID": [1, 2],
    "RatecodeID": [1, 2, 3, 4, 5, 6],
    "payment_type": [0, 1, 2, 3, 4, 5, 6],
    "store_and_fwd_flag": ["Y", "N"],
}


def _unpivot(
    wide: DataFrame, names: Sequence[str], value_columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Turn a one-row frame with columns ``{name}{suffix}`` into one row per name.

    Columns named in ``keep`` are repeated on every output row.
    """
    rows = [
        F.struct(
            F.lit(name).alias("_name"),
            *[F.col(f"`{name}{suffix}`").alias(out) for out, suffix in value_columns.items()],
        )
        for name in names
    ]
    return wide.select(*keep, F.inline(F.array(*rows)))


def null_rates(df: DataFrame, limit: float = NULL_RATE_LIMIT) -> DataFrame:
    """Per column: null_count, null_rate and within_limit (rate under ``limit``).

    NaN is a value, not NULL.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__nulls") for c in df.columns],
    )
    long = _unpivot(counts, df.columns, {"null_count": "__nulls"}, keep=["_rows"]).select(
        F.col("_name").alias("column_name"), "null_count", "_rows"
    )
    rate = F.try_divide(F.col("null_count").cast("double"), F.col("_rows"))
    return long.select(
        "column_name",
        "null_count",
        rate.alias("null_rate"),
        (rate < F.lit(limit)).alias("within_limit"),
    )


# Decimal places of each outlier measure; durations are measured in whole seconds.
MEASURE_SCALES = {"trip_distance": 2, "fare_amount": 2, "total_amount": 2}
SECONDS_MEASURES = {"trip_duration_minutes"}


def _mean_and_stddev(column: str) -> tuple[Column, Column]:
    """Exact mean and sample deviation of a measure, from decimal sums."""
    if column in SECONDS_MEASURES:
        m = F.col(column)
        seconds = F.when(~F.isnan(m), F.round(m * 60).cast("bigint"))
        return mean_minutes(column), exact_stddev(seconds, 0) / 60
    scale = MEASURE_SCALES.get(column, 4)
    return exact_mean(column, scale), exact_stddev(column, scale)


def measure_bounds(
    fact: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, k: float = OUTLIER_K
) -> dict[str, tuple]:
    """Mean, sample stddev and the k-sigma bounds of each column, from one aggregation job.

    Means and deviations come from exact decimal sums, so the bounds do not
    depend on how the rows are partitioned. Only these few numbers reach the
    driver; they become literals of the counting pass, so the fact is read
    twice in all, never once per bound.
    """
    stats = []
    for c in columns:
        mean, sd = _mean_and_stddev(c)
        stats += [mean.alias(f"{c}__mean"), sd.alias(f"{c}__stddev")]
    row = fact.agg(*stats).first()
    bounds = {}
    for c in columns:
        mean, sd = row[f"{c}__mean"], row[f"{c}__stddev"]
        ok = mean is not None and sd is not None
        bounds[c] = (mean, sd, mean - k * sd if ok else None, mean + k * sd if ok else None)
    return bounds


def _outside(column: str, lower: float | None, upper: float | None) -> Column:
    if lower is None or upper is None:
        return F.lit(False)
    c = F.col(column)
    return F.coalesce((c < F.lit(lower)) | (c > F.lit(upper)), F.lit(False))


def outlier_summary(
    fact: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, k: float = OUTLIER_K
) -> DataFrame:
    """Per measure: mean, sample stddev, mean -/+ k stddev, and rows strictly outside.

    NULL values are neither counted nor outliers. The measures are stored once, as bounds and
    counts each read them.
    """
    fact = fact.select(*columns).checkpoint()
    bounds = measure_bounds(fact, columns, k)
    counts = fact.agg(
        *[F.count_if(_outside(c, bounds[c][2], bounds[c][3])).alias(f"{c}__n") for c in columns]
    )
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[
                    F.lit(v).cast("double").alias(name)
                    for name, v in zip(("mean", "stddev", "lower", "upper"), bounds[c])
                ],
                F.col(f"{c}__n").alias("n_outliers"),
            )
            for c in columns
        ]
    )
    return counts.select(F.inline(stats))


def outlier_rows(
    fact: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, k: float = OUTLIER_K
) -> DataFrame:
    """Processed trips with a measure outside its bounds, naming those measures."""
    named = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID", "PULocationID"]
    fact = fact.select(*named, *columns).checkpoint()
    bounds = measure_bounds(fact, columns, k)
    outside = names_where([(c, _outside(c, bounds[c][2], bounds[c][3])) for c in columns])
    return fact.withColumn("outlier_columns", outside).where(F.size("outlier_columns") > 0)


def default_rules() -> dict[str, Column]:
    """Business rules on raw trip values; a NULL or NaN operand fails a rule."""
    total = F.col("total_amount")
    return {
        "positive_distance": distance_ok(),
        "positive_fare": fare_ok(),
        "positive_duration": F.coalesce(
            F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"), F.lit(False)
        ),
        "nonnegative_total": F.coalesce((total >= 0) & ~F.isnan(total), F.lit(False)),
    }


def rule_checks(records: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Per rule: rows checked, rows failing and the valid share."""
    rules = dict(rules or default_rules())
    counts = records.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"{name}__bad") for name, cond in rules.items()],
    )
    long = _unpivot(counts, list(rules), {"n_violations": "__bad"}, keep=["_rows"])
    return long.select(
        F.col("_name").alias("rule"),
        F.col("_rows").alias("n_checked"),
        "n_violations",
        (1 - F.try_divide(F.col("n_violations").cast("double"), F.col("_rows"))).alias(
            "valid_share"
        ),
    )


def _lossless(c: Column, stored: T.DataType, expected: T.DataType) -> Column:
    """Whether a non-NULL value converts to the expected type and back unchanged."""
    converted = c.try_cast(expected)
    if isinstance(stored, T.StringType) and isinstance(expected, T.NumericType):
        # The spelling of a number may differ; its value may not.
        exact = c.try_cast("decimal(38,10)")
        return converted.isNotNull() & F.coalesce(converted.cast("double") == exact.cast("double"), converted.isNotNull())
    if isinstance(stored, T.StringType):
        return converted.isNotNull()
    back = converted.try_cast(stored)
    return converted.isNotNull() & F.coalesce(back.eqNullSafe(c), F.lit(False))


def schema_check(df: DataFrame, expected: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Per declared column: presence, stored type and values not convertible losslessly."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    counts = []
    for field in expected.fields:
        actual = stored.get(field.name)
        if actual is None:
            n_bad = F.lit(None).cast("bigint")
        elif actual == field.dataType:
            n_bad = F.lit(0).cast("bigint")
        else:
            c = F.col(f"`{field.name}`")
            n_bad = F.count_if(c.isNotNull() & ~_lossless(c, actual, field.dataType))
        counts.append(n_bad.alias(f"{field.name}__bad"))
    wide = df.agg(*counts) if any(f.name in stored for f in expected.fields) else df.sparkSession.range(1).select(*counts)
    long = _unpivot(wide, expected.fieldNames(), {"n_bad": "__bad"})
    meta = F.create_map(
        *[
            x
            for f in expected.fields
            for x in (
                F.lit(f.name),
                F.struct(
                    F.lit(f.dataType.simpleString()).alias("expected_type"),
                    F.lit(f.name in stored).alias("present"),
                    F.lit(stored[f.name].simpleString() if f.name in stored else None)
                    .cast("string")
                    .alias("actual_type"),
                ),
            )
        ]
    )
    info = meta[F.col("_name")]
    return long.select(
        F.col("_name").alias("column_name"),
        info["expected_type"].alias("expected_type"),
        info["present"].alias("present"),
        info["actual_type"].alias("actual_type"),
        "n_bad",
    )


def missing_required(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows lacking any required value, with ``missing`` naming the NULL columns in order."""
    missing = names_where([(c, F.col(c).isNull()) for c in required])
    return df.withColumn("missing", missing).where(F.size("missing") > 0)


def _code_text(c: Column, dtype: T.DataType) -> Column:
    """A code value as text; whole doubles print without a decimal part."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = ~F.isnan(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e18))
        return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def unexpected_values(df: DataFrame, accepted: Mapping[str, list] | None = None) -> DataFrame:
    """Per coded column and value outside its accepted set: the rows carrying it.

    One pass: each row contributes only its unexpected codes, which are then
    counted with partial aggregation before the shuffle.
    """
    accepted = dict(accepted or ACCEPTED_CODES)
    types = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for name, values in accepted.items():
        c = F.col(name)
        bad = c.isNotNull() & ~F.coalesce(c.isin(values), F.lit(False))
        items.append(
            F.when(bad, F.struct(F.lit(name).alias("column_name"), _code_text(c, types[name]).alias("value")))
        )
    found = F.filter(F.array(*items), lambda x: x.isNotNull())
    exploded = df.select(F.explode(found).alias("u")).select("u.column_name", "u.value")
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def check_relationship(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_key: str,
    key_name: str = "key",
) -> DataFrame:
    """Per child column and non-NULL key with no parent row: the child rows carrying it.

    Keys are counted first (partial aggregation collapses busy keys), so the
    anti join sees one row per distinct key, not one per child row.
    """
    key_type = parent.schema[parent_key].dataType
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast(key_type).alias(key_name))
            for c in columns
        ]
    )
    used = (
        child.select(F.inline(pairs))
        .where(F.col(key_name).isNotNull())
        .groupBy("column_name", key_name)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = checked_lookup(
        parent.select(F.col(parent_key).alias(key_name)).distinct(), key_name, "parent"
    )
    return used.join(known, key_name, "left_anti").select("column_name", key_name, "n_rows")


def orphan_keys(
    trips: DataFrame,
    zones: DataFrame,
    columns: Sequence[str] = ("PULocationID", "DOLocationID"),
) -> DataFrame:
    """Per location column and zone id absent from the zone lookup: the trips carrying it."""
    parent = zones.select(F.col("LocationID").cast("bigint").alias("LocationID"))
    return check_relationship(trips, columns, parent, "LocationID", "location_id")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (NaN is a value)."""
    return df.where(F.col(column).isNull())


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL or not above zero."""
    c = F.col(column)
    return df.where(c.isNull() | (c <= 0))


# Borough text taken as a placeholder rather than a name, after trimming and lower-casing.
PLACEHOLDER_BOROUGHS = ["n/a", "unknown"]


def zone_key_check(zones: DataFrame) -> DataFrame:
    """Per zone id and issue: repeated_id, missing_borough, padded_borough, placeholder_borough.

    ``n_rows`` is the number of rows with that id.
    """
    b = F.col("Borough")
    trimmed = F.trim(b)
    per_id = zones.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(b.isNull() | (trimmed == "")).alias("missing"),
        F.max(F.coalesce(b != trimmed, F.lit(False))).alias("padded"),
        F.max(F.coalesce(F.lower(trimmed).isin(PLACEHOLDER_BOROUGHS), F.lit(False))).alias("placeholder"),
    )
    issues = names_where(
        [
            ("repeated_id", F.col("n_rows") > 1),
            ("missing_borough", F.col("missing")),
            ("padded_borough", F.col("padded")),
            ("placeholder_borough", F.col("placeholder")),
        ]
    )
    return per_id.select("LocationID", F.explode(issues).alias("issue"), "n_rows")


def weather_coverage(clean: DataFrame, dim: DataFrame, days: DataFrame) -> DataFrame:
    """Per trip day: trips, whether weather and precipitation exist, and responses covering it."""
    trip_days = (
        clean.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    have = dim.select(
        F.col("date").alias("pickup_date"),
        F.lit(True).alias("_has"),
        F.col("precip").isNotNull().alias("_precip"),
    )
    responses = (
        days.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        trip_days.join(have, "pickup_date", "left")
        .join(responses, "pickup_date", "left")
        .select(
            "pickup_date",
            "n_trips",
            F.coalesce("_has", F.lit(False)).alias("has_weather"),
            F.coalesce("_precip", F.lit(False)).alias("has_precip"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_responses"),
        )
    )


def stage_row_counts(frames) -> DataFrame:
    """Rows at each stage: raw, distinct and clean trips, processed trips, zones and weather.

    All trip counts come from one grouping of the records (each distinct record
    with its copy count and validity). Every clean trip becomes one processed
    trip, as the checked lookups never repeat or drop one; a zone lookup that
    repeats an id is an error here too. All counts form one plan.
    """
    frames.zone_table
    groups = dedupe_trips(frames.trips).select("n_copies", (distance_ok() & fare_ok()).alias("kept"))
    trip_counts = groups.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("bigint").alias("raw_trips"),
        F.count(F.lit(1)).alias("distinct_trips"),
        F.count_if("kept").alias("clean_trips"),
        F.count_if("kept").alias("processed_trips"),
    )
    trip_stages = trip_counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("n_rows"))
                    for stage in ("raw_trips", "distinct_trips", "clean_trips", "processed_trips")
                ]
            )
        )
    )
    counted = [
        ("zones", frames.zones),
        ("weather_days", frames.weather_days),
        ("weather_dates", frames.weather_dim),
    ]
    out = trip_stages
    for stage, df in counted:
        out = out.unionByName(
            df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("n_rows"))
        )
    return out
