"""Flattening weather responses, choosing one row per date, and the lookup joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rainfare.operators import cleaning, enrich, metrics, weather
from tests.rows import D, TS, doc, docs_df, golden_trips, golden_weather_dim, golden_zones, zones_df


def test_short_arrays_pad_and_malformed_dates_are_null(spark):
    docs = docs_df(
        spark,
        [doc(1, TS(2024, 2, 1), ["2024-01-01", "15/03/2024", "2024-01-03"], [1.0, 2.0, 3.0], [0.0, 0.0, 0.0], [0.1, 0.5])],
    )
    rows = weather.weather_days(docs).orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1, 2]
    assert [r.date for r in rows] == [D(2024, 1, 1), None, D(2024, 1, 3)]
    assert rows[2].precip is None


def test_null_or_empty_arrays_give_no_rows(spark):
    docs = docs_df(
        spark,
        [
            doc(1, TS(2024, 2, 1), ["2024-01-01"], [1.0], None, [0.1]),
            doc(2, TS(2024, 2, 1), [], [], [], []),
            doc(3, TS(2024, 2, 1), ..., None, None, None),
        ],
    )
    assert weather.weather_days(docs).count() == 0


def test_latest_response_wins_even_with_null_values(spark):
    docs = docs_df(
        spark,
        [
            doc(1, TS(2024, 2, 1), ["2024-01-01", "2024-01-02"], [1.0, 2.0], [0.0, 0.0], [0.1, 0.2]),
            doc(2, TS(2024, 3, 1), ["2024-01-02"], [9.0], [9.0], [None]),
            doc(3, TS(2024, 3, 1), ["2024-01-01"], [5.0], [5.0], [5.0]),
            doc(0, TS(2024, 3, 1), ["2024-01-01"], [7.0], [7.0], [7.0]),
        ],
    )
    dim = {r.date: r for r in weather.weather_dim(weather.weather_days(docs)).collect()}
    assert dim[D(2024, 1, 2)].precip is None and dim[D(2024, 1, 2)].doc_id == 2
    assert dim[D(2024, 1, 1)].doc_id == 3


def test_enrich_golden(spark):
    clean = metrics.trip_metrics(cleaning.clean_trips(golden_trips(spark)))
    out = enrich.enrich_trips(
        clean, enrich.checked_zones(golden_zones(spark)), enrich.checked_weather(golden_weather_dim(spark))
    )
    assert out.count() == clean.count()
    by_total = {r.total_amount: r for r in out.collect()}
    assert by_total[-5.0].pickup_borough is None and by_total[-5.0].precip == 0.6
    assert by_total[12.0].pickup_date == D(2023, 1, 4) and by_total[12.0].precip is None
    assert by_total[9.0].pickup_date is None and by_total[9.0].pickup_borough is None


def test_repeated_zone_id_is_an_error(spark):
    zones = zones_df(spark, [(1, "Alpha", None, None), (1, "Alpha again", None, None)])
    with pytest.raises(enrich.RepeatedKeyError):
        enrich.checked_zones(zones)


def test_large_lookup_falls_back_to_shuffle_join_with_same_rows(spark):
    clean = metrics.trip_metrics(cleaning.clean_trips(golden_trips(spark)))
    zones, dim = golden_zones(spark), golden_weather_dim(spark)
    small = enrich.enrich_trips(clean, enrich.checked_zones(zones), enrich.checked_weather(dim))
    large = enrich.enrich_trips(
        clean, enrich.checked_zones(zones, max_broadcast_rows=0), enrich.checked_weather(dim, max_broadcast_rows=0)
    )
    key = lambda r: str(tuple(r))
    assert sorted(small.collect(), key=key) == sorted(large.collect(), key=key)


def test_borough_kept_exactly_as_stored(spark):
    clean = metrics.trip_metrics(cleaning.clean_trips(golden_trips(spark)))
    zones = zones_df(spark, [(1, "Eastmere ", None, None), (2, "N/A", None, None)])
    out = enrich.enrich_trips(clean, enrich.checked_zones(zones), enrich.checked_weather(golden_weather_dim(spark)))
    boroughs = {r.pickup_borough for r in out.collect()}
    assert {"Eastmere ", "N/A", None} == boroughs
    assert out.where(F.col("pickup_borough") == "Eastmere").count() == 0


def test_prepare_weather_accepts_flat_or_raw(spark):
    raw = docs_df(spark, [doc(1, TS(2024, 2, 1), ["2024-01-01", "bad"], [1.0, 2.0], [0.0, 0.0], [0.1, None])])
    from_raw = weather.prepare_weather(raw)
    flat = spark.createDataFrame(
        [("2024-01-01", "1", 0, "0.1", "x"), ("bad", "2.0", 0, None, "y")],
        "date string, temp_max string, temp_min int, precip string, extra string",
    )
    from_flat = weather.prepare_weather(flat)
    assert from_flat.columns == from_raw.columns == ["date", "temp_max", "temp_min", "precip"]
    key = lambda r: str(tuple(r))
    assert sorted(from_flat.collect(), key=key) == sorted(from_raw.collect(), key=key)
    assert [f.dataType.simpleString() for f in from_flat.schema.fields] == ["date", "double", "double", "double"]


def test_raw_date_text_is_kept_when_not_parsing(spark):
    docs = docs_df(spark, [doc(1, TS(2024, 4, 1), ["2024-03-14", "15/03/2024"], [1.0, 2.0], [0.0, 0.0], [0.0, 0.3])])
    raw = [r.date for r in weather.weather_days(docs, parse_dates=False).orderBy("pos").collect()]
    parsed = [r.date for r in weather.weather_days(docs).orderBy("pos").collect()]
    assert raw == ["2024-03-14", "15/03/2024"]
    assert parsed == [D(2024, 3, 14), None]
    typed = weather.cast_weather(weather.weather_days(docs))
    assert [r.date for r in typed.orderBy("date").collect()] == [None, D(2024, 3, 14)]
