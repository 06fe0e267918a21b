"""Weather responses: flattening parallel arrays and choosing one row per date.

A response holds four arrays under ``daily`` aligned by position: the ISO
dates and three daily measures. Flattening zips them by position; the daily
dimension then keeps, for each date, the row of the most recently fetched
response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ISO calendar date format of the weather arrays.
ISO_DATE = "yyyy-MM-dd"


def weather_days(docs: DataFrame, parse_dates: bool = True) -> DataFrame:
    """One row per response and array position, the four arrays zipped.

    A response with any NULL array, or only empty arrays, gives no rows; a
    shorter array gives NULL at its missing positions. ``date`` is parsed as an
    ISO date, NULL when malformed (never an error); with ``parse_dates=False``
    the raw text is kept instead. Columns: doc_id, pos, fetched_at, date,
    temp_max, temp_min, precip.
    """
    zipped = F.arrays_zip(
        F.col("daily.time").alias("time"),
        F.col("daily.temperature_2m_max").alias("temp_max"),
        F.col("daily.temperature_2m_min").alias("temp_min"),
        F.col("daily.precipitation_sum").alias("precip"),
    )
    days = docs.select("doc_id", "fetched_at", F.posexplode(zipped).alias("pos", "day"))
    raw_date = F.col("day.time")
    date = F.try_to_date(raw_date, ISO_DATE) if parse_dates else raw_date
    return days.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        date.alias("date"),
        F.col("day.temp_max").cast("double").alias("temp_max"),
        F.col("day.temp_min").cast("double").alias("temp_min"),
        F.col("day.precip").cast("double").alias("precip"),
    )


def weather_dim(days: DataFrame) -> DataFrame:
    """One row per known date, taken whole from the latest fetched response.

    Ties on ``fetched_at`` go to the larger doc_id (then the later position).
    The winning row is kept even when its measures are NULL. Columns: date,
    temp_max, temp_min, precip, doc_id. An aggregation, not a window: partial
    aggregation keeps the shuffle to one small buffer per date and task.
    """
    latest = F.max_by(
        F.struct("temp_max", "temp_min", "precip", "doc_id"),
        F.struct("fetched_at", "doc_id", "pos"),
    )
    return (
        days.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(latest.alias("w"))
        .select("date", "w.temp_max", "w.temp_min", "w.precip", "w.doc_id")
    )


def cast_weather(flat: DataFrame) -> DataFrame:
    """Type already-flat weather rows: ISO ``date`` parsed, the three measures as double.

    Malformed dates and values that are not numbers become NULL, never an
    error; columns other than the four are dropped.
    """
    date = F.col("date")
    parsed = date if flat.schema["date"].dataType.simpleString() == "date" else F.try_to_date(
        date.cast("string"), ISO_DATE
    )
    return flat.select(
        parsed.alias("date"),
        *[F.col(c).try_cast("double").alias(c) for c in ("temp_max", "temp_min", "precip")],
    )


def prepare_weather(weather: DataFrame) -> DataFrame:
    """Typed daily weather rows from either flat rows (with a ``date`` column) or raw responses.

    Raw responses are flattened by position first; both shapes end with the
    same typed columns: date, temp_max, temp_min, precip.
    """
    if "date" in weather.columns:
        return cast_weather(weather)
    return weather_days(weather).select("date", "temp_max", "temp_min", "precip")
