"""Readers for the three inputs and for published tables.

Readers are lazy: they resolve file footers or a declared schema and return a
DataFrame; no rows are read until an action runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare.schemas import REPORT_SCHEMA, TRIP_SCHEMA, WEATHER_DOC_SCHEMA, ZONE_SCHEMA


class SchemaMismatchError(ValueError):
    """A declared input column is missing or stored with an unreadable type."""


# Stored types that can be read as a declared type without losing values. A long beyond 2^53,
# which a double cannot hold, makes the read fail (see `conform`).
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType),
    T.IntegerType: (T.ByteType, T.ShortType),
    T.DoubleType: (T.FloatType, T.ByteType, T.ShortType, T.IntegerType, T.LongType),
}


def readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether values of the stored type can be read as the declared type losslessly."""
    if stored == declared:
        return True
    return isinstance(stored, _WIDENINGS.get(type(declared), ()))


def _converted(field: T.StructField, stored: T.DataType) -> Column:
    """The column in its declared type; a long that a double cannot hold is an error."""
    value = F.col(field.name)
    converted = value.cast(field.dataType)
    if isinstance(stored, T.LongType) and isinstance(field.dataType, T.DoubleType):
        message = F.lit(f"column {field.name!r} holds an integer beyond 2^53")
        return F.when(F.abs(value) > 2**53, F.raise_error(message).cast("double")).otherwise(converted)
    return converted


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns in order, cast to their types, then any extras.

    Raises SchemaMismatchError when a declared column is missing or has a type
    that cannot be read as the declared one; it never invents a NULL column.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
        elif not readable_as(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))
    declared = [_converted(f, stored[f.name]).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in set(schema.fieldNames())]
    return df.select(*declared, *extra)


def read_trips(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Read trip records from Parquet with a declared schema, every row as stored.

    Repeats, NULLs, NaN and fractions of a second are all kept; timestamps stay
    zone-less. Extra stored columns follow the declared ones unchanged.
    """
    return conform(spark.read.parquet(path), schema, source=f"trips at {path}")


def read_trip_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read reports of identified trips from Parquet with a declared schema, every row as stored."""
    return conform(spark.read.parquet(path), REPORT_SCHEMA, source=f"trip reports at {path}")


def read_zones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the zone lookup from Parquet, or from CSV with a header and inferred types.

    CSV fields keep their blanks exactly; an empty field becomes NULL.
    """
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path)
        )
    if fmt == "parquet":
        return conform(spark.read.parquet(path), ZONE_SCHEMA, source=f"zones at {path}")
    raise ValueError(f"unsupported zone format {fmt!r}")


def read_weather_docs(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read saved weather responses as nested rows.

    JSON files may each hold one pretty-printed document spread over many
    lines; they are read whole with the declared schema, so whole numbers come
    back as double and empty or all-NULL arrays keep their declared type. A
    multi-line JSON file is not splittable, so this scales by the file count.
    """
    if fmt == "json":
        return (
            spark.read.schema(WEATHER_DOC_SCHEMA)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("recursiveFileLookup", True)
            .json(path)
        )
    if fmt == "parquet":
        return conform(spark.read.parquet(path), WEATHER_DOC_SCHEMA, source=f"weather at {path}")
    raise ValueError(f"unsupported weather format {fmt!r}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a published table or view by its catalog name."""
    return spark.table(name)
