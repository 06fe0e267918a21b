"""Trip files of several deliveries, whose types and column spelling differ, as one table.

Reading such files in one go takes one file's schema for all: columns spelled otherwise become
NULL, and numbers of another type fail or change. Here, the footer of every file tells its own
schema. Files that agree are read together, each group is converted to the declared columns, and
the groups are put together. A value that the declared type can't hold exactly stops the read, as
does a file without one of the columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare.schemas import TRIP_SCHEMA
from rainfare.sources.readers import SchemaMismatchError, readable_as

# Whole numbers up to this size are exact in a double.
EXACT_DOUBLE = 2**53
FOOTERS_AT_ONCE = 16


def parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all Parquet files below a folder; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return sorted(row["path"] for row in files.load(folder).select("path").collect())


def exactly(stored: T.StructField, declared: T.StructField) -> Column:
    """A stored column in its declared type; a value that would change is an error."""
    value = F.col(f"`{stored.name}`")
    converted = value.try_cast(declared.dataType)
    if stored.dataType == declared.dataType:
        return value.alias(declared.name)
    message = F.concat(F.lit(f"column {declared.name!r} can't hold exactly "), value.cast("string"))
    changed = F.raise_error(message).cast(declared.dataType)
    if isinstance(declared.dataType, T.LongType) and isinstance(stored.dataType, (T.DoubleType, T.FloatType)):
        same = (F.abs(value) <= EXACT_DOUBLE) & (converted.cast("double") == value)
    elif isinstance(declared.dataType, T.DoubleType) and isinstance(stored.dataType, (T.LongType, T.DecimalType)):
        same = (F.abs(value) <= EXACT_DOUBLE) & (converted.cast(stored.dataType) == value)
    elif readable_as(stored.dataType, declared.dataType):
        return converted.alias(declared.name)
    else:
        raise SchemaMismatchError(
            f"column {declared.name!r} is {stored.dataType.simpleString()}, expected {declared.dataType.simpleString()}"
        )
    return F.when(value.isNull() | same, converted).otherwise(changed).alias(declared.name)


def conformed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of ``rows``, found whatever the case of their names."""
    stored: dict[str, list[T.StructField]] = {}
    for field in rows.schema.fields:
        stored.setdefault(field.name.lower(), []).append(field)
    wrong = [f.name for f in schema.fields if len(stored.get(f.name.lower(), [])) != 1]
    if wrong:
        raise SchemaMismatchError(f"{rows.inputFiles()[0]}: columns missing or stored twice: {', '.join(wrong)}")
    return rows.select(*[exactly(stored[f.name.lower()][0], f) for f in schema.fields])


def read_mixed_trips(spark: SparkSession, folder: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """All trip records of the Parquet files below ``folder``, every row kept, in declared types."""
    paths = parquet_files(spark, folder)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    alike: dict[str, tuple[T.StructType, list[str]]] = {}
    for path, own in zip(paths, schemas, strict=True):
        alike.setdefault(own.json(), (own, []))[1].append(path)
    groups = [conformed(spark.read.schema(own).parquet(*same), schema) for own, same in alike.values()]
    if not groups:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, groups)
