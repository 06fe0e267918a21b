"""Work tables in the session's shared folder, and row selection by document id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.plans.workspace import shared_root


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh path below the shared folder."""
    return f"{shared_root(spark)}/rainfare-llm/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back: its lineage ends there.

    What depends on task order (row numbers, partition ids) is fixed by the write, and
    executors lost later cost no recomputation.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(id_column: str, parts: int, part: int):
    """True for the documents that no model may learn from: crc32 of the id's text modulo ``parts``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part


def without(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``.

    The list of dropped ids is the short side, so Spark can broadcast it when it is small
    and otherwise joins by shuffle; texts move only in the second case.
    """
    return docs.join(dropped.select(id_column), id_column, "left_anti").select(docs.columns)
