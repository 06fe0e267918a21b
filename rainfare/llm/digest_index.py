"""Exact de-duplication against a persistent index of text digests.

The index is a catalog table of (digest, keep_id), bucketed and sorted by digest. A new batch
is reduced to its distinct digests; a sort-merge anti-join with the index finds those never
seen before and only they are appended. The index side of the join is never shuffled, so a
batch costs what the batch holds, however large the index has grown.

Defined results:
* texts are equal when identical byte for byte; a NULL text counts as empty;
* of the equal texts of one batch the row with the largest id stays; a text that an earlier
  batch brought in keeps its earlier row, and every later copy is dropped;
* a row repeated with the same id and text is one document: ``kept`` holds for each of its
  rows, and ``drop_copies`` returns one of them;
* an empty batch gives no rows; columns other than the id and the text are not read.

Replaying a batch after a failed append is safe: digests that did arrive still name the
same row as the one to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.tables import saved, without, work_path

BUCKETS = 64


class DigestIndex:
    """An index table that de-duplicates the batches given to it, one after another."""

    def __init__(self, spark: SparkSession, name: str, path: str | None = None, buckets: int = BUCKETS):
        """Open table ``name``, or create it with its files at ``path`` (shared folder by default)."""
        self.spark, self.name, self.buckets = spark, name, buckets
        if not spark.catalog.tableExists(name):
            empty = spark.createDataFrame([], "digest binary, keep_id long")
            self._append(empty, path or work_path(spark, "digest-index"))

    def _append(self, rows: DataFrame, path: str | None = None) -> None:
        # Bucketing numbers rows this way. Each bucket goes to one task, so that an append adds one file
        # for each bucket, whatever the number of tasks.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        writer = rows.repartition(self.buckets, bucket).write.mode("append").format("parquet")
        writer = writer.option("path", path) if path else writer
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Index a batch; one row per input row: id, keep_id, group_size, kept, text_sha256.

        ``group_size`` counts the rows of this batch with the same text.
        """
        text = F.coalesce(F.col(text_column), F.lit(""))
        hashed = saved(
            docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")),
            "digests",
        )
        groups = saved(
            hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
            "digest-groups",
        )
        index = self.spark.table(self.name)
        self._append(groups.join(index.hint("merge"), "digest", "left_anti").select("digest", "keep_id"))
        index = self.spark.table(self.name)
        owners = saved(groups.drop("keep_id").join(index.hint("merge"), "digest"), "digest-owners")
        # Both sides come from plain files: adaptive execution can split a digest with very many rows.
        return hashed.join(owners, "digest").select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            (F.col("id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_copies(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """The rows of a batch that stay, with all their columns."""
        decided = saved(self.add(docs, id_column, text_column), "digest-decisions")
        staying = without(docs, decided.where(~F.col("kept")), id_column)
        repeated = decided.where("kept").groupBy(id_column).count().where("count > 1")
        if repeated.isEmpty():
            return staying
        once = staying.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
        return without(staying, repeated, id_column).unionByName(once.select(docs.columns))
