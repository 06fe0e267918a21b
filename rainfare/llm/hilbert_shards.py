"""Shards that follow a Hilbert curve through the documents' metadata.

Each metadata column is quantised into 2^bits steps of about equal row counts, text by the order
of its whole values. The steps of all columns give a cell of a grid, and the Hilbert curve numbers the cells so that neighbours
on the curve are neighbours in every column. Documents sorted by that number and cut into
runs of equal row counts give files whose min/max statistics are narrow in all the columns at
once, so a reader prunes files on any of them.

Only DataFrame functions are used. The sort is a range shuffle on (curve number, id), which
splits even a cell that holds a third of all rows; the global position of a row is its
position in its sorted partition plus the rows of the partitions before.

Defined results: a NULL text has no bytes; a NULL metadata value falls in the first step;
rows with equal cells are ordered by id, then by text hash; rows equal in all of these are
interchangeable. An empty table gives no rows. With fewer rows than shards, some shards stay
empty. Columns not named as dimensions play no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainfare.llm.tables import saved

BITS = 5
#: Rows of one sorted partition keep their position in the low 33 bits of Spark's row numbers.
_ROW_BITS = 33


def comparable(column: str, kind: T.DataType) -> Column:
    """A value that orders as the column does: text stays whole, all else becomes a number."""
    if isinstance(kind, T.StringType):
        return F.col(column)
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.unix_timestamp(F.col(column).cast("timestamp")).cast("double")
    return F.col(column).cast("double")


def text_cuts(rows: DataFrame, column: str, steps: int) -> list[tuple[str, int]]:
    """The whole values that end a step of equal row counts, and how many steps each one ends.

    The distinct values are sorted over all tasks and their row counts summed up in that order.
    At most ``steps`` values come back, however many there are.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranged = saved(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "shard-values")
    sums = ranged.groupBy("part").agg(F.sum("n").alias("n"))
    # One row per sorted partition: as small as the partition count.
    starts = sums.select(
        "part",
        (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ends = ranged.join(F.broadcast(starts), "part").select("value", "n", "total", upto.alias("upto"))
    ended = ends.select("value", F.expr(f"upto * {steps} div total - (upto - n) * {steps} div total").alias("ended"))
    return [(row["value"], row["ended"]) for row in ended.where("ended > 0").collect()]


def with_curve(cells: DataFrame, steps: Sequence[str], bits: int) -> DataFrame:
    """Add ``curve``: the position on the Hilbert curve of the grid cell that ``steps`` name.

    The grid is unfolded from its coarsest halves to its finest (Skilling's transform): at each
    level and dimension the lower bits are mirrored or swapped with those of the first one.
    A Gray code then orders the cells of each level, and the bits of all dimensions interleave.
    """
    n = len(steps)

    def levels(low: int) -> Column:
        pairs = [(1 << b, d) for b in range(bits - 1, low - 1, -1) for d in range(n)]
        return F.array(*[F.struct(F.lit(q).alias("q"), F.lit(d).alias("d")) for q, d in pairs])

    def unfold(x: Column, at: Column) -> Column:
        swap = x[0].bitwiseXOR(F.get(x, at["d"])).bitwiseAND(at["q"] - 1)
        mirrored = F.get(x, at["d"]).bitwiseAND(at["q"]) != 0
        return F.transform(
            x,
            lambda v, i: F.when(mirrored & (i == 0), v.bitwiseXOR(at["q"] - 1))
            .when(~mirrored & ((i == 0) | (i == at["d"])) & (at["d"] != 0), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def flip(t: Column, at: Column) -> Column:
        return F.when(
            (at["d"] == n - 1) & (F.get("gray", F.lit(n - 1)).bitwiseAND(at["q"]) != 0),
            t.bitwiseXOR(at["q"] - 1),
        ).otherwise(t)

    def interleave(code: Column, at: Column) -> Column:
        bit = F.get("gray", at["d"]).bitwiseXOR(F.col("flips")).bitwiseAND(at["q"]) != 0
        return code * 2 + bit.cast("long")

    cell = F.array(*[F.col(s).cast("int") for s in steps])
    folded = F.aggregate(levels(1), cell, unfold) if bits > 1 else cell
    gray = F.transform(
        "folded",
        lambda _, i: F.aggregate(F.slice("folded", F.lit(1), i + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)),
    )
    flips = F.aggregate(levels(1), F.lit(0), flip) if bits > 1 else F.lit(0)
    return (
        cells.withColumn("folded", folded)
        .withColumn("gray", gray)
        .withColumn("flips", flips)
        .withColumn("curve", F.aggregate(levels(0), F.lit(0).cast("long"), interleave))
        .drop("folded", "gray", "flips")
    )


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot and the curve position.

    Shard row counts differ by one at most; slots count from 0 in each shard in curve order.
    ``size`` is the text's bytes plus one. ``"size"`` may be named among the dimensions.
    """
    if not 1 <= bits * len(dimensions) <= 62:
        raise ValueError("bits times dimensions must lie between 1 and 62")
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = docs.withColumn("size", (F.octet_length(text) + 1).cast("long"))
    kinds = {f.name: f.dataType for f in base.schema}
    rows = saved(
        base.select(
            F.col(id_column).alias("id"),
            "size",
            F.crc32(text.cast("binary")).alias("text_crc32"),
            *[comparable(c, kinds[c]).alias(f"d{i}") for i, c in enumerate(dimensions)],
        ),
        "shard-keys",
    )
    names = [f"d{i}" for i in range(len(dimensions))]
    texts = [name for name, c in zip(names, dimensions, strict=True) if isinstance(kinds[c], T.StringType)]
    numbers = [name for name in names if name not in texts]
    cuts = {name: text_cuts(rows, name, 1 << bits) for name in texts}
    if numbers:
        shares = [i / (1 << bits) for i in range(1, 1 << bits)]
        found = rows.agg(*[F.percentile_approx(name, shares).alias(name) for name in numbers]).first()
        cuts |= {name: [(cut, 1) for cut in found[name] or []] for name in numbers}
    steps = [
        sum((F.when(F.col(name) > cut, ended).otherwise(0) for cut, ended in cuts[name]), F.lit(0)) for name in names
    ]
    placed = rows.select("id", "size", "text_crc32", *[s.alias(f"s{i}") for i, s in enumerate(steps)])
    placed = with_curve(placed, [f"s{i}" for i in range(len(dimensions))], bits)
    order = ["curve", "id", "text_crc32"]
    ranged = saved(
        placed.select("id", "size", "text_crc32", "curve")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id()),
        "shard-order",
    ).withColumn("part", F.shiftright("row", _ROW_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("part").agg(F.count("*").alias("n"))
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = ranged.count()
    # One row per sorted partition: as small as the partition count.
    ranked = ranged.join(F.broadcast(starts), "part").withColumn(
        "rank", F.col("start") + F.col("row") - F.shiftleft("part", _ROW_BITS)
    )
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        "shard",
        (F.col("rank") - first).alias("slot"),
        "curve",
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents to one folder per shard, rows in curve order within each file.

    A shard may span several files, each a run of the curve, so that no task writes a whole shard.
    """
    places = placed.select(id_column, "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, id_column)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
