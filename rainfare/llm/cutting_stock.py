"""Pack documents into fixed-length token sequences as a cutting-stock problem.

Each document's token ids, closed by an end id, are cut into full sequences and one shorter
rest; a rest of over half a sequence gives off one half, since pieces of up to a half fit
together with hardly any padding. The exact lengths of the pieces form a histogram, whose size
does not depend on the data. A linear program over patterns (how many pieces of each length
fill one sequence) covers that histogram with the fewest sequences; new patterns are priced by
knapsack dynamic programming. Full patterns are kept, with their counts rounded down. What they
leave is laid end to end and cut where a sequence ends, so uniform lengths that fit together
badly are not padded either. Pieces take their places by their rank within their length: the
place follows from the pattern, and no shuffle by sequence is needed.

Only the histogram reaches the driver. The program is solved there in bounded time for any
number of documents.

Defined results: a NULL or empty text is one piece holding the end id; each id lies in exactly
one piece; equal and repeated rows are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.byte_bpe import encoder, read_ranks
from rainfare.llm.tables import saved

#: A pattern counts as full if at most one token in this many is padding.
FULL = 128
#: Pricing stops when the bound it proves lies within this share of the optimum.
GAP = 0.001
MAX_PIVOTS = 1000
Pattern = tuple[np.ndarray, int]


def best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """Items of sizes 1..n (unbounded numbers of each) with the largest total value that fit."""
    n = len(values)
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        sizes = min(n, room)
        totals = best[room - sizes : room][::-1] + values[:sizes]
        k = int(totals.argmax())
        best[room], taken[room] = (totals[k], k + 1) if totals[k] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(n, int), capacity
    while room > 0:
        if taken[room]:
            pattern[taken[room] - 1] += 1
        room -= max(1, taken[room])
    return pattern


def solve_patterns(demand: np.ndarray, capacity: int) -> list[Pattern]:
    """Fractional optimum by column generation; patterns with their counts rounded down."""
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    # A tiny growth with size keeps steps of the simplex method from being empty.
    counts = inverse @ (demand[sizes - 1] + sizes * 1e-4)
    values = np.zeros(len(demand))
    for pivot in range(MAX_PIVOTS):
        values[sizes - 1] = inverse.sum(axis=0)
        pattern = best_pattern(values, capacity)
        if values @ pattern <= 1 + GAP:
            break
        column = pattern[sizes - 1].astype(float)
        change = inverse @ column
        rows = np.flatnonzero(change > 1e-9)
        ratios = counts[rows] / change[rows]
        row, step = rows[ratios.argmin()], ratios.min()
        columns[:, row] = column
        counts = np.maximum(counts - step * change, 0)
        counts[row] = step
        if pivot % 100 == 99:
            inverse = np.linalg.inv(columns)
            counts = np.maximum(inverse @ (demand[sizes - 1] + sizes * 1e-4), 0)
        else:
            inverse[row] /= change[row]
            others = np.arange(len(change)) != row
            inverse[others] -= np.outer(change[others], inverse[row])
    found = []
    left = demand.copy()
    for at in np.argsort(-counts, kind="stable"):
        pattern = np.zeros(len(demand), int)
        pattern[sizes - 1] = np.rint(columns[:, at]).astype(int)
        used = pattern > 0
        n = min(int(counts[at] + 1e-3), int((left[used] // pattern[used]).min()))
        if n > 0:
            found.append((pattern, n))
            left -= n * pattern
    return found


def plan_places(demand: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go; ``demand`` counts the pieces of length 1, 2 and so on.

    Each row (length, low, high, each, sequence, offset) places the pieces ranked from low to
    below high: ``each`` of them side by side from ``offset`` on, then on in the next sequence.
    """
    half = capacity // 2
    whole = np.arange(1, len(demand) + 1) == capacity
    patterns = [(whole.astype(int), int(demand[-1]))] if demand[-1] else []
    for pattern, times in solve_patterns(demand[: half + 1] * ~whole[: half + 1], capacity):
        if capacity - pattern @ np.arange(1, len(pattern) + 1) <= capacity // FULL:
            patterns.append((pattern, times))

    places, sequence, dealt = [], 0, np.zeros(len(demand), np.int64)
    for pattern, times in patterns:
        offset = 0
        for at in np.flatnonzero(pattern).tolist():
            low, each = int(dealt[at]), int(pattern[at])
            dealt[at] += each * times
            places.append((at + 1, low, int(dealt[at]), each, sequence, offset))
            offset += each * (at + 1)
        sequence += times
    position = 0
    for at in np.flatnonzero(demand > dealt).tolist():
        n = int(demand[at] - dealt[at])
        places.append((at + 1, int(dealt[at]), int(demand[at]), n, sequence, position))
        position += n * (at + 1)
    return places


def piece_starts(n: int, length: int) -> list[int]:
    """Where the pieces of a document of ``n`` ids begin."""
    rest = n - n % length
    return [*range(0, rest, length), *([rest] if rest < n else []), *([rest + length // 2] if n - rest > length // 2 else [])]


def cut_pieces(docs: DataFrame, ranks_path: str, length: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Tokenise whole texts and cut them: one row per piece, numbered per partition and length.

    Pieces that may be cut again carry their ids, full ones only with ``keep_ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, int)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows, owners, pieces = [], [], []
                part_rows = batch.slice(at, 512)
                for owner, text in enumerate(part_rows.column(1)):
                    ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                    starts = piece_starts(len(ids), length)
                    for start, stop in zip(starts, [*starts[1:], len(ids)], strict=True):
                        piece = ids[start:stop]
                        rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, seen[len(piece)]))
                        owners.append(owner)
                        seen[len(piece)] += 1
                        pieces.append(piece.astype(np.int32) if keep_ids or len(piece) < length else None)
                columns = [pa.array(c, pa.int64()) for c in np.array(rows, np.int64).reshape(-1, 6).T]
                columns = [part_rows.column(0).take(pa.array(owners, pa.int32())), *columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.list_(pa.int32()))], names=names)

    rows = docs.select("id", F.col("text").cast("string"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:-1])
    return rows.mapInArrow(run, schema + ", ids array<int>")


def little_endian(ids: Column) -> Column:
    """The ids as unsigned 32-bit numbers, lowest byte first."""

    def turned(i: Column) -> Column:
        low, high = i.bitwiseAND(0xFF00), F.shiftrightunsigned(i, 8).bitwiseAND(0xFF00)
        swapped = i.bitwiseAND(0xFF) * (1 << 24) + low * (1 << 8) + high + F.shiftrightunsigned(i, 24)
        # The added bit keeps leading zeros.
        return F.substring(F.hex(swapped + (1 << 32)), 2, 8)

    return F.unhex(F.array_join(F.transform(ids.cast("array<long>"), turned), ""))


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    length: int = 2048,
    end_id: int = 1,
    keep_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, at which offset.

    With ``keep_ids`` the pieces carry their ids.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = saved(cut_pieces(named, ranks_path, length, end_id, keep_ids), "pieces")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # Written first, so that Spark knows its size when it chooses how to join the pieces with it.
    firsts = saved(per_part.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "ranks")
    demand = np.zeros(length, np.int64)
    for size, n in firsts.groupBy("length").agg(F.sum("n")).collect():
        demand[size - 1] = n
    schema = "length long, low long, high long, each long, sequence long, position long"
    # As many rows as lengths and patterns allow, whatever the number of documents.
    places = F.broadcast(docs.sparkSession.createDataFrame(plan_places(demand, length), schema))

    ranked = pieces.join(firsts.drop("n"), ["length", "part"]).withColumn("rank", F.col("first") + F.col("nth"))
    placed = (
        ranked.join(places, "length")
        .where("rank >= low and rank < high")
        .withColumn("position", F.expr("position + (rank - low) % each * length"))
        .withColumn("sequence", F.expr(f"sequence + (rank - low) div each + position div {length}"))
        .withColumn("offset", F.col("position") % length)
        .withColumn("room", F.least("length", length - F.col("offset")))
    )
    # A piece that reaches past its sequence goes on at the start of the next one.
    cut = F.expr(
        "explode(filter(array(struct(0L as skip, room as size, sequence, offset),"
        " struct(room as skip, length - room as size, sequence + 1 as sequence, 0L as offset)), x -> x.size > 0))"
    )
    own = F.slice("ids", (F.col("cut.skip") + 1).cast("int"), F.col("cut.size").cast("int"))
    is_whole = F.col("cut.size") == F.col("length")
    return placed.withColumn("cut", cut).select(
        F.col("id").alias(id_column),
        (F.col("start") + F.col("cut.skip")).alias("start"),
        F.col("cut.size").alias("length"),
        F.when(is_whole, F.col("ids_crc32")).otherwise(F.crc32(little_endian(own))).alias("ids_crc32"),
        "doc_tokens",
        F.col("cut.sequence").alias("sequence_id"),
        F.col("cut.offset").alias("offset"),
        *[own.alias("ids")] * keep_ids,
    )
