"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

Every byte covered by a string of ``length`` bytes that also starts at another place, in the
same document or any other, is removed. Equal strings are found by fingerprints of fixed
lengths, taken first at places that the content chooses and then only where those repeat. A rank is
a 64-bit fingerprint of the string that starts at a position, so equal ranks mean equal strings
and ranking needs no global sort order.

1. Each string of ``length`` bytes is represented by one place in it: the start of its least
   ranked short string. The choice depends on the content alone, so equal strings choose the
   same place, and about one position in seventy is chosen by anyone. Places whose short string
   is unique in the corpus end here, and with them most of the text.
2. The others are ranked again with all the text that any string through them can cover. If
   that occurs twice, all of it is repeated.
3. Around differences, where the short string repeats but its surroundings vary, the same test
   is made for small blocks of neighbouring starts, and only in blocks that still differ is
   every single position ranked at the full length.

Defined results: a NULL text is empty; texts shorter than ``length`` keep all bytes; matches
never cross documents; strings are judged on the input, not on what is left. Rows repeated
with one id and text count as places of their own, so each loses what the others hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.tables import saved
from rainfare.llm.text_bytes import byte_chunks, mix, powers, prefix_hashes

LENGTH = 200
#: Bytes of the short strings of the first ranking.
SHORT = 64
#: Starts that are ranked together before single ones are.
BLOCK = 12
_PLACE_BITS = 24


def ranks(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Fingerprints of the strings from ``starts`` to ``stops``."""
    return mix((sums[stops] - sums[starts]) * powers(len(sums))[1][starts])


def chosen_places(sums: np.ndarray, offsets: np.ndarray, length: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of ``length`` bytes within rows, and the place each chooses.

    The place of the least rank is found for all strings at once: minima over spans that double
    in length, with the position in the low bits so that the first of equal ranks wins.
    """
    n = len(sums) - 1
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.arange(n - short + 1)
    keys = mix((sums[short:] - sums[:-short]) * powers(len(sums))[1][: n - short + 1])
    low = np.uint64((1 << _PLACE_BITS) - 1)
    span, width = 1, length - short + 1
    # Positions are told apart modulo 2^24, far beyond the width of a string.
    keys = (keys & ~low) | (at.astype(np.uint64) & low)
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    keys = np.minimum(keys[: n - length + 1], keys[width - span : width - span + n - length + 1])
    starts = np.arange(n - length + 1)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[starts] == rows[starts + length - 1]
    starts = starts[inside]
    places = starts + ((keys[inside] - starts.astype(np.uint64)) & low).astype(np.int64)
    return starts, places


def places(docs: DataFrame, length: int, short: int, wide: bool) -> DataFrame:
    """Chosen places of all texts: their short rank and, if ``wide``, the rest of what is known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in byte_chunks(batch.column(1)):
                sums = prefix_hashes(data)
                at = np.unique(chosen_places(sums, offsets, length, short)[1])
                found = {"short": ranks(sums, at, at + short).astype(np.int64)}
                if wide:
                    rows = np.searchsorted(offsets, at, "right") - 1
                    left = np.maximum(offsets[rows], at - (length - short))
                    right = np.minimum(offsets[rows + 1], at + length)
                    around = mix(ranks(sums, left, right) + (at - left).astype(np.uint64))
                    found["around"] = around.astype(np.int64)
                    found["id"] = batch.column(0).take(pa.array(rows + first))
                    found["at"] = at - offsets[rows]
                    found["until"] = right - offsets[rows]
                yield pa.RecordBatch.from_pydict(found)

    kind = docs.schema["id"].dataType.simpleString()
    more = f", around long, id {kind}, at long, until long" if wide else ""
    return docs.mapInArrow(run, "short long" + more)


def position_blocks(marked: DataFrame, length: int, short: int) -> DataFrame:
    """For the places to probe: blocks of neighbouring starts of the strings that chose them.

    ``short`` ranks what all strings of a block share, ``around`` all that they cover, and the
    block's first and last start are ``at`` and ``until`` less ``length``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = batch.column(2).to_pylist()
            for first, last, data, offsets in byte_chunks(batch.column(1)):
                wanted = [np.array(p, np.int64) + o for p, o in zip(probes[first:last], offsets, strict=False)]
                sums = prefix_hashes(data)
                starts, chosen = chosen_places(sums, offsets, length, short)
                probed = np.isin(chosen, np.concatenate(wanted))
                starts, chosen = starts[probed], chosen[probed]
                # Blocks count back from the place, so equal strings fall in equal blocks.
                # A block that two places share is still one block.
                rows = np.searchsorted(offsets, starts, "right") - 1
                high, once = np.unique(chosen - (chosen - starts) // BLOCK * BLOCK, return_index=True)
                low, rows = high - BLOCK + 1, rows[once]
                left = np.maximum(low, offsets[rows])
                right = np.minimum(high + length, offsets[rows + 1])
                around = mix(ranks(sums, left, right) + (high - left).astype(np.uint64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "short": ranks(sums, high, low + length).astype(np.int64),
                        "around": around.astype(np.int64),
                        "id": batch.column(0).take(pa.array(rows + first)),
                        "at": left - offsets[rows],
                        "until": right - offsets[rows],
                    }
                )

    kind = marked.schema["id"].dataType.simpleString()
    probed = marked.select("id", "text", "probes").where(F.size("probes") > 0)
    return probed.mapInArrow(run, f"short long, around long, id {kind}, at long, until long")


def single_ranks(marked: DataFrame, length: int) -> DataFrame:
    """Rank at full length of every start in the blocks (id, text, blocks) that are left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(2).to_pylist()
            for first, last, data, offsets in byte_chunks(batch.column(1)):
                sums = prefix_hashes(data)
                starts = [
                    np.arange(b["at"], b["until"] - length + 1) + offset
                    for own, offset in zip(blocks[first:last], offsets, strict=False)
                    for b in own
                ]
                starts = np.unique(np.concatenate([np.empty(0, np.int64), *starts]))
                rows = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "rank": ranks(sums, starts, starts + length).astype(np.int64),
                        "id": batch.column(0).take(pa.array(rows + first)),
                        "start": starts - offsets[rows],
                    }
                )

    kind = marked.schema["id"].dataType.simpleString()
    return marked.select("id", "text", "blocks").mapInArrow(run, f"rank long, id {kind}, start long")


def judged(found: DataFrame) -> DataFrame:
    """(id, at, until, whole, probe) of the places of which something may repeat.

    ``whole``: all the text around the place occurs elsewhere. ``probe``: the shared string has
    several surroundings, and this is the first place that has its own.
    """
    spot = F.struct("id", "at")
    kinds = saved(found.groupBy("short", "around").agg(F.count("*").alias("n"), F.min(spot).alias("first")), "contexts")
    varied = kinds.groupBy("short").agg((F.count("*") > 1).alias("varied"))
    kinds = kinds.join(varied, "short").where("n > 1 or varied").select("around", "n", "varied", "first")
    rows = found.select("around", "id", "at", "until").join(kinds, "around")
    probe = F.col("varied") & (F.col("first") == spot)
    return rows.select("id", "at", "until", (F.col("n") > 1).alias("whole"), probe.alias("probe")).where("whole or probe")


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs that intervals cover; touching ones join."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return starts[np.concatenate(([0], new))], reach[np.concatenate((new - 1, [len(reach) - 1]))]


def cut_texts(spanned: DataFrame) -> DataFrame:
    """The text (id, text, spans) without its spans: id, maximal removed runs, digest of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                edges = spans.values.flatten() if len(spans) else [np.empty(0, np.int64)] * 2
                starts, stops = merged(*(np.asarray(e) for e in edges))
                data, kept, end = text.as_py().encode(), hashlib.sha256(), 0
                for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
                    kept.update(data[end:start])
                    end = stop
                kept.update(data[end:])
                removed.append(np.stack([starts, stops], 1).ravel())
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.list_(pa.int64())), pa.array(digests, pa.string())],
                names=["id", "removed", "kept_sha256"],
            )

    kind = spanned.schema["id"].dataType.simpleString()
    return spanned.mapInArrow(run, f"id {kind}, removed array<long>, kept_sha256 string")


def repeated_passages(
    docs: DataFrame, length: int = LENGTH, short: int = SHORT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans, kept_sha256 and ``removed``, the span edges in bytes."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    long_texts = texts.where(F.octet_length("text") >= length)
    again = places(long_texts, length, short, wide=False).groupBy("short").count().where("count > 1").select("short")
    found = saved(places(long_texts, length, short, wide=True).join(again, "short"), "places")

    start = F.greatest(F.col("at") - (length - short), F.lit(0).cast("long"))
    per_text = (
        judged(found)
        .groupBy("id")
        .agg(
            F.collect_list(F.when(F.col("whole"), F.struct(start.alias("at"), "until"))).alias("spans"),
            F.collect_list(F.when(F.col("probe"), F.col("at"))).alias("probes"),
        )
    )
    marked = saved(long_texts.join(per_text, "id"), "marked-texts")

    blocks = saved(judged(saved(position_blocks(marked, length, short), "blocks")), "judged-blocks")
    left = blocks.where("probe").groupBy("id").agg(F.collect_list(F.struct("at", "until")).alias("blocks"))
    ranked = saved(single_ranks(marked.select("id", "text").join(left, "id"), length), "ranks")
    twice = ranked.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    singles = ranked.join(twice, "rank").select("id", F.col("start").alias("at"), (F.col("start") + length).alias("until"))
    more = blocks.where("whole").select("id", "at", "until").union(singles)
    more = more.groupBy("id").agg(F.collect_list(F.struct("at", "until")).alias("more"))
    rest = marked.join(more, "id", "left").select(
        "id", "text", F.concat("spans", F.coalesce("more", F.array().cast("array<struct<at:long,until:long>>"))).alias("spans")
    )
    cut = saved(cut_texts(rest), "cut-texts").dropDuplicates(["id"])

    sizes = texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"))
    removed = F.coalesce("removed", F.array().cast("array<long>"))
    total = F.aggregate(
        F.transform(removed, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x
    )
    return sizes.join(cut, "id", "left").select(
        F.col("id").alias(id_column),
        "n_bytes",
        total.alias("n_removed"),
        (F.size(removed) / 2).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        removed.alias("removed"),
    )
