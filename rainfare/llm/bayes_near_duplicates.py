"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a signature of minimum hashes. Documents
   with equal sets form one class, of which one member goes on.
2. Bands of the signature bring documents together that agree in all hashes of a band. The
   number of bands follows from the similarity and the chosen probability to miss a link.
3. Twice, each document is paired with one other that leads a band it lies in. A pair's
   signatures are compared batch by batch; it is dropped as soon as the posterior probability
   that its similarity reaches the threshold falls below the miss probability. Survivors are
   verified on their full shingle sets, and what is linked becomes one component.
4. Where a band still holds several components, its members are compared across components by
   the same rule and on their full sets, block by block inside tasks. Only links that join two
   components leave a task.

So a group of thousands of near copies costs two pairs per member and not one per pair, texts
that resemble each other without being linked give no rows at all, and links between different
parts of a band are still found.

Defined results: words are parted by blanks, A-Z are lower-cased; a text with fewer words than
a shingle is one shingle; a NULL or blank text has no shingles and is linked with nothing. A
component is named by its least id. Rows repeated with one id are one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.components import connected_components
from rainfare.llm.shingle_sets import hash_family, shingle_sets, signature, similarity
from rainfare.llm.tables import saved, without
from rainfare.llm.text_bytes import mix

ROWS_PER_BAND = 6
MISS = 1e-6
#: Signatures are compared in batches of this many hashes.
BATCH = 24
#: Each document is paired with a single other this many times before bands are searched.
STARS = 2
#: Members of one band, and shingles they hold, that one side of a comparison has in memory.
BLOCK = 2048
BLOCK_SHINGLES = 1 << 21
#: Band keys end in the number of the band.
BAND_BITS = 16


def band_count(threshold: float, rows: int = ROWS_PER_BAND, miss: float = MISS) -> int:
    """Bands needed so that a pair right at the threshold shares none with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - threshold**rows))


def least_matches(size: int, threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(hashes compared, matches needed to go on) after each batch.

    With a uniform prior, the posterior probability of a similarity of at least ``threshold``
    after m matches of n is the chance of at most m successes in n + 1 trials of that odds.
    """
    out = []
    for n in [*range(BATCH, size, BATCH), size]:
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def surviving(a: np.ndarray, b: np.ndarray, rule: list[tuple[int, int]]) -> np.ndarray:
    """Indices of the row pairs of two signature matrices that no batch rules out."""
    left, matches, done = np.arange(len(a)), np.zeros(len(a), int), 0
    for n, least in rule:
        matches = matches + (a[left, done:n] == b[left, done:n]).sum(axis=1)
        keep = matches >= least
        left, matches, done = left[keep], matches[keep], n
    return left


def matrix(column: pa.Array) -> np.ndarray:
    """Signatures of a binary column as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def sketches(docs: DataFrame, words: int, size: int) -> DataFrame:
    """id, set size, set key and signature of each document (id, text)."""
    family = hash_family(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signs = [], [], []
            for own in shingle_sets(batch.column(1), words):
                counts.append(len(own))
                keys.append(int(mix(own * np.uint64(3)).sum().astype(np.int64)))
                signs.append(signature(own, family).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(signs, pa.binary())],
                names=["id", "n_shingles", "set_key", "signature"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles long, set_key long, signature binary")


def band_keys(signed: DataFrame, rows: int, bands: int) -> DataFrame:
    """(band, id): one row per document and band; the low bits of a key tell which band it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                signs = matrix(part.column(1)).astype(np.uint64).reshape(part.num_rows, bands, rows)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (part.num_rows, 1))
                for row in range(rows):
                    keys = mix(keys + signs[:, :, row] + np.uint64(1))
                keys = keys << np.uint64(BAND_BITS) | np.arange(bands, dtype=np.uint64)
                owners = pa.array(np.repeat(np.arange(part.num_rows), bands))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().astype(np.int64)), part.column(0).take(owners)], names=["band", "id"]
                )

    return signed.select("id", "signature").mapInArrow(run, f"band long, id {signed.schema['id'].dataType.simpleString()}")


def likely_pairs(pairs: DataFrame, signed: DataFrame, rule: list[tuple[int, int]]) -> DataFrame:
    """The pairs (a, b) whose signatures survive all batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = surviving(matrix(batch.column(2)), matrix(batch.column(3)), rule)
                yield batch.select(["a", "b"]).take(pa.array(keep))

    sign_a = signed.select(F.col("id").alias("a"), F.col("signature").alias("sign_a"))
    sign_b = signed.select(F.col("id").alias("b"), F.col("signature").alias("sign_b"))
    joined = pairs.join(sign_b, "b").join(sign_a, "a").select("a", "b", "sign_a", "sign_b")
    return joined.mapInArrow(run, pairs.select("a", "b").schema)


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent`` similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                keep = []
                sets = zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words), strict=True)
                for a, b in sets:
                    common, union = similarity(a, b)
                    keep.append(union > 0 and 100 * common >= percent * union)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text_a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(text_b, "b").join(text_a, "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(run, pairs.select("a", "b").schema)


def joining_links(cell: pa.Table, words: int, percent: int, rule: list[tuple[int, int]]) -> pa.RecordBatch:
    """The links of one cell that join different components: fewer than it has members.

    A pair is compared only in the first band that it shares, so no other cell repeats the work.
    """
    parts = np.unique(cell.column("component").to_numpy(), return_inverse=True)[1]
    blocks, signs = cell.column("block").to_numpy(), matrix(cell.column("signature").combine_chunks())
    band = cell.column("band")[0].as_py() & ((1 << BAND_BITS) - 1)
    one_block = cell.column("left")[0] == cell.column("right")[0]
    likely = {}
    for at in range(len(parts) - 1):
        others = np.arange(at + 1, len(parts))
        others = others[(parts[others] != parts[at]) & (one_block | (blocks[others] != blocks[at]))]
        others = others[surviving(np.broadcast_to(signs[at], (len(others), signs.shape[1])), signs[others], rule)]
        shared = (signs[others] == signs[at]).reshape(len(others), signs.shape[1] // ROWS_PER_BAND, ROWS_PER_BAND)
        others = others[shared.all(axis=2).argmax(axis=1) == band]
        if len(others):
            likely[at] = others

    links = []
    if likely:
        active = np.unique(np.concatenate([[*likely], *likely.values()]))
        sets = list(shingle_sets(cell.column("text").combine_chunks().take(pa.array(active)), words))
        terms, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = dict(zip(active.tolist(), np.split(codes, np.cumsum([len(s) for s in sets])[:-1]), strict=True))
        own = np.zeros(len(terms), bool)
    for at, others in likely.items():
        others = others[parts[others] != parts[at]]
        if not len(others):
            continue
        own[codes[at]] = True
        sizes = np.array([len(codes[k]) for k in others.tolist()])
        held = own[np.concatenate([codes[k] for k in others.tolist()])]
        common = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
        own[codes[at]] = False
        for k in others[100 * common >= percent * (sizes + len(codes[at]) - common)].tolist():
            if parts[k] != parts[at]:
                links.append((at, k))
                parts[parts == parts[k]] = parts[at]
    ends = np.array(links, np.int64).reshape(-1, 2)
    ids = cell.column("id").combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(ends[:, 0])), ids.take(pa.array(ends[:, 1]))], names=["a", "b"])


def links_across(members: DataFrame, words: int, percent: int, rule: list[tuple[int, int]]) -> DataFrame:
    """Links (a, b) between different components within each band's cells.

    ``members`` has band, left, right (block numbers of the cell), id, block, component,
    signature and text. Rows of a cell arrive one after another; a cell holds about two blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.stack([batch.column(c).to_numpy() for c in ("band", "left", "right")], 1)
            edges = [0, *(np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1).tolist(), len(cells)]
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                if waiting and (waiting[1] != cells[start]).any():
                    yield joining_links(pa.Table.from_batches(waiting[0]), words, percent, rule)
                    waiting = []
                waiting = waiting or [[], cells[start]]
                waiting[0].append(batch.slice(start, stop - start))
        if waiting:
            yield joining_links(pa.Table.from_batches(waiting[0]), words, percent, rule)

    kind = members.schema["id"].dataType.simpleString()
    cells = members.repartition("band", "left", "right").sortWithinPartitions("band", "left", "right")
    return cells.mapInArrow(run, f"a {kind}, b {kind}")


def one_partner_each(named: DataFrame, turn: int) -> DataFrame:
    """(a, b): each document b with one leader a of its bands that lies in another component.

    The document that comes first in an order drawn anew each turn leads its band, and of a
    document's leaders it takes the first, so most of a large group meets the same one.
    """
    lead = F.struct(F.xxhash64("id", F.lit(turn)).alias("draw"), "id", "component")
    leads = named.groupBy("band").agg(F.min(lead).alias("lead"))
    apart = named.join(leads, "band").where(F.col("component") != F.col("lead.component"))
    return apart.groupBy(F.col("id").alias("b")).agg(F.min("lead").alias("lead")).select(F.col("lead.id").alias("a"), "b")


def cells_of_open_bands(named: DataFrame) -> DataFrame:
    """Bands that hold several components, as cells of two blocks: band, left, right, id, block, component.

    The largest component of a band has blocks of its own. They meet the blocks of the other
    members but not each other, so a few strays in a huge group cost one comparison each.
    """

    def blocks(n: str, shingles: str):
        return F.ceil(F.greatest(F.col(n) / BLOCK, F.col(shingles) / BLOCK_SHINGLES)).cast("long")

    sizes = named.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("held"))
    bands = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("n", "held", "component")).alias("main"), F.sum("n").alias("n"), F.sum("held").alias("held"))
        .where("n > main.n")
        .select("band", "main.*", (F.col("n") - F.col("main.n")).alias("strays"), (F.col("held") - F.col("main.held")).alias("held_by_strays"))
        .select("band", F.col("component").alias("main"), blocks("n", "held").alias("p"), blocks("strays", "held_by_strays").alias("q"))
    )
    draw, in_main = F.xxhash64("id"), F.col("component") == F.col("main")
    block = F.when(in_main, F.pmod(draw, "p")).otherwise(F.col("p") + F.pmod(draw, "q"))
    others = F.sequence(F.when(in_main, F.col("p")).otherwise(F.lit(0)), F.col("p") + F.col("q") - 1)
    placed = named.join(bands, "band").withColumn("block", block).withColumn("other", F.explode(others))
    return placed.select(
        "band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "id", "block", "component"
    )


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    miss: float = MISS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per document: id, n_shingles, component_id and kept (it names its component)."""
    threshold = percent / 100
    bands = band_count(threshold, miss=miss)
    rule = least_matches(bands * ROWS_PER_BAND, threshold, miss)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    every = saved(sketches(texts, words, bands * ROWS_PER_BAND), "sketches")
    classes = every.groupBy("n_shingles", "set_key").agg(F.min("id").alias("first"))
    owners = saved(
        every.where("n_shingles > 0").select("id", "n_shingles", "set_key").join(classes, ["n_shingles", "set_key"]).select("id", "first"),
        "classes",
    )
    signed = every.where("n_shingles > 0").join(owners.where("id = first"), "id", "left_semi").dropDuplicates(["id"])

    keys = band_keys(signed, ROWS_PER_BAND, bands)
    crowds = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    crowded = saved(keys.join(crowds, "band"), "bands")
    candidates = signed.join(crowded.select("id").distinct(), "id", "left_semi").select("id", "n_shingles", "signature")
    candidates = saved(candidates.join(texts.dropDuplicates(["id"]), "id"), "candidates")
    crowded = crowded.join(candidates.select("id", "n_shingles"), "id")

    links = None
    named = crowded.withColumn("component", F.col("id"))
    for turn in range(STARS):
        likely = saved(likely_pairs(one_partner_each(named, turn), candidates, rule), "likely")
        found = saved(verified(likely, candidates, words, percent), "links")
        links = found if links is None else links.union(found)
        parts = connected_components(links)
        named = crowded.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
        named = saved(named, "named")
    members = cells_of_open_bands(named).join(candidates.select("id", "signature", "text"), "id")
    more = saved(links_across(members, words, percent, rule), "links")
    if not more.isEmpty():
        parts = connected_components(links.union(more))

    named_ids = owners.join(parts.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component")
    )
    found = every.select("id", "n_shingles").join(named_ids.dropDuplicates(["id"]), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """The documents without all but one of each group of near duplicates."""
    found = near_duplicates(docs, words, percent, id_column=id_column)
    return without(docs, saved(found.where("not kept"), "near-copies"), id_column)
