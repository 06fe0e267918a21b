"""Ranked lexical search with Block-Max MaxScore over a sharded inverted index.

Documents are dealt into shards of bounded size. For each term, a shard keeps the documents that
hold it in blocks: packed gaps and impacts, the last document and the greatest impact. A query
runs in every shard on its own:

* Terms are sorted by the most they can add to a score. Those that together can't lift a document
  into the shard's best k so far are non-essential: their lists alone give no candidates.
* Essential lists are read window by window. A candidate is given up as soon as its score and
  what the remaining terms can still add, first by their lists' bounds, then by the maximum of
  the one block that could hold it, stays below the k-th best. Blocks of non-essential lists are
  unpacked only for candidates that pass.

The best k of all shards are merged at the end. Results are exact.

A term's weight falls with the number of documents that hold it; its impact in a document grows
with its occurrences and falls with the document's length (see ``impacts``). All of it is in
integers, so that results are the same however the documents are dealt.

Defined results: terms are runs of letters, digits and non-ASCII characters, A-Z in lower case; a NULL text has
none. Queries without terms, and those whose terms no document holds, get no rows. Repeated
documents are ranked one by one; rows that repeat a query id are one query with all their terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.tables import saved

#: Postings in a block.
BLOCK = 128
#: A shard is closed once it holds so many terms, repeats counted, or so many documents.
SHARD_TERMS = 2_000_000
SHARD_DOCS = 65_536
#: Documents of a shard whose scores are gathered at once.
WINDOW = 8192
#: Queries that run together in one task.
QUERY_BLOCK = 1000
IMPACT_SCALE = 1_000_000_000
POSTING = np.dtype([("gap", "<u2"), ("impact", "<u4")])

# ASCII letters in lower case, digits and all other bytes as they are, the rest blank.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


def impacts(occurrences: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What a term adds to a document's score per unit of weight, 1 million at most."""
    length = 10 + (90 * n_terms * n_docs) // all_terms
    return (IMPACT_SCALE * occurrences) // (1000 * occurrences + 8 * length)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and the terms of all documents with repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(terms_of(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"docs": [sum(map(bool, sizes))], "terms": [sum(sizes)]})

    row = docs.select("text").mapInArrow(run, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


class Shard:
    """Documents gathered for one shard."""

    def __init__(self):
        self.ids: list[int] = []
        self.sizes: list[int] = []
        self.rows: list[np.ndarray] = []
        self.vocabulary: dict[bytes, int] = {}
        self.n_terms = 0

    def add(self, doc_id: int, terms: list[bytes]) -> None:
        known = self.vocabulary
        self.ids.append(doc_id)
        self.sizes.append(len(terms))
        self.rows.append(np.fromiter((known.setdefault(t, len(known)) for t in terms), np.int32, len(terms)))
        self.n_terms += len(terms)

    def full(self) -> bool:
        return self.n_terms >= SHARD_TERMS or len(self.ids) >= SHARD_DOCS

    def batch(self, number: int, n_docs: int, all_terms: int) -> pa.RecordBatch:
        """One row per term, and one with a NULL term for the documents' ids."""
        ids, sizes = np.array(self.ids, np.int64), np.array(self.sizes, np.int64)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        pairs = np.concatenate(self.rows).astype(np.int64) * SHARD_DOCS + np.repeat(place, sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        term, at = np.divmod(pairs, SHARD_DOCS)
        impact = impacts(counts, sizes[order][at], n_docs, all_terms)

        heads = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(heads, append=len(term))
        within = np.arange(len(term)) - np.repeat(heads, df)
        starts = np.flatnonzero(within % BLOCK == 0)
        ends = np.append(starts[1:], len(term))
        gaps = np.diff(at, prepend=0)
        gaps[starts] = at[starts]
        packed = np.empty(len(term), POSTING)
        packed["gap"], packed["impact"] = gaps, impact

        # Blocks as slices of one buffer, and each term's blocks as a list.
        offsets = (np.append(starts, len(term)) * POSTING.itemsize).astype(np.int32)
        blocks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
        firsts = pa.array(np.append(np.searchsorted(starts, heads), len(starts)), pa.int32())
        peaks = np.maximum.reduceat(impact, starts) if len(starts) else impact
        columns = [
            pa.array(list(self.vocabulary), pa.binary()),
            pa.array(df, pa.int64()),
            pa.ListArray.from_arrays(firsts, pa.array(at[ends - 1], pa.int32())),
            pa.ListArray.from_arrays(firsts, pa.array(peaks, pa.int64())),
            pa.ListArray.from_arrays(firsts, blocks),
        ]
        names = ["term", "df", "last", "peak", "blocks"]
        lists = pa.table(dict(zip(names, columns, strict=True)))
        row = {"term": [None], "df": [0], "last": [[]], "peak": [[]], "blocks": [[ids[order].tobytes()]]}
        both = pa.concat_tables([lists, pa.table(row, schema=lists.schema)]).combine_chunks()
        shard = pa.array(np.full(both.num_rows, number), pa.int64())
        return both.add_column(0, "shard", shard).to_batches()[0]


INDEX_SCHEMA = "shard long, term binary, df long, last array<int>, peak array<long>, blocks array<binary>"


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, int]:
    """The inverted index of all documents, written to shared storage, and the number with terms."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    n_docs, all_terms = corpus_size(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms = terms_of(text.as_py())
                if terms:
                    shard.add(doc_id, terms)
                if shard.full():
                    yield shard.batch(number, n_docs, all_terms)
                    number, shard = number + 1, Shard()
        if shard.ids:
            yield shard.batch(number, n_docs, all_terms)

    return saved(rows.mapInArrow(run, INDEX_SCHEMA), "search-index"), n_docs


class PostingList:
    """One term's documents within a shard; blocks are unpacked when first needed."""

    def __init__(self, weight: int, last: np.ndarray, peak: np.ndarray, blocks: list[bytes]):
        self.weight, self.last, self.peak, self.blocks = weight, last, peak * weight, blocks
        self.bound = int(self.peak.max())
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and score shares of a block."""
        if number not in self.open:
            rows = np.frombuffer(self.blocks[number], POSTING)
            self.open[number] = np.cumsum(rows["gap"], dtype=np.int64), rows["impact"].astype(np.int64) * self.weight
        return self.open[number]

    def between(self, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places from ``low`` to below ``high`` with their score shares."""
        for number in range(int(np.searchsorted(self.last, low)), len(self.last)):
            places, shares = self.block(number)
            if places[0] >= high:
                return
            a, b = np.searchsorted(places, [low, high])
            yield places[a:b], shares[a:b]

    def shares_of(self, wanted: np.ndarray, block_of: np.ndarray) -> np.ndarray:
        """Score shares of sorted places, 0 where the term is absent."""
        out = np.zeros(len(wanted), np.int64)
        for number in np.unique(block_of):
            places, shares = self.block(int(number))
            mine = np.flatnonzero(block_of == number)
            at = np.minimum(np.searchsorted(places, wanted[mine]), len(places) - 1)
            out[mine] = np.where(places[at] == wanted[mine], shares[at], 0)
        return out


def best_in_shard(lists: list[PostingList], n_places: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents of a shard, best first, equal ones by place."""
    lists = sorted(lists, key=lambda own: own.bound)
    reach = np.cumsum([own.bound for own in lists])
    top, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for low in range(0, n_places, WINDOW):
        # Only scores above ``least`` count: an equal one of a later place ranks lower.
        essential = int(np.searchsorted(reach, least, side="right"))
        if essential == len(lists):
            break
        sums = np.zeros(min(WINDOW, n_places - low), np.int64)
        for own in lists[essential:]:
            for places, shares in own.between(low, low + WINDOW):
                sums[places - low] += shares
        found = np.flatnonzero(sums)
        found, sums = found + low, sums[found]
        for at in range(essential - 1, -1, -1):
            own, rest = lists[at], reach[at - 1] if at else 0
            stays = sums + reach[at] > least
            found, sums = found[stays], sums[stays]
            block = np.searchsorted(own.last, found)
            inside = block < len(own.last)
            most = np.where(inside, own.peak[np.minimum(block, len(own.last) - 1)], 0)
            stays = sums + most + rest > least
            found, sums, block, inside = found[stays], sums[stays], block[stays], inside[stays]
            sums[inside] += own.shares_of(found[inside], block[inside])
        top, scores = np.concatenate([top, found]), np.concatenate([scores, sums])
        order = np.lexsort((top, -scores))[:k]
        order = order[scores[order] > 0]
        top, scores = top[order], scores[order]
        least = int(scores[-1]) if len(scores) == k else 0
    return top, scores


def search_shard(rows: pa.Table, k: int) -> pa.Table:
    """The best documents of one shard for each query that shares a term with it."""
    lists, queries, ids = [], {}, np.empty(0, np.int64)
    for row in rows.to_pylist():
        if row["term"] is None:
            ids = np.frombuffer(row["blocks"][0], np.int64)
            continue
        lists.append(PostingList(row["weight"], np.array(row["last"]), np.array(row["peak"]), row["blocks"]))
        for query in row["queries"]:
            queries.setdefault(query, []).append(lists[-1])
    out = {"query": [], "id": [], "score": []}
    for query, own in queries.items():
        places, scores = best_in_shard(own, len(ids), k)
        out["query"] += [query] * len(places)
        out["id"] += ids[places].tolist()
        out["score"] += scores.tolist()
    return pa.table(out, schema=pa.schema([(name, pa.int64()) for name in out]))


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The k highest-scoring documents of each query: query id, rank, document id and score."""
    index, n_docs = build_index(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms = list(set(terms_of(text.as_py())))
                yield pa.RecordBatch.from_pydict(
                    {"query": pa.array([query] * len(terms), pa.int64()), "term": pa.array(terms, pa.binary())}
                )

    asked = queries.select(F.col(query_id_column).cast("long"), F.col(query_text_column).cast("string"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = saved(asked.mapInArrow(run, "query long, term binary").distinct(), "query-terms")
    holding = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    groups = asked.groupBy("term", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("group"))
    terms = groups.agg(F.collect_set("query").alias("queries")).join(holding.select("term", weight.alias("weight")), "term")

    columns = ["shard", "group", "term", "weight", "queries", "last", "peak", "blocks"]
    places = index.where("term is null").withColumns(
        {
            "group": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))),
            "weight": F.lit(0).cast("long"),
            "queries": F.lit(None).cast("array<long>"),
        }
    )
    rows = index.join(terms, "term").select(columns).unionByName(places.select(columns))
    found = rows.groupBy("shard", "group").applyInArrow(lambda own: search_shard(own, k), "query long, id long, score long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")
