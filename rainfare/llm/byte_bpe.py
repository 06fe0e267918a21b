"""Byte-level BPE token ids of whole texts by tree reduction, and back to bytes.

A text is halved until the parts are short; each part is encoded on its own, and neighbours
are joined by encoding again a window around the cut. The window grows until both its ends
are places where no token can cross and no text beyond can matter: a space after a letter or
digit. The split pattern never continues a match over such a space and looks ahead only over
white space, so all tokens outside the window are final. Encoding is thus a monoid over
texts with this join as its product, and the result equals encoding the text at once. If a
text has no such place, the window grows to the whole of it. Very long runs of white space are
set apart beforehand: the pattern takes all of a run but its last character for one piece, and
would need as much stack to find that out. Decoding joins the tokens' bytes up the same tree.

Defined results: a NULL or empty text has no tokens; any UTF-8 text decodes to its own bytes;
strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Long runs of what the split pattern takes for white space, the White_Space property of Unicode.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
LEAF_CHARS = 8192
WINDOW_CHARS = 32


def safe_cut(text: str, start: int, stop: int, last: bool) -> int:
    """A space after a letter or digit in text[start:stop], the last or the first; -1 if none."""
    at = text.rfind(" ", start, stop) if last else text.find(" ", start, stop)
    while at > 0 and not text[at - 1].isalnum():
        at = text.rfind(" ", start, at) if last else text.find(" ", at + 1, stop)
    return at if at > 0 else -1


class TreeEncoder:
    """Encodes and decodes with one set of ranks (token bytes in base64 and id, a line each)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.leaf_chars = leaf_chars
        self.tokens = [b""] * (max(table.values(), default=-1) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self._leaf, self._piece = (
            tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={}).encode_ordinary
            for split in (pattern, "(?s).+")
        )

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text."""
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            stop = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._encode(text, at, run.start()) + self._piece(text[run.start() : stop])
            at = stop
        return ids + self._encode(text, at, len(text))

    def _encode(self, text: str, start: int, stop: int) -> list[int]:
        if stop - start <= self.leaf_chars:
            return self._leaf(text[start:stop])
        middle = (start + stop) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, stop)
        return self._join(text, start, middle, stop, left, right)

    def _join(
        self, text: str, start: int, middle: int, stop: int, left: list[int], right: list[int]
    ) -> list[int]:
        """Ids of text[start:stop] from those of its halves."""
        reach, a, b = WINDOW_CHARS, -1, -1
        while a < 0 and middle - reach > start:
            a = safe_cut(text, max(start + 1, middle - reach), middle, last=True)
            reach *= 2
        reach = WINDOW_CHARS
        while b < 0 and middle + reach < stop:
            b = safe_cut(text, middle + 1, min(stop, middle + reach), last=False)
            reach *= 2
        a, b = (start if a < 0 else a), (stop if b < 0 else b)
        keep = self._without_bytes(left, len(text[a:middle].encode()), from_end=True)
        drop = self._without_bytes(right, len(text[middle:b].encode()), from_end=False)
        left[keep:] = self._leaf(text[a:b])
        left += right[drop:] if drop else right
        return left

    def _without_bytes(self, ids: list[int], n_bytes: int, from_end: bool) -> int:
        """Where the tokens of the last (or first) ``n_bytes`` begin (or end)."""
        at = len(ids) if from_end else 0
        while n_bytes > 0:
            at -= from_end
            n_bytes -= len(self.tokens[ids[at]])
            at += not from_end
        return at

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids, joined up a balanced tree."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=4)
def encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> TreeEncoder:
    """One encoder per Python worker and rank table."""
    return TreeEncoder(ranks, pattern)


def read_ranks(path: str) -> bytes:
    """A rank file (about one megabyte), read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks(name: str) -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["id", "ids"]
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(tokens: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that the ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decoded(ids):
        decode = encoder(shared.value).decode
        return ids.map(lambda x: decode([] if x is None else x.tolist()))

    return tokens.withColumn("decoded", decoded(ids_column))


def round_trip_digests(
    docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: token count, digest of its ids in decimal, and digest of the bytes they decode to.

    For checking two encoders or two runs against each other without keeping the ids: each text
    is encoded and decoded in one pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = encoder(shared.value)
        decimal = [str(i) for i in range(len(tree.tokens))]
        for batch in batches:
            counts, ids_sha, bytes_sha = [], [], []
            for text in batch.column(1):
                ids = tree.encode(text.as_py() or "")
                counts.append(len(ids))
                joined = ",".join(map(decimal.__getitem__, ids)).encode()
                ids_sha.append(hashlib.sha256(joined).hexdigest())
                bytes_sha.append(hashlib.sha256(tree.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(bytes_sha, pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
