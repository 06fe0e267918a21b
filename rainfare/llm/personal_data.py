"""Personal data in whole texts: fixed rules, and a character tagger that adds to them.

The rules find e-mail addresses, IP addresses, card numbers (Luhn) and phone numbers. A
bidirectional LSTM with CRF transitions learns from spans that the rules label in a bounded
sample and adds spans of the same kinds that the rules miss, such as numbers with other
separators. It reads overlapping windows wherever a text has a digit or an @, which every span
of these kinds has. Where windows overlap, each character takes its tag from the window in
which it lies furthest from an edge, so spans that cross windows come out whole.

Defined results: positions count code points, ends are exclusive; a rule's matches that fail
its check are dropped and not retried; an added span never overlaps a rule's; a NULL or empty
text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.sequence_tagger import SequenceTagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 64, 32, 16
#: At most about this many documents are learned from.
SAMPLE_ROWS = 3000
#: And this many windows of them.
SAMPLE_WINDOWS = 6000
STEPS = 250
TEXTS_AT_ONCE = 256

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first; each @ is looked at once, so long runs cost no more than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) by kind, then start."""
    found = [(0, *span) for span in emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


def character_classes(text: str) -> np.ndarray:
    """Small integers: digits, capitals, small letters, other letters, and each ASCII sign."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return _CLASSES[np.minimum(codes, 128)]


_SIGNS = [c for c in range(32, 128) if not chr(c).isalnum()]
_CLASSES = np.array(
    [
        4 if c < 32 else 5 if c == 128 else 6 + _SIGNS.index(c) if c in _SIGNS
        else 1 if c < 58 else 2 if c < 91 else 3
        for c in range(129)
    ],
    np.uint8,
)
N_CLASSES = 6 + len(_SIGNS)


def window_starts(classes: np.ndarray) -> np.ndarray:
    """Starts of overlapping windows that cover every digit and @ with a margin."""
    hot = np.flatnonzero((classes == 1) | (classes == _CLASSES[64]))
    cells = np.unique(np.concatenate([(hot - MARGIN) // STRIDE, (hot + MARGIN) // STRIDE]))
    return np.unique(np.concatenate([cells - 1, cells])) * STRIDE


def cut_windows(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows of an array, with zeros beyond its ends."""
    padded = np.concatenate([np.zeros(2 * WINDOW, values.dtype), values, np.zeros(2 * WINDOW, values.dtype)])
    return padded[(starts + 2 * WINDOW)[:, None] + np.arange(WINDOW)]


def reconciled(tags: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One tag per character from overlapping windows: that of the window whose middle is nearest."""
    out, depth = np.zeros(length + 4 * WINDOW, np.int64), np.zeros(length + 4 * WINDOW, np.int64)
    inner = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1
    for own, start in zip(tags, starts + 2 * WINDOW, strict=True):
        nearer = inner > depth[start : start + WINDOW]
        out[start : start + WINDOW][nearer] = own[nearer]
        depth[start : start + WINDOW][nearer] = inner[nearer]
    return out[2 * WINDOW : 2 * WINDOW + length]


def added_spans(text: str, tags: np.ndarray, rules: list[Span]) -> list[Span]:
    """Runs of one tag that touch no rule's span and hold enough of what their kind needs."""
    taken = np.zeros(len(text) + 1, bool)
    for _, start, end in rules:
        taken[start:end] = True
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found = []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        kind = int(tags[start]) - 1
        if kind < 0:
            continue
        # Digits belong together, blanks at the ends don't belong.
        while start > 0 and text[start - 1 : start + 1].isdigit():
            start -= 1
        while end < len(text) and text[end - 1 : end + 1].isdigit():
            end += 1
        start, end = end - len(text[start:end].lstrip()), start + len(text[start:end].rstrip())
        body = text[start:end]
        if taken[start:end].any():
            continue
        taken[start:end] = True
        digits = sum(c in "0123456789" for c in body)
        if ("@" in body[1:-1]) if kind == 0 else digits >= (4, 15, 8)[kind - 1]:
            found.append((kind, int(start), int(end)))
    return found


def learn_tagger(docs: DataFrame, text_column: str = "text") -> SequenceTagger:
    """Fit the tagger on windows of a sample, labelled by the rules."""
    texts = docs.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, SAMPLE_ROWS / max(1, texts.count()))
    texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                classes = character_classes(text)
                tags = np.zeros(len(text), np.uint8)
                for kind, start, end in rule_spans(text):
                    tags[start:end] = kind + 1
                starts = window_starts(classes)
                pairs = np.concatenate([cut_windows(classes, starts), cut_windows(tags, starts)], axis=1)
                yield pa.RecordBatch.from_pydict({"pair": pa.array([p.tobytes() for p in pairs], pa.binary())})

    pairs = texts.mapInArrow(run, "pair binary").distinct()
    rows = pairs.orderBy(F.xxhash64("pair"), "pair").limit(SAMPLE_WINDOWS).collect()
    pairs = np.frombuffer(b"".join(bytes(r.pair) for r in rows), np.uint8).reshape(-1, 2 * WINDOW)
    tagger = SequenceTagger(N_CLASSES, len(KINDS) + 1)
    tagger.fit(pairs[:, :WINDOW], pairs[:, WINDOW:], STEPS)
    return tagger


def find_personal_data(
    docs: DataFrame, tagger: SequenceTagger, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: its id, ``rules`` and ``added``, arrays of (kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, added = [], []
            for own, more in found_spans(batch.column(1).to_pylist(), shared.value):
                for out, spans in ((rules, own), (added, more)):
                    out.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rules, pa.list_(span)), pa.array(added, pa.list_(span))],
                names=["id", "rules", "added"],
            )

    text = F.col(text_column).cast("string")
    # Texts without a digit or @ have no spans and stay in the JVM.
    rows = docs.select(F.col(id_column).alias("id"), F.when(text.rlike("[0-9@]"), text).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    spans = "array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(run, f"id {kind}, rules {spans}, added {spans}").withColumnRenamed("id", id_column)


def found_spans(texts: list[str | None], tagger: SequenceTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the rules' spans and those that the tagger adds.

    The windows of many texts are tagged together: a step of the LSTM costs about the same for
    one window as for hundreds.
    """
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        part = [text or "" for text in texts[first : first + TEXTS_AT_ONCE]]
        classes = [character_classes(text) for text in part]
        starts = [window_starts(own) for own in classes]
        windows = np.concatenate([cut_windows(own, at) for own, at in zip(classes, starts, strict=True)])
        tags = np.concatenate([tagger.tag(windows[at : at + 1024]) for at in range(0, max(1, len(windows)), 1024)])
        edges = np.cumsum([len(at) for at in starts])[:-1]
        for text, at, own in zip(part, starts, np.split(tags, edges), strict=True):
            rules = rule_spans(text)
            yield rules, added_spans(text, reconciled(own, at, len(text)), rules) if own.any() else []


def redact(docs: DataFrame, tagger: SequenceTagger, text_column: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.string())]
        # Only a part of the texts is held as Python strings at a time.
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.slice(first, TEXTS_AT_ONCE).to_pylist()
            found = found_spans(part, shared.value)
            parts.append(pa.array([text and blanked(text, own + more) for text, (own, more) in zip(part, found, strict=True)], pa.string()))
        return pa.concat_arrays(parts)

    text = F.col(text_column)
    private = text.rlike("[0-9@]")
    # Texts without a digit or @ stay in the JVM.
    return docs.withColumn(text_column, F.when(private, redacted(F.when(private, text))).otherwise(text))


def blanked(text: str, spans: list[Span]) -> str:
    """The text with its spans replaced; of overlapping ones the first names the kind."""
    out, end = [], 0
    for start, stop, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])
