"""Bringing equal windows of texts together without sending every window.

A window's minimiser is the lowest hash among the short grams inside it.  Neighbouring windows
mostly share their minimiser and travel as one string, a super-k-mer, to the bucket that the
minimiser names.  Equal windows have equal minimisers, so they meet in one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.llm.tables import ready_for_python, saved, text_of

# Bytes of strings in a bucket on average, and bytes that a task gathers before it sends blocks.
BUCKET_BYTES = 24 << 20
BLOCK_BYTES = 24 << 20
SPANS = "doc_id long, start int, end int"
_BLOCK = "bucket long, text binary, keys binary, lengths binary, docs binary, starts binary"
_STEP = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_M64 = (1 << 64) - 1


def gram_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbouring ``units``, doubling the length in each step."""
    n = len(units) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, done, hashes = _STEP, 0, None
    part, length = units.astype(np.uint64), 1
    while length <= size:
        if size & length:
            if hashes is None:
                hashes, done = part, length
            else:
                m = min(len(part), len(hashes) - length)
                hashes, done = part[:m] * np.uint64(pow(_STEP, done, 1 << 64)) + hashes[length:length + m], done + length
        if 2 * length <= size:
            part = part[:-length] * np.uint64(power) + part[length:]
            power = power * power & _M64
        length *= 2
    mixed = hashes[:n] ^ (hashes[:n] >> np.uint64(32))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring ``values``."""
    n, length = len(values) - width + 1, 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[:n], values[width - length:width - length + n])


def runs(units: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: first window, end (exclusive), minimiser, and whether
    the minimiser stands in the run more than once, as it does if a window repeats in it."""
    if len(units) < window:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(bool)
    hashes = gram_hashes(units, gram)
    # The position in the low bits makes the first of equal grams the lowest.
    places = np.arange(len(hashes), dtype=np.uint64) & np.uint64(0xFFFF)
    least = lowest((hashes & np.uint64(_M64 - 0xFFFF)) | places, window - gram + 1)
    minimiser = least >> np.uint64(16)
    starts = np.r_[0, np.flatnonzero(minimiser[1:] != minimiser[:-1]) + 1]
    ends = np.r_[starts[1:], len(minimiser)]
    moves = np.r_[0, np.cumsum(least[1:] != least[:-1])]
    return starts, ends, minimiser[starts], moves[ends - 1] > moves[starts]


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 6).compress(data, asbytes=True)


def _unsqueezed(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _steps(numbers, kind: type) -> bytes:
    """``numbers`` as differences, first all their lowest bytes, then the next: neighbouring strings
    come from one document, so most of these bytes are zero and take no room."""
    steps = np.diff(np.array(numbers, kind), prepend=kind(0))
    return _squeezed(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes())


def _unstepped(data: bytes, kind: type) -> list[int]:
    size = np.dtype(kind).itemsize
    steps = np.frombuffer(_unsqueezed(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()
    return np.cumsum(steps, dtype=kind).tolist()


class Blocks:
    """Strings gathered by a task, each once, and sent to their buckets in compressed blocks.

    ``settle(places)`` gets the places (document, start) of a string in this task, and splits them
    into those whose fate depends on other tasks and those already known to be repeated;
    ``units(string)`` is the length of their spans.
    """

    def __init__(self, buckets: int, settle: Callable, units: Callable):
        self.buckets, self.settle, self.units = buckets, settle, units
        self.strings: dict[tuple[int, bytes], list] = {}
        self.size = 0

    def add(self, key: int, string: bytes, doc: int, start: int) -> None:
        places = self.strings.get((key, string))
        if places is None:
            self.strings[key, string] = [(doc, start)]
            self.size += len(string) + 150
        else:
            places.append((doc, start))

    def send(self) -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list] = {}
        known: list[tuple[int, int, int]] = []
        for (key, string), places in self.strings.items():
            unsettled, repeated = self.settle(places)
            block = by_bucket.setdefault(key % self.buckets, [])
            block += [(key, string, d, s) if not i else (key, b"", d, s) for i, (d, s) in enumerate(unsettled)]
            known += [(d, s, self.units(string)) for d, s in repeated]
        self.strings, self.size = {}, 0
        rows = []
        for bucket, block in by_bucket.items():
            keys, strings, docs, starts = zip(*block)
            rows.append((bucket, _squeezed(b"".join(strings)),
                         (np.array(keys, np.uint64) // np.uint64(self.buckets)).astype(np.uint32).tobytes(),
                         _steps([len(s) for s in strings], np.int32), _steps(docs, np.int64), _steps(starts, np.int32)))
        if known:
            # Places already settled need no company; their bucket only passes them on.
            docs, starts, lengths = zip(*known)
            rows.append((int(docs[0]) % self.buckets, None, None, _steps(lengths, np.int32), _steps(docs, np.int64), _steps(starts, np.int32)))
        for row in rows:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, [pa.int64(), *[pa.binary()] * 5])],
                                             ["bucket", "text", "keys", "lengths", "docs", "starts"])


def unpacked(table: pa.Table) -> Iterator[tuple[int | None, bytes | int, int, int]]:
    """Key, string, document and start from the blocks of a bucket.  The key is missing for settled
    places, which come with the length of their span."""
    for row in table.to_pylist():
        lengths, docs = _unstepped(row["lengths"], np.int32), _unstepped(row["docs"], np.int64)
        starts = _unstepped(row["starts"], np.int32)
        if row["text"] is None:
            yield from ((None, n, d, s) for n, d, s in zip(lengths, docs, starts))
            continue
        text = _unsqueezed(row["text"])
        at, string = 0, b""
        for key, n, d, s in zip(np.frombuffer(row["keys"], np.uint32).tolist(), lengths, docs, starts):
            if n:  # without a string of its own, a place belongs to the one before
                string, at = text[at:at + n], at + n
            yield key, string, d, s


def repeated_spans(docs: DataFrame, cut: Callable, settle: Callable, judge: Callable, units: Callable) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``end``) of documents that windows elsewhere repeat.

    ``cut(text)`` gives the runs of a text as (minimiser, string, start); ``judge(table)`` gives the
    repeated spans of a bucket; ``settle`` and ``units`` are those of :class:`Blocks`.  The number of buckets follows the size of the texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).cast("binary").alias("text")).where("doc_id IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 4 * size // BUCKET_BYTES

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(buckets, settle, units)
        for b in batches:
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                for key, string, start in cut(text.as_py()):
                    blocks.add(key, string, doc, start)
                if blocks.size > BLOCK_BYTES:
                    yield from blocks.send()
        yield from blocks.send()

    return saved(ready_for_python(texts).mapInArrow(of_batches, _BLOCK).groupBy("bucket").applyInArrow(judge, SPANS))


def spans_table(spans: list[tuple[int, int, int]]) -> pa.Table:
    """``spans`` as a table; those of one document that touch or overlap are joined."""
    kinds = (np.int64, np.int32, np.int32)
    doc, start, end = (np.array(c, t) for c, t in zip(list(zip(*spans)) or [(), (), ()], kinds))
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        # Ends count from the start of each document's own range, so their running maximum stays in it.
        of_doc = np.cumsum(np.r_[0, doc[1:] != doc[:-1]]) << 32
        reach = np.maximum.accumulate(of_doc + end)
        first = np.flatnonzero(np.r_[True, of_doc[1:] + start[1:] > reach[:-1]])
        doc, start, end = doc[first], start[first], (reach & 0xFFFFFFFF)[np.r_[first[1:] - 1, len(doc) - 1]].astype(np.int32)
    return pa.table([pa.array(c) for c in (doc, start, end)], names=["doc_id", "start", "end"])


def merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[list[int]] = []
    for s, e in sorted(zip(starts, ends)):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [(s, e) for s, e in out]


def without_spans(docs: DataFrame, spans: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """One row per document of ``finish(text, spans)``, after ``doc_id``, as ``schema`` names it."""
    per_doc = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).cast("binary").alias("text"))
    names = [c.split()[0] for c in schema.split(", ")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [finish(t.as_py(), merged(s.as_py() or [], e.as_py() or []))
                    for t, s, e in zip(b.column("text"), b.column("starts"), b.column("ends"))]
            columns = [pa.array(c) for c in zip(*rows)]
            if columns:
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), *columns], ["doc_id", *names])

    return ready_for_python(texts.join(per_doc, "doc_id", "left")).mapInArrow(of_batches, "doc_id long, " + schema)
