"""Byte strings that occur more than once in a collection, found by suffix arrays.

Every 200-byte string is brought to a shard that its minimiser names, packed with its neighbours.
A shard sorts the suffixes of its strings by induced sorting and reads off the common prefixes of
neighbours in that order: a position with 200 bytes in common with another is repeated.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelink.llm.minimisers import repeated_spans, runs, spans_table, unpacked, without_spans
from pricelink.llm.suffixes import repeated, suffix_array
from pricelink.sources.tables import read_table

LENGTH = 200
GRAM = 24
SORTED_BYTES = 4 << 20  # strings of several minimisers are sorted together up to this size


def _cut(text: bytes) -> Iterator[tuple[int, bytes, int]]:
    first, last, keys, again = runs(np.frombuffer(text, np.uint8), LENGTH, GRAM)
    # The lowest bit of the key says that a string may repeat a window in itself.
    for key, a, b, more in zip(keys.tolist(), first.tolist(), last.tolist(), again.tolist()):
        yield key, text[a:b + LENGTH - 1], a if not more else -a - 1


def _settle(places: list[tuple[int, int]]):
    # Of a string with several places all are repeated; one goes on as a witness for other tasks.
    return places[:1], places if len(places) > 1 else []


def _shared(strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Spans of the strings, as (string, start, end), covered by a window that starts elsewhere too."""
    text = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
    lengths = np.array([len(x) for x in strings])
    starts = np.cumsum(lengths) - lengths
    # A zero after every string keeps common prefixes inside the strings.
    joined = np.insert(text, starts[1:], 0)
    starts = starts + np.arange(len(strings))
    found = repeated(joined, LENGTH, suffix_array(joined))
    owner = np.searchsorted(starts, found, side="right") - 1
    inside = found - starts[owner] + LENGTH <= lengths[owner]
    found, owner = found[inside], owner[inside]
    if len(found):
        new = np.r_[True, (np.diff(found) > 1) | (np.diff(owner) > 0)]
        ends = np.r_[np.flatnonzero(new)[1:] - 1, len(found) - 1]
        begin = found[new] - starts[owner[new]]
        yield from zip(owner[new].tolist(), begin.tolist(), (found[ends] - starts[owner[new]] + LENGTH).tolist())


def _judge(table: pa.Table) -> pa.Table:
    spans, by_key = [], defaultdict(lambda: defaultdict(list))
    for key, string, doc, start in unpacked(table):
        at = start if start >= 0 else -start - 1
        if key is None:
            spans.append((doc, at, at + string))
        else:
            by_key[key][string].append((doc, at, start < 0))
    batch: list[tuple[bytes, int, int]] = []
    size = 0

    def sort() -> None:
        spans.extend((batch[i][1], batch[i][2] + a, batch[i][2] + b) for i, a, b in _shared([x[0] for x in batch]))
        batch.clear()

    for strings in by_key.values():
        for string, places in strings.items():
            if len(places) > 1:
                spans += [(doc, at, at + len(string)) for doc, at, _ in places]
        if len(strings) > 1 or next(iter(strings.values()))[0][2]:
            batch += [(string, *places[0][:2]) for string, places in strings.items()]
            size += sum(map(len, strings))
            if size > SORTED_BYTES:
                sort()
                size = 0
    if batch:
        sort()
    return spans_table(spans)


def _finish(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, str]:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    rest = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(rest), len(spans), hashlib.sha256(rest).hexdigest()


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, a
    digest of the bytes that stay.

    A byte of the UTF-8 text goes if a string of 200 bytes around it starts at another place too, in
    the same document or any other.  Shorter documents, and missing texts, lose nothing.
    Documents without an id take no part and lose nothing.
    """
    spans = repeated_spans(docs, _cut, _settle, _judge, len)
    return without_spans(docs, spans, _finish, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_bytes_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of the ``documents`` table in strings that occur more than once."""
    return repeated_bytes(read_table(spark, folder, "documents"))
