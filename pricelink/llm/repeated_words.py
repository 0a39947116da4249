"""Passages that documents repeat from earlier ones, found as windows of words.

Windows of 13 words that share a minimiser travel as one packed string to its bucket, where the
windows are sorted together with their documents: the first of equal windows names the earliest
document that holds it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelink.llm.minimisers import repeated_spans, runs, spans_table, unpacked, without_spans
from pricelink.sources.tables import read_table

WINDOW = 13
GRAM = 3
_STEP = 0x9E3779B97F4A7C15


@lru_cache(4)
def _powers(step: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.ones(1, np.uint64), np.full(n, step, np.uint64)])


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, from running sums over its bytes."""
    room = 1 << max(16, len(text).bit_length())
    up, back = _powers(_STEP, room), _powers(pow(_STEP, -1, 1 << 64), room)
    sums = np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * up[:len(text)], dtype=np.uint64)
    sums = np.r_[np.zeros(1, np.uint64), sums]
    return (sums[ends] - sums[starts]) * back[starts]


def _cut(text: bytes) -> Iterator[tuple[int, bytes, int]]:
    words = b" ".join(text.split())
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    if len(gaps) < WINDOW - 1:
        return
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(words)]
    first, last, keys, _ = runs(word_hashes(words, starts, ends), WINDOW, GRAM)
    for key, i, a, b in zip(keys.tolist(), first.tolist(), starts[first].tolist(), ends[last + WINDOW - 2].tolist()):
        yield key, words[a:b], i


def _settle(places: list[tuple[int, int]]):
    # Every document but the earliest repeats the string from it.
    earliest = min(places)[0]
    return [p for p in places if p[0] == earliest], [p for p in places if p[0] != earliest]


def _judge(table: pa.Table) -> pa.Table:
    spans, by_key = [], defaultdict(list)
    for key, string, doc, start in unpacked(table):
        if key is None:
            spans.append((doc, start, start + string))
        else:
            by_key[key].append((string, doc, start))
    for members in by_key.values():
        if len({doc for _, doc, _ in members}) < 2:
            continue
        windows = []
        for string, doc, start in members:
            words = string.split(b" ")
            windows += [(b" ".join(words[i:i + WINDOW]), doc, start + i) for i in range(len(words) - WINDOW + 1)]
        windows.sort()
        same, earliest = None, 0
        for window, doc, start in windows:
            if window != same:
                same, earliest = window, doc
            elif doc > earliest:
                spans.append((doc, start, start + WINDOW))
    return spans_table(spans)


def _finish(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    words = text.split()
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def repeated_words(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, a digest of the
    words that stay.

    A word goes if a window of 13 words around it also starts in a document with a smaller id.
    Documents of fewer words, and missing texts, lose nothing.
    Documents without an id take no part and lose nothing.
    """
    spans = repeated_spans(docs, _cut, _settle, _judge, lambda string: string.count(b" ") + 1)
    return without_spans(docs, spans, _finish, "n_words long, n_removed long, kept_sha256 string")


def repeated_words_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the ``documents`` table that earlier documents hold in the same passage."""
    return repeated_words(read_table(spark, folder, "documents"))
