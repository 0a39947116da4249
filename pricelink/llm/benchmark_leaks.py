"""Benchmark questions in training documents, also with other numbers, names or units.

Both sides are brought to templates: words in small letters without signs at their ends, where
numbers, units after numbers and names give way to typed slots.  Windows of a
benchmark item's template are joined with those of the documents by their hash.  A second template
keeps names as they are written, so a copy is found wherever a text puts its capitals.  A match
counts if the slots are filled consistently: the same value of the item always stands for the same
value in the document, while two values of the item may become one.  Some words must be the same in both,
so a table of numbers is no copy of a question about numbers.

A capital at the start of a sentence says little, so such words get slots too.  Whether one may
stand for another is settled when a match is checked: common first words, and words that the texts
also write in small letters, only stand for themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.config import broadcast_if
from pricelink.llm.minimisers import gram_hashes
from pricelink.llm.tables import ready_for_python, saved, text_of, without
from pricelink.operators.joins import broadcast_within
from pricelink.sources.tables import read_table

WINDOW = 8     # template words in a window; shorter items are one window
ALIKE = 3      # words of a window that must be the same in both texts; a row of other numbers is no copy
COVERED = 13   # template words of an item that a document must repeat, or the whole item
CACHED = 500_000
FILTER_BITS = 24  # leading bits of a hash by which documents' windows are sifted
UNITS = frozenset((
    "mm cm m km in ft yd mi mg g kg lb lbs oz ml l gal s sec min h hr hours minutes seconds days weeks months years "
    "percent dollars cents euros miles meters metres kilometers feet inches pounds kilograms grams liters litres degrees mph kph").split())
# Words that often start a sentence and are no names.
OPENERS = frozenset((
    "a an the this that these those i you he she it we they my your his her its our their who whom whose what which when where "
    "why how if is are was were do does did can could should would has have had in on at by for from of to with after before "
    "during while since as and but or so then there here not no yes all some each every any one two both many most too very just "
    "find name calculate compute solve suppose let given consider choose explain list write").split())
SHIFT = 4      # template words by which two parts of one copy may be out of step
_ENDS = " \t.,;:!?\"'()[]{}<>*_`~|#&%$"
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(%|st|nd|rd|th)?$")


_ITEM_NAMES = ["item_id", "form", "item_at", "size", "hash"]
_ITEM_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]

# What the low bits of a word's code say of it.
ENDS, NAME, NUMBER_SLOT, UNIT = 1, 2, 4, 8


def _slot(name: str) -> int:
    return xxhash.xxh64_intdigest(name) & ~15


_NAME_CODE, _NUMBER_CODE, _UNIT_CODE = _slot("<name>"), _slot("<number>"), _slot("<unit>")
_SLOTS = np.array([_NAME_CODE, _NUMBER_CODE, _UNIT_CODE], np.uint64)


class _Codes(dict):
    """The code of each word met: a hash of it in small letters without signs at its ends, and in
    the low four bits whether a name ends with it, it may be a name, is a number or may be a unit."""

    def __missing__(self, word):
        if word.islower() and word.isalpha():
            code = xxhash.xxh64_intdigest(word) & ~15 | (UNIT if word in UNITS else 0)
        else:
            core = word.strip(_ENDS)
            if _NUMBER.match(core):
                code = _NUMBER_CODE | NUMBER_SLOT
            else:
                small = core.lower()
                code = xxhash.xxh64_intdigest(small) & ~15 if small else 0
                if core[:1].isupper() and core[1:].islower():
                    code |= NAME
                if word.rstrip("\"')]")[-1:] in (".", "!", "?", ":", ",", ";"):
                    code |= ENDS
                if small in UNITS:
                    code |= UNIT
        self[word] = code
        return code


def templates(words: list[str], codes: _Codes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Two templates of ``words``, the first with names as they are written and the second with
    one slot for neighbouring words of a name: hashes of the template words, and the positions in
    ``words`` where each starts and ends."""
    if len(codes) > CACHED:
        codes.clear()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    kind = (code & np.uint64(15)).astype(np.uint8)
    code &= np.uint64(2 ** 64 - 16)
    code[1:][(kind[1:] & UNIT > 0) & (kind[:-1] & NUMBER_SLOT > 0)] = _UNIT_CODE
    kept = np.flatnonzero(code)
    name = kind & NAME > 0
    slots = np.where(name, _NAME_CODE, code).astype(np.uint64)
    slots[1:][name[1:] & name[:-1] & (kind[:-1] & ENDS == 0)] = 0
    first = np.flatnonzero(slots)
    # A name ends where the next word that is no part of it starts.
    last = np.flatnonzero(np.r_[~(name[1:] & name[:-1] & (kind[:-1] & ENDS == 0)), True][:len(words)] & (code > 0))
    return [(code[kept], kept, kept + 1), (slots[first], first, last + 1)]


def _item_templates(words: list[str], codes: _Codes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The two templates of an item, and the second once more for texts that go on in small letters
    where the item starts."""
    both = templates(words, codes)
    return [*both, templates([words[0].lower(), *words[1:]], codes)[1]] if words else both


def _hashes(code: np.ndarray, size: int, form: int) -> np.ndarray:
    """Hashes of the windows of a template, different for the two templates of a text."""
    return gram_hashes(code, size) ^ np.uint64(min(form, 1))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``form`` (which template), ``item_at``, ``size`` and ``hash`` of the windows of all items.
    An item of fewer than ``WINDOW`` template words is one window, unless it has slots only."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for b in batches:
            rows = []
            for k, text in zip(b.column("item_id").to_pylist(), b.column("text")):
                for form, (code, _, _) in enumerate(_item_templates(text.as_py().split(), codes)):
                    size = min(len(code), WINDOW)
                    if size == WINDOW or size and (not form or not np.isin(code, _SLOTS).all()):
                        rows += [(k, form, i, size, h) for i, h in enumerate(_hashes(code, size, form).view(np.int64).tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ITEM_TYPES)], _ITEM_NAMES)

    texts = benchmark.select(F.col("item_id").cast("long"), text_of(benchmark).alias("text")).where("item_id IS NOT NULL")
    return ready_for_python(texts).mapInArrow(of_batches, "item_id long, form int, item_at int, size int, hash long")


def _places(hashes: np.ndarray) -> np.ndarray:
    """Bits of the filter that belong to ``hashes``."""
    return (hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _filter(wanted: DataFrame, n: int) -> np.ndarray | None:
    """Which leading bits the hashes of ``wanted`` have, packed; missing where most would be set."""
    if n > 1 << (FILTER_BITS - 2):
        return None
    seen = np.zeros(1 << FILTER_BITS, bool)
    leading = F.shiftrightunsigned("hash", 64 - FILTER_BITS).cast("int")
    seen[wanted.select(leading.alias("at")).distinct().toPandas()["at"].to_numpy(np.int64)] = True
    return np.packbits(seen)


def _document_windows(docs: DataFrame, sizes: list[int], wanted: np.ndarray | None) -> DataFrame:
    """``doc_id``, ``at``, ``size`` and ``hash`` of the windows of these sizes in both templates,
    without those that the filter ``wanted`` shows to be in no item."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        seen = None if wanted is None else np.unpackbits(wanted).view(bool)
        for b in batches:
            keys, lengths, counts, places, found = [], [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for k, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                for form, (code, _, _) in enumerate(templates(text.as_py().split(), codes)):
                    for size in sizes:
                        hashes = _hashes(code, size, form)
                        at = np.arange(len(hashes)) if seen is None else np.flatnonzero(seen[_places(hashes)])
                        if len(at):
                            keys.append(k)
                            lengths.append(size)
                            counts.append(len(at))
                            places.append(at)
                            found.append(hashes[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(keys, np.int64), counts)), pa.array(np.repeat(np.array(lengths, np.int32), counts)),
                 pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(found).view(np.int64))],
                ["doc_id", "size", "at", "hash"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).where("doc_id IS NOT NULL")
    return ready_for_python(texts).mapInArrow(of_batches, "doc_id long, size int, at int, hash long")


def _starts_sentence(words: list[str], at: int) -> bool:
    return at == 0 or words[at - 1].rstrip("\"')]")[-1:] in (".", "!", "?", ":")


def _openers(texts: tuple[list[str], ...]) -> set[str]:
    """Words, in small letters, whose capital only marks the start of a sentence."""
    small = {w.strip(_ENDS) for words in texts for w in words if w.islower()}
    inside = {w.strip(_ENDS).lower() for words in texts for i, w in enumerate(words)
              if w.strip(_ENDS)[:1].isupper() and not _starts_sentence(words, i)}
    return OPENERS | (small - inside)


def _names(item: list[str], doc: list[str], opens: bool, first: bool, openers: set[str]) -> tuple[str, str] | None:
    """What is left of two names without the common word that may start a sentence before them;
    missing if that word differs.  Before the ``first`` word of an item, a text may have others."""
    if item == doc:
        return " ".join(item), " ".join(doc)
    if opens and item[0] in openers:
        if item[0] not in (doc if first else doc[:1]):
            return None
        item, doc = item[1:], doc[doc.index(item[0]) + 1:]
    elif doc[0] in openers:
        if not first or len(doc) == 1:
            return None
        doc = doc[1:]
    return " ".join(item), " ".join(doc)


def _fillings(item: list[str], doc: list[str], codes: _Codes, pairs: list[tuple[int, int, int]]) -> tuple[int, int]:
    """How many words of ``item`` the windows ``pairs`` (template, start in the item, start in the
    document) cover with slots filled consistently, and how many words it has."""
    of_doc = templates(doc, codes)
    forms = list(zip(_item_templates(item, codes), [*of_doc, of_doc[1]]))
    plain = [w.strip(_ENDS).lower() for w in item], [w.strip(_ENDS).lower() for w in doc]
    openers: set[str] = set()
    best = 0
    # Windows on one diagonal belong to one copy of the passage, and so do those close to it.
    diagonals: dict[tuple[int, int], set[int]] = {}
    for form, i, j in pairs:
        diagonals.setdefault((form, j - i), set()).add(i)
    for form, shift in diagonals:
        (a, from_a, to_a), (b, from_b, to_b) = forms[form]
        size = min(len(a), WINDOW)
        there: dict[str, str] = {}
        covered: set[int] = set()
        edges: dict[int, tuple[str, str]] = {}
        for s in sorted(range(shift - SHIFT, shift + SHIFT + 1), key=lambda s: abs(s - shift)):
            for i in sorted(diagonals.get((form, s), ())):
                if i + size > len(a) or not np.array_equal(a[i:i + size], b[i + s:i + s + size]):
                    continue
                values, at_edge = [], {}
                for k in range(i, i + size):
                    x, y = plain[0][from_a[k]:to_a[k]], plain[1][from_b[k + s]:to_b[k + s]]
                    if form and a[k] == _NAME_CODE:
                        if x != y and not openers:
                            openers = _openers((item, doc))
                        value = _names(x, y, _starts_sentence(item, from_a[k]), k == 0, openers)
                        if value is None or (not value[0] or not value[1]) and value[0] != value[1] and 0 < k < len(a) - 1:
                            break
                        if k in (0, len(a) - 1):
                            # The text around an item may lengthen the names at its ends.
                            at_edge[k] = value
                            continue
                    else:
                        value = x[0], y[0]
                    values.append(value)
                else:
                    alike = sum(x == y for x, y in (*values, *at_edge.values()))
                    if alike >= max(1, size * ALIKE // WINDOW) and all(there.get(x, y) == y for x, y in values) and len(dict(values)) == len({*values}):
                        there.update(values)
                        edges.update(at_edge)
                        covered.update(range(i, i + size))
        wrong = {k for k, (x, y) in edges.items() if f" {there.get(x, y)} " not in f" {y} "}
        best = max(best, sum(int(to_a[k] - from_a[k]) for k in covered - wrong))
    return best, len(templates(item, codes)[0][0])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``covered`` and ``item_words``: documents that repeat at least 13
    template words of a benchmark item, or all of a shorter one, and how many.

    Items without words, missing texts, and documents or items without an id match nothing.
    """
    items = saved(_item_windows(benchmark))
    n = items.count()
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    matches = _document_windows(docs, sizes, _filter(items, n)).join(broadcast_if(items, n), ["size", "hash"])
    per_item = saved(matches.groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("form", "item_at", "at")).alias("pairs")))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for b in batches:
            found = [_fillings(r["item"].split(), r["text"].split(), codes, [(p["form"], p["item_at"], p["at"]) for p in r["pairs"]])
                     for r in b.to_pylist()]
            covered, words = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("item_id"), pa.array(covered, pa.int32()), pa.array(words, pa.int32())],
                                             ["doc_id", "item_id", "covered", "item_words"])

    found = per_item.join(benchmark.select("item_id", F.col("text").alias("item")), "item_id")
    # Only texts with a match move, if the list of their ids is short enough to broadcast.
    matched = docs.select("doc_id", "text").join(broadcast_within(saved(per_item.select("doc_id").distinct())), "doc_id", "left_semi")
    checked = (matched.join(found, "doc_id")
               .where("text IS NOT NULL AND item IS NOT NULL")
               .select(F.col("doc_id").cast("long"), F.col("item_id").cast("long"), "pairs", "item", "text"))
    return (ready_for_python(checked).mapInArrow(of_batches, "doc_id long, item_id long, covered int, item_words int")
            .where(F.col("covered") >= F.least(F.lit(COVERED), F.col("item_words"))).distinct())


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a benchmark item."""
    return without(docs, benchmark_leaks(docs, benchmark).select("doc_id").distinct())


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that repeat items of ``benchmark``."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
