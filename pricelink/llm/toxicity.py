"""Toxic documents, also where toxic words are disguised.

Disguised words ("1d1ot", "i d i o t", "idiiiot") are treated as the output of a noisy channel:
each sign may stand for several letters, repeated letters for one or two, and signs between
letters for nothing.  A Viterbi search finds the most likely letters under a character model
counted over all documents; where single letters follow one another, it also places the spaces
between words.  The restored words are then weighed by how much more often they
occur in toxic documents than in others.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.llm.labelled import chance, fit_logistic, in_fold, training_rows, vectors_of
from pricelink.llm.tables import ready_for_python, saved, text_of
from pricelink.sources.tables import read_table

FOLDS, HELD_OUT = 5, 0
TOXIC = 0.5
# Letters for which a sign stands in disguised words.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
# Letters and signs of which one may stand for the other, each with one letter for all of them.
_ALIKE = {c: letters[0] for letters in sorted(STANDS_FOR.values(), key=len) for c in letters}
_ALIKE = str.maketrans({sign: _ALIKE[letters[0]] for sign, letters in STANDS_FOR.items()} | _ALIKE)
PREFIX = 4          # words also count by their first letters, which inflected forms share
LEXICON = 50_000    # most telling words kept
CACHED = 500_000    # words that a task remembers
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_AT = {c: i for i, c in enumerate(_LETTERS, 1)}
_CODE = np.zeros(256, np.int32)  # 1 to 26 for letters, 0 for anything else
for _i, _c in enumerate(_LETTERS, 1):
    _CODE[ord(_c)] = _CODE[ord(_c.upper())] = _i
_ENDS = re.compile(r"^[^\w@$!|+(€]+|([^\w\s])\1+$|[^\w@$|+€]+$")
_PUNCTUATION = ".,;:?!\"'()[]%&*#"
_STRETCH = re.compile(r"(.)\1*").finditer
_DOUBLE = re.compile(r"([^\W\d_])\1").search
_NUMBER = re.compile(r"[\d.,:;/%€$£()+-]*\d[\d.,:;/%€$£()+-]*$").match
_DISGUISED = re.compile(r"[^\W\d_]\W|\W[^\W\d_]|[^\W\d_]\d|\d[^\W\d_]|_|([^\W\d_])\1\1")


# Logarithm of the chance of a letter after two others, by the places of the three in the alphabet.
Model = list[list[list[float]]]


def character_model(docs: DataFrame) -> Model:
    """Logarithm of the chance of a letter after two others, from the letter triples of all
    documents; 27 x 27 x 27 with 0 for the edge of a word."""
    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(27 ** 3, np.int64)
        for b in batches:
            for t in b.column("text"):
                text = t.as_py()
                for i in range(0, len(text), 1 << 20):
                    c = _CODE[np.frombuffer(text[max(i - 2, 0):i + (1 << 20)], np.uint8)]
                    n += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27 ** 3)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["at", "n"])

    counts = np.full(27 ** 3, 0.5)
    texts = docs.select(text_of(docs).cast("binary").alias("text"))
    for r in ready_for_python(texts).mapInArrow(triples, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[r["at"]] += r["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()


@lru_cache(1 << 12)
def _options(sign: str, times: int, doubled: bool) -> list[tuple[str, tuple[int, ...]]]:
    """Strings of letters that a stretch of one sign may stand for, each with the places of its letters in the alphabet."""
    letters = STANDS_FOR.get(sign, sign if sign.isalpha() else "")
    counts = range(1, times + 1) if times < 3 and (doubled or not sign.isalpha()) else (times,) if times < 3 else (1, 2)
    return [(c * k, (_AT.get(c, 0),) * k) for c in letters for k in counts] or [("", ())]


def restore(word: str, model: Model, doubled: bool = False) -> str:
    """The most likely letters behind a disguised ``word``; with ``doubled``, two equal letters may
    stand for one as well."""
    choices = [_options(m[1], min(len(m[0]), 3), doubled) for m in _STRETCH(word.lower())]
    # A path is its last string and the path before it.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for options in choices:
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in paths.items():
            for o, codes in options:
                s, x, y = score, a, b
                for c in codes:
                    s, x, y = s + model[x][y][c], y, c
                if (x, y) not in step or s > step[x, y][0]:
                    step[x, y] = s, (path, o)
        paths = step
    path, found = max(((s + model[a][b][0], p) for (a, b), (s, p) in paths.items()), key=lambda x: x[0])[1], []
    while path:
        path, o = path
        found.append(o)
    return "".join(reversed(found))


def shape(word: str) -> str:
    """What a disguised ``word`` has in common with everything :func:`restore` may make of it: its letters without
    repeats, where those that a sign may stand for count as the same."""
    return "".join([c for c, _ in groupby(filter(str.isalpha, word.lower().translate(_ALIKE)))])


def readings(word: str, model: Model, shapes: Collection[str] | None = None) -> set[str]:
    """What ``word`` may mean: the word as written without punctuation, and restored with and without
    the signs at its ends.  Numbers have no other meaning.

    With ``shapes``, a word is restored only if its :func:`shape` or up to ``PREFIX`` first letters of it are among them.
    """
    core = word.strip(_PUNCTUATION)
    written = core.lower()
    found = {written}
    plain = (word.isalpha() or written.isalpha() and word.startswith(core)) and not _DOUBLE(written)
    if not plain and not _NUMBER(word):
        for w in {_ENDS.sub("", _ENDS.sub("", word)), core}:
            if shapes is not None:
                s = shape(w)
                if s not in shapes and not any(s[:k] in shapes for k in range(1, PREFIX + 1)):
                    continue
            if not w.isalpha() or _DISGUISED.search(w):
                found.add(restore(w, model))
            if _DOUBLE(w.lower()):
                found.add(restore(w, model, doubled=True))
    return found - {""}


class _Known(dict):
    """What ``f`` gives for each word, remembered for a bounded number of words."""

    def __init__(self, f):
        super().__init__()
        self.f = f

    def __missing__(self, word):
        if len(self) >= CACHED:
            self.clear()
        self[word] = found = self.f(word)
        return found


def _single(word: str) -> str:
    """The only character of ``word`` besides punctuation at its ends, or nothing."""
    if len(word) > 1 and word[:2].isalpha():
        return ""
    core = word if len(word) == 1 else word.strip(_PUNCTUATION)
    return core if len(core) == 1 else ""


def spelled_out(words: list[str]) -> list[str]:
    """Runs of three or more single letters or signs, each joined to one string."""
    return [run for run in "".join([_single(w) or " " for w in words]).split() if len(run) >= 3]


def split_up(letters: str, model: Model, words: dict[str, float]) -> list[str]:
    """The most likely words that ``letters`` spell without spaces.  Every one of
    ``words`` is as likely as the others; other words are as likely as the character model says."""
    code = [_AT.get(c, 0) for c in letters]
    longest = max(map(len, words), default=0)
    chance = -math.log(2 * len(words) or 1)
    # At each place, the best path inside a word by its last two letters, and the best one that ends
    # a word.  A path is where its last word starts and the path before that word.
    inside: dict[tuple[int, int], tuple[float, int, tuple | None]] = {}
    ends: list[tuple[float, int, tuple | None] | None] = [(0.0, 0, None), *[None] * len(code)]
    for i in range(len(code) + 1):
        for (a, b), (score, start, before) in inside.items():
            score += model[a][b][0]
            if ends[i] is None or score > ends[i][0]:
                ends[i] = score, b, (start, before)
        if i == len(code):
            break
        c, step = code[i], {}
        for (a, b), (score, start, before) in inside.items():
            score += model[a][b][c]
            if (b, c) not in step or score > step[b, c][0]:
                step[b, c] = score, start, before
        score, b, before = ends[i]
        if (0, c) not in step or score + model[b][0][c] > step[0, c][0]:
            step[0, c] = score + model[b][0][c], i, before
        for j in range(i + 1, min(i + longest, len(code)) + 1):
            if letters[i:j] in words and (ends[j] is None or score + chance > ends[j][0]):
                ends[j] = score + chance, code[j - 1], (i, before)
        inside = step
    path, end, found = ends[-1][2], len(letters), []
    while path:
        start, path = path
        found.append(letters[start:end])
        end = start
    return found[::-1]


def words_of_runs(words: list[str], model: Model, known: dict[str, float]) -> list[str]:
    """The words that runs of single characters in ``words`` spell, some of them ``known``."""
    return [w for run in spelled_out(words) if not run.isdigit() for w in split_up(restore(run, model), model, known)]


def _grams(word: str) -> tuple[str, ...]:
    return (word, "^" + word[:PREFIX]) if len(word) > PREFIX else (word,) if word else ()


def one_of_each(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``label`` of the labelled documents outside the fold ``held_out``: one of
    those whose four lowest word hashes are the same, as they are for most near copies; so no word
    counts as telling because one document was copied often."""
    hashes = F.transform(F.split(text_of(docs), r"\s+"), lambda w: F.xxhash64(w))
    lowest = F.slice(F.array_sort(F.array_distinct(hashes)), 1, 4)
    rows = docs.select("doc_id", F.xxhash64(text_of(docs)).alias("digest"), lowest.alias("lowest"))
    known = training_rows(rows, labels, "toxic", held_out)
    return known.groupBy("lowest", "label").agg(F.min(F.struct("doc_id", "digest")).alias("first")).select("first.*", "label")


def packed_texts(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """``label`` and compressed text (``packed``) of the ``picked`` documents.

    The texts meet the picked ids in a shuffle, so they are compressed first.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = pa.array([zlib.compress(t.as_py(), 1) for t in b.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("digest"), packed], ["doc_id", "digest", "packed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_of(docs)).alias("digest"), text_of(docs).cast("binary").alias("text"))
    packed = ready_for_python(texts).mapInArrow(pack, "doc_id long, digest long, packed binary")
    # An id may come with several texts, and a row may be repeated.
    return packed.join(picked, ["doc_id", "digest"]).groupBy("doc_id", "digest", "label").agg(F.min("packed").alias("packed"))


def lexicon(rows: DataFrame, model: Model) -> dict[str, float]:
    """Log-odds of the words and word beginnings that mark toxic documents.

    A word is kept if its share among toxic documents exceeds what chance gives among as many
    words (likelihood ratio test).  ``rows`` are those of :func:`packed_texts`.
    """
    def counted(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for label, n in enumerate(counts):
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.string()), pa.array([label] * len(n), pa.int32()),
                                              pa.array(n.values(), pa.int64())], ["gram", "label", "n"])

    def grams(words: Collection[str]) -> tuple[str, ...]:
        return tuple([g for w in words for g in _grams(w)])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(lambda w: grams(readings(w, model)))
        counts = Counter(), Counter()
        for b in batches:
            if sum(map(len, counts)) > CACHED:
                yield from counted(counts)
                counts = Counter(), Counter()
            for packed, label in zip(b.column("packed"), b.column("label")):
                words = zlib.decompress(packed.as_py()).decode().split()
                # The empty string counts the documents.
                distinct = {""}.union(*map(known.__getitem__, set(words)), grams(words_of_runs(words, model, {})))
                counts[label.as_py() == 1].update(distinct)
        yield from counted(counts)

    seen = ready_for_python(rows.select("packed", "label")).mapInArrow(of_batches, "gram string, label int, n long")
    sums = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    per_word = saved(seen.groupBy("gram").agg(sums(1).alias("t"), sums(0).alias("c")).where("t > 1 or gram = ''"))
    toxic, clean = per_word.where("gram = ''").select("t", "c").first() or (0, 0)
    base = (toxic + 0.5) / (toxic + clean + 1)
    share = F.col("t") / (F.col("t") + F.col("c"))
    ratio = 2 * (F.col("t") * F.log(share / base) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - base))).otherwise(0))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    top = (per_word.where((F.col("t") > 1) & (odds > 2) & (ratio > 2 * math.log(10 + 30 * (toxic + clean))))
           .select("gram", odds.alias("odds"), ratio.alias("ratio")).orderBy(F.desc("ratio"), "gram").limit(LEXICON))
    return {r["gram"]: r["odds"] for r in top.collect()}


def _measures(text: str, known: _Known, weigh, spelled) -> list[float]:
    words = text.split()
    w = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
    single = np.isnan(w)
    if (single[2:] & single[1:-1] & single[:-2]).any():
        w = np.append(w, [weigh(x) for x in spelled(words)])
    w = np.nan_to_num(w)
    return [1.0, math.log1p(w.sum()), float((w > 0).any()), math.log1p(100 * (w > 0).sum() / max(len(w), 1))]


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic) and
    ``predicted`` (1 from a score of 0.5).

    The character model reads all documents; words and their weights come from all labelled
    documents that are not held out.  A text without words scores like a clean one.
    """
    model = character_model(docs)
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    picked = saved(one_of_each(docs, labels, held_out))
    words = lexicon(packed_texts(docs.where(~held_out), picked), model)
    weight = words.get
    whole = {w: odds for w, odds in words.items() if len(w) > 2 and w[0] != "^"}
    shapes = {shape(w) for w in words}
    spelled = lambda text: words_of_runs(text, model, whole)

    def weigh(word: str) -> float:
        return max([weight(g, 0.0) for r in readings(word, model, shapes) for g in _grams(r)], default=0.0)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Single characters are set apart, to be joined where they spell a word.
        known = _Known(lambda w: math.nan if _single(w) else weigh(w))
        for b in batches:
            x = [_measures(t.as_py(), known, weigh, spelled) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    vectors = saved(ready_for_python(texts).mapInArrow(measured, "doc_id long, x array<double>"))
    once = vectors.dropDuplicates(["doc_id", "x"])
    weights = fit_logistic(saved(once.join(picked.select("doc_id", "label"), "doc_id")), 4, 1e-3)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score = chance(vectors_of(b) @ weights) if len(b) else []
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    scored = vectors.mapInArrow(of_batches, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text in the ``documents`` table, learnt from ``labels``."""
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
