"""Near copies by SimHash: documents whose fingerprints differ in a few bits.

A fingerprint has one bit per bit of a 64-bit hash: 1 if more than half of the document's word
shingles set it.  Fingerprints within a given number of differing bits are linked, and documents
connected by links form a component.

Links are found by the generalised pigeonhole principle.  The bits are dealt into parts,
correlated bits together, and part ``i`` gets a threshold ``t[i]`` so that the thresholds sum to
``distance - parts + 1``.  Two linked fingerprints then agree up to ``t[i]`` bits in at least one
part (-1: the part is not needed).  Dynamic programming picks the thresholds with the fewest
expected candidates, which are then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.llm.components import smallest_reachable
from pricelink.llm.tables import ready_for_python, saved, text_of, without
from pricelink.sources.tables import read_table

SHINGLE = 3
DISTANCE = 2
SEED = 42
PARTS = (2, 3, 4)
# Fingerprints that share a key are compared pair by pair up to this number; more of them are
# linked through their common neighbours, without pairs.
PAIRWISE = 32


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of UTF-8 ``text``, A-Z taken as a-z; 0 without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in b.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).cast("binary").alias("text"))
    return ready_for_python(texts).mapInArrow(of_batches, "doc_id long, bits long")


def _bit(bits: Column, i: int) -> Column:
    return F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(1))


def bit_correlations(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits, from the counts of bits set together over all
    fingerprints."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((64, 64)), 0
        for b in batches:
            block = b.column("bits").to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            x = np.unpackbits(block, axis=1, bitorder="little").astype(np.float32)
            both += x.T @ x
            n += len(x)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(4097)), pa.array(np.append(both.ravel(), n))], ["at", "n"])

    sums = np.zeros(4097)
    for r in prints.mapInArrow(counts, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
        sums[r["at"]] = r["n"]
    n = max(sums[-1], 1.0)
    both = sums[:-1].reshape(64, 64) / n
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    return np.abs((both - np.outer(p, p)) / np.outer(spread, spread))


def parts_of_bits(alike: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of about equal size, correlated bits together."""
    left, groups = set(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            nearest = max(sorted(left), key=lambda i: alike[i, group].mean())
            group.append(nearest)
            left.remove(nearest)
        groups.append(sorted(group))
    return groups


def thresholds(cost: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest choice of one threshold per part with the given sum, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for s, (c, chosen) in best.items():
            for t, more in options.items():
                if s + t not in step or c + more < step[s + t][0]:
                    step[s + t] = (c + more, [*chosen, t])
        best = step
    return best[total]


def _masks(group: list[int], t: int) -> list[int]:
    """Masks of a part that leave out ``t`` of its bits: two fingerprints agree up to ``t`` bits
    in the part if and only if they are equal under one of the masks."""
    full = sum(1 << i for i in group)
    return [full - sum(1 << i for i in out) for out in combinations(group, t)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def plan_masks(prints: DataFrame, distance: int) -> list[int]:
    """The masks under which linked fingerprints are looked for.

    The expected number of candidates of a part comes from the number of fingerprint pairs that
    agree in it, counted over all fingerprints; leaving out bits multiplies it by the chance that
    they differ.
    """
    n = max(prints.count(), 1)
    alike = bit_correlations(prints)
    best: tuple[float, list[int]] | None = None
    for parts in PARTS:
        groups = parts_of_bits(alike, parts)
        cost = []
        for group in groups:
            value = F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << i for i in group))))
            pairs = (prints.groupBy(value.alias("v")).agg(F.count(F.lit(1)).cast("double").alias("k"))
                     .agg(F.sum(F.col("k") * (F.col("k") - 1) / 2)).first()[0]) or 0.0
            by_t = {-1: 0.0}
            for t in range(distance + 1):
                masks = len(_masks(group, t))
                by_t[t] = masks * n + (pairs + n * n / 2.0 ** (len(group) + 1)) * masks
            cost.append(by_t)
        found, chosen = thresholds(cost, distance - parts + 1)
        if best is None or found < best[0]:
            best = found, [m for g, t in zip(groups, chosen) if t >= 0 for m in _masks(g, t)]
    return best[1]


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within ``distance`` bits.

    ``prints`` has one row per fingerprint (``bits``).  Every returned pair is within ``distance``.
    Where few fingerprints share a key, all their links are returned.  Where many do, each of them
    names the fingerprints within half the distance, and those that name the same one are linked
    in a star: as many rows as names, whatever the size of the group, and the same components.
    """
    masks = plan_masks(prints, distance)
    keyed = prints.select("bits", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"), F.min("bits").alias("first")).where("n > 1")
    shared = saved(keyed.join(sizes, ["mask", "key"]))
    few = shared.where(F.col("n") <= PAIRWISE).select("mask", "key", "bits")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = (few.withColumnRenamed("bits", "a").join(few.withColumnRenamed("bits", "b"), ["mask", "key"])
             .where((F.col("a") < F.col("b")) & near).select("a", "b"))
    many = shared.where(F.col("n") > PAIRWISE).select("bits").distinct()
    half = (distance + 1) // 2
    flips = [sum(1 << i for i in c) for k in range(half + 1) for c in combinations(range(64), k)]
    named = many.select("bits", F.explode(F.array(*[F.col("bits").bitwiseXOR(F.lit(_signed(f))) for f in flips])).alias("name"))
    if distance % 2:
        # Two fingerprints that name the same one may be one bit too far apart: keep the side that
        # is named within the smaller half.
        inner = [f for f in flips if bin(f).count("1") < half]
        centres = many.select(F.col("bits").alias("b"), F.explode(F.array(
            *[F.col("bits").bitwiseXOR(F.lit(_signed(f))) for f in inner])).alias("name"))
        stars = (named.withColumnRenamed("bits", "a")
                 .join(centres.groupBy("name").agg(F.min("b").alias("b")), "name").where("a <> b"))
        stars = stars.select("a", "b").unionByName(
            centres.join(centres.groupBy("name").agg(F.min("b").alias("a")), "name").where("a <> b").select("a", "b"))
    else:
        stars = (named.groupBy("name").agg(F.min("bits").alias("a"), F.collect_set("bits").alias("all"))
                 .where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b"))
    return pairs.unionByName(stars.select("a", "b")).distinct()


def near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links reach.  Documents without words have
    fingerprint zero and are linked like any other."""
    prints = saved(fingerprints(docs, shingle))
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    found = saved(links(distinct.select("bits"), distance))
    first = lambda side: distinct.select(F.col("bits").alias(side), F.col("first_id").alias(f"{side}_id"))
    edges = found.join(first("a"), "a").join(first("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    roots = smallest_reachable(edges)
    classes = distinct.join(roots, distinct["first_id"] == roots["node"], "left").select(
        "bits", F.coalesce("root", "first_id").alias("component_id"))
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of every component."""
    return without(docs, near_copies(docs).where("doc_id <> component_id"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near copies in the ``documents`` table."""
    return near_copies(read_table(spark, folder, "documents"))
