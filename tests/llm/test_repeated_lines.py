"""Dropping repeated lines against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricelink.llm import repeated_lines
from pricelink.operators import joins

BLANK = " \t\n\x0b\x0c\r"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared lines in other cases and indents, empty and missing texts, a shared id."""
    rng = random.Random(11)
    shared = ["Subscribe to our weekly letter", "ÄNDERUNGEN VORBEHALTEN, ohne Gewähr", "exactly twenty chars", "nineteen characters", "x" * 500]
    rows = []
    for i in range(60):
        lines = [f"line {rng.random()} of document {i}" for _ in range(rng.randint(0, 6))]
        for line in rng.sample(shared, rng.randint(0, 4)) * rng.randint(1, 2):
            lines.insert(rng.randint(0, len(lines)), rng.choice(["", "  ", "\t\x0b"]) + rng.choice([line, line.translate(SMALL)]) + rng.choice(["", " \r"]))
        rows.append((i, "\n".join(lines)))
    return rows + [(100, None), (101, ""), (102, "\n"), (103, "\n\n  \n"), (104, "\n".join([shared[0]] * 3000)), (7, shared[0]),
                   (None, shared[0]), (None, f"{shared[1]}\nanother"), (9, rows[9][1])]


def _plain(rows):
    holders = defaultdict(set)
    keys = [[line.strip(BLANK).translate(SMALL) for line in (t or "").split("\n")] for _, t in rows]
    for (i, _), of_text in zip(rows, keys):
        for k in of_text:
            holders[k].add(-1 if i is None else i)
    out = []
    for (i, t), of_text in zip(rows, keys):
        kept = [line for line, k in zip((t or "").split("\n"), of_text)
                if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == (-1 if i is None else i)]
        out.append((i, len(of_text), len(of_text) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [joins.BROADCAST_MAX_BYTES, 100])
def test_lines_of_three_documents_stay_in_the_last(spark, rows, limit, monkeypatch):
    monkeypatch.setattr(joins.join_uneven, "__defaults__", (limit,))
    monkeypatch.setattr(joins.broadcast_within, "__defaults__", (limit,))
    docs = (spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("x"))
            .withColumn("hash", F.lit(1)).withColumn("lines", F.lit(None).cast("int")).repartition(5))
    found = repeated_lines.without_repeated_lines(docs).collect()
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found), key=str) == _plain(rows)


def test_documents_table_and_empty_table(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in _plain([tuple(r) for r in docs.select("doc_id", "text").collect()])}
    found = repeated_lines.repeated_lines_of_documents(spark, tables_small).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == want
    assert sum(r.n_dropped for r in found) > 0
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0
