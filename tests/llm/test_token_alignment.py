"""Aligned tokens against a plain version that encodes whole texts, on made-up rows and a documents table."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelink.llm import token_alignment
from pricelink.operators import joins

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")


@pytest.fixture(scope="module")
def files():
    return [open(os.path.join(FOLDER, name), "rb").read() for name in (token_alignment.BYTE_TOKENS, token_alignment.PIECES)]


def plain(rows, files):
    """One tuple per row, each text encoded whole and its ends compared one by one."""
    a, b = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    out, count = [], Counter()
    for doc_id, text in rows:
        spaced, links, groups, sides = f" {text}".encode(), [], [], []
        if text:
            e = a.encode(f" {text}", add_special_tokens=False)
            sides.append([(i, bytes(alphabet[c] for c in t)) for i, t in zip(e.ids, e.tokens)])
            sides.append([(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode())
                          for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))])
        if not text or any(b"".join(t for _, t in side) != spaced for side in sides):
            out.append((doc_id, 0, 0, 0, links, ""))
            continue
        i = j = end_a = end_b = 0
        group = [], []
        while i < len(sides[0]) or j < len(sides[1]):
            if end_a == end_b:
                group = [], []
                groups.append(group)
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                group[0].append(sides[0][i][0])
                end_a, i = end_a + len(sides[0][i][1]), i + 1
            if step_b:
                group[1].append(sides[1][j][0])
                end_b, j = end_b + len(sides[1][j][1]), j + 1
            links.append((sides[0][i - 1][0], sides[1][j - 1][0]))
        count.update(links)
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((doc_id, len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(text.encode()).hexdigest()))
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return sorted(((i, n_a, n_b, g, len(links), sum(count[p] == best[p[1]] for p in links), sum(map(count.__getitem__, links)), sha)
                   for i, n_a, n_b, g, links, sha in out), key=str)


def made_up(n):
    rng = random.Random(n)
    signs = ["a", "Be", "the", "ning", "ß", "é", "日本語", "😀", " ", "  ", "\n", "\t", "\x00", "\x1c", "\u0085", " ", " ", "'s", "'", "12", "_", "<s>",
             "<|endoftext|>", "<0x41>", "\r\n", ".", "İ", "é"]
    return ["".join(rng.choice(signs) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("limit, batch", [(joins.BROADCAST_MAX_BYTES, 6 << 20), (1000, 500)])
def test_tokens_match_a_plain_version(spark, files, limit, batch, monkeypatch):
    monkeypatch.setattr(joins.join_uneven, "__defaults__", (limit,))
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", batch)
    monkeypatch.setattr(token_alignment, "WORK", 100)
    texts = made_up(400) + [None, "", " ", "x", "under ▁ score", "Hello big world " * 3000, "a" * 5000, "of the", "of the"]
    rows = [*enumerate(texts), (None, "without an id"), (3, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_a", F.lit("x")).withColumn("row", F.lit(1)).repartition(4)
    found = token_alignment.token_alignment(docs, *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, files)


def test_documents_table(spark, files, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").select("doc_id", "text")
    found = token_alignment.alignment_of_documents(spark, tables_small)
    assert sorted(map(tuple, found.collect()), key=str) == plain([tuple(r) for r in docs.collect()], files)
    assert token_alignment.token_alignment(docs.limit(0), *files).count() == 0
    shown = token_alignment.token_alignment(docs.limit(3), *files, groups=True).collect()
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in shown if r.groups)


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_have_equal_work_and_part_no_equal_ends(work):
    rng = np.random.default_rng(work)
    a, b = (np.unique(rng.integers(1, 300, n)) for n in (150, 40))
    a, b = np.union1d(a, 300), np.union1d(b, 300)
    cuts = token_alignment.pieces(a, b, work)
    assert cuts[0].tolist() == [0, 0] and cuts[-1].tolist() == [len(a), len(b)]
    assert np.diff(cuts.sum(axis=1)).max() <= work + 1
    at_a, at_b, closed = token_alignment.overlaps(a, b, work)
    ends = np.union1d(a, b)
    assert at_a.tolist() == np.searchsorted(a, ends).tolist() and at_b.tolist() == np.searchsorted(b, ends).tolist()
    assert ends[closed].tolist() == np.intersect1d(a, b).tolist()
