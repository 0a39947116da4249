"""Suffix arrays against plain sorting, and on long runs of one symbol."""

from __future__ import annotations

import time

import numpy as np
import pytest

from pricelink.llm.suffixes import repeated, suffix_array


@pytest.mark.parametrize("symbols, n", [(1, 300), (2, 400), (3, 1000), (26, 1000), (500, 800), (5000, 800)])
def test_suffixes_are_sorted(symbols, n):
    rng = np.random.default_rng(n)
    for text in (rng.integers(0, symbols, n), np.repeat(rng.integers(0, symbols, n // 20), rng.integers(1, 40, n // 20)), np.tile(rng.integers(0, symbols, 7), n // 7)):
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        for length in (1, 5, 200):
            seen = {}
            for i in range(len(text) - length + 1):
                seen.setdefault(text[i:i + length].tobytes(), []).append(i)
            assert repeated(text, length, order).tolist() == sorted(i for places in seen.values() if len(places) > 1 for i in places)


def test_long_runs_take_one_step():
    text = np.r_[np.full(3_000_000, 7), 3, np.full(1_000_000, 7), 9]
    start = time.monotonic()
    order = suffix_array(text)
    assert len(repeated(text, 200, order)) == 4_000_000 - 2 * 199 and order[0] == 3_000_000
    assert time.monotonic() - start < 60  # one symbol at a time would take minutes
