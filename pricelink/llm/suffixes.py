"""Suffix arrays by induced sorting, in array operations.

A suffix is of type S if it sorts before the one after it, else of type L.  The leftmost S suffixes
of each stretch (LMS) are sorted first, by naming the substrings between them and sorting the string
of names recursively; the other suffixes follow from them in two linear passes, one symbol at a time.
"""

from __future__ import annotations

import numpy as np

# A string with more distinct symbols than this is sorted by doubling prefixes instead.
SYMBOLS = 600
_TYPED = 2 * SYMBOLS + 3


def _types(s: np.ndarray) -> np.ndarray:
    """True for suffixes of type S.  Equal neighbours share the type of the last of them; the end of
    the string sorts before any symbol."""
    up = np.r_[s[1:] > s[:-1], False]
    decided = np.r_[s[1:] != s[:-1], True]
    at = np.flatnonzero(decided)
    return up[at[np.searchsorted(at, np.arange(len(s)))]]


def _induced(s: np.ndarray, is_s: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    counts = np.bincount(s)
    ends = np.cumsum(counts)
    heads = ends - counts
    order = np.full(len(s), -1, np.int64)
    first = np.searchsorted(s[lms], np.arange(len(counts) + 1))

    def place(found: np.ndarray, free: np.ndarray, step: int) -> None:
        """Puts suffixes, in this order, at the free end of the range of their symbol."""
        symbols = s[found]
        by_symbol = np.argsort(symbols, kind="stable")
        symbols = symbols[by_symbol]
        n = np.bincount(symbols, minlength=len(free))
        rank = np.arange(len(found)) - np.repeat((np.cumsum(n) - n)[n > 0], n[n > 0])
        order[free[symbols] + step * rank] = found[by_symbol]
        free += step * n

    def pass_over(symbols, free: np.ndarray, step: int, wanted: bool, known) -> None:
        for c in symbols:
            found = order[heads[c]:free[c]] if step > 0 else order[free[c] + 1:ends[c]][::-1]
            # Each of these also brings in the suffixes before it that start with the same symbol: first one
            # for each, then the second, and so on.
            same = found - run_start[found]
            if same.any():
                turn = np.arange(same.sum()) - np.repeat(np.cumsum(same) - same, same)
                more = (np.repeat(found, same) - turn - 1)[np.argsort(turn, kind="stable")]
                order[free[c] + step * np.arange(len(more))] = more
                free[c] += step * len(more)
                found = (found - same)[np.argsort(same, kind="stable")]
            before = found - 1
            before = before[before >= 0]
            place(before[is_s[before] == wanted], free, step)
            if known is not None:
                before = known(c) - 1
                before = before[before >= 0]
                place(before[is_s[before] == wanted], free, step)

    begins = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
    run_start = np.repeat(begins, np.diff(np.r_[begins, len(s)]))
    free = heads.copy()
    if not is_s[-1]:
        place(np.array([len(s) - 1]), free, 1)  # the end of the string comes before everything
    pass_over(range(len(counts)), free, 1, False, lambda c: lms[first[c]:first[c + 1]])
    large = free  # the L suffixes of each symbol end here
    free = ends - 1
    small = lambda c: order[heads[c]:large[c]][::-1]
    pass_over(range(len(counts) - 1, -1, -1), free, -1, True, small)
    return order


def _by_doubling(s: np.ndarray) -> np.ndarray:
    rank, length = np.unique(s, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        key = rank * (len(s) + 1) + np.r_[rank[length:], np.zeros(min(length, len(s)), np.int64)]
        order = np.argsort(key, kind="stable")
        new = np.r_[1, 1 + np.cumsum(key[order][1:] != key[order][:-1])]
        rank = np.empty_like(rank)
        rank[order] = new
        length *= 2
        if new[-1] == len(s) or length >= len(s):
            return order


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``s`` (small non-negative integers) in sorted order."""
    if len(s) < 3:
        return np.array(sorted(range(len(s)), key=lambda i: s[i:].tolist()), np.int64)
    if s.max() > SYMBOLS:
        return _by_doubling(s)
    is_s = _types(s)
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if len(lms) > 1:
        # Equal LMS substrings get equal names, in order of their symbols and types; the last one
        # ends with the end of the string.
        lengths = np.r_[np.diff(lms) + 1, len(s) + 1 - lms[-1]]
        typed = np.r_[2 * s + is_s + 1, np.zeros(4, np.int64)]
        names, active, at = np.zeros(len(lms), np.int64), np.arange(len(lms)), 0
        while len(active):
            # Refine the names by three more symbols of the substrings that go on.
            refined = names * _TYPED ** 3
            for k in range(3):
                goes_on = active[lengths[active] > at + k]
                refined[goes_on] += typed[lms[goes_on] + at + k] * _TYPED ** (2 - k)
            names = np.unique(refined, return_inverse=True)[1]
            at += 3
            active = active[lengths[active] > at]
        lms = lms[suffix_array(names)]
    return _induced(s, is_s, lms)


def repeated(s: np.ndarray, length: int, order: np.ndarray) -> np.ndarray:
    """Positions of ``s`` whose next ``length`` symbols also start elsewhere.

    Common prefixes with the suffix sorted before are kept in text order: each is at least the one
    before it less one, so only those that do not follow from it are measured.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    left = np.r_[np.int64(-1), s[:-1]]
    measured = np.flatnonzero((before >= 0) & ((before == 0) | (np.arange(n) == 0) | (left != left[before])))
    padded = np.r_[s.astype(np.uint64) + np.uint64(1), np.zeros(16, np.uint64)]
    eight = padded.copy()
    for k in range(1, 6):  # six symbols of up to ten bits
        eight[:-k] |= padded[k:] << np.uint64(10 * k)
    common = np.zeros(len(measured), np.int64)
    active = np.arange(len(measured))
    for _ in range(100):
        a, b = measured[active] + common[active], before[measured[active]] + common[active]
        equal = (np.maximum(a, b) < n) & (eight[np.minimum(a, n)] == eight[np.minimum(b, n)])
        active = active[equal]
        common[active] += 6
    for k in active.tolist():  # the few long ones
        a, b, block = measured[k] + common[k], before[measured[k]] + common[k], 4096
        while (size := min(block, n - max(a, b))) > 0 and np.array_equal(s[a:a + size], s[b:b + size]):
            a, b, block = a + size, b + size, 2 * block
        # Fewer than six more are counted below.
        unlike = np.flatnonzero(s[a:a + size] != s[b:b + size])[:1] if size > 0 else [0]
        common[k] = a + int(unlike[0]) - measured[k]
    for _ in range(6):
        a, b = measured + common, before[measured] + common
        common += (np.maximum(a, b) < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
    reach = np.zeros(n, np.int64)
    reach[measured] = measured + common
    prefix = np.where(before >= 0, np.maximum.accumulate(reach) - np.arange(n), 0)
    found = np.flatnonzero(prefix >= length)
    marks = np.zeros(n, bool)
    marks[found] = marks[before[found]] = True
    return np.flatnonzero(marks)
