"""Sorting suffixes by comparing prefix hashes instead of bytes.

Polynomial prefix hashes give the hash of any substring with one subtraction.
A binary search over them finds how far two suffixes agree, so a comparison
takes a logarithmic number of steps, and a mergesort over such comparisons
sorts many lists of suffixes at once. Suffixes that seem to agree to the end
are compared byte by byte before anything rests on it.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_VERIFY_ROWS = 1 << 16
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers[0][:n], _powers[1][:n]


class HashedText:
    """A byte string with prefix hashes."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, np.uint8)
        up, self._down = powers(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64, out=self._prefix[1:])

    def hashes(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self._prefix[start + length] - self._prefix[start]) * self._down[start]

    def grams(self, length: int) -> np.ndarray:
        """The hash of every substring of a length."""
        n = len(self.bytes) - length + 1
        return (self._prefix[length:] - self._prefix[:n]) * self._down[:n]

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, up to ``limit``."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << limit.bit_length() - 1
        while step:
            at = np.flatnonzero(shared + step <= limit)
            x, y = a[at] + shared[at], b[at] + shared[at]
            shared[at[self.hashes(x, step) == self.hashes(y, step)]] += step
            step //= 2
        return shared

    def same(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the bytes themselves agree."""
        windows = np.lib.stride_tricks.sliding_window_view(self.bytes, length)
        parts = [(windows[a[i : i + _VERIFY_ROWS]] == windows[b[i : i + _VERIFY_ROWS]]).all(axis=1) for i in range(0, len(a), _VERIFY_ROWS)]
        return np.concatenate(parts) if parts else np.zeros(0, bool)


def sort_suffixes(text: HashedText, suffixes: np.ndarray, lists: np.ndarray, limit: int) -> np.ndarray:
    """The order that sorts the suffixes of each list by their first ``limit`` bytes.

    ``lists`` is ascending; suffixes that agree keep their order.
    """
    order = np.arange(len(suffixes))
    begins = np.flatnonzero(np.diff(lists, prepend=-1))
    sizes = np.diff(np.append(begins, len(lists)))
    begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    within = order - begin
    width = 1
    while width < sizes.max(initial=0):
        moving = np.flatnonzero(size > width)
        run = within[moving] // width
        left = run % 2 == 0
        other = begin[moving] + np.where(left, run + 1, run - 1) * width
        end = begin[moving] + size[moving]
        lo = np.minimum(other, end)
        first, hi = lo.copy(), np.minimum(other + width, end)
        mine = suffixes[order[moving]]
        open_ = np.flatnonzero(lo < hi)
        while len(open_):
            middle = (lo[open_] + hi[open_]) // 2
            theirs = suffixes[order[middle]]
            own = mine[open_]
            shared = text.common(own, theirs, limit)
            end_at = np.minimum(shared, limit - 1)
            a, b = text.bytes[own + end_at], text.bytes[theirs + end_at]
            before = np.where(shared == limit, ~left[open_], b < a)
            lo[open_] = np.where(before, middle + 1, lo[open_])
            hi[open_] = np.where(before, hi[open_], middle)
            open_ = open_[lo[open_] < hi[open_]]
        target = begin[moving] + (run // 2) * 2 * width + within[moving] % width + (lo - first)
        merged = order.copy()
        merged[target] = order[moving]
        order = merged
        width *= 2
    return order
