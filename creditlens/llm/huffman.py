"""Canonical, length-limited Huffman codes over integer arrays.

Bits are packed into 32-bit words, highest first. Every ``BLOCK`` symbols the
bit offset is noted, so a reader decodes all blocks side by side with one table."""

from __future__ import annotations

import numpy as np

BLOCK = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of each symbol, none above ``limit`` (package-merge).
    All counts must be positive and 2**limit at least their number."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        row = np.concatenate([leaves, packages])
        by = np.argsort(row, kind="stable")
        levels.append(by < n)
        row = row[by]
        packages = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codec:
    """Codes for the symbols whose lengths are given (0: does not occur)."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.bits = int(max(1, lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        used = used[np.lexsort((used, lengths[used]))]
        spans = np.left_shift(1, self.bits - lengths[used])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = starts >> (self.bits - lengths[used])
        self.symbols = np.zeros(1 << self.bits, np.uint32)
        self.symbols[:spans.sum()] = np.repeat(used, spans)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed bits, and the bit offset of every block."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths, dtype=np.uint64)
        offsets = ends - lengths
        words = np.zeros(int(ends[-1] if len(ends) else 0) // 32 + 2, np.uint64)
        if len(symbols):
            at = (offsets >> np.uint64(5)).astype(np.int64)
            placed = self.codes[symbols] << (np.uint64(64) - (offsets & np.uint64(31)) - lengths)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            words[at[first]] += np.add.reduceat(placed >> np.uint64(32), first)
            words[at[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes(), offsets[::BLOCK].astype(np.int64)

    def decode(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols that ``encode`` packed."""
        words = np.frombuffer(packed, ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at, drop = checkpoints.astype(np.uint64), np.uint64(64 - self.bits)
        out = np.zeros((BLOCK, len(at)), np.uint32)
        last = np.uint64(max(0, 32 * len(pairs) - 1))
        for k in range(BLOCK if n > BLOCK else n):
            seen = (pairs[(at >> np.uint64(5)).astype(np.int64)] << (at & np.uint64(31))) >> drop
            out[k] = self.symbols[seen]
            at = np.minimum(at + self.lengths[out[k]], last)
        return out.T.ravel()[:n]
