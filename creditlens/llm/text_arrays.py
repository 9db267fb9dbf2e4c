"""Whole-text hashing over Arrow batches.

Texts arrive as one UTF-8 buffer per batch; words and shingles of all its
documents are found and hashed with array operations, so no text is cut and
no word becomes a Python object."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditlens.session import small_batches

#: Text bytes handled at once (a longer document is a piece of its own).
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _letter_values() -> np.ndarray:
    rng = np.random.default_rng(20_011)
    values = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def _bytes(chosen: list[int], value: bool) -> np.ndarray:
    table = np.full(256, not value)
    table[chosen] = value
    return table


_LETTERS = _letter_values()
NOT_SPACE = _bytes([0x20, *range(0x09, 0x0E)], False)
ALPHANUMERIC = _bytes([b for b in range(0x80) if not chr(b).isalnum()], False)
_STEPS = np.random.default_rng(20_021).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def pieces(batch: pa.RecordBatch, column: str, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``PIECE_BYTES`` text bytes and at most
    ``rows`` rows, whole rows each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right"))), at + rows)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each starts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the index of the text that holds
    it, in text order. ``letters`` tells which bytes make words: all but white space
    (``[^\\x20\\x09-\\x0D]+``), or ``ALPHANUMERIC`` to leave punctuation out."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = letters[data]
    after_word = np.zeros(n, bool)
    after_word[1:] = inside[:-1]
    after_word[offsets[:-1][offsets[:-1] < n]] = False
    before_word = np.zeros(n, bool)
    before_word[:-1] = inside[1:]
    before_word[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~after_word)
    ends = np.flatnonzero(inside & ~before_word)
    power, inverse = powers(n)
    sums = np.cumsum(_LETTERS[data] * power, dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return (mix((sums[ends] - before) * inverse[starts]),
            np.searchsorted(offsets, starts, "right") - 1)


def shingle_hashes(words: np.ndarray, texts: np.ndarray, n_texts: int,
                   n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words inside one text, and the text's index, in
    text order. A text with fewer words gives its whole sequence as one run."""
    counts = np.bincount(texts, minlength=n_texts)
    last = max(0, len(words) - n + 1)
    rolled = np.zeros(last, np.uint64)
    for j in range(n):
        rolled += words[j:j + last] * _STEPS[j]
    full = texts[:last] == texts[n - 1:n - 1 + last]
    rolled, owner = rolled[full], texts[:last][full]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        first = np.searchsorted(texts, short)
        whole = counts[short].astype(np.uint64) * _STEPS[n]
        for j in range(n - 1):
            has = counts[short] > j
            whole[has] += words[first[has] + j] * _STEPS[j]
        rolled, owner = np.concatenate([rolled, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        rolled, owner = rolled[order], owner[order]
    return mix(rolled), owner


def distinct_per_text(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[keep], texts[keep]
