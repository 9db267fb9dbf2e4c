"""Burrows-Wheeler transforms of short strings, and their merging.

A shard's transform lists, for all suffixes of its strings in sorted order, the
byte before each. Several shards are merged by refining how their rows interleave:
once the rows are in order of their first h bytes, one stable pass over the few
bytes before them puts them in order of that many more. Where the order splits, the common
prefix ends; rows that never split share the whole depth. No suffix is sorted
again. Byte 0 ends a string; other bytes are text bytes plus one."""

from __future__ import annotations

import numpy as np


#: Strings of one transform, so that two ranks and a place fit into a 64-bit key.
MOST_STRINGS = 20_000


def transform(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The transform of at most MOST_STRINGS zero-padded rows of up to 100 bytes.
    Equal suffixes keep the order of their rows."""
    n, width = strings.shape
    step, bits = 5, np.uint64(21)
    padded = np.zeros((n, width + 8), np.uint8)
    padded[:, :width] = strings
    windows = np.lib.stride_tricks.sliding_window_view(padded, 8, axis=1)
    place = np.flatnonzero(np.arange(width + 1) <= lengths[:, None]).astype(np.uint64)
    first = np.ascontiguousarray(windows).view(">u8").reshape(-1)[place].astype(np.uint64) >> np.uint64(24)
    # Sorting a key together with its place is several times faster than an argsort.
    keys = np.sort((first << bits) | place)
    while True:
        order = (keys & np.uint64((1 << 21) - 1)).astype(np.int64)
        if step >= width:
            break
        keys >>= bits
        rank = np.zeros((n, width + 1), np.uint64)
        rank.ravel()[order] = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        pairs = rank << bits
        pairs[:, :-step] |= rank[:, step:]
        keys = np.sort((pairs.ravel()[place] << bits) | place)
        step *= 2
    before = np.zeros((n, width + 1), np.uint8)
    before[:, 1:] = strings
    return before.ravel()[order]


def backward_steps(transformed: np.ndarray) -> np.ndarray:
    """For each row of a transform, the row of the suffix one byte longer."""
    steps = np.empty(len(transformed), np.int32)
    steps[np.argsort(transformed, kind="stable")] = np.arange(len(transformed), dtype=np.int32)
    return steps


def merge(transforms: list[np.ndarray], lengths: list[np.ndarray], depth: int) -> np.ndarray:
    """Merge transforms of strings of the given lengths down to ``depth`` bytes, four at
    a time. Returns strings x offsets: the interval of the suffix from that offset, -1
    where it is shorter than ``depth`` or shares that many bytes with no other. Suffixes in
    one interval share ``depth`` bytes."""
    before = np.concatenate(transforms)
    starts = np.cumsum([0, *map(len, transforms)])[:-1]
    steps = np.concatenate([backward_steps(t) + np.int32(at) for t, at in zip(transforms, starts)])
    # A transform begins with its strings' ends, in their order. Only suffixes that can
    # still grow by `depth` bytes take part.
    row = np.concatenate([at + np.arange(len(n)) for n, at in zip(lengths, starts)])
    spare = np.concatenate(lengths).astype(np.int64) - depth
    out = np.full((len(spare), max(0, int(spare.max(initial=-1))) + 1), -1, np.int32)
    rows, cells = [], []
    for size in range(out.shape[1]):
        live = np.flatnonzero(spare >= size)
        rows.append(row[live])
        cells.append(live * out.shape[1] + spare[live] - size)
        row = steps[row]
    rows, cells = np.concatenate(rows), np.concatenate(cells)
    order = np.argsort(rows)
    rows, cells, interval = rows[order], cells[order], np.zeros(len(rows), np.int32)
    place = np.arange(len(rows), dtype=np.uint64)
    code, longer = before.astype(np.uint64) << np.uint64(32), steps
    for n in (1, 2, 4):
        if n > 1:
            code |= (code[longer] >> np.uint64(32)) << np.uint64(32 + 4 * n)
            longer = longer[longer]
        for _ in range(depth // 4 if n == 4 else depth // n % 2):
            keys = np.sort(code[rows] | place[:len(rows)])  # stable: equal bytes keep their places' order
            order = keys.astype(np.uint32)
            keys >>= np.uint64(32)
            rows, cells, interval = longer[rows[order]], cells[order], interval[order]
            split = np.ones(len(rows), bool)
            split[1:] = (keys[1:] != keys[:-1]) | (interval[1:] != interval[:-1])
            interval = np.cumsum(split, dtype=np.int32)
            # What is alone in its interval stays alone and needs no further bytes.
            shared = ~(split & np.append(split[1:], True))
            rows, cells, interval = rows[shared], cells[shared], interval[shared]
    out.ravel()[cells] = interval
    return out
