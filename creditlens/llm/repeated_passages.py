"""Removal of passages that an earlier document has, to the byte.

The corpus is cut into shards. Every 50-byte string holds an anchor: the 20-byte
string in it with the smallest hash. Shards first learn which of their anchors
occur elsewhere, by exchanging hashes in buckets. Only 50-byte strings with these
anchors can be repeated. Each shard sends the text that such strings cover, once per
wording, as one Burrows-Wheeler transform per bucket, and a bucket merges its transforms
(see `creditlens.llm.bwt`). Intervals that share 50 bytes are the repeats.

An anchor in a common phrase can have as many wordings as there are documents.
Beyond ``CROWD`` of them, the 50-byte strings around it are dealt out on their own,
by their hash, so that equal ones still meet and no bucket gets the whole phrase."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.llm.bwt import MOST_STRINGS, merge, transform
from creditlens.session import materialize

#: Shortest repeated string, length of an anchor, and the text around one that matters.
LENGTH, GRAM = 50, 20
AROUND = LENGTH - GRAM
WIDTH = GRAM + 2 * AROUND
#: Text bytes of a shard, about. Every shard writes to every bucket, so few large ones need fewer messages.
SHARD_BYTES = 16 << 20
#: Buckets of text per shard.
SPREAD = 4
#: Places of one anchor whose surroundings one bucket merges, about.
CROWD = 20_000
#: Low bits of an anchor's hash, always set; messages about anchors use them for notes.
_NOTES = np.uint64(63)

_VALUES = np.random.default_rng(50_021).integers(1, 1 << 63, 256, dtype=np.uint64)
_NO_ANCHORS = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
_SHARD = "ids array<long>, ends array<long>, packed binary"


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """Best value of every window; one result per window start."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = best(out[:-reach], out[reach:])
        reach *= 2
    return best(out[:len(out) - (width - reach)], out[width - reach:]) if width > reach else out


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """All anchors in texts that lie end to end: their hashes, and the first byte and the
    byte after the last that the strings with this anchor cover. They are found in pieces
    of whole texts that keep the work arrays small."""
    found, begin = [], 0
    while begin < len(data):
        within = ends[(ends > begin) & (ends <= begin + ta.PIECE_BYTES)]
        end = int(within[-1] if len(within) else ends[ends > begin][0])
        hashes, low, high = _anchors(data[begin:end], ends[(ends > begin) & (ends <= end)] - begin)
        found.append((hashes, low + begin, high + begin))
        begin = end
    return tuple(map(np.concatenate, zip(*found))) if found else _NO_ANCHORS


def _anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    if len(data) < LENGTH:
        return _NO_ANCHORS
    power, inverse = ta.powers(len(data))
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * power, dtype=np.uint64))
    grams = ta.mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1]) | _NOTES
    least = _slide(grams, AROUND + 1, np.minimum)
    whole = np.ones(len(data) + LENGTH, np.int8)
    for back in range(1, LENGTH):  # windows that would run over the end of their text
        whole[np.maximum(ends - back, 0)] = 0
    least[whole[:len(least)] == 0] = 0
    padded = np.zeros(len(least) + 2 * AROUND, np.uint64)
    padded[AROUND:AROUND + len(least)] = least
    at = np.flatnonzero(_slide(padded, AROUND + 1, np.maximum)[:len(grams)] == grams)
    # The strings with one anchor start side by side.
    own = np.lib.stride_tricks.sliding_window_view(padded, AROUND + 1)[at] == grams[at, None]
    low = at - AROUND + own.argmax(axis=1)
    return grams[at], low, low + own.sum(axis=1) - 1 + LENGTH


def _runs(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Covered spans (first byte, byte after the last) of flagged window starts, by row."""
    edges = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    return np.column_stack([starts[row] + begin, starts[row] + end - 1 + LENGTH]).astype("<u4")


class Shard:
    """Texts of one shard, end to end."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.data = np.frombuffer(zstandard.decompress(batch["packed"][row].as_py()), np.uint8)
        self.ends = np.array(batch["ends"][row].as_py(), np.int64)
        self.ids = batch["ids"][row].values
        self.order = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, ends, held, size = [], [], [], 0

    def shard() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([np.concatenate(ends)], pa.list_(pa.int64())),
             pa.array([zstandard.compress(b"".join(held), 1)], pa.binary())], ["ids", "ends", "packed"])

    for batch in batches:
        data, offsets = ta.text_bytes(batch["text"])
        if size and size + len(data) > SHARD_BYTES:
            yield shard()
            ids, ends, held, size = [], [], [], 0
        ids += batch["id"].to_pylist()
        ends.append(offsets[1:] + size)
        held.append(data.tobytes())
        size += len(data)
    if ids:
        yield shard()


def _ask(n_buckets: int):
    """Each shard's distinct anchor hashes, how often it has them (as a power of two)
    and whether two of its texts share them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = Shard(batch, row)
                found, low, _ = anchors(shard.data, shard.ends)
                text = np.searchsorted(shard.ends, low, "right")
                order = np.argsort(found, kind="stable")
                found, text = found[order], text[order]
                first = np.flatnonzero(np.diff(found, prepend=np.uint64(0)))
                if not len(first):
                    continue
                shared = np.minimum.reduceat(text, first) != np.maximum.reduceat(text, first)
                times = np.ceil(np.log2(np.diff(np.append(first, len(found))))).astype(np.uint64)
                found = (found[first] ^ _NOTES) | (times << np.uint64(1)) | shared.astype(np.uint64)
                bucket = ((found >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[order][cuts]), pa.array(np.full(len(cuts), batch["shard"][row].as_py())),
                     pa.array([x.tobytes() for x in np.split(found[order], cuts[1:])], pa.binary())],
                    ["bucket", "shard", "hashes"])

    return run


def _answer(crowd: int):
    """Which of its hashes each shard shares with another, or within itself. The lowest
    bit is cleared where an anchor has more than ``crowd`` places."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        every = np.concatenate(parts)
        plain = every | _NOTES
        order = np.argsort(plain, kind="stable")
        first = np.flatnonzero(np.diff(plain[order], prepend=np.uint64(0)))
        size = np.diff(np.append(first, len(plain)))
        notes = every[order] & _NOTES
        repeated = (size > 1) | (np.bitwise_or.reduceat(notes & np.uint64(1), first) > 0)
        crowded = np.add.reduceat(np.uint64(1) << (notes >> np.uint64(1)), first) > crowd
        keep = np.empty(len(plain), bool)
        keep[order] = np.repeat(repeated, size)
        plain[order] -= np.repeat(crowded, size).astype(np.uint64)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        out = [p[k].tobytes() for p, k in zip(np.split(plain, cuts), np.split(keep, cuts))]
        return pa.table({"shard": table["shard"], "hashes": pa.array(out, pa.binary())})

    return run


def _earliest(strings: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose string no earlier document has, and all other rows."""
    order = np.lexsort((places, docs))
    _, first, same = np.unique(strings[order].view(f"V{strings.shape[1]}").ravel(), return_index=True, return_inverse=True)
    later = docs[order] > docs[order[first[same]]]
    return order[~later], order[later]


def _string_hashes(strings: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    wide[:, :strings.shape[1]] = strings
    out = np.zeros(len(strings), np.uint64)
    for word in wide.view("<u8").T:
        out = ta.mix(out * np.uint64(0x9E3779B97F4A7C15) + word)
    return out


def _dealt(bucket: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers of each bucket, in parts of at most ``most``."""
    by = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero((np.diff(bucket[by], prepend=-1) != 0) | (np.arange(len(by)) % most == 0))
    return ((int(bucket[part[0]]), part) for part in np.split(by, cuts[1:]) if len(part))


def _send(n_buckets: int):
    """Repeated surroundings of anchors. Inside a shard, only the earliest document with
    a wording sends it out; the others' spans are settled, and travel with the first
    message. Around crowded anchors, the same is done for each 50-byte string; these go
    to buckets of their own, from ``n_buckets`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, number = Shard(batch, row), batch["shard"][row].as_py()
                asked = np.sort(np.frombuffer(b"".join(batch["hashes"][row].as_py() or []), np.uint64))
                found, low, high = anchors(shard.data, shard.ends)
                if not len(asked) or not len(found):
                    continue
                answer = asked[np.minimum(np.searchsorted(asked, found - np.uint64(1)), len(asked) - 1)]
                near = answer | np.uint64(1) == found
                found, low, high, crowded = found[near], low[near], high[near], answer[near] != found[near]
                padded = np.append(shard.data + np.uint8(1), np.zeros(WIDTH, np.uint8))
                strings = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[low]
                strings[np.arange(WIDTH) >= (high - low)[:, None]] = 0
                docs = shard.order[np.searchsorted(shard.ends, low, "right")]
                own, later = _earliest(strings, docs, low)
                many, own = own[crowded[own]], own[~crowded[own]]

                wording, offset = np.nonzero(np.arange(WIDTH - LENGTH + 1) <= (high - low)[many][:, None] - LENGTH)
                starts = np.unique(low[many][wording] + offset)
                single = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[starts]
                single_docs = shard.order[np.searchsorted(shard.ends, starts, "right")]
                first, repeats = _earliest(single, single_docs, starts)
                spans = np.concatenate([np.column_stack([low[later], high[later]]),
                                        np.column_stack([starts[repeats], starts[repeats] + LENGTH])])

                bucket = ((found[own] >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
                for to, part in _dealt(bucket, MOST_STRINGS):
                    part = own[part]
                    lengths = high[part] - low[part]
                    yield _message(to, number, low[part], lengths, docs[part], transform(strings[part], lengths), spans)
                    spans = ()
                bucket = (_string_hashes(single[first]) % np.uint64(n_buckets)).astype(np.int64) + n_buckets
                for to, part in _dealt(bucket, MOST_STRINGS):
                    part = first[part]
                    yield _message(to, number, starts[part], (), single_docs[part], single[part], spans)
                    spans = ()

    return run


_MESSAGE = "bucket long, shard long, starts binary, lengths binary, docs binary, rows binary, spans binary"


def _message(bucket: int, shard: int, starts=(), lengths=(), docs=(), rows=(), spans=()) -> pa.RecordBatch:
    columns = {"starts": (starts, "<u4"), "lengths": (lengths, "u1"), "docs": (docs, "<i8"), "rows": (rows, "u1"),
               "spans": (spans, "<u4")}
    return pa.RecordBatch.from_pydict(
        {"bucket": pa.array([bucket], pa.int64()), "shard": pa.array([shard], pa.int64())}
        | {k: pa.array([zstandard.compress(np.asarray(v, t).tobytes(), 1)], pa.binary()) for k, (v, t) in columns.items()})


def _settle(n_buckets: int):
    """Tell each shard what earlier documents have of a bucket's text: by merging
    transforms or, from bucket ``n_buckets`` on, by comparing single strings."""

    def run(table: pa.Table) -> pa.Table:
        read = {c: [np.frombuffer(zstandard.decompress(x), t) for x in table[c].to_pylist()]
                for c, t in (("starts", "<u4"), ("lengths", "u1"), ("docs", "<i8"), ("rows", "u1"), ("spans", "u1"))}
        docs = np.concatenate(read["docs"])
        if table["bucket"][0].as_py() < n_buckets:
            held = merge(read["rows"], read["lengths"], LENGTH)
        else:
            held = np.unique(np.concatenate(read["rows"]).view(f"V{LENGTH}"), return_inverse=True)[1][:, None]
        earliest = np.full(int(held.max(initial=0)) + 1, np.iinfo(np.int64).max)
        string, offset = np.nonzero(held >= 0)
        np.minimum.at(earliest, held[string, offset], docs[string])
        flags = (held >= 0) & (earliest[held] < docs[:, None])
        cuts = np.cumsum([len(d) for d in read["docs"]])[:-1]
        out = [settled.tobytes() + _runs(f, s.astype(np.int64)).tobytes()
               for settled, f, s in zip(read["spans"], np.split(flags, cuts), read["starts"])]
        return pa.table({"shard": table["shard"], "spans": pa.array(out, pa.binary())})

    return run


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard = Shard(batch, row)
            spans = np.frombuffer(b"".join(batch["spans"][row].as_py() or []), "<u4").reshape(-1, 2).astype(np.int64)
            change = np.bincount(spans[:, 0], minlength=len(shard.data) + 1) \
                - np.bincount(spans[:, 1], minlength=len(shard.data) + 1)
            gone = np.cumsum(change)[:len(shard.data)] > 0
            out = []
            for begin, end in zip(np.append(0, shard.ends[:-1]), shard.ends):
                cut = gone[begin:end]
                kept = shard.data[begin:end][~cut].tobytes()
                n_spans = int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1))
                out.append((int(end - begin), int(end - begin) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [shard.ids, *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id",
                             text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document
    with a smaller id.

    Strings are judged on the input, not on what is left, and never cross documents.
    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and ``kept`` (the bytes left, joined). A null
    text is empty. Rows with the same id remove nothing from each other; rows without
    an id count as the last ones. ``crowd`` bounds what one task merges (see above) and
    does not change the result. Other columns are not read."""
    ta.small_batches(spark)
    shards = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                         .mapInArrow(_pack, _SHARD).withColumn("shard", F.monotonically_increasing_id()), spark, "shards")
    n_shards = max(1, shards.count())
    n_buckets = SPREAD * n_shards
    questions = shards.mapInArrow(_ask(n_shards), "bucket long, shard long, hashes binary")
    answers = (questions.groupBy("bucket").applyInArrow(_answer(crowd), "shard long, hashes binary")
               .groupBy("shard").agg(F.collect_list("hashes").alias("hashes")))
    # Both joins are left ones, so that the texts are shuffled once for the two.
    settled = (shards.join(answers, "shard", "left").mapInArrow(_send(n_buckets), _MESSAGE)
               .groupBy("bucket").applyInArrow(_settle(n_buckets), "shard long, spans binary")
               .groupBy("shard").agg(F.collect_list("spans").alias("spans")))
    return (shards.join(settled, "shard", "left").select("ids", "ends", "packed", "spans")
            .mapInArrow(_digest, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages of 50 bytes or more that earlier ones have."""
    return remove_repeated_passages(spark, spark.read.parquet(f"{base_dir}/documents.parquet")).drop("kept")
