"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's shingle set is summed up by ``CHUNKS * WIDTH`` MinHash values of
``BITS`` bits. Two signatures that differ in fewer than ``2 * CHUNKS`` values
have, by the pigeonhole principle, a chunk with at most one differing value.
Every chunk is therefore indexed once per value left out, so such a pair always
meets under a common key. At a similarity of 0.8, a pair has no such chunk with
a probability of about one in a million.

Documents with equal sets are one class from the start. Classes that meet are
first compared with the smallest class under the key. Only where a key still
holds classes of different components are their signatures and smallest shingle
hashes compared, in blocks that pass on enough of the possible links to connect
their classes. Copies by the thousand, or different texts around one common
passage, thus never become all pairs, and no possible link is left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.llm.components import linked_groups
from creditlens.session import materialize

CHUNKS, WIDTH, BITS = 8, 4, 20
#: Smallest shingle hashes kept of each text, to judge pairs before their texts are read, and how
#: many of them are compared first. Most texts have fewer shingles, so their whole sets are compared.
SAMPLE, FIRST_SAMPLE = 512, 128

_SEEDS = np.random.default_rng(30_011).integers(1, 1 << 32, CHUNKS * WIDTH, dtype=np.uint32) | np.uint32(1)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (texts x values) of shingle hashes whose texts start at ``first``."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    low ^= low >> np.uint32(15)
    out = np.empty((len(first), len(_SEEDS)), np.uint64)
    for k, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat(low * seed, first)
        out[:, k] = ta.mix(least.astype(np.uint64)) >> np.uint64(64 - BITS)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """Keys (texts x CHUNKS * WIDTH): each chunk with each one of its values left out."""
    keys = np.empty(signature.shape, np.uint64)
    for c in range(CHUNKS):
        chunk = signature[:, c * WIDTH:(c + 1) * WIDTH]
        for out in range(WIDTH):
            key = np.full(len(chunk), c * WIDTH + out + 1, np.uint64)
            for j in range(WIDTH):
                if j != out:
                    key = ta.mix(key * np.uint64(0x9E3779B97F4A7C15) + chunk[:, j])
            keys[:, c * WIDTH + out] = key
    return keys


def _possible(percent: int):
    """Expected similarities, zero where sketches rule out ``percent``: signatures must differ in fewer
    than ``2 * CHUNKS`` values, and enough be in common among the smallest shingle hashes. These are
    the whole set of a short text, and a fair sample of a long one's: a pair that is similar
    enough falls five standard deviations below its share less than once in a million."""

    def close(left: list[bytes], right: list[bytes], slot: int) -> np.ndarray:
        size = 4 * CHUNKS * WIDTH
        x, y = (np.frombuffer(b"".join(s[:size] for s in side), np.uint32).reshape(len(side), -1) for side in (left, right))
        same, found = np.zeros((len(x), len(y)), np.uint8), np.ones((len(x), len(y)), bool)
        for chunk in range(CHUNKS):
            agree = np.zeros(same.shape, np.uint8)
            for k in range(chunk * WIDTH, (chunk + 1) * WIDTH):
                agree += x[:, k][:, None] == y[:, k]
            same += agree
            # A pair that meets under many keys is judged under the first of them only.
            if chunk < slot // WIDTH:
                found &= agree < WIDTH - 1
            elif chunk == slot // WIDTH and slot % WIDTH:
                found &= agree < WIDTH
        found &= same > (CHUNKS * WIDTH) - 2 * CHUNKS
        i, j = np.nonzero(found)
        likely = np.zeros(found.shape, np.float32)
        samples = []
        for side in (left, right):
            least = np.full((len(side), SAMPLE), np.iinfo(np.uint32).max, np.uint32)
            for row, sketch in zip(least, side):
                own = np.frombuffer(sketch, np.uint32, offset=size)
                row[:len(own)] = own
            samples.append(least)
        for width in (FIRST_SAMPLE, SAMPLE):
            for at in range(0, len(i), 2048):
                rows, columns = i[at:at + 2048], j[at:at + 2048]
                u, v = samples[0][rows, :width], samples[1][columns, :width]
                reach = np.minimum(u[:, -1], v[:, -1])[:, None]  # both samples are complete up to here
                both = np.sort(np.concatenate([u, v], axis=1), axis=1)
                real = (both <= reach) & (both < np.iinfo(np.uint32).max)
                shared = ((both[:, 1:] == both[:, :-1]) & real[:, 1:]).sum(axis=1)
                union = real.sum(axis=1) - shared
                slack = np.where(reach[:, 0] < np.iinfo(np.uint32).max, 5 * np.sqrt(union * percent * (100 - percent)) / 100, 0)
                possible = shared + slack + 1e-6 >= union * percent / 100
                likely[rows, columns] = np.where(possible, (shared + 1) / (union + 1), 0)
            i, j = np.nonzero(likely)
        return likely

    return close


def _summaries(shingle: int):
    schema = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_a", pa.int64()), ("set_b", pa.int64()), ("keys", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.pieces(batch, "text"):
                n = len(piece)
                words, texts = ta.word_hashes(*ta.text_bytes(piece["text"]))
                hashes, texts = ta.distinct_per_text(*ta.shingle_hashes(words, texts, n, shingle))
                counts = np.bincount(texts, minlength=n)
                filled = np.flatnonzero(counts)
                first = np.searchsorted(texts, filled)
                sums = np.zeros((2, n), np.uint64)
                keys, ends = np.empty(0, np.uint64), np.zeros(n + 1, np.int32)
                sketches = np.full(n, None, object)
                if len(filled):
                    sums[0, filled] = np.add.reduceat(hashes, first)
                    sums[1, filled] = np.add.reduceat(ta.mix(hashes + np.uint64(1)), first)
                    values = signatures(hashes, first)
                    keys = chunk_keys(values).ravel()
                    high = (hashes >> np.uint64(32)).astype(np.uint32)
                    sketches[filled] = [v.tobytes() + high[at:at + min(n_own, SAMPLE)].tobytes()
                                        for v, at, n_own in zip(values.astype(np.uint32), first, counts[filled])]
                    ends[1:] = np.cumsum((counts > 0) * CHUNKS * WIDTH)
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], piece["text_key"], pa.array(counts), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64))), pa.array(sketches, pa.binary())],
                    schema=schema)

    return run


def _similar(shingle: int, percent: int):
    """Keep the pairs of texts whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.pieces(batch, "text_b"):
                n = len(piece)
                both = pa.concat_arrays([piece["text_a"].cast(pa.large_string()),
                                         piece["text_b"].cast(pa.large_string())])
                words, texts = ta.word_hashes(*ta.text_bytes(both))
                hashes, texts = ta.distinct_per_text(*ta.shingle_hashes(words, texts, 2 * n, shingle))
                sizes = np.bincount(texts, minlength=2 * n)
                pair = texts % n
                order = np.lexsort((hashes, pair))
                hashes, pair = hashes[order], pair[order]
                twice = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
                shared = np.bincount(pair[1:][twice], minlength=n)
                union = sizes[:n] + sizes[n:] - shared
                keep = pa.array((100 * shared >= percent * union) & (union > 0))
                yield pa.RecordBatch.from_arrays([piece["a"].filter(keep), piece["b"].filter(keep)], ["a", "b"])

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs share at least
    ``percent`` per cent of their union, directly or through others.

    Returns one row per input row: the id, ``text_key`` (xxhash64 of the text),
    ``n_shingles``, ``component_id`` (smallest id reachable, itself included),
    ``component`` (a number of the group's own, whatever its ids; null without words) and
    ``kept`` (whether the row's id is the component's). A text without words (or null)
    has no shingles and links with nothing. Repeated rows fall in one group. Rows
    without an id take part in linking; a group of only such rows has a null
    ``component_id`` and keeps them. Other columns are not read."""
    ta.small_batches(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_key"))
    summaries = materialize(rows.mapInArrow(
        _summaries(shingle), "id long, text_key long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary"),
        spark, "summaries")
    worded = summaries.where("n_shingles > 0")
    classes = materialize(
        worded.groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "text_key")).alias("shown"), F.min("id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id()), spark, "classes")
    shown = classes.select("node", "set_a", "set_b", "shown.id", "shown.text_key")
    named = (worded.join(shown, [worded.set_a == shown.set_a, worded.set_b == shown.set_b,
                                 worded.id.eqNullSafe(shown.id), worded.text_key == shown.text_key])
             .select("node", "keys", "sketch"))
    keyed = named.select("node", F.posexplode("keys").alias("slot", "key"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = wanted.join(shown.select("node", "id", "text_key"), "node")
        texts = (rows.alias("r").join(wanted.alias("w"), F.col("r.text_key").eqNullSafe(F.col("w.text_key"))
                                      & F.col("r.id").eqNullSafe(F.col("w.id")))
                 .select("node", "text").dropDuplicates(["node"]))
        texts = materialize(texts, spark, "texts")
        return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                .mapInArrow(_similar(shingle, percent), "a long, b long"))

    roots = linked_groups(spark, keyed, confirmed, named.select("node", "sketch").dropDuplicates(["node"]), _possible(percent))
    groups = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = groups.join(least, "root").select("set_a", "set_b", "component_id", F.col("root").alias("component"))
    out = summaries.join(named, ["set_a", "set_b"], "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    return out.select(F.col("id").alias(id_col), "text_key", "n_shingles", "component_id", "component",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copies among all documents: four-word shingles, 80 per cent shared."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(spark, docs, shingle=4).drop("text_key", "component")
