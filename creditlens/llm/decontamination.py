"""Benchmark passages in training documents, found by greedy string tiling.

Documents and benchmark items are joined on shared runs of ``shortest`` words.
For each pair that meets, the longest common runs are marked first, then shorter
ones among the words still free, down to ``shortest``. What part of the item its
tiles cover tells whether the document holds it, also when its parts come in
another order.

A bitmap of fixed size holds the runs of all items. Only words of runs that it
knows leave the scan of the documents, so their texts are never shuffled."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.session import materialize

#: Bits of the run bitmap's address: 2 MB, whatever the benchmark's size.
BITMAP_BITS = 24


def greedy_tiles(item: list[int], doc: list[int], at: list[int], shortest: int) -> list[int]:
    """Lengths of the tiles. ``item`` and ``doc`` are word hashes, ``at`` the places of
    the document's words (a gap ends a run).

    The running Karp-Rabin hash of every free run of the length now searched is
    looked up among the document's; hits are compared word by word and extended."""
    step, size = 0x100000001B3, 1 << 61
    free_item, free_doc, tiles = [True] * len(item), [True] * len(doc), []

    def hashes(words: list[int], free: list[bool], places: list[int] | range, length: int) -> Iterator[tuple[int, int]]:
        lead, value, held = pow(step, length - 1, size), 0, 0
        for k, word in enumerate(words):
            if not free[k] or (held and places[k] != places[k - 1] + 1):
                value = held = 0
                if not free[k]:
                    continue
            if held == length:
                value = (value - words[k - length] * lead) % size
                held -= 1
            value, held = (value * step + word) % size, held + 1
            if held == length:
                yield value, k - length + 1

    length = shortest
    while length:
        seen = defaultdict(list)
        for value, k in hashes(doc, free_doc, at, length):
            seen[value].append(k)
        matches = []
        for value, i in hashes(item, free_item, range(len(item)), length):
            for d in seen.get(value, ()):
                if i and d and free_item[i - 1] and free_doc[d - 1] and item[i - 1] == doc[d - 1] and at[d] == at[d - 1] + 1:
                    continue  # part of a longer match that began before
                n = 0
                while (i + n < len(item) and d + n < len(doc) and free_item[i + n] and free_doc[d + n]
                       and item[i + n] == doc[d + n] and at[d + n] == at[d] + n):
                    n += 1
                if n >= length:
                    matches.append((-n, i, d))
        if not matches:
            length = 0 if length == shortest else shortest
            continue
        longest = -min(matches)[0]
        for n, i, d in sorted(matches):
            if -n < longest:
                break
            if all(free_item[i:i - n]) and all(free_doc[d:d - n]):
                free_item[i:i - n], free_doc[d:d - n] = [False] * -n, [False] * -n
                tiles.append(-n)
        length = max(shortest, longest // 2)
    return tiles


def _runs(column: pa.Array, n: int):
    """Word hashes, their texts, and the hash of the run of n words from each (the
    last ones of a text have none)."""
    words, texts = ta.word_hashes(*ta.text_bytes(column), ta.ALPHANUMERIC)
    runs, owner = ta.shingle_hashes(words, texts, len(column), n)
    counts = np.bincount(texts, minlength=len(column))
    first = np.cumsum(counts) - counts
    long_enough = counts[owner] >= n
    runs, owner = runs[long_enough], owner[long_enough]
    per_text = np.maximum(0, counts - n + 1)
    begins = np.arange(len(runs)) - (np.cumsum(per_text) - per_text)[owner] + first[owner]
    return words, texts, first, runs, begins


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                            shortest: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    Returns the document's id, ``text_key`` (xxhash64 of its text), the item's id,
    ``coverage`` (part of the item's words under tiles, ``coverage`` at least) and
    ``n_tiles``. Case and punctuation do not matter. Null or empty texts match
    nothing, and neither do items of fewer than ``shortest`` words. Repeated documents
    and items are matched each. Other columns are not read."""

    ta.small_batches(spark)
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, texts, first, runs, begins = _runs(batch["text"], shortest)
            ends = np.append(first[1:], len(words))
            for k in range(len(batch)):
                own = runs[texts[begins] == k]
                yield pa.RecordBatch.from_arrays(
                    [batch["item"].slice(k, 1), pa.array([words[first[k]:ends[k]].view(np.int64)], pa.list_(pa.int64())),
                     pa.array([own.view(np.int64)], pa.list_(pa.int64()))], ["item", "words", "runs"])

    items_table = materialize(
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.lower(item_text_col).alias("text"))
        .mapInArrow(items, "item string, words array<long>, runs array<long>")
        .withColumn("item_no", F.monotonically_increasing_id()), spark, "items")
    seeds = items_table.select("item_no", F.size("words").alias("n_words"), F.explode("runs").alias("run")) \
        .groupBy("run", "item_no", "n_words").count()
    place = F.shiftrightunsigned("run", 64 - BITMAP_BITS)
    # One row per byte of the bitmap at most.
    bits = (seeds.withColumn("place", place).groupBy(F.shiftright("place", 3).alias("byte"))
            .agg(F.bit_or(F.expr("shiftleft(1, cast(place & 7 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[bits["byte"].to_numpy(np.int64)] = bits["bits"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.pieces(batch, "text"):
                words, texts, first, runs, begins = _runs(piece["text"], shortest)
                place = (runs >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                known = (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
                if not known.any():
                    continue
                runs, begins = runs[known], begins[known]
                marked = np.unique((begins[:, None] + np.arange(shortest)).ravel())
                hit = np.unique(texts[begins])
                word_ends = np.searchsorted(texts[marked], hit, "right").astype(np.int32)
                run_ends = np.searchsorted(texts[begins], hit, "right").astype(np.int32)
                lists = [pa.ListArray.from_arrays(np.append(np.int32(0), ends), pa.array(values)) for ends, values in (
                    (word_ends, words[marked].view(np.int64)), (word_ends, marked - first[texts[marked]]),
                    (run_ends, runs.view(np.int64)))]
                yield pa.RecordBatch.from_arrays(
                    [piece["id"].take(pa.array(hit)), piece["text_key"].take(pa.array(hit)), *lists],
                    ["id", "text_key", "words", "at", "runs"])

    hits = materialize(
        docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"),
                    F.lower(text_col).alias("text"))
        .mapInArrow(scan, "id long, text_key long, words array<long>, at array<long>, runs array<long>")
        .withColumn("doc_no", F.monotonically_increasing_id()), spark, "hits")
    # Tiles are `shortest` words long at least, so too few shared runs cannot cover enough.
    pairs = (hits.select("doc_no", F.explode(F.array_distinct("runs")).alias("run")).join(seeds, "run")
             .groupBy("doc_no", "item_no", "n_words").agg(F.sum("count").alias("shared"))
             .where(F.col("shared") * shortest >= coverage * F.col("n_words")).select("doc_no", "item_no"))

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [greedy_tiles(*r, shortest) for r in zip(*(batch[c].to_pylist() for c in ("item_words", "words", "at")))]
            covered = [sum(t) / max(1, len(w)) for t, w in zip(found, batch["item_words"])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], batch["item"], pa.array(covered, pa.float64()),
                 pa.array([len(t) for t in found], pa.int64())], ["id", "text_key", "item", "coverage", "n_tiles"])

    return (pairs.join(hits, "doc_no").join(items_table.select("item_no", "item", F.col("words").alias("item_words")), "item_no")
            .select("id", "text_key", "item", "item_words", "words", "at")
            .mapInArrow(tile, "id long, text_key long, item string, coverage double, n_tiles long")
            .where(F.col("coverage") >= coverage)
            .select(F.col("id").alias(id_col), "text_key", F.col("item").cast(benchmark.schema[item_col].dataType)
                    .alias(item_col), "coverage", "n_tiles"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold four fifths of a benchmark item, with the items they hold."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_passages(spark, docs, benchmark).drop("text_key")
