"""Token-id files: canonical Huffman codes in blocks that decode independently.

A file set is a folder with two Parquet tables. ``codes`` holds the code length
of each token id. ``runs`` holds runs of whole documents in ascending id order:
``part`` and ``run`` (the order of the runs), ``ids`` and ``sizes`` (tokens of
each document), ``bits`` (packed codes) and ``checkpoints`` (bit offset of every
block). A reader needs only the small code table and the runs it wants."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.llm.huffman import Codec, code_lengths
from creditlens.llm.tokens import word_tokenizer
from creditlens.session import materialize, scratch_path

#: Tokens of a run, about; a longer document is a run of its own.
RUN_TOKENS = 1 << 18

_RUNS = "part int, run int, ids array<long>, sizes array<long>, bits binary, checkpoints array<long>"


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``id`` and ``text`` to ``id`` and ``tokens``: little-endian ids, then ``end_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier work left in this worker
        model = word_tokenizer(tokenizer)
        end = pa.scalar(np.array([end_id], model.dtype).tobytes(), pa.binary())
        for batch in batches:
            for piece in ta.pieces(batch, "text"):
                tokens = pc.binary_join_element_wise(model.encode(piece["text"]), end, pa.scalar(b"", pa.binary()))
                yield pa.RecordBatch.from_arrays([piece["id"], tokens], ["id", "tokens"])

    return docs.mapInArrow(run, "id long, tokens binary")


def _token_counts(tokens: DataFrame, dtype: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokenizer.cache_clear()  # this worker's memory is needed for other work now
        total = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch["tokens"].to_pylist()), dtype), minlength=len(total))
            seen[:len(total)] += total
            total = seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["token", "n"])

    return tokens.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int, *,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts and write them to a new folder ``path``.

    A null text is empty and gives only the end id. Rows without an id come first;
    repeated ids keep a row each. An empty table gives files without runs."""
    ta.small_batches(spark)
    dtype = word_tokenizer(tokenizer).dtype.str
    tokens = materialize(tokenize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                                  tokenizer, end_id), spark, "tokens")
    # One row per token id in use: bounded by the tokenizer's vocabulary.
    counts = _token_counts(tokens, dtype).orderBy("token").toPandas()
    limit = max(16, len(counts).bit_length())
    counts["length"] = code_lengths(counts["n"].to_numpy(), limit)
    spark.createDataFrame(counts[["token", "length"]], "token long, length long").coalesce(1) \
        .write.parquet(f"{path}/codes")
    lengths = np.zeros(int(counts["token"].max() + 1) if len(counts) else 1, np.int64)
    lengths[counts["token"]] = counts["length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokenizer.cache_clear()
        codec, part, n = Codec(lengths), TaskContext.get().partitionId(), 0
        ids, held, size = [], [], 0

        def flush() -> pa.RecordBatch:
            bits, checkpoints = codec.encode(np.frombuffer(b"".join(held), dtype))
            sizes = [len(h) // np.dtype(dtype).itemsize for h in held]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "run": pa.array([n], pa.int32()),
                "ids": pa.array([ids], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "bits": [bits], "checkpoints": pa.array([checkpoints.tolist()], pa.list_(pa.int64()))})

        for batch in batches:
            for doc, found in zip(batch["id"].to_pylist(), batch["tokens"].to_pylist()):
                ids.append(doc)
                held.append(found)
                size += len(found)
                if size >= RUN_TOKENS * np.dtype(dtype).itemsize:
                    yield flush()
                    ids, held, size, n = [], [], 0, n + 1
        if ids:
            yield flush()

    (tokens.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("tokens"))
     .mapInArrow(run, _RUNS).write.parquet(f"{path}/runs"))


def read_token_files(spark: SparkSession, path: str, *, checksums: bool = False) -> DataFrame:
    """Decode a file set: ``id``, ``start`` (tokens of all documents before it) and
    ``tokens`` (little-endian unsigned 32-bit ids), or in their place ``n_tokens`` and
    ``ids_crc32``, their number and checksum."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()  # bounded by the vocabulary
    lengths = np.zeros(int(codes["token"].max() + 1) if len(codes) else 1, np.int64)
    lengths[codes["token"]] = codes["length"]
    runs = spark.read.parquet(f"{path}/runs")
    sums = runs.select("part", "run", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sums.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("run")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (sums.withColumn("inside", inside).join(parts.select("part", before.alias("before")), "part")
              .select("part", "run", (F.col("before") + F.col("inside")).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokenizer.cache_clear()
        codec = Codec(lengths)
        for batch in batches:
            for row in range(len(batch)):
                sizes = np.array(batch["sizes"][row].as_py(), np.int64)
                ends = np.cumsum(sizes)
                found = codec.decode(batch["bits"][row].as_py(), np.array(batch["checkpoints"][row].as_py()),
                                     int(ends[-1])).astype("<u4").tobytes()
                first = batch["first"][row].as_py()
                tokens = [found[4 * (e - n):4 * e] for e, n in zip(ends, sizes)]
                known = {"id": batch["ids"][row].values, "start": pa.array(first + ends - sizes)}
                yield pa.RecordBatch.from_pydict(known | ({
                    "n_tokens": pa.array(sizes), "ids_crc32": pa.array(map(zlib.crc32, tokens), pa.int64())}
                    if checksums else {"tokens": pa.array(tokens, pa.binary())}))

    return runs.join(starts, ["part", "run"]).select("ids", "sizes", "bits", "checkpoints", "first").mapInArrow(
        run, "id long, start long, " + ("n_tokens long, ids_crc32 long" if checksums else "tokens binary"))


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write documents to new token files in the shared scratch folder and return,
    from what the files hold, ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark, docs, path, tokenizer, end_id)
    return read_token_files(spark, path, checksums=True).withColumnRenamed("id", "doc_id")


def corpus_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token-id files, checked by what they give back."""
    return encode_documents(spark, spark.read.parquet(f"{base_dir}/documents.parquet"),
                            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
