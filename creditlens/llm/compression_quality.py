"""Text quality from compressed sizes.

One Zstandard dictionary is built from good texts and one from bad ones. Text
like the good examples shrinks more with the first, text like the bad ones with
the second. The two sizes, divided by the text's length, are set off against
each other by a logistic fit, which makes their difference a probability."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.llm.sampling import bounded_sample, held_out

#: Texts are compressed in blocks of this many bytes, so that the dictionaries matter in all parts.
BLOCK = 1024
DICTIONARY = 112_640


class Compressors:
    """Compressed bytes per byte with either dictionary (bad, good)."""

    def __init__(self, dictionaries: list[bytes]):
        self._each = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False, write_content_size=False,
            write_dict_id=False) for d in dictionaries]

    def rates(self, text: bytes) -> list[float]:
        blocks = [text[at:at + BLOCK] for at in range(0, max(1, len(text)), BLOCK)]
        return [sum(len(c.compress(b)) for b in blocks) / max(1, len(text)) for c in self._each]


def features(rates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Relative difference, both rates, and the part of fixed costs in a short text."""
    bad, good = rates.T
    return np.column_stack([np.ones(len(rates)), (bad - good) / (bad + good), bad, good, 1 / (1 + sizes)])


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a slightly ridged logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], 1e-3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(keep),
                               x.T @ (weight * (y - p)) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", per_label: int = 6000,
                  blocks: int = 20_000) -> DataFrame:
    """Probability that a text is of label 1.

    Fits on about ``per_label`` rows of each label (0, 1) and on up to ``blocks``
    1 KB blocks of them for each dictionary. Returns one row per row of ``docs``: the
    id and ``score``. An empty or null text gets the score
    of empty bytes. Without labels of both kinds every score is the share of 1 (0.5
    without any). Repeated rows are scored alike."""
    ta.small_batches(spark)
    drawn = bounded_sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
                           .where("label in (0, 1)").distinct(), per_label)
    rows = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(drawn), F.col("doc") == F.col("id")).select("label", "draw", "n_label", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found = [text[at:at + BLOCK] for at in range(0, len(text), BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.int32()),
                                                  pa.array(found, pa.binary())], ["label", "block"])

    parts = rows.where("draw < 0.5").mapInArrow(cut, "label int, block binary")
    examples = [[bytes(r.block) for r in parts.where(F.col("label") == label)
                 .orderBy(F.xxhash64("block"), "block").limit(blocks).collect()] for label in (0, 1)]
    try:
        dictionaries = [zstandard.train_dictionary(DICTIONARY, e).as_bytes() for e in examples]
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary themselves
        dictionaries = [b"".join(e)[-DICTIONARY:] for e in examples]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = Compressors(dictionaries)
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            rates = np.array([each.rates(t) for t in texts]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c != "text"), pa.array(rates[:, 0]), pa.array(rates[:, 1]),
                 pa.array([len(t) for t in texts], pa.int64())],
                [*(c for c in batch.schema.names if c != "text"), "bad", "good", "size"])

    known = rows.where("draw >= 0.5").mapInArrow(
        measure, "label int, draw double, n_label long, bad double, good double, size long").toPandas()
    shares = {r.label: r.n_label for r in drawn.select("label", "n_label").distinct().collect()}
    share = shares.get(1, 0) / max(1, sum(shares.values())) if shares else 0.5
    fitted = None
    if known["label"].nunique() == 2:
        known = known.sort_values(["draw", "bad", "good"])
        weight = known["label"].map(known["n_label"].groupby(known["label"]).first() / known["label"].value_counts())
        fitted = logistic(features(known[["bad", "good"]].to_numpy(), known["size"].to_numpy()),
                          known["label"].to_numpy(float), (weight / weight.mean()).to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for measured in measure(ta.pieces(batch, "text")):
                x = features(np.column_stack([measured["bad"], measured["good"]]), np.asarray(measured["size"]))
                found = np.full(len(x), share) if fitted is None else 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
                yield pa.RecordBatch.from_arrays([measured["id"], pa.array(found)], ["id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    aside = held_out("doc_id", 5, 0)
    scores = score_quality(spark, docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~aside))
    return scores.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
