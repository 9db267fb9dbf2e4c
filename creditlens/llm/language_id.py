"""Language identification with a string kernel.

Two texts are as similar as the character runs that both contain: a blended
spectrum of runs of one to ``LONGEST`` bytes, counted as present or absent and
normalised by both texts' totals. A fixed set of landmark texts (Nyström's
method) stands for the whole kernel, and one ridge regression per language
against all others is solved in its terms. A batch of texts is scored by two
matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.llm.sampling import bounded_sample, held_out

LONGEST, SLOTS = 4, 1 << 14
#: Texts scored at once.
ROWS = 256
UNKNOWN = "und"

_LETTER = np.full(256, 0x20, np.uint32)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def presence(column: pa.Array) -> np.ndarray:
    """Texts x SLOTS: 1 where a text contains a byte run of that slot. Case of A-Z,
    digits and punctuation do not matter."""
    data, offsets = ta.text_bytes(column)
    sizes = np.diff(offsets)
    out = np.zeros(len(sizes) * SLOTS, np.uint8)
    letters, row = _LETTER[data], np.repeat(np.arange(len(sizes)) * SLOTS, sizes)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    runs = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        runs = runs[:len(data) - n + 1] * np.uint32(257) + letters[n - 1:]
        slots = (runs * np.uint32(2654435761) + np.uint32(n * 0x3C6EF372)) >> np.uint32(18)
        whole = left[:len(runs)] >= n
        out[(row[:len(runs)] + slots)[whole]] = 1
    return out.reshape(-1, SLOTS)


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared runs of each text and landmark over the root of both totals' product."""
    texts = texts.astype(np.float32)
    totals = np.sqrt(np.maximum(texts.sum(axis=1), 1))
    return (texts @ landmarks) / totals[:, None]


def fit(languages: np.ndarray, present: np.ndarray, n_landmarks: int, ridge: float):
    """Landmark matrix (each column divided by its root total), weights and classes.
    Rows come in random order; each language gives up to ``n_landmarks`` of them."""
    classes, truth = np.unique(languages, return_inverse=True)
    chosen = np.concatenate([np.flatnonzero(truth == c)[:n_landmarks] for c in range(len(classes))])
    landmarks = present[chosen].astype(np.float32)
    landmarks = (landmarks / np.sqrt(np.maximum(landmarks.sum(axis=1, keepdims=True), 1))).T
    known = kernel(present, landmarks).astype(np.float64)
    balance = (1 / np.bincount(truth))[truth, None]
    left = known.T @ (known * balance) + ridge * known[chosen]
    weights = np.linalg.solve(left + 1e-8 * np.eye(len(chosen)), known.T @ (np.eye(len(classes))[truth] * balance))
    return landmarks, weights.astype(np.float32), classes


def identify_languages(spark: SparkSession, docs: DataFrame, labelled: DataFrame, *, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang", per_language: int = 400,
                       n_landmarks: int = 40, ridge: float = 1e-3) -> DataFrame:
    """Predict the language of every whole text.

    Fits on about ``per_language`` rows of each language in ``labelled``. Returns
    all columns of ``docs`` with ``lang_pred`` (a learned language, or ``und`` where
    the text is null or has no letter, or where nothing could be learned) and
    ``lang_score`` (0 to 1; 0 with ``und``); columns of ``docs`` with those names are
    replaced. Repeated rows are scored alike."""
    ta.small_batches(spark)
    known = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"), F.col(text_col).alias("text"))
    drawn = bounded_sample(known.select("id", "label"), per_language).select("id", "draw").distinct()
    texts = (known.join(F.broadcast(drawn), "id").where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("draw", F.col("label").alias("lang"), "text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.pieces(batch, "text", ROWS):
                bits = np.packbits(presence(piece["text"]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [piece["draw"], piece["lang"], pa.array([b.tobytes() for b in bits], pa.binary())],
                    ["draw", "lang", "bits"])

    # Bounded: per_language rows of 2 KB for each language.
    sample = texts.mapInArrow(packed, "draw double, lang string, bits binary").toPandas()
    sample = sample.sort_values(["draw", "lang", "bits"])
    if len(sample):
        bits = np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), -1)
        landmarks, weights, classes = fit(sample["lang"].to_numpy(str), np.unpackbits(bits, axis=1), n_landmarks, ridge)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in ta.pieces(batch, text_col, ROWS):
                readable = piece[text_col].is_valid().to_numpy(zero_copy_only=False) & \
                    piece["__letters"].fill_null(False).to_numpy(zero_copy_only=False)
                names, scores = np.full(len(piece), UNKNOWN, object), np.zeros(len(piece))
                if len(sample) and readable.any():
                    found = kernel(presence(piece[text_col]), landmarks) @ weights
                    best = found.argmax(axis=1)
                    names[readable] = classes[best][readable]
                    scores[readable] = np.clip(found.max(axis=1), 0, 1)[readable]
                yield pa.RecordBatch.from_arrays(
                    [c for c, f in zip(piece.columns, piece.schema) if f.name != "__letters"]
                    + [pa.array(names, pa.string()), pa.array(scores)],
                    [f.name for f in piece.schema if f.name != "__letters"]
                    + ["lang_pred", "lang_score"])

    rest = docs.drop("lang_pred", "lang_score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema),
                        "lang_pred string", "lang_score double"])
    return (rest.withColumn("__letters", F.col(text_col).rlike(r"\p{L}"))
            .mapInArrow(predict, schema))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    aside = held_out("doc_id", 4, 2)
    found = identify_languages(spark, docs.select("doc_id", "text").withColumn("held_out", aside),
                               docs.where(~aside))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
