"""Token counts by source, language and tokenizer version, kept up by deltas.

A batch of document changes becomes a few signed sums, appended to a ledger as
one file. Totals are sums over the ledger, so no document is counted again. Each
commit writes its batch's name and an attempt of its own; a batch that arrives
twice, or is retried after a failure, counts once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta
from creditlens.llm.tokens import word_tokenizer

KEYS = ("source", "lang", "version")


def count_tokens(docs: DataFrame, tokenizer: str, *, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``tokens``, the whole text's token count (null: 0)."""
    ta.small_batches(docs.sparkSession)
    kept = [f for f in docs.drop("tokens").schema if f.name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_tokenizer(tokenizer)
        for batch in batches:
            for piece in ta.pieces(batch, text_col):
                counts = pc.divide(pc.binary_length(model.encode(piece[text_col])).cast(pa.int64()), model.dtype.itemsize)
                yield pa.RecordBatch.from_arrays([*(piece[f.name] for f in kept), counts],
                                                 [*(f.name for f in kept), "tokens"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "tokens long"])
    return docs.drop("tokens").mapInArrow(run, schema)


def commit_changes(changes: DataFrame, ledger: str, batch: str) -> None:
    """Add one batch of changes to the ledger folder.

    ``changes`` has the keys, ``change`` and ``tokens``: an ``insert`` adds a document
    and its tokens, a ``delete`` takes them away, and a ``revise`` replaces
    ``old_tokens`` by ``tokens``. Null keys are a group of their own and null counts
    are 0; any other ``change`` fails the batch. An empty batch is committed as such.
    Repeated rows count each; other columns are not read."""
    sign = (F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1)
            .when(F.col("change") == "revise", 0)
            .otherwise(F.raise_error(F.lit("unknown kind of change")).cast("int")))
    new, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    signed = changes.select(*KEYS, sign.alias("documents"),
                            F.when(F.col("change") == "revise", new - old)
                            .when(F.col("change") == "delete", -new).otherwise(new).alias("tokens"))
    # One small file per commit: it appears as a whole or not at all.
    (signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .coalesce(1).withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
     .write.mode("append").parquet(ledger))


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group, one attempt of each batch counted. Groups
    whose documents are all gone are left out."""
    deltas = spark.read.parquet(ledger)
    chosen = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (deltas.join(chosen, ["batch", "attempt"]).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
