"""From raw documents to token files: the stages a training corpus goes through.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
with their columns; the last one returns what the token files hold."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import find_benchmark_passages
from creditlens.llm.language_id import UNKNOWN, identify_languages
from creditlens.llm.near_duplicates import near_duplicates
from creditlens.llm.source_mix import mix_sources
from creditlens.llm.token_files import encode_documents
from creditlens.session import materialize


def _matched(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join documents with rows that name them by ``doc_id`` and ``text_key``. The
    documents' columns are in ``doc``, so theirs can have any names."""
    docs = docs.select(F.struct("*").alias("doc"))
    return docs.join(rows, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
                     & F.xxhash64("doc.text").eqNullSafe(F.col("text_key")), how)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told (null, without letters, or like none
    of the known languages); fill in a missing ``lang``."""
    found = identify_languages(spark, docs, docs)
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= 0.05))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies: the one with the smallest id, if
    any has one. Texts without words are no copies of each other unless equal in id
    and text; repeated rows leave one."""
    groups = near_duplicates(spark, docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("d")
    worded = groups.where("component is not null").groupBy("component").agg(first).select("d.doc_id", "d.text_key")
    stay = worded.unionByName(groups.where("component is null").select("doc_id", "text_key").distinct())
    return _matched(docs, stay, "inner").dropDuplicates(["doc_id", "text_key"]).select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items. Documents without text stay, and so do
    all if there are no items."""
    found = find_benchmark_passages(spark, docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _matched(docs, found.select("doc_id", "text_key").distinct(), "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out whole documents as the source weights ask: each comes as
    often as the mix takes its words, rounded. Documents without words have none to take
    and go; those without a source form one of their own."""
    mix = mix_sources(spark, docs).groupBy("doc_id", "text_key").agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times"))
    return (_matched(docs, mix.where("times > 0"), "inner")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*"))


def token_files(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the corpus as token-id files and return each document's place in them. A
    null text gives the end id alone; an empty table gives files without documents."""
    return encode_documents(spark, docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("source_mix", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written before
    the next reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), spark, f"stage-{name}")
    return docs
