"""Removal of boilerplate lines, told by how many sites they appear on.

A HyperLogLog sketch of the sites is kept per line hash and merged by the
aggregation, so a line that is on every page costs no more than a rare one.
Lines whose estimate lies near the threshold get an exact distinct count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import materialize


def _lines(text: str):
    return F.split(F.col(text), "\n")


def _hash(line):
    return F.xxhash64(F.trim(line))


def site_spread(docs: DataFrame, *, min_sites: int, near: float) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` distinct sites, as ``line``.
    ``docs`` has ``site`` and ``text``; blank lines and null sites do not count.

    Estimates within ``near`` times the threshold (one site at least) of it are
    replaced by exact counts."""
    lines = (docs.select("site", F.explode(F.array_distinct(F.transform(
        F.filter(_lines("text"), lambda x: F.trim(x) != ""), _hash))).alias("line")).where("site is not null"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"))
    margin = max(1.0, near * min_sites)
    unsure = F.abs(F.col("sites") - min_sites) <= margin
    candidates = spread.where(F.col("sites") >= min_sites - margin).withColumn("unsure", unsure)
    candidates = materialize(candidates, docs.sparkSession, "spread")
    exact = (lines.join(candidates.where("unsure").select("line"), "line").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return candidates.where("not unsure").select("line").unionByName(exact)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     site_col: str = "source", min_sites: int = 8, near: float = 0.1) -> DataFrame:
    """Remove every line that appears on ``min_sites`` or more sites.

    Lines are compared without spaces at their ends. Returns one row per input
    row: the id, ``n_lines``, ``n_removed`` and ``text`` without those lines. Blank
    lines stay; a null text stays null and has no lines. Repeated rows are treated
    alike; rows without a site are cleaned but spread no line. Other columns are
    not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    common = materialize(site_spread(rows, min_sites=min_sites, near=near), spark, "boilerplate")
    hits = (rows.select(F.xxhash64("text").alias("text_key"),
                        F.explode(F.array_distinct(F.transform(_lines("text"), _hash))).alias("line"))
            .join(common, "line").groupBy("text_key").agg(F.collect_set("line").alias("dropped")))
    kept = F.filter(_lines("text"), lambda x: ~F.array_contains("dropped", _hash(x)))
    return (rows.withColumn("text_key", F.xxhash64("text")).join(hits, "text_key", "left")
            .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<bigint>")))
            .withColumn("kept", kept)
            .select(F.col("id").alias(id_col), F.coalesce(F.size(_lines("text")), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size(_lines("text")) - F.size("kept"), F.lit(0)).alias("n_removed"),
                    F.array_join("kept", "\n").alias("text")))


def cross_site_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that eight or more sources share."""
    return drop_boilerplate(spark, spark.read.parquet(f"{base_dir}/documents.parquet"))
