"""How far the applications to be scored have drifted from the training ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import clean
from creditlens.operators.ranks import running_sums
from creditlens.sources.tables import read_table

KEY = "sk_id_curr"
SIDES = ["train", "test"]


def column_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per shared column, the null shares of both tables and the distance between
    their non-null values: for numbers the largest gap between the cumulative
    distributions, for text half the summed gaps between the categories' shares.

    Values are counted once per table before anything is ordered, and the running
    counts are taken in value ranges, so no column has to fit one task."""
    texts = [c for c, kind in train.dtypes if kind == "string"]
    shared = [c for c in train.columns if c in test.columns]
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c) if c in texts else F.lit(None)).cast("string").alias("text"),
                 (F.lit(None) if c in texts else F.col(c)).cast("double").alias("number")) for c in shared]))
    rows = train.select(*shared, F.lit("train").alias("_side")).unionByName(
        test.select(*shared, F.lit("test").alias("_side")))
    counts = rows.select("_side", cells.alias("cell")).groupBy("cell.column_name", "cell.text", "cell.number").agg(
        *[F.count_if(F.col("_side") == s).alias(s) for s in SIDES])
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in SIDES],
        *[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"{s}_known") for s in SIDES])

    def gap(*counted: str):
        shares = [F.try_divide(n, f"{s}_known") for n, s in zip(counted, SIDES)]
        return F.abs(shares[0] - shares[1])

    numbers = running_sums(counts.where(F.col("number").isNotNull()), ["column_name"], "number", SIDES)
    numbers = numbers.select("column_name", *[(F.col(f"{s}_before") + F.col(s)).alias(s) for s in SIDES])
    numbers = numbers.join(totals, "column_name").groupBy("column_name").agg(F.max(gap(*SIDES)).alias("distance"))
    categories = (counts.where(F.col("text").isNotNull()).join(totals, "column_name")
                  .groupBy("column_name").agg((F.sum(gap(*SIDES)) / 2).alias("distance")))
    return totals.join(numbers.unionByName(categories), "column_name", "left").select(
        "column_name", *[(1 - F.try_divide(f"{s}_known", f"{s}_rows")).alias(f"{s}_null_share") for s in SIDES],
        F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"))  # rounding


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of every application column between the labelled and the new rows."""
    train, test = [read_table(spark, base_dir, f"application_{s}").drop(KEY)
                   .withColumn("days_employed", clean.sentinel_to_null("days_employed")) for s in SIDES]
    return column_drift(train, test)
