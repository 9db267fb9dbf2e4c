"""How credits opened in the same year fall behind as they age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import sequence as seq
from creditlens.sources.tables import read_table


def vintage_curves(balance: DataFrame, late_states: list[str] = seq.LATE_STATES) -> DataFrame:
    """Per opening year and age in months: the credits followed that long, and how many
    of them have been in a late state by then.

    A credit counts from its first month to its last, gaps included. Each one is reduced
    to three numbers by map-side partial aggregates; what is left are steps up and down of
    the two curves, one row per vintage and age, so the running sums stay small however
    many credits there are."""
    month = F.col(seq.MONTH).cast("long")
    credits = balance.groupBy(seq.CREDIT).agg(
        F.min(month).alias("start"), (F.max(month) - F.min(month)).alias("last_age"),
        (F.min(F.when(F.col(seq.STATUS).isin(late_states), month)) - F.min(month)).alias("late_age"))
    one, none = F.lit(1), F.lit(0)

    def step(age, followed, late):
        return F.struct(age.alias("age"), followed.alias("followed"), late.alias("late"))

    was_late = F.col("late_age").isNotNull()
    steps = (credits.select(F.expr("-start div 12").alias("vintage"), F.explode(F.array(
        step(F.lit(0).cast("long"), one, none),
        step(F.coalesce("late_age", F.lit(0)), none, was_late.cast("int")),
        step(F.col("last_age") + 1, -one, -was_late.cast("int")))).alias("s"))
        .groupBy("vintage", "s.age").agg(F.sum("s.followed").alias("followed"), F.sum("s.late").alias("late")))
    # The step after the oldest credit's last month ends a vintage.
    ages = (steps.groupBy("vintage").agg(F.max("age").alias("end"))
            .select("vintage", F.explode(F.sequence(F.lit(0).cast("long"), F.col("end") - 1)).alias("age")))
    so_far = Window.partitionBy("vintage").orderBy("age")
    curves = ages.join(steps, ["vintage", "age"], "left").select(
        "vintage", "age", F.sum(F.coalesce("followed", none)).over(so_far).alias("credits"),
        F.sum(F.coalesce("late", none)).over(so_far).alias("late_credits"))
    return curves.withColumn("late_share", F.col("late_credits") / F.col("credits"))


def vintage_delinquency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of external credits at least a month's payment behind (states 2 to 5) by
    each month of age, for credits opened in the same year."""
    return vintage_curves(read_table(spark, base_dir, "bureau_balance").select(seq.CREDIT, seq.MONTH, seq.STATUS))


VINTAGE_DELINQUENCY_SQL = """
WITH c AS (SELECT sk_id_bureau, min(months_balance) AS first, max(months_balance) AS last,
                  min(months_balance) FILTER (WHERE status IN ('2', '3', '4', '5')) AS late
           FROM bureau_balance GROUP BY sk_id_bureau),
a AS (SELECT CAST(-first // 12 AS BIGINT) AS vintage, late - first AS late_age,
             CAST(unnest(range(last - first + 1)) AS BIGINT) AS age FROM c)
SELECT vintage, age, count(*) AS credits, count(*) FILTER (WHERE late_age <= age) AS late_credits,
       count(*) FILTER (WHERE late_age <= age) / count(*) AS late_share
FROM a GROUP BY vintage, age
"""
