"""What was known about a client at each earlier decision.

A model that learns from past decisions may only see what lay before them. All dated
records of a client are reduced to one row per day; running sums over these days then
give the state before any decision. A client with most of the rows has no more days
than others, so no task ever holds a client's records themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.sources.tables import read_table

CLIENT, DAY = "sk_id_curr", "day"


def totals_before(decisions: DataFrame, records: list[tuple[DataFrame, str, dict[str, Column]]],
                  day_col: str) -> DataFrame:
    """Add to each decision the client's totals over all records of earlier days.

    ``records`` are tables with the name of their day column and the totals to keep, each
    a value per row to be summed. Records of the decision's own day or later, and those
    without a day, do not count. A decision without earlier records gets zeros."""
    names = {name: value for _, _, totals in records for name, value in totals.items()}
    # The decisions' own days have a row too, with nothing to add.
    daily = decisions.select(CLIENT, F.col(day_col).cast("double").alias(DAY)).distinct()
    for rows, day, totals in records:
        daily = daily.unionByName(
            rows.where(F.col(day).isNotNull()).groupBy(CLIENT, F.col(day).cast("double").alias(DAY))
            .agg(*[F.sum(value).alias(name) for name, value in totals.items()]), allowMissingColumns=True)
    before = Window.partitionBy(CLIENT).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    known = (daily.groupBy(CLIENT, DAY).agg(*[F.sum(n).alias(n) for n in names])
             .select(CLIENT, DAY, *[F.sum(n).over(before).alias(n) for n in names]))
    return (decisions.withColumn(DAY, F.col(day_col).cast("double")).join(known, [CLIENT, DAY], "left")
            .drop(DAY).fillna(0, list(names)))


def history_at_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every earlier application, the client's applications, refusals, external
    credits and payments as they stood before that decision."""
    loans = read_table(spark, base_dir, "previous_application").select(
        "sk_id_prev", CLIENT, "days_decision", "name_contract_status")
    credits = read_table(spark, base_dir, "bureau").select(CLIENT, "days_credit")
    # A payment that was delivered twice is one payment.
    payments = read_table(spark, base_dir, "installments_payments").dropDuplicates()
    one = F.lit(1).cast("long")
    late = F.col("days_entry_payment") > F.col("days_instalment")
    out = totals_before(loans, [
        (loans, "days_decision", {
            "earlier_applications": one,
            "earlier_refusals": F.when(F.col("name_contract_status") == "Refused", one)}),
        (credits, "days_credit", {"external_credits": one}),
        (payments, "days_entry_payment", {
            "payments": one, "paid": F.col("amt_payment"), "late_payments": F.when(late, one)}),
    ], "days_decision")
    return out.select("sk_id_prev", CLIENT, "earlier_applications", "earlier_refusals", "external_credits",
                      "payments", "paid", "late_payments")


HISTORY_AT_DECISION_SQL = """
WITH p AS (SELECT sk_id_prev, sk_id_curr, days_decision, name_contract_status FROM previous_application),
i AS (SELECT sk_id_curr, days_instalment, days_entry_payment,
             CASE WHEN isnan(amt_payment) THEN NULL ELSE amt_payment END AS amount
      FROM (SELECT DISTINCT * FROM installments_payments) WHERE NOT isnan(days_entry_payment)),
a AS (SELECT p.sk_id_prev, count(*) AS n, count(*) FILTER (WHERE e.name_contract_status = 'Refused') AS refused
      FROM p JOIN p AS e ON e.sk_id_curr = p.sk_id_curr AND e.days_decision < p.days_decision GROUP BY 1),
b AS (SELECT p.sk_id_prev, count(*) AS n FROM p JOIN bureau AS e
      ON e.sk_id_curr = p.sk_id_curr AND e.days_credit < p.days_decision GROUP BY 1),
m AS (SELECT p.sk_id_prev, count(*) AS n, sum(i.amount) AS paid,
             count(*) FILTER (WHERE i.days_entry_payment > i.days_instalment) AS late
      FROM p JOIN i ON i.sk_id_curr = p.sk_id_curr AND i.days_entry_payment < p.days_decision GROUP BY 1)
SELECT p.sk_id_prev, p.sk_id_curr, coalesce(a.n, 0) AS earlier_applications,
       coalesce(a.refused, 0) AS earlier_refusals, coalesce(b.n, 0) AS external_credits,
       coalesce(m.n, 0) AS payments, coalesce(m.paid, 0) AS paid, coalesce(m.late, 0) AS late_payments
FROM p LEFT JOIN a USING (sk_id_prev) LEFT JOIN b USING (sk_id_prev) LEFT JOIN m USING (sk_id_prev)
"""
