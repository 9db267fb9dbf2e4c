"""Setting aside history rows that would distort features.

Each table is judged row by row and written in one pass, one folder per fault. The
rows to build features from are those of the folder ``fault=none``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import scratch_path
from creditlens.sources.tables import read_table

MONTH, CLIENT = "months_balance", "sk_id_curr"
#: History table: its loan id, and the table that lists the loans.
HISTORIES = {
    "bureau_balance": ("sk_id_bureau", "bureau"),
    "pos_cash_balance": ("sk_id_prev", "previous_application"),
    "credit_card_balance": ("sk_id_prev", "previous_application"),
    "installments_payments": ("sk_id_prev", "previous_application"),
}
#: Copies of one row that one task writes out at most.
COPIES = 100_000


def judge_rows(rows: DataFrame, loans: DataFrame, loan: str) -> DataFrame:
    """Add ``fault`` to every row of a history table; the first that applies of

    * ``repeat``: a copy of a row that is kept once (nulls are equal, and so are NaN);
    * ``unknown_loan``: ``loans`` does not have the loan, or the row names none;
    * ``other_client``: the loan belongs to another client (if both tables name clients);
    * ``conflict``: different rows for the same loan and month (if the table has months);

    otherwise ``none``. Copies are counted, not gathered, and written out again in
    pieces, so neither a row repeated without end nor a loan with most rows meets in one task."""
    columns = rows.columns
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    owned = CLIENT in columns and CLIENT in loans.columns
    known = (loans.where(F.col(loan).isNotNull()).groupBy(loan)
             .agg(F.lit(True).alias("_known"), *([F.min(CLIENT).alias("_client")] if owned else [])))
    judged = distinct.join(known, loan, "left")
    fault = F.when(F.col("_known").isNull(), "unknown_loan")
    if owned:
        fault = fault.when(~F.col(CLIENT).eqNullSafe(F.col("_client")), "other_client")
    if MONTH in columns:
        crowded = (distinct.groupBy(loan, MONTH).agg(F.count(F.lit(1)).alias("_versions"))
                   .where("_versions > 1"))
        judged = judged.join(crowded, [loan, MONTH], "left")
        fault = fault.when(F.col("_versions").isNotNull(), "conflict")
    judged = judged.select(*columns, "_copies", fault.otherwise("none").alias("fault"))
    again = (distinct.where("_copies > 1")
             .withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies") - 1, F.lit(COPIES).cast("long"))))
             .repartition(*columns[:1], "_from")
             .withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES, F.col("_copies")) - 1))))
    return judged.drop("_copies").unionByName(again.select(*columns, F.lit("repeat").alias("fault")))


def quarantine_history(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every history table to ``<out_dir>/<table>``, split by fault, and report
    how many rows and loans each fault concerns. Existing folders are not overwritten."""
    reports = []
    for table, (loan, register) in HISTORIES.items():
        rows = read_table(spark, base_dir, table, clean_nan=False)
        owners = read_table(spark, base_dir, register, clean_nan=False)
        owners = owners.select(loan, *([CLIENT] if CLIENT in rows.columns else []))
        path = f"{out_dir.rstrip('/')}/{table}"
        judge_rows(rows, owners, loan).write.mode("error").partitionBy("fault").parquet(path)
        written = spark.read.schema(rows.select(loan).schema.add("fault", "string")).parquet(path)
        reports.append(written.groupBy(F.lit(table).alias("table_name"), "fault").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(loan).alias("loans")))
    return reduce(DataFrame.unionByName, reports)


def history_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine all history tables into a new folder beside the checkpoints."""
    return quarantine_history(spark, base_dir, scratch_path(spark, "history"))


def _quarantine_sql() -> str:
    parts = []
    for table, (loan, register) in HISTORIES.items():
        other = "" if table == "bureau_balance" else f"WHEN r.{CLIENT} IS DISTINCT FROM o.{CLIENT} THEN 'other_client'"
        versions = "1" if table == "installments_payments" else f"count(*) OVER (PARTITION BY {loan}, {MONTH})"
        parts.append(f"""
SELECT '{table}' AS table_name, fault, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT loan) AS loans FROM (
  SELECT r.{loan} AS loan, 1 AS n,
         CASE WHEN o.{loan} IS NULL THEN 'unknown_loan' {other} WHEN r.versions > 1 THEN 'conflict' ELSE 'none' END AS fault
  FROM (SELECT *, {versions} AS versions FROM (SELECT DISTINCT * FROM {table})) r
  LEFT JOIN (SELECT {loan}, min({CLIENT}) AS {CLIENT} FROM {register} GROUP BY 1) o ON o.{loan} = r.{loan}
  UNION ALL
  SELECT {loan}, count(*) - 1, 'repeat' FROM {table} AS r GROUP BY r, {loan} HAVING count(*) > 1)
GROUP BY fault""")
    return "\nUNION ALL\n".join(parts)


HISTORY_QUARANTINE_SQL = _quarantine_sql()
