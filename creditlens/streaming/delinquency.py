"""Latest and worst repayment state per external credit, kept up to date while
monthly status rows arrive.

The stream keeps each credit's distinct (month, status) pairs, a set that does not
depend on the order of arrival, on the split into batches or on rows sent again.
Every batch appends the credits it changed; a credit's newest row is its state."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import checkpoint_dir
from creditlens.sources.tables import stream_source

CREDIT = "sk_id_bureau"
LATE = ["2", "3", "4", "5"]
OWED = ["1", *LATE]


def credit_states(rows: DataFrame) -> DataFrame:
    """One row per credit from monthly status rows, streaming or not. Of several
    statuses in one month the largest text counts."""
    pairs = F.array_sort(F.collect_set(F.struct("months_balance", "status"))).alias("pairs")
    last_of_month = F.filter("pairs", lambda p, i: F.coalesce(
        F.try_element_at("pairs", i + 2)["months_balance"] != p["months_balance"], F.lit(True)))
    months = rows.groupBy(CREDIT).agg(pairs).select(CREDIT, last_of_month.alias("months"))
    latest = F.element_at("months", -1)
    statuses = F.col("months.status")
    return months.select(
        CREDIT, latest["months_balance"].alias("last_month"), latest["status"].alias("last_status"),
        F.size(F.filter(statuses, lambda s: s.isin(LATE))).cast("bigint").alias("late_months"),
        F.array_max(F.filter(statuses, lambda s: s.isin(OWED))).alias("worst_status"))


def start_monitor(spark: SparkSession, source_dir: str, file_glob: str, sink_dir: str, checkpoint: str,
                  bytes_per_trigger: int = 64 << 20):
    """Start the monitor on the files present; returns the ``StreamingQuery``. Started
    again with the same folders it goes on after the last finished batch. Batches are cut by
    size, as each one visits the state of every partition: many small files share a batch."""
    schema = "sk_id_bureau bigint, months_balance bigint, status string"
    rows = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
            .option("maxBytesPerTrigger", bytes_per_trigger).parquet(source_dir))

    def append(changed: DataFrame, batch: int) -> None:
        # A batch repeated after a failure adds equal rows, which do no harm.
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(sink_dir)

    return (credit_states(rows).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_states(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Each credit's newest row in the monitor's output."""
    out = spark.read.parquet(sink_dir)
    newest = F.max_by(F.struct(*[c for c in out.columns if c not in (CREDIT, "batch")]), "batch")
    return out.groupBy(CREDIT).agg(newest.alias("s")).select(CREDIT, "s.*")


def delinquency_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the monitor over the balance rows that have arrived and return every
    credit's current state. Progress belongs to the input folder."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    root = f"{checkpoint_dir(spark)}/delinquency/{source}"
    start_monitor(spark, *stream_source(spark, base_dir, "bureau_balance"), f"{root}/output", f"{root}/checkpoint").awaitTermination()
    return current_states(spark, f"{root}/output")


DELINQUENCY_MONITOR_SQL = """
WITH m AS (SELECT sk_id_bureau, months_balance, max(status) AS status
           FROM bureau_balance GROUP BY sk_id_bureau, months_balance)
SELECT sk_id_bureau, max(months_balance) AS last_month, arg_max(status, months_balance) AS last_status,
       count(*) FILTER (WHERE status IN ('2', '3', '4', '5')) AS late_months,
       max(status) FILTER (WHERE status IN ('1', '2', '3', '4', '5')) AS worst_status
FROM m GROUP BY sk_id_bureau
"""
