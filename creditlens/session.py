"""Session helpers: building a session for local runs and finding the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "creditlens", cores: str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on,
    UI off. Cluster jobs should build their own session instead."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.legacy.javaCharsets", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); never invented here, because on a cluster only the
    operator knows which folder every executor can reach."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by
        # every task, so it is a valid checkpoint folder here (only here).
        import tempfile
        value = tempfile.mkdtemp(prefix="creditlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is
    configured (local runs and tests only)."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one materialised table."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back, cutting the lineage so lost executors do not recompute the plan."""
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python in batches of about 8 MB, where the session
    still has the default limits, which count rows and so let long texts or lists fill memory."""
    for name, default, value in (("maxRecordsPerBatch", "10000", "2000"), ("maxBytesPerBatch", "67108864b", "8m")):
        name = f"spark.sql.execution.arrow.{name}"
        if spark.conf.get(name, default) == default:
            spark.conf.set(name, value)
