"""Scoring application rows as they arrive, with the saved model.

The stream reads Parquet files from a folder, checks the model's column
manifest against the stream schema before starting, applies the same
stateless ``transform`` as the batch scorer, and writes to a Parquet sink
whose checkpoint and commit log make a restarted query resume exactly where
it stopped: no file is scored twice or skipped."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from creditlens.plans.scoring import application_model, application_model_dir, check_columns, score
from creditlens.session import checkpoint_dir
from creditlens.sources.tables import stream_source


def start_scoring_stream(spark: SparkSession, source_dir: str, file_glob: str, model, spec,
                         sink_dir: str, checkpoint: str, files_per_trigger: int = 1,
                         available_now: bool = True):
    """Start the scoring query; returns the ``StreamingQuery``."""
    schema = spark.read.parquet(f"{source_dir.rstrip('/')}/{file_glob}").schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    typed = _typed_stream(stream)
    check_columns(typed, spec)
    out = score(model, spec, typed)
    writer = (out.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _typed_stream(stream: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F
    from creditlens.functions import clean
    cols = []
    for c in stream.columns:
        if c in ("flag_own_car", "flag_own_realty"):
            cols.append(clean.flag_to_int(c).alias(c))
        elif c == "days_employed":
            cols.append(clean.sentinel_to_null(c).alias(c))
        elif dict(stream.dtypes)[c] == "double":
            cols.append(F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c))
        else:
            cols.append(F.col(c))
    return stream.select(*cols)


def stream_score(spark: SparkSession, base_dir: str, sink_dir: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Stream the test applications through the saved model until every
    available file is processed, then return everything the sink holds."""
    model_dir = application_model_dir(spark, base_dir)
    model, spec = application_model(spark, base_dir, model_dir)
    # Sink and progress belong to one input folder and one model.
    source = hashlib.sha256("\n".join([base_dir.rstrip("/"), model_dir]).encode()).hexdigest()[:16]
    root = f"{checkpoint_dir(spark)}/stream_scores/{source}"
    sink, ckpt = sink_dir or f"{root}/output", checkpoint or f"{root}/checkpoint"
    query = start_scoring_stream(spark, *stream_source(spark, base_dir, "application_test"), model, spec, sink, ckpt)
    query.awaitTermination()
    return spark.read.parquet(sink)
