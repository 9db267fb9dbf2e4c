"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all of a rarer one. ``rows`` has ``id``
    and ``label``; rows without either are left out. Adds ``draw`` (evenly from 0 to 1, by a hash
    of the id) and ``n_label``. The same table always gives the same sample."""
    rows = rows.where("id is not null and label is not null")
    counts = rows.groupBy("label").agg(F.count("*").alias("n_label"))
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (rows.join(counts, "label").withColumn("draw", draw / F.least(F.lit(1.0), per_label / F.col("n_label")))
            .where("draw < 1"))


def held_out(id_col: str, parts: int, part: int):
    """Whether the checksum of an id's digits leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))
