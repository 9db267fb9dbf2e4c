"""Exact ranks and quantiles without sending a whole column to one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, and a window ordered over a whole column runs in one task. Both break
when one column (or one hot key) holds a large share of the rows. Here ranks
are computed in range buckets instead:

1. count rows per distinct value (map-side combined);
2. cut each group's distinct values into ``buckets`` ranges with
   ``percentile_approx`` (bounded memory per group);
3. total the rows per bucket and take running offsets over the bucket totals
   (at most ``buckets`` rows per group);
4. inside each bucket, a window running sum gives the rows before each value.

A value's mid-rank is ``before + (n + 1) / 2`` (1-based, ties averaged).
Exact quantiles then look up the values at the two order statistics around
``q * (N - 1)`` and interpolate linearly, as pandas and DuckDB do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def rank_counted(counts: DataFrame, group_cols: list[str], value_col: str = "value",
                 count_col: str = "n", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``before`` (rows with a smaller value in the group), ``mid_rank`` and
    ``group_n`` to a table with one row per (group, distinct value, count).

    Every task gets the split points of all groups, so groups are features, categories or
    folds, not clients. Only these small tables are broadcast, never the counted values."""
    g = list(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(*g).agg(
        F.percentile_approx(F.col(value_col), probs, 10000).alias("_splits"),
        F.sum(count_col).alias("group_n"),
    )
    bucketed = counts.join(F.broadcast(splits), g, "inner").withColumn(
        "_bucket", F.size(F.filter("_splits", lambda s: s < F.col(value_col)))
    ).drop("_splits")
    totals = bucketed.groupBy(*g, "_bucket").agg(F.sum(count_col).alias("_bn"))
    w_off = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_bucket",
                            F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_offset"))
    w_in = (Window.partitionBy(*g, "_bucket").orderBy(value_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    ranked = bucketed.join(F.broadcast(offsets), g + ["_bucket"], "inner").withColumn(
        "before", F.col("_offset") + F.coalesce(F.sum(count_col).over(w_in), F.lit(0))
    )
    return ranked.withColumn(
        "mid_rank", F.col("before").cast("double") + (F.col(count_col) + F.lit(1)) / F.lit(2.0)
    ).drop("_bucket", "_offset")


def count_values(df: DataFrame, group_cols: list[str], value_col: str,
                 extra_aggs: list | None = None) -> DataFrame:
    """One row per (group, non-null value) with its row count ``n``."""
    aggs = [F.count(F.lit(1)).alias("n")] + list(extra_aggs or [])
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, F.col(value_col).cast("double").alias("value"))
            .agg(*aggs))


def exact_quantiles(long_df: DataFrame, group_cols: list[str], probs: list[float],
                    value_col: str = "value", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    ``long_df`` has the group columns and a value column; nulls are ignored.
    Returns one row per (group, q) with ``quantile``."""
    g = list(group_cols)
    ranked = rank_counted(count_values(long_df, g, value_col), g, "value", "n", buckets)

    def value_at(place):
        return F.max(F.when((place >= F.col("before")) & (place < F.col("before") + F.col("n")), F.col("value")))

    # The order statistics on both sides of q * (N - 1), all from one aggregate.
    cells = []
    for q in probs:
        h = F.lit(float(q)) * (F.col("group_n") - 1)
        cells.append(F.struct(F.lit(float(q)).alias("q"), F.max(h - F.floor(h)).alias("part"),
                              value_at(F.floor(h)).alias("lo"), value_at(F.ceil(h)).alias("hi")))
    found = ranked.groupBy(*g).agg(F.array(*cells).alias("_cells")).select(*g, F.explode("_cells").alias("_c"))
    return found.select(*g, "_c.q", (F.col("_c.lo") + F.col("_c.part") * (F.col("_c.hi") - F.col("_c.lo"))).alias("quantile"))


def unpivot_columns(df: DataFrame, columns: list[str], id_cols: list[str] | None = None,
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form (id..., column_name, value) of ``columns``, values as double."""
    ids = list(id_cols or [])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
        for c in columns
    ])).alias("_kv")
    return df.select(*ids, stacked).select(*ids, f"_kv.{name_col}", f"_kv.{value_col}")


def column_quantiles_wide(df: DataFrame, columns: list[str], probs: list[float],
                          group_cols: list[str] | None = None,
                          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles of several columns: one row per (group, column_name) with a
    ``q_<i>`` column per requested probability, in order."""
    g = list(group_cols or [])
    long_df = unpivot_columns(df, columns, g)
    q = exact_quantiles(long_df, g + ["column_name"], probs, buckets=buckets)
    aggs = [F.max(F.when(F.col("q") == F.lit(float(p)), F.col("quantile"))).alias(f"q_{i}")
            for i, p in enumerate(probs)]
    return q.groupBy(*g, "column_name").agg(*aggs)


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                 buckets: int = DEFAULT_BUCKETS, descending: bool = False) -> DataFrame:
    """For each row (one per group and distinct ``order_col`` value), the sums
    of ``sum_cols`` over the group's rows that come strictly before it
    (``<name>_before``), without ordering a whole group in one task: range
    buckets from ``percentile_approx`` give per-bucket offsets, and the exact
    running sum is taken inside each bucket only."""
    g = list(group_cols)
    key = F.col(order_col).cast("double")
    if descending:
        key = -key
    base = df.withColumn("_ord", key)
    single = not g
    if single:
        base, g = base.withColumn("_g", F.lit(0)), ["_g"]
    probs = [i / buckets for i in range(1, buckets)]
    splits = base.groupBy(*g).agg(F.percentile_approx("_ord", probs, 10000).alias("_splits"))
    bucketed = base.join(F.broadcast(splits), g, "inner").withColumn(
        "_bucket", F.size(F.filter("_splits", lambda s: s < F.col("_ord")))).drop("_splits")
    totals = bucketed.groupBy(*g, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    w_in = (Window.partitionBy(*g, "_bucket").orderBy("_ord")
            .rowsBetween(Window.unboundedPreceding, -1))
    out = bucketed.join(F.broadcast(offsets), g + ["_bucket"], "inner")
    for c in sum_cols:
        out = out.withColumn(f"{c}_before",
                             F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    out = out.drop("_bucket", "_ord", *[f"_o_{c}" for c in sum_cols])
    return out.drop("_g") if single else out
