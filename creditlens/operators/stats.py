"""Distributed statistics: quantile fences, rank-sum and Kruskal-Wallis
statistics, correlations and Gram matrices.

Counting and ranking run over the full table in Spark (see
:mod:`creditlens.operators.ranks`); only per-feature results, whose size is
bounded by the number of features, groups or categories, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.clean import clip
from creditlens.functions.distributions import chi2_sf_udf, normal_p_udf
from creditlens.operators.ranks import (column_quantiles_wide, count_values, rank_counted,
                                        unpivot_columns)


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list]:
    """Exact quantiles of each column, collected: {column: [q per prob]}.
    The result has one row per column, so collecting it is bounded."""
    rows = column_quantiles_wide(df, columns, probs).collect()
    out = {c: [None] * len(probs) for c in columns}
    for r in rows:
        out[r["column_name"]] = [r[f"q_{i}"] for i in range(len(probs))]
    return out


def iqr_bounds(df: DataFrame, columns: list[str], quantile: float = 0.25,
               multiplier: float = 1.5) -> dict[str, tuple]:
    """Fences ``[lo - m r, hi + m r]`` with ``lo = Q(q)``, ``hi = Q(1 - q)``."""
    qs = column_quantiles(df, columns, [quantile, 1.0 - quantile])
    out = {}
    for c, (lo, hi) in qs.items():
        if lo is None:
            out[c] = (None, None)
        else:
            r = hi - lo
            out[c] = (lo - multiplier * r, hi + multiplier * r)
    return out


def clip_to_bounds(df: DataFrame, bounds: dict[str, tuple], keep: list[str]) -> DataFrame:
    """``keep`` columns unchanged, then each bounded column clipped; nulls stay null."""
    cols = [F.col(k) for k in keep]
    for c, (lo, hi) in bounds.items():
        if lo is None:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(clip(c, F.lit(float(lo)), F.lit(float(hi))).alias(c))
    return df.select(*cols)


def rank_sum_table(long_df: DataFrame, group_cols: list[str], label_col: str = "target",
                   buckets: int = 64) -> DataFrame:
    """Per group: n1 (label 1), n2, the mid-rank sum R1 of label-1 rows and
    the tie term sum(t^3 - t), ranking each group's values together."""
    counts = count_values(long_df, group_cols, "value",
                          [F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).alias("n_pos")])
    ranked = rank_counted(counts, group_cols, "value", "n", buckets)
    return ranked.groupBy(*group_cols).agg(
        F.sum("n_pos").alias("n1"),
        (F.sum("n") - F.sum("n_pos")).alias("n2"),
        F.sum(F.col("n_pos") * F.col("mid_rank")).alias("r1"),
        F.sum(F.pow(F.col("n").cast("double"), 3) - F.col("n")).alias("ties"),
    )


def mann_whitney_table(long_df: DataFrame, feature_col: str = "column_name",
                       label_col: str = "target") -> DataFrame:
    """U of the label-1 group and the two-sided normal-approximation p with
    tie and continuity corrections, per feature; p is 1 where U is its mean or
    the values do not vary."""
    t = rank_sum_table(long_df, [feature_col], label_col)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((n + 1) - F.try_divide(F.col("ties").cast("double"), n * (n - 1))))
    u = F.greatest(u1, n1 * n2 - u1)
    z = F.try_divide(F.greatest(u - mu - F.lit(0.5), F.lit(0.0)), sigma)
    return t.select(feature_col, u1.alias("u"), z.alias("_z")).select(
        feature_col, "u",
        F.when(F.col("_z").isNull(), F.lit(1.0)).otherwise(
            F.least(F.lit(1.0), normal_p_udf(F.col("_z")))).alias("p"))


def ranksum_z_table(long_df: DataFrame, group_cols: list[str],
                    label_col: str = "target") -> DataFrame:
    """Uncorrected rank-sum z per group and its two-sided p; null when one
    side is empty."""
    t = rank_sum_table(long_df, group_cols, label_col)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    z = F.when((n1 > 0) & (n2 > 0),
               (F.col("r1") - n1 * (n + 1) / 2) / F.sqrt(n1 * n2 * (n + 1) / 12))
    return t.select(*group_cols, z.alias("z")).withColumn("p_raw", normal_p_udf(F.col("z")))


def kruskal_table(long_df: DataFrame, feature_col: str, group_col: str,
                  buckets: int = 64) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H and its chi-square p per feature, over
    the non-empty groups; a constant feature has H null and p 1."""
    counts = count_values(long_df, [feature_col, group_col], "value")
    totals = counts.groupBy(feature_col, "value").agg(F.sum("n").alias("n"))
    ranked = rank_counted(totals, [feature_col], "value", "n", buckets).select(
        feature_col, "value", "mid_rank", F.col("n").alias("t"))
    per_group = (counts.join(ranked.hint("merge"), [feature_col, "value"])
                 .groupBy(feature_col, group_col)
                 .agg(F.sum("n").alias("nj"), F.sum(F.col("n") * F.col("mid_rank")).alias("rj")))
    ties = ranked.groupBy(feature_col).agg(
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"))
    h = per_group.groupBy(feature_col).agg(
        F.sum("nj").cast("double").alias("n"),
        F.sum(F.col("rj") * F.col("rj") / F.col("nj")).alias("s"),
        F.count(F.lit(1)).alias("k")).join(ties, feature_col)
    n = F.col("n")
    denom = F.lit(1.0) - F.try_divide(F.col("ties").cast("double"), n * n * n - n)
    hval = F.when(denom > 1e-12,
                  (F.lit(12.0) / (n * (n + 1)) * F.col("s") - 3 * (n + 1)) / denom)
    return h.select(feature_col, hval.alias("h"), (F.col("k") - 1).alias("dof")).select(
        feature_col, "h",
        F.when(F.col("h").isNull(), F.lit(1.0))
        .otherwise(chi2_sf_udf(F.col("h"), F.col("dof").cast("double"))).alias("p_raw"))


def pearson_exprs(a: str, b: str, name: str) -> list[Column]:
    """Count of pairwise-complete rows and Pearson correlation over them;
    null under two rows or with a zero variance."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    n = F.count_if(both)
    ok = (n >= 2) & (F.var_samp(x) > 0) & (F.var_samp(y) > 0)
    return [n.cast("bigint").alias(f"{name}__n"), F.when(ok, F.corr(x, y)).alias(f"{name}__r")]


def pairwise_pearson(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per (col_a, col_b) pair with ``n`` and ``pearson``, all pairs
    computed in a single aggregate."""
    exprs = []
    for i, (a, b) in enumerate(pairs):
        exprs += pearson_exprs(a, b, f"p{i}")
    wide = df.agg(*exprs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"p{i}__n").alias("n"), F.col(f"p{i}__r").alias("pearson"))
        for i, (a, b) in enumerate(pairs)]))
    return wide.select(cells.alias("c")).select("c.col_a", "c.col_b", "c.n", "c.pearson")


def gram_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """``X'X`` over rows where every column is non-null, from one aggregate
    of pairwise products (features x features numbers reach the driver)."""
    complete = df.na.drop(subset=columns)
    k = len(columns)
    exprs = [F.sum(F.col(columns[i]).cast("double") * F.col(columns[j]).cast("double"))
             .alias(f"g_{i}_{j}") for i in range(k) for j in range(i, k)]
    row = complete.agg(*exprs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = np.nan if v is None else v
    return g


def covariance_matrix(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Means, population covariance and row count over complete rows, from
    one aggregate of sums and cross products."""
    complete = df.na.drop(subset=columns)
    k = len(columns)
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(columns)]
    exprs += [F.sum(F.col(columns[i]).cast("double") * F.col(columns[j]).cast("double"))
              .alias(f"g_{i}_{j}") for i in range(k) for j in range(i, k)]
    row = complete.agg(*exprs).first()
    n = row["n"]
    s = np.array([row[f"s_{i}"] or 0.0 for i in range(k)])
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    mean = s / max(n, 1)
    cov = g / max(n, 1) - np.outer(mean, mean)
    return mean, cov, n


__all__ = ["column_quantiles", "iqr_bounds", "clip_to_bounds", "rank_sum_table",
           "mann_whitney_table", "ranksum_z_table", "kruskal_table", "pairwise_pearson",
           "gram_matrix", "covariance_matrix", "unpivot_columns"]
