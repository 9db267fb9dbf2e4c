"""Screening jobs over the training applications: clipping, summaries,
histograms, densities, correlations and statistical tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions import clean
from creditlens.functions.distributions import fisher_p_udf
from creditlens.operators import stats as S
from creditlens.operators.concordance import kendall_tau_b
from creditlens.operators.ranks import exact_quantiles, unpivot_columns
from creditlens.sources.schema import BUILDING_MEASURES, BUILDING_SUFFIXES
from creditlens.sources.tables import read_table

KEY = "sk_id_curr"
NUMERIC = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth",
           "days_employed", "ext_source_1", "ext_source_2", "ext_source_3"]
TEST_FEATURES = ["amt_income_total", "amt_credit", "amt_annuity", "days_birth", "days_employed",
                 "ext_source_2", "ext_source_3"]
CLIP_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price",
                "cnt_children", "days_employed"]


def _train(spark: SparkSession, base_dir: str, columns: list[str],
           extra: tuple[str, ...] = (KEY, "target")) -> DataFrame:
    """Training rows with ``days_employed``'s sentinel turned into null and
    the chosen columns as double."""
    t = read_table(spark, base_dir, "application_train")
    cols = [F.col(c) for c in extra]
    for c in columns:
        v = clean.sentinel_to_null(c) if c == "days_employed" else F.col(c).cast("double")
        cols.append(v.alias(c))
    return t.select(*cols)


def _sent(c: str) -> str:
    """SQL text of a column with the days sentinel as null, as double."""
    if c == "days_employed":
        return "CAST(CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END AS DOUBLE)"
    return f"CAST({c} AS DOUBLE)"


def clip_iqr(spark: SparkSession, base_dir: str, quantile: float = 0.25,
             multiplier: float = 1.5) -> DataFrame:
    """Each chosen column clipped to its quartile fences widened by 1.5 gaps."""
    df = _train(spark, base_dir, CLIP_COLUMNS, (KEY,))
    bounds = S.iqr_bounds(df, CLIP_COLUMNS, quantile, multiplier)
    return S.clip_to_bounds(df, bounds, [KEY])


def _clip_sql(columns, lo_q, hi_q, mult) -> str:
    qs = ", ".join(
        f"quantile_cont({_sent(c)}, {lo_q}) AS {c}_lo, quantile_cont({_sent(c)}, {hi_q}) AS {c}_hi"
        for c in columns)
    sel = ", ".join(
        f"CASE WHEN {_sent(c)} IS NULL THEN NULL ELSE least(greatest({_sent(c)}, "
        f"q.{c}_lo - {mult} * (q.{c}_hi - q.{c}_lo)), q.{c}_hi + {mult} * (q.{c}_hi - q.{c}_lo)) END AS {c}"
        for c in columns)
    return (f"WITH q AS (SELECT {qs} FROM application_train)\n"
            f"SELECT sk_id_curr, {sel} FROM application_train, q")


CLIP_IQR_SQL = _clip_sql(CLIP_COLUMNS, 0.25, 0.75, 1.5)
WINSORIZE_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity"]


def winsorize(spark: SparkSession, base_dir: str, lower: float = 0.01,
              upper: float = 0.99) -> DataFrame:
    """Chosen amounts clipped at their 1st and 99th percentiles."""
    df = _train(spark, base_dir, WINSORIZE_COLUMNS, (KEY,))
    qs = S.column_quantiles(df, WINSORIZE_COLUMNS, [lower, upper])
    return S.clip_to_bounds(df, {c: tuple(v) for c, v in qs.items()}, [KEY])


WINSORIZE_SQL = _clip_sql(WINSORIZE_COLUMNS, 0.01, 0.99, 0)


def numeric_summary(spark: SparkSession, base_dir: str, columns: list[str] = NUMERIC) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column; a column
    without values has a count of 0 and nulls."""
    df = _train(spark, base_dir, columns, ())
    long_df = unpivot_columns(df, columns)
    moments = long_df.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long_df, ["column_name"], [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(n)
          for p, n in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    return moments.join(q, "column_name", "left").select("column_name", "n", "mean", "std", "min",
                                                  "q25", "q50", "q75", "max")


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, "
    f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
    f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT {_sent(c)} AS v FROM application_train) WHERE v IS NOT NULL"
    for c in NUMERIC)


def outlier_fences(df: DataFrame, columns: list[str], factor: float = 1.5) -> dict[str, tuple]:
    """Per column ``(lower, upper)``: the 5th and 95th percentiles widened by
    ``factor`` gaps, clamped to min and max; min and max if they coincide."""
    qs = S.column_quantiles(df, columns, [0.05, 0.95])
    ext = df.agg(*[F.min(c).alias(f"{c}__min") for c in columns],
                 *[F.max(c).alias(f"{c}__max") for c in columns]).first()
    out = {}
    for c in columns:
        p5, p95 = qs[c]
        mn, mx = ext[f"{c}__min"], ext[f"{c}__max"]
        if p5 is None:
            out[c] = (None, None)
            continue
        gap = p95 - p5
        lo, hi = max(mn, p5 - factor * gap), min(mx, p95 + factor * gap)
        out[c] = (mn, mx) if lo == hi else (lo, hi)
    return out


def outlier_bounds(spark: SparkSession, base_dir: str, columns: list[str] = NUMERIC) -> DataFrame:
    """Outlier fences per column with the counts strictly below and above."""
    df = _train(spark, base_dir, columns, ())
    fences = outlier_fences(df, columns)
    exprs = []
    for c in columns:
        lo, hi = fences[c]
        exprs.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(lo).cast("double").alias("lower"),
            F.lit(hi).cast("double").alias("upper"),
            F.count_if(F.col(c) < F.lit(lo)).cast("bigint").alias("n_below"),
            F.count_if(F.col(c) > F.lit(hi)).cast("bigint").alias("n_above")).alias(c))
    wide = df.agg(*exprs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("r")).select("r.*")


def _fence_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, v, p5, p95, mn, mx,
  CASE WHEN greatest(mn, p5 - 1.5 * (p95 - p5)) = least(mx, p95 + 1.5 * (p95 - p5)) THEN mn
       ELSE greatest(mn, p5 - 1.5 * (p95 - p5)) END AS lower,
  CASE WHEN greatest(mn, p5 - 1.5 * (p95 - p5)) = least(mx, p95 + 1.5 * (p95 - p5)) THEN mx
       ELSE least(mx, p95 + 1.5 * (p95 - p5)) END AS upper, target
FROM (SELECT {_sent(c)} AS v, target FROM application_train) d,
     (SELECT quantile_cont({_sent(c)}, 0.05) AS p5, quantile_cont({_sent(c)}, 0.95) AS p95,
             min({_sent(c)}) AS mn, max({_sent(c)}) AS mx FROM application_train) q"""


_FENCED_SQL = "WITH f AS (" + "\nUNION ALL\n".join(_fence_sql(c) for c in NUMERIC) + ")"

OUTLIER_BOUNDS_SQL = _FENCED_SQL + """
SELECT column_name, any_value(lower) AS lower, any_value(upper) AS upper,
       CAST(count(*) FILTER (WHERE v < lower) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE v > upper) AS BIGINT) AS n_above
FROM f GROUP BY column_name
"""


def numeric_histogram(spark: SparkSession, base_dir: str, columns: list[str] = NUMERIC,
                      bins: int = 50, unit_below: int = 30) -> DataFrame:
    """Histogram per column and label of the values within the outlier fences:
    unit bins from floor(min) under ``unit_below`` distinct values, else
    ``bins`` equal bins with the maximum folded into the last one."""
    df = _train(spark, base_dir, columns, ("target",))
    fences = outlier_fences(df, columns)
    long_df = unpivot_columns(df, columns, ["target"])
    kept_cond = F.lit(False)
    for c in columns:
        lo, hi = fences[c]
        if lo is not None:
            kept_cond = kept_cond | ((F.col("column_name") == c) & (F.col("value") >= lo)
                                     & (F.col("value") <= hi))
    kept = long_df.where(F.col("value").isNotNull() & kept_cond)
    shape = kept.groupBy("column_name").agg(
        F.min("value").alias("mn"), F.max("value").alias("mx"),
        F.count_distinct("value").alias("nd"))
    unit = F.col("nd") < unit_below
    width = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    eq_bin = F.when(F.col("mx") == F.col("mn"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("mn")) / width), F.lit(bins - 1)))
    unit_bin = F.floor(F.col("value")) - F.floor(F.col("mn"))
    binned = kept.join(F.broadcast(shape), "column_name").select(
        "column_name", "target", "mn", "mx", "nd",
        F.when(unit, unit_bin).otherwise(eq_bin).cast("bigint").alias("bin"))
    hist = binned.groupBy("column_name", "target", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("mn").alias("mn"), F.first("mx").alias("mx"),
        F.first("nd").alias("nd"))
    u = F.col("nd") < unit_below
    w = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    lo = F.when(u, F.floor(F.col("mn")) + F.col("bin")).otherwise(F.col("mn") + F.col("bin") * w)
    hi = F.when(u, F.floor(F.col("mn")) + F.col("bin") + 1).otherwise(
        F.col("mn") + (F.col("bin") + 1) * w)
    return hist.select("column_name", "target", "bin", lo.cast("double").alias("lo"),
                       hi.cast("double").alias("hi"), "n")


NUMERIC_HISTOGRAM_SQL = _FENCED_SQL + """,
k AS (SELECT column_name, v, target FROM f WHERE v IS NOT NULL AND v >= lower AND v <= upper),
s AS (SELECT column_name, min(v) AS mn, max(v) AS mx, count(DISTINCT v) AS nd FROM k GROUP BY 1),
b AS (SELECT k.column_name, k.target, s.mn, s.mx, s.nd,
        CAST(CASE WHEN s.nd < 30 THEN floor(k.v) - floor(s.mn)
             WHEN s.mx = s.mn THEN 0
             ELSE least(floor((k.v - s.mn) / ((s.mx - s.mn) / 50.0)), 49) END AS BIGINT) AS bin
      FROM k JOIN s USING (column_name))
SELECT column_name, target, bin,
  CAST(CASE WHEN any_value(nd) < 30 THEN floor(any_value(mn)) + bin
       ELSE any_value(mn) + bin * ((any_value(mx) - any_value(mn)) / 50.0) END AS DOUBLE) AS lo,
  CAST(CASE WHEN any_value(nd) < 30 THEN floor(any_value(mn)) + bin + 1
       ELSE any_value(mn) + (bin + 1) * ((any_value(mx) - any_value(mn)) / 50.0) END AS DOUBLE) AS hi,
  CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY column_name, target, bin
"""


def scaled_box_summary(spark: SparkSession, base_dir: str, columns: list[str] = NUMERIC,
                       group: str = "name_income_type") -> DataFrame:
    """Quartiles and whiskers per column and income type of values clipped
    (q = 0.003, m = 2) and min-max scaled to 0..1."""
    df = _train(spark, base_dir, columns, (group,))
    bounds = S.iqr_bounds(df, columns, 0.003, 2.0)
    clipped = S.clip_to_bounds(df, bounds, [group])
    ext = clipped.agg(*[F.min(c).alias(f"{c}__mn") for c in columns],
                      *[F.max(c).alias(f"{c}__mx") for c in columns]).first()
    scaled_cols = []
    for c in columns:
        mn, mx = ext[f"{c}__mn"], ext[f"{c}__mx"]
        if mn is None or mx == mn:
            scaled_cols.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            scaled_cols.append(((F.col(c) - F.lit(mn)) / F.lit(mx - mn)).alias(c))
    scaled = clipped.select(group, *scaled_cols)
    long_df = unpivot_columns(scaled, columns, [group]).where(F.col("value").isNotNull())
    g = ["column_name", group]
    q = exact_quantiles(long_df, g, [0.25, 0.5, 0.75]).groupBy(*g).agg(
        *[F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(n)
          for p, n in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    iqr = F.col("q75") - F.col("q25")
    whiskers = long_df.join(F.broadcast(q), g, "inner").groupBy(*g).agg(
        F.min(F.when(F.col("value") >= F.col("q25") - 1.5 * iqr, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("q75") + 1.5 * iqr, F.col("value"))).alias("whisker_hi"))
    return q.join(whiskers, g, "inner").select("column_name", group, "q25", "q50", "q75",
                                               "whisker_lo", "whisker_hi")


def group_medians(spark: SparkSession, base_dir: str, columns: list[str] = TEST_FEATURES,
                  group: str = "name_income_type") -> DataFrame:
    """Median of each feature per income type (null types dropped)."""
    df = _train(spark, base_dir, columns, (group,)).where(F.col(group).isNotNull())
    long_df = unpivot_columns(df, columns, [group]).where(F.col("value").isNotNull())
    q = exact_quantiles(long_df, ["column_name", group], [0.5])
    return q.select(F.col("column_name").alias("feature"), group, F.col("quantile").alias("median"))


GROUP_MEDIANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, name_income_type, median(v) AS median FROM "
    f"(SELECT {_sent(c)} AS v, name_income_type FROM application_train) "
    f"WHERE v IS NOT NULL AND name_income_type IS NOT NULL GROUP BY name_income_type"
    for c in TEST_FEATURES)


def mann_whitney(spark: SparkSession, base_dir: str, columns: list[str] = TEST_FEATURES,
                 alpha: float = 0.01) -> DataFrame:
    """Rank-sum test of each feature between defaulters and the others:
    U of the defaulters, tie- and continuity-corrected normal p, both medians."""
    df = _train(spark, base_dir, columns, ("target",))
    long_df = unpivot_columns(df, columns, ["target"]).where(F.col("value").isNotNull())
    mw = S.mann_whitney_table(long_df)
    med = exact_quantiles(long_df, ["column_name", "target"], [0.5]).groupBy("column_name").agg(
        F.max(F.when(F.col("target") == 1, F.col("quantile"))).alias("median_pos"),
        F.max(F.when(F.col("target") == 0, F.col("quantile"))).alias("median_neg"))
    return mw.join(med, "column_name").select(
        F.col("column_name").alias("feature"), "u", "p", "median_pos", "median_neg",
        (F.col("p") < alpha).alias("significant"))


def _long_sql(columns, extra) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_sent(c)} AS v, {extra} FROM application_train"
        for c in columns)


def kruskal_wallis(spark: SparkSession, base_dir: str, columns: list[str] = TEST_FEATURES,
                   group: str = "name_income_type") -> DataFrame:
    """Tie-corrected Kruskal-Wallis H per feature across income types, with
    p multiplied by the number of features (capped at 1)."""
    df = _train(spark, base_dir, columns, (group,)).where(F.col(group).isNotNull())
    long_df = unpivot_columns(df, columns, [group]).where(F.col("value").isNotNull())
    k = S.kruskal_table(long_df, "column_name", group)
    return k.select(F.col("column_name").alias("feature"), "h", "p_raw",
                    F.least(F.lit(1.0), F.col("p_raw") * len(columns)).alias("p_adj"))


def ranksum_within_segment(spark: SparkSession, base_dir: str, columns: list[str] = TEST_FEATURES,
                           group: str = "name_income_type") -> DataFrame:
    """Within each income type, uncorrected rank-sum z of each feature
    between defaulters and the others; p multiplied by the feature count."""
    df = _train(spark, base_dir, columns, (group, "target")).where(F.col(group).isNotNull())
    long_df = unpivot_columns(df, columns, [group, "target"]).where(F.col("value").isNotNull())
    z = S.ranksum_z_table(long_df, ["column_name", group])
    return z.select(F.col("column_name").alias("feature"), group, "z", "p_raw",
                    F.least(F.lit(1.0), F.col("p_raw") * len(columns)).alias("p_adj"))


def correlation_matrix(spark: SparkSession, base_dir: str, columns: list[str] = NUMERIC) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete rows."""
    df = _train(spark, base_dir, columns, ())
    upper = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    r = S.pairwise_pearson(df, upper)
    mirror = r.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "pearson")
    return r.unionByName(mirror)


def _pearson_sql(columns) -> str:
    parts = []
    for a in columns:
        for b in columns:
            x, y = _sent(a), _sent(b)
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) AS BIGINT) AS n, "
                f"CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson "
                f"FROM (SELECT {x} AS x, {y} AS y FROM application_train) WHERE x IS NOT NULL AND y IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _pearson_sql(NUMERIC)


def spearman_correlation(spark: SparkSession, base_dir: str, columns: list[str] = NUMERIC) -> DataFrame:
    """Spearman correlation of every ordered column pair: mid-ranks within
    each pair's complete rows, then Pearson of the ranks. Ranks come from the
    bucketed rank operator and are joined back to the rows by value."""
    from creditlens.operators.ranks import count_values, rank_counted
    df = _train(spark, base_dir, columns, (KEY,))
    upper = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).alias("x"), F.col(b).alias("y")) for a, b in upper]))
    rows = (df.select(KEY, pairs.alias("p")).select(KEY, "p.*")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    g = ["col_a", "col_b"]
    rx = rank_counted(count_values(rows, g, "x"), g).select(
        *g, F.col("value").alias("x"), F.col("mid_rank").alias("rx"))
    ry = rank_counted(count_values(rows, g, "y"), g).select(
        *g, F.col("value").alias("y"), F.col("mid_rank").alias("ry"))
    # Merged: both sides have a row per application and pair, too many to broadcast.
    ranked = rows.join(rx.hint("merge"), g + ["x"]).join(ry.hint("merge"), g + ["y"])
    n = F.count(F.lit(1))
    ok = (n >= 2) & (F.var_samp("rx") > 0) & (F.var_samp("ry") > 0)
    off = ranked.groupBy(*g).agg(n.cast("bigint").alias("n"),
                                 F.when(ok, F.corr("rx", "ry")).alias("spearman"))
    diag = df.agg(*[F.struct(F.lit(c).alias("col_a"), F.lit(c).alias("col_b"),
                             F.count(c).cast("bigint").alias("n"),
                             F.when((F.count(c) >= 2) & (F.var_samp(c) > 0), F.lit(1.0))
                             .alias("spearman")).alias(c) for c in columns])
    diag = diag.select(F.explode(F.array(*columns)).alias("d")).select("d.*")
    all_pairs = g + ["n", "spearman"]
    # Pairs with no complete row still get a row, with n = 0.
    counts = df.agg(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).cast("bigint").alias("_n"))
        for a, b in upper]).alias("c")).select(F.explode("c").alias("c")).select("c.*")
    off = counts.join(off, g, "left").select(*g, F.coalesce("n", "_n").alias("n"), "spearman")
    mirror = off.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "spearman")
    return off.unionByName(mirror).unionByName(diag.select(*all_pairs))


def _spearman_sql(columns) -> str:
    parts = []
    for a in columns:
        for b in columns:
            x, y = _sent(a), _sent(b)
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) AS BIGINT) AS n, "
                f"CASE WHEN count(*) >= 2 AND var_samp(rx) > 0 AND var_samp(ry) > 0 THEN corr(rx, ry) END AS spearman "
                f"FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx, "
                f"rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry "
                f"FROM (SELECT {x} AS x, {y} AS y FROM application_train) WHERE x IS NOT NULL AND y IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


SPEARMAN_CORRELATION_SQL = _spearman_sql(NUMERIC)


def family_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per building suffix: the 91 pairwise Pearson correlations of its
    measures and their sum over the upper triangle."""
    t = read_table(spark, base_dir, "application_train")
    rows = []
    for s in BUILDING_SUFFIXES:
        cols = [f"{m}_{s}" for m in BUILDING_MEASURES]
        rows.append((s, [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]))
    allpairs = [p for _, ps in rows for p in ps]
    r = S.pairwise_pearson(t, allpairs)
    suffix = F.regexp_extract(F.col("col_a"), r"_(avg|mode|medi)$", 1)
    return r.groupBy(suffix.alias("suffix")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.coalesce(F.sum("pearson"), F.lit(0.0)).alias("corr_sum"))


def _family_sql() -> str:
    parts = []
    for s in BUILDING_SUFFIXES:
        cols = [f"{m}_{s}" for m in BUILDING_MEASURES]
        for i, a in enumerate(cols):
            for b in cols[i + 1:]:
                parts.append(
                    f"SELECT '{s}' AS suffix, CASE WHEN count(*) >= 2 AND var_samp({a}) > 0 AND "
                    f"var_samp({b}) > 0 THEN corr({a}, {b}) END AS r FROM application_train "
                    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return ("SELECT suffix, CAST(count(*) AS BIGINT) AS n_pairs, coalesce(sum(r), 0) AS corr_sum FROM ("
            + "\nUNION ALL\n".join(parts) + ") GROUP BY suffix")


FAMILY_CORRELATION_SQL = _family_sql()
# Suffix pairs compared by rank agreement, in the order reported.
RANK_PAIRS = [("avg", "mode"), ("avg", "medi"), ("mode", "medi")]


def rank_agreement(spark: SparkSession, base_dir: str,
                   measures: list[str] = BUILDING_MEASURES) -> DataFrame:
    """Kendall tau-b between the average, mode and median versions of each
    building measure, on the rows where all three versions are present, with
    the two-sided normal-approximation p and its Bonferroni adjustment over
    the measures. One row per (measure, pair), pair named like ``avg-mode``."""
    t = read_table(spark, base_dir, "application_train")
    entries, keys = [], []
    for m in measures:
        complete = None
        for s in BUILDING_SUFFIXES:
            c = F.col(f"{m}_{s}").isNotNull()
            complete = c if complete is None else complete & c
        for a, b in RANK_PAIRS:
            keys.append((m, f"{a}-{b}"))
            entries.append(F.when(complete, F.struct(
                F.lit(m).alias("measure"), F.lit(f"{a}-{b}").alias("pair"),
                F.col(f"{m}_{a}").cast("double").alias("x"),
                F.col(f"{m}_{b}").cast("double").alias("y"))))
    long_df = t.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")) \
        .select("e.*")
    tau = kendall_tau_b(long_df, ["measure", "pair"])
    wanted = spark.createDataFrame(keys, "measure string, pair string")
    return wanted.join(tau, ["measure", "pair"], "left").select(
        "measure", "pair", "tau_b", "p",
        F.least(F.lit(1.0), F.col("p") * float(len(measures))).alias("p_adj"))


VIF_COLUMNS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth",
               "ext_source_2", "ext_source_3"]


def vif_from_gram(g: np.ndarray) -> np.ndarray:
    """Uncentred variance inflation factors: ``G[i,i] * inv(G)[i,i]``."""
    return np.diag(g) * np.diag(np.linalg.inv(g))


def vif_band(v: float) -> str:
    return "good" if v < 3 else ("concerning" if v < 10 else "bad")


def variance_inflation(spark: SparkSession, base_dir: str,
                       columns: list[str] = VIF_COLUMNS) -> DataFrame:
    """Variance inflation factor of each column on complete rows, without an
    intercept, most inflated first, with a band."""
    df = _train(spark, base_dir, columns, ())
    vif = vif_from_gram(S.gram_matrix(df, columns))
    rows = [(c, float(v), vif_band(float(v))) for c, v in zip(columns, vif)]
    out = spark.createDataFrame(rows, "column_name string, vif double, band string")
    return out.orderBy(F.desc("vif"))


DENSITY_COLUMNS = ["ext_source_1", "ext_source_2", "ext_source_3"]


def density_grid(spark: SparkSession, base_dir: str, columns: list[str] = DENSITY_COLUMNS,
                 points: int = 100) -> DataFrame:
    """Gaussian kernel density per column and label on ``points`` grid points
    from the column's min to max, with Scott's bandwidth. Each value meets
    the fixed grid through ``explode(sequence(...))``; the per-(column,
    label) bandwidths are a table of columns x labels rows, broadcast."""
    df = _train(spark, base_dir, columns, ("target",))
    long_df = unpivot_columns(df, columns, ["target"]).where(F.col("value").isNotNull())
    per = long_df.groupBy("column_name", "target").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    rng = long_df.groupBy("column_name").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    params = per.join(rng, "column_name").withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("mx") - F.col("mn")) / F.lit(float(points - 1))
    grid_x = F.col("mn") + F.col("point") * step
    contrib = (long_df.join(F.broadcast(params), ["column_name", "target"])
               .select("column_name", "target", "value", "h", "n", "mn", "mx",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .select("column_name", "target", "point", "n", "h", grid_x.alias("x"),
                       F.exp(-F.pow((grid_x - F.col("value")) / F.col("h"), 2) / 2).alias("k")))
    return contrib.groupBy("column_name", "target", "point").agg(
        F.first("x").alias("x"),
        (F.sum("k") / (F.first("n") * F.first("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")
    ).select("column_name", "target", F.col("point").cast("bigint").alias("point"), "x", "density")


DENSITY_GRID_SQL = """
WITH l AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, target, {c} AS v FROM application_train WHERE {c} IS NOT NULL"
    for c in DENSITY_COLUMNS) + """),
p AS (SELECT column_name, target, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h
      FROM l GROUP BY 1, 2),
r AS (SELECT column_name, min(v) AS mn, max(v) AS mx FROM l GROUP BY 1),
g AS (SELECT p.column_name, p.target, p.n, p.h, s.point, r.mn + s.point * ((r.mx - r.mn) / 99.0) AS x
      FROM p JOIN r USING (column_name), (SELECT range AS point FROM range(100)) s)
SELECT g.column_name, g.target, CAST(g.point AS BIGINT) AS point, g.x,
       sum(exp(-pow((g.x - l.v) / g.h, 2) / 2)) / (any_value(g.n) * any_value(g.h) * sqrt(2 * pi())) AS density
FROM g JOIN l ON g.column_name = l.column_name AND g.target = l.target
GROUP BY g.column_name, g.target, g.point, g.x
"""

FISHER_COLUMNS = ["name_income_type", "name_education_type"]


def p_value_stars(p: F.Column) -> F.Column:
    """'****' at p <= 0.0001, '***' 0.001, '**' 0.01, '*' 0.05, else 'ns'."""
    return (F.when(p <= 0.0001, "****").when(p <= 0.001, "***").when(p <= 0.01, "**")
            .when(p <= 0.05, "*").otherwise("ns"))


def fisher_vs_rest(spark: SparkSession, base_dir: str, columns: list[str] = FISHER_COLUMNS) -> DataFrame:
    """Each category against all others: odds ratio of default, two-sided
    exact p and its Bonferroni adjustment by the column's category count.
    The 2x2 tables come from one aggregate; the exact p is computed on
    those rows (one per category) only."""
    t = read_table(spark, base_dir, "application_train")
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                             for c in columns]))
    cells = (t.select("target", kv.alias("kv")).select("target", "kv.*")
             .where(F.col("value").isNotNull())
             .groupBy("column_name", "value")
             .agg(F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).alias("a"),
                  F.sum(F.when(F.col("target") == 1, 0).otherwise(1)).alias("b")))
    w = Window.partitionBy("column_name")
    tab = cells.select("column_name", "value", "a", "b",
                       (F.sum("a").over(w) - F.col("a")).alias("c"),
                       (F.sum("b").over(w) - F.col("b")).alias("d"),
                       F.count(F.lit(1)).over(w).alias("m"))
    p_raw = fisher_p_udf(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    out = tab.select("column_name", "value", "m",
                     F.try_divide((F.col("a") * F.col("d")).cast("double"),
                                  (F.col("b") * F.col("c")).cast("double")).alias("odds_ratio"),
                     p_raw.alias("p_raw"))
    p_adj = F.least(F.lit(1.0), F.col("p_raw") * F.col("m"))
    return out.select("column_name", "value", "odds_ratio", "p_raw", p_adj.alias("p_adj"),
                      p_value_stars(p_adj).alias("stars"))


FISHER_VS_REST_SQL = """
WITH c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS a, "
    f"CAST(sum(CASE WHEN target = 1 THEN 0 ELSE 1 END) AS BIGINT) AS b FROM application_train WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in FISHER_COLUMNS) + """),
t AS (SELECT column_name, value, a, b, CAST(sum(a) OVER w - a AS BIGINT) AS c,
             CAST(sum(b) OVER w - b AS BIGINT) AS d,
             count(*) OVER w AS m FROM c WINDOW w AS (PARTITION BY column_name)),
k AS (SELECT t.*, s.k, a + b AS r1, a + c AS c1, a + b + c + d AS nn
      FROM t, LATERAL (SELECT range AS k FROM range(greatest(0, a + b + a + c - (a + b + c + d)),
                                                      least(a + b, a + c) + 1)) s),
lp AS (SELECT *, (lgamma(c1 + 1) - lgamma(k + 1) - lgamma(c1 - k + 1))
               + (lgamma(nn - c1 + 1) - lgamma(r1 - k + 1) - lgamma(nn - c1 - r1 + k + 1))
               - (lgamma(nn + 1) - lgamma(r1 + 1) - lgamma(nn - r1 + 1)) AS l FROM k),
o AS (SELECT column_name, value, l AS lobs FROM lp WHERE k = a),
p AS (SELECT lp.column_name, lp.value, any_value(lp.a) AS a, any_value(lp.b) AS b,
             any_value(lp.c) AS c, any_value(lp.d) AS d, any_value(lp.m) AS m,
             least(1.0, sum(CASE WHEN lp.l <= o.lobs + ln(1 + 1e-7) THEN exp(lp.l) ELSE 0 END)) AS p_raw
      FROM lp JOIN o USING (column_name, value) GROUP BY lp.column_name, lp.value)
SELECT column_name, value,
       CASE WHEN b * c = 0 THEN NULL ELSE CAST(a * d AS DOUBLE) / (b * c) END AS odds_ratio,
       p_raw, least(1.0, p_raw * m) AS p_adj,
       CASE WHEN least(1.0, p_raw * m) <= 0.0001 THEN '****' WHEN least(1.0, p_raw * m) <= 0.001 THEN '***'
            WHEN least(1.0, p_raw * m) <= 0.01 THEN '**' WHEN least(1.0, p_raw * m) <= 0.05 THEN '*'
            ELSE 'ns' END AS stars
FROM p
"""
