"""Feature preparation fitted on training rows and applied to any rows:
median / most-frequent imputation, standard scaling with the population std,
one indicator per training category, and the MLlib pipelines built on them.

Fitted values are bounded by the number of columns (and categories), so they
are collected and written into the plan as literals."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import (Imputer, OneHotEncoder, SQLTransformer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.stats import column_quantiles

# Stand-in for a missing numeric value in tree models: below every real value,
# so one split separates missing from present.
TREE_MISSING = -1.0e12


def fit_medians(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact training medians (mean of the two middle values for even counts)."""
    return {c: v[0] for c, v in column_quantiles(train, columns, [0.5]).items()}


def fit_modes(train: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null training value per column, smallest text on ties."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("value")) for c in columns]))
    counts = (train.select(kv.alias("kv")).select("kv.*").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    best = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").collect()
    out = {c: None for c in columns}
    out.update({r["column_name"]: r["value"] for r in best})
    return out


def apply_fills(df: DataFrame, fills: dict, keep: list[str]) -> DataFrame:
    """``keep`` columns, then each filled column with nulls replaced."""
    cols = [F.col(k) for k in keep]
    for c, v in fills.items():
        cols.append(F.coalesce(F.col(c), F.lit(v)).alias(c) if v is not None else F.col(c))
    return df.select(*cols)


def fit_scaler(train: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Training mean and population std per column, one aggregate."""
    row = train.agg(*[F.avg(c).alias(f"{c}__m") for c in columns],
                    *[F.stddev_pop(c).alias(f"{c}__s") for c in columns]).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def apply_scaler(df: DataFrame, params: dict[str, tuple], keep: list[str]) -> DataFrame:
    """``(v - mean) / std``; 0 when the std is 0; nulls stay null."""
    cols = [F.col(k) for k in keep]
    for c, (m, s) in params.items():
        v = F.col(c).cast("double")
        if m is None:
            cols.append(v.alias(c))
        elif not s:
            cols.append(F.when(v.isNotNull(), F.lit(0.0)).alias(c))
        else:
            cols.append(((v - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*cols)


def one_hot_long(df: DataFrame, vocab: dict[str, list[str]], id_col: str) -> DataFrame:
    """Long indicators: one row per (id, column, vocabulary value)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("value"),
                 (F.col(c) == F.lit(v)).cast("bigint").alias("indicator"))
        for c, vals in vocab.items() for v in vals]))
    return df.select(id_col, cells.alias("x")).select(
        id_col, "x.column_name", "x.value", F.coalesce("x.indicator", F.lit(0)).cast("bigint")
        .alias("indicator"))


def vocabulary(train: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null training values per column (one job)."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                             for c in columns]))
    got = (train.select(kv.alias("kv")).select("kv.*").where(F.col("v").isNotNull())
           .groupBy("c").agg(F.array_sort(F.collect_set("v")).alias("vs")).collect())
    out = {c: [] for c in columns}
    out.update({r["c"]: list(r["vs"]) for r in got})
    return out


@dataclass
class FeatureSpec:
    """Model inputs by kind: numeric columns (nulls allowed) and categorical
    text columns (nulls and unseen values allowed)."""
    numeric: list[str]
    categorical: list[str] = field(default_factory=list)

    def columns(self) -> list[str]:
        return self.numeric + self.categorical


def tree_stages(spec: FeatureSpec) -> tuple[list, str]:
    num = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {TREE_MISSING}D) AS `{c}__f`"
                    for c in spec.numeric)
    sql = f"SELECT *, {num} FROM __THIS__" if spec.numeric else "SELECT * FROM __THIS__"
    stages = [SQLTransformer(statement=sql)]
    inputs = [f"{c}__f" for c in spec.numeric]
    if spec.categorical:
        stages.append(StringIndexer(inputCols=spec.categorical,
                                    outputCols=[f"{c}__i" for c in spec.categorical],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        inputs += [f"{c}__i" for c in spec.categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages, "features"


def tree_pipeline(spec: FeatureSpec, classifier) -> Pipeline:
    """Trees see raw values: a missing number becomes a value below every
    real one, and null or unseen categories share one extra index."""
    stages, _ = tree_stages(spec)
    return Pipeline(stages=stages + [classifier])


def linear_prep_stages(spec: FeatureSpec) -> list:
    """Median-impute and standardise numerics; one-hot encode categoricals
    with unseen and null values as all zeros."""
    stages = []
    inputs = []
    if spec.numeric:
        cast = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `{c}__d`" for c in spec.numeric)
        stages.append(SQLTransformer(statement=f"SELECT *, {cast} FROM __THIS__"))
        stages.append(Imputer(inputCols=[f"{c}__d" for c in spec.numeric],
                              outputCols=[f"{c}__m" for c in spec.numeric], strategy="median"))
        stages.append(VectorAssembler(inputCols=[f"{c}__m" for c in spec.numeric],
                                      outputCol="_num", handleInvalid="keep"))
        stages.append(StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True,
                                     withStd=True))
        inputs.append("_num_s")
    if spec.categorical:
        stages.append(StringIndexer(inputCols=spec.categorical,
                                    outputCols=[f"{c}__i" for c in spec.categorical],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[f"{c}__i" for c in spec.categorical],
                                    outputCols=[f"{c}__o" for c in spec.categorical],
                                    dropLast=True))  # the last index is the unknown one
        inputs += [f"{c}__o" for c in spec.categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def linear_pipeline(spec: FeatureSpec, classifier) -> Pipeline:
    return Pipeline(stages=linear_prep_stages(spec) + [classifier])
