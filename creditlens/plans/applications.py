"""Jobs over the application tables: cleaning, column selection and the
simple profiles of categories and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions import clean
from creditlens.operators.aggregate import count_grid
from creditlens.sources.schema import (APPLICATION_CATEGORICAL, APPLICATION_TRAIN_TYPES,
                                      BUILDING_MEASURES)
from creditlens.sources.tables import read_table

KEY = "sk_id_curr"


def applications(spark: SparkSession, base_dir: str, source_col: str | None = None) -> DataFrame:
    """Train and test applications stacked by column name; test rows get a
    null label. With ``source_col`` a 'train' / 'test' tag is added."""
    train = read_table(spark, base_dir, "application_train")
    test = read_table(spark, base_dir, "application_test")
    if source_col:
        train = train.withColumn(source_col, F.lit("train"))
        test = test.withColumn(source_col, F.lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def flags_to_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text yes/no flags of applications as 0/1 integers."""
    t = read_table(spark, base_dir, "application_train")
    return t.select(KEY, clean.flag_to_int("flag_own_car").alias("flag_own_car"),
                    clean.flag_to_int("flag_own_realty").alias("flag_own_realty"))


def _flag_sql(c: str) -> str:
    return (f"CAST(CASE WHEN {c} IN ('Y', 'Yes', 'True') THEN 1 "
            f"WHEN {c} IN ('N', 'No', 'False') THEN 0 ELSE 0 END AS BIGINT)")


FLAGS_TO_INT_SQL = f"""
SELECT sk_id_curr, {_flag_sql('flag_own_car')} AS flag_own_car,
       {_flag_sql('flag_own_realty')} AS flag_own_realty
FROM application_train
"""


def applicant_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age in years of every applicant, one decimal, half to even."""
    return applications(spark, base_dir).select(KEY, clean.age_years().alias("age_years"))


APPLICANT_AGE_SQL = """
SELECT sk_id_curr, CAST(round_even(CAST(-days_birth AS DECIMAL(38, 10)) / 365.25, 1) AS DOUBLE)
         AS age_years
FROM (SELECT sk_id_curr, days_birth FROM application_train
      UNION ALL SELECT sk_id_curr, days_birth FROM application_test)
"""


def car_owner_missing_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications whose owner has a car but no car age."""
    a = applications(spark, base_dir, source_col="source")
    return a.where((clean.flag_to_int("flag_own_car") == 1) & F.col("own_car_age").isNull()) \
        .select(KEY, "source", "flag_own_car")


CAR_OWNER_MISSING_AGE_SQL = """
SELECT sk_id_curr, source, flag_own_car FROM (
  SELECT sk_id_curr, 'train' AS source, flag_own_car, own_car_age FROM application_train
  UNION ALL SELECT sk_id_curr, 'test', flag_own_car, own_car_age FROM application_test)
WHERE flag_own_car IN ('Y', 'Yes', 'True') AND own_car_age IS NULL
"""


def missing_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among applications with no occupation, counts per income type, largest first."""
    t = read_table(spark, base_dir, "application_train")
    return (t.where(F.col("occupation_type").isNull()).groupBy("name_income_type")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("name_income_type")))


MISSING_BY_GROUP_SQL = """
SELECT name_income_type, CAST(count(*) AS BIGINT) AS n FROM application_train
WHERE occupation_type IS NULL GROUP BY 1 ORDER BY n DESC
"""


def non_redundant_building_columns(columns: list[str]) -> list[str]:
    """Building columns to keep: every ``_medi``, ``totalarea_mode`` and each
    ``_mode`` without an ``_avg`` twin; all ``_avg`` and twinned ``_mode`` go."""
    cols = set(columns)
    keep = []
    for c in columns:
        if c.endswith("_medi") or c == "totalarea_mode":
            keep.append(c)
        elif c.endswith("_mode") and f"{c[:-5]}_avg" not in cols:
            keep.append(c)
    return keep


def drop_redundant_twins(df: DataFrame) -> DataFrame:
    """Drop every ``_avg`` column and every ``_mode`` column with an ``_avg`` twin."""
    cols = df.columns
    drop = [c for c in cols if c.endswith("_avg")
            or (c.endswith("_mode") and c != "totalarea_mode" and f"{c[:-5]}_avg" in cols)]
    return df.drop(*drop)


def housing_column_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The non-redundant building columns of every training application."""
    t = read_table(spark, base_dir, "application_train")
    family = [c for c in t.columns if c.endswith(("_avg", "_mode", "_medi"))]
    keep = non_redundant_building_columns(family)
    medi = [c for c in keep if c.endswith("_medi")]
    rest = [c for c in keep if not c.endswith("_medi")]
    return t.select(KEY, *medi, *sorted(rest, key=lambda c: (c != "totalarea_mode", 0)))


HOUSING_COLUMN_SELECTION_SQL = (
    "SELECT sk_id_curr, "
    + ", ".join(f"{m}_medi" for m in BUILDING_MEASURES)
    + ", totalarea_mode, fondkapremont_mode, housetype_mode, wallsmaterial_mode, "
      "emergencystate_mode FROM application_train")


def _unpivot_counts(df: DataFrame, exprs: dict[str, F.Column], value_name: str) -> DataFrame:
    wide = df.agg(*[e.alias(c) for c, e in exprs.items()])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("bigint").alias(value_name))
                                for c in exprs]))
    return wide.select(cells.alias("c")).select("c.column_name", f"c.{value_name}")


def sparse_column_report(spark: SparkSession, base_dir: str, min_support: int = 100) -> DataFrame:
    """Per application column, its non-null count and whether it is empty or
    too sparse (at most ``min_support`` values) to keep. One aggregate."""
    t = read_table(spark, base_dir, "application_train")
    counts = _unpivot_counts(t, {c: F.count(c) for c in t.columns}, "non_null")
    return counts.select("column_name", "non_null",
                         (F.col("non_null") == 0).alias("all_null"),
                         (F.col("non_null") <= min_support).alias("sparse"))


def drop_sparse_columns(df: DataFrame, min_support: int = 0) -> DataFrame:
    """Drop columns with at most ``min_support`` non-null values (all-null
    columns with the default); one aggregate decides."""
    counts = df.agg(*[F.count(c).alias(c) for c in df.columns]).first().asDict()
    return df.drop(*[c for c, n in counts.items() if n <= min_support])


def _all_columns_sql(template: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application columns that have nulls, with counts and shares, most first."""
    t = read_table(spark, base_dir, "application_train")
    wide = t.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in t.columns])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("bigint").alias("n_null"))
                                for c in t.columns]))
    return (wide.select(cells.alias("c"), "__rows")
            .select("c.column_name", "c.n_null", (F.col("c.n_null") / F.col("__rows")).alias("share"))
            .where(F.col("n_null") > 0)
            .orderBy(F.desc("n_null"), F.asc("column_name")))


CATEGORY_DISTRIBUTION_COLUMNS = ["name_income_type", "name_education_type", "occupation_type",
                                 "code_gender"]


def _stack_values(df: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("value")) for c in columns]))
    return df.select(*extra, kv.alias("kv")).select(*extra, "kv.column_name", "kv.value")


def category_distribution(spark: SparkSession, base_dir: str,
                          columns: list[str] = CATEGORY_DISTRIBUTION_COLUMNS) -> DataFrame:
    """Counts of each category by label, and over both labels (target -1),
    as shares of all rows; null is a category of its own."""
    t = read_table(spark, base_dir, "application_train")
    by_label = (_stack_values(t, columns, ["target"])
                .groupBy("column_name", "value", "target").agg(F.count(F.lit(1)).alias("n")))
    both = by_label.groupBy("column_name", "value").agg(F.sum("n").alias("n")) \
        .select("column_name", "value", F.lit(-1).cast("bigint").alias("target"), "n")
    allrows = by_label.unionByName(both)
    total = F.sum(F.when(F.col("target") == -1, F.col("n"))).over(Window.partitionBy("column_name"))
    return allrows.select("column_name", "value", "target", F.col("n").cast("bigint").alias("n"),
                          (F.col("n") / total).alias("share"))


def _category_distribution_sql() -> str:
    parts = []
    for c in CATEGORY_DISTRIBUTION_COLUMNS:
        parts.append(f"SELECT '{c}' AS column_name, {c} AS value, target, CAST(count(*) AS BIGINT) AS n,"
                     f" count(*) / (SELECT count(*) FROM application_train) AS share"
                     f" FROM application_train GROUP BY {c}, target")
        parts.append(f"SELECT '{c}', {c}, -1, CAST(count(*) AS BIGINT),"
                     f" count(*) / (SELECT count(*) FROM application_train)"
                     f" FROM application_train GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


CATEGORY_DISTRIBUTION_SQL = _category_distribution_sql()

PROPORTION_CI_COLUMNS = ["name_income_type", "name_education_type", "code_gender"]


def wald_interval(p: F.Column, n: F.Column, z: float = 1.96):
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n)
    return p - half, p + half


def proportion_ci(spark: SparkSession, base_dir: str,
                  columns: list[str] = PROPORTION_CI_COLUMNS, z: float = 1.96) -> DataFrame:
    """Default rate per category with an unclamped Wald interval, plus one
    total row per column (value null, ``is_total`` true)."""
    t = read_table(spark, base_dir, "application_train")
    per = (_stack_values(t, columns, ["target"]).groupBy("column_name", "value")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("pos")))
    tot = per.groupBy("column_name").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")) \
        .select("column_name", F.lit(None).cast("string").alias("value"), "n", "pos")
    both = per.withColumn("is_total", F.lit(False)).unionByName(tot.withColumn("is_total", F.lit(True)))
    p = F.col("pos") / F.col("n")
    lo, hi = wald_interval(p, F.col("n"), z)
    return both.select("column_name", "value", "is_total", F.col("n").cast("bigint").alias("n"),
                       p.alias("p"), lo.alias("lo"), hi.alias("hi"))


def _proportion_ci_sql() -> str:
    parts = []
    for c in PROPORTION_CI_COLUMNS:
        for grp, val, tot in [(f"GROUP BY {c}", c, "false"), ("", "CAST(NULL AS VARCHAR)", "true")]:
            parts.append(
                f"SELECT '{c}' AS column_name, {val} AS value, {tot} AS is_total,"
                f" CAST(count(*) AS BIGINT) AS n, avg(target) AS p,"
                f" avg(target) - 1.96 * sqrt(avg(target) * (1 - avg(target)) / count(*)) AS lo,"
                f" avg(target) + 1.96 * sqrt(avg(target) * (1 - avg(target)) / count(*)) AS hi"
                f" FROM application_train {grp}")
    return "\nUNION ALL\n".join(parts)


PROPORTION_CI_SQL = _proportion_ci_sql()

TEXT_FLAG_COLUMNS = ["flag_own_car", "flag_own_realty"]


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted shared vocabulary of every categorical application column over
    train and test; ``idx`` numbers values per column in binary text order.
    The per-column window runs over distinct values only."""
    train = read_table(spark, base_dir, "application_train")
    test = read_table(spark, base_dir, "application_test")
    cols = [f.name for f in train.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in TEXT_FLAG_COLUMNS]
    vals = _stack_values(train, cols, []).unionByName(_stack_values(test.select(*cols), cols, []))
    distinct = vals.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value",
                           (F.row_number().over(w) - 1).cast("bigint").alias("idx"))


_TRAIN_COLUMNS = list(APPLICATION_TRAIN_TYPES)

SPARSE_COLUMN_REPORT_SQL = _all_columns_sql(
    "SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, count({c}) = 0 AS all_null,"
    " count({c}) <= 100 AS sparse FROM application_train", _TRAIN_COLUMNS)

MISSING_COUNTS_SQL = ("SELECT * FROM (" + _all_columns_sql(
    "SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS n_null,"
    " (count(*) - count({c})) / count(*) AS share FROM application_train", _TRAIN_COLUMNS)
    + ") WHERE n_null > 0 ORDER BY n_null DESC")

CATEGORY_VOCABULARY_SQL = """
WITH v AS (""" + _all_columns_sql(
    "SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM (SELECT {c} FROM application_train"
    " UNION ALL SELECT {c} FROM application_test) WHERE {c} IS NOT NULL",
    APPLICATION_CATEGORICAL) + """)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS BIGINT) AS idx
FROM v
"""

FACETED_COLUMNS = ["name_education_type", "name_family_status", "name_housing_type", "name_income_type"]


def faceted_category_counts(spark: SparkSession, base_dir: str,
                            columns: list[str] = FACETED_COLUMNS) -> DataFrame:
    """Applications by category and label, side by side for each contract type;
    combinations without applications count 0."""
    t = read_table(spark, base_dir, "application_train").withColumnRenamed("name_contract_type", "facet")
    cells = _stack_values(t, columns, ["facet", "target"]).withColumnRenamed("value", "category")
    return (count_grid(cells, ["column_name", "category"], ["facet", "target"])
            .where(F.col("category").isNotNull()).select("column_name", "facet", "category", "target", "n"))


def _faceted_category_counts_sql() -> str:
    parts = [f"""SELECT '{c}' AS column_name, f.facet, v.category, l.target, count(a.sk_id_curr) AS n
FROM (SELECT DISTINCT name_contract_type AS facet FROM application_train) f
CROSS JOIN (SELECT DISTINCT {c} AS category FROM application_train) v
CROSS JOIN (SELECT DISTINCT target FROM application_train) l
LEFT JOIN application_train a ON a.name_contract_type = f.facet AND a.{c} = v.category AND a.target = l.target
WHERE f.facet IS NOT NULL AND v.category IS NOT NULL AND l.target IS NOT NULL
GROUP BY ALL""" for c in FACETED_COLUMNS]
    return "\nUNION ALL\n".join(parts)


FACETED_CATEGORY_COUNTS_SQL = _faceted_category_counts_sql()
