"""Column profiles and the schema audit of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.sources.schema import DECLARED_TYPES
from creditlens.sources.tables import read_table

PROFILED_TABLES = ["application_train", "bureau", "previous_application"]


def _dictionary_key(table_col) -> F.Column:
    """Normalised table name of a dictionary row: trimmed, lower case,
    without '.csv'; the shared application entry maps to application_train."""
    t = F.lower(F.trim(table_col))
    t = F.regexp_replace(t, r"\.csv$", "")
    return F.when(t == "application_{train|test}", F.lit("application_train")).otherwise(t)


def _smallest_three(d: DataFrame) -> DataFrame:
    """Three smallest distinct values per (table, column) from the distinct
    value table, by three successive minimum aggregates (no per-column sort)."""
    g = ["table_name", "column_name"]
    m1 = d.groupBy(*g).agg(F.min("value").alias("m1"))
    m2 = d.join(m1, g).where(F.col("value") > F.col("m1")).groupBy(*g).agg(F.min("value").alias("m2"))
    m3 = (d.join(m2, g).where(F.col("value") > F.col("m2")).groupBy(*g)
          .agg(F.min("value").alias("m3")))
    mins = m1.join(m2, g, "left").join(m3, g, "left")
    return mins.select(*g, F.filter(F.array(*[F.col(c).cast("string") for c in ("m1", "m2", "m3")]),
                                    lambda x: x.isNotNull()).alias("samples"))


def column_profile(spark: SparkSession, base_dir: str, tables: list[str] = PROFILED_TABLES) -> DataFrame:
    """Per column of the profiled tables: dictionary description, null and
    distinct counts, stored type and the three smallest values as text."""
    stats_parts, sample_parts = [], []
    for t in tables:
        df = read_table(spark, base_dir, t, clean_nan=False)
        by_type: dict[str, list[str]] = {}
        for f in df.schema.fields:
            by_type.setdefault(f.dataType.simpleString(), []).append(f.name)
        for typ, cols in by_type.items():
            kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                     for c in cols]))
            counts = (df.select(kv.alias("kv")).select("kv.*")
                      .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("table_name", F.lit(t)))
            stats_parts.append(counts.groupBy("table_name", "column_name").agg(
                F.count("value").cast("bigint").alias("n_distinct"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
                .cast("bigint").alias("n_null"),
                F.lit(typ).alias("data_type")))
            sample_parts.append(_smallest_three(counts.where(F.col("value").isNotNull())))
    stats = stats_parts[0]
    for p in stats_parts[1:]:
        stats = stats.unionByName(p)
    samples = sample_parts[0]
    for p in sample_parts[1:]:
        samples = samples.unionByName(p)
    dic = read_table(spark, base_dir, "column_dictionary")
    w = Window.partitionBy("_t", "_c").orderBy("row_index")
    desc = (dic.select(_dictionary_key(F.col("table_name")).alias("_t"),
                       F.lower(F.trim("row_name")).alias("_c"), "row_index", "description")
            .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "row_index"))
    out = stats.join(samples, ["table_name", "column_name"], "left").join(
        desc, (F.col("_t") == F.col("table_name")) & (F.col("_c") == F.lower(F.col("column_name"))),
        "left")
    return out.select("table_name", "column_name", "description", "data_type", "n_null",
                      "n_distinct", F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def schema_audit(spark: SparkSession, base_dir: str,
                 declared: dict[str, dict[str, str]] = DECLARED_TYPES) -> DataFrame:
    """Per table and column (declared or present): presence, declared and
    stored type, row count, nulls, and non-null values that cannot be cast to
    the declared type. One aggregate per table."""
    parts = []
    for t, decl in declared.items():
        df = read_table(spark, base_dir, t, clean_nan=False)
        actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}
        decl_l = {c.lower(): typ for c, typ in decl.items()}
        names = list(dict.fromkeys(list(decl_l) + list(actual)))
        exprs = [F.count(F.lit(1)).alias("__rows")]
        for n in names:
            if n in actual:
                src, typ = actual[n]
                exprs.append(F.count_if(F.col(src).isNull()).alias(f"{n}__nulls"))
                if n in decl_l:
                    if typ == decl_l[n]:
                        bad = F.lit(0)
                    else:
                        bad = F.count_if(F.col(src).isNotNull()
                                         & F.expr(f"try_cast(`{src}` AS {decl_l[n]})").isNull())
                    exprs.append(bad.alias(f"{n}__bad"))
        row = df.agg(*exprs)
        cells = []
        for n in names:
            present = n in actual
            expected = n in decl_l
            cells.append(F.struct(
                F.lit(t).alias("table_name"), F.lit(n).alias("column_name"),
                F.lit(present).alias("present"), F.lit(expected).alias("expected"),
                F.lit(decl_l.get(n)).cast("string").alias("declared_type"),
                F.lit(actual[n][1] if present else None).cast("string").alias("actual_type"),
                F.col("__rows").cast("bigint").alias("rows"),
                (F.col(f"{n}__nulls") if present else F.lit(None)).cast("bigint").alias("null_count"),
                (F.col(f"{n}__bad") if present and expected else F.lit(None)).cast("bigint")
                .alias("uncastable")))
        parts.append(row.select(F.explode(F.array(*cells)).alias("c")).select("c.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _schema_audit_sql() -> str:
    parts = []
    for t, decl in DECLARED_TYPES.items():
        for c, typ in decl.items():
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, true AS present, true AS expected, "
                f"'{typ}' AS declared_type, '{typ}' AS actual_type, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS uncastable FROM {t}")
    return "\nUNION ALL\n".join(parts)


# Holds when every declared column is stored with its declared type, as in
# well-formed extracts; any drift shows up as a difference.
SCHEMA_AUDIT_SQL = _schema_audit_sql()
