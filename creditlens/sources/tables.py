"""Reading the credit tables and writing results.

Tables are Parquet files named ``<table>.parquet`` under one folder. NaN in a
floating-point column means "missing" in the source systems, so it becomes
SQL NULL on load; every later aggregate then ignores it like any null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from creditlens.sources.schema import CREDIT_TABLES


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, in one projection
    (built as SQL text so a wide table costs one call, not one per column)."""
    exprs = []
    for field in df.schema.fields:
        q = f"`{field.name}`"
        if isinstance(field.dataType, (DoubleType, FloatType)):
            t = field.dataType.simpleString()
            exprs.append(f"nanvl({q}, CAST(NULL AS {t})) AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, base_dir: str, name: str, clean_nan: bool = True) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``; NaN becomes NULL."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return nan_to_null(df) if clean_nan else df


def read_tables(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    """A catalog of lazily read tables, keyed by table name."""
    return {n: read_table(spark, base_dir, n) for n in (names or CREDIT_TABLES)}


# Windows-1252 is Latin-1 with printable characters in place of the controls 0x80 to 0x9F.
LATIN1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
WINDOWS_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")


def csv_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Paths of a folder's CSV files by table name, on any storage Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    paths = [f.getPath() for f in files]
    return {p.getName()[:-4]: p.toString() for p in paths if p.getName().lower().endswith(".csv")}


def read_csv_catalog(spark: SparkSession, data_dir: str, tables=None,
                     schemas: dict[str, StructType | str] | None = None) -> dict[str, DataFrame]:
    """Load all, or the named, Windows-1252 CSV files of a folder as DataFrames.

    Names may be given with or without ``.csv``; raises when no file matches.
    Quoted text may hold line breaks, commas, doubled quotation marks and outer
    white space; empty text becomes null."""
    present = csv_tables(spark, data_dir)
    wanted = sorted(present) if tables is None else [t[:-4] if t.lower().endswith(".csv") else t for t in tables]
    chosen = [t for t in wanted if t in present]
    if not chosen:
        raise FileNotFoundError(f"no CSV file of {wanted} in {data_dir}")
    out = {}
    for t in chosen:
        reader = spark.read.options(header=True, encoding="ISO-8859-1", multiLine=True, escape='"')
        reader = reader.schema(schemas[t]) if schemas and t in schemas else reader.option("inferSchema", True)
        df = nan_to_null(reader.csv(present[t]))
        out[t] = df.select(*[
            F.nullif(F.translate(c, LATIN1_CONTROLS, WINDOWS_CHARACTERS), F.lit("")).alias(c) if kind == "string"
            else F.col(c) for c, kind in df.dtypes])
    return out


def stream_source(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str]:
    """Folder and file filter for a stream over ``<table>.parquet``, be it one file or a
    folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path.toString(), "*.parquet") if files.getFileStatus(path).isDirectory() else (base_dir, path.getName())


def write_feature_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save an intermediate feature table as Parquet."""
    df.write.mode(mode).parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Reload a feature table saved by :func:`write_feature_table`."""
    return spark.read.parquet(path)


def score_file_name(name: str, when: _dt.datetime | None = None) -> str:
    """``sub_<date>_<time to the microsecond>_<name>.csv``, the name of a score file."""
    when = when or _dt.datetime.now()
    return f"sub_{when.strftime('%Y-%m-%d_%H-%M-%S-%f')}_{name}.csv"


def write_scores_csv(scores: DataFrame, folder: str, name: str,
                     id_col: str = "sk_id_curr", score_col: str = "probability") -> str:
    """Write id and score as a CSV folder with a header; returns its path."""
    path = f"{folder.rstrip('/')}/{score_file_name(name)}"
    scores.select(id_col, score_col).write.option("header", True).csv(path)
    return path
