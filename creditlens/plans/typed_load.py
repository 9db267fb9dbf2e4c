"""Loading every credit table by the declared role of its columns.

A column's role travels with the table, in the metadata of its schema, so that roll-ups
and model preparation can read it from there: ``id`` (text), ``flag`` (0 or 1),
``category`` (text) or ``number``."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import clean
from creditlens.sources.schema import CREDIT_TABLES, DECLARED_TYPES
from creditlens.sources.tables import read_table

ROLE = "role"
YES = ("Y", "Yes", "True")
LOAN_FLAGS = ("target", "flag_last_appl_per_contract", "nflag_last_appl_in_day")


def column_role(table: str, column: str, is_text: bool) -> str:
    """The role that a column's table, name and type give it."""
    if column.startswith("sk_id_"):
        return "id"
    if column in LOAN_FLAGS or (table.startswith("application") and (column.startswith("flag_") or "_not_" in column)):
        return "flag"
    return "category" if is_text else "number"


def column_roles(df: DataFrame) -> dict[str, str]:
    """Roles by column of a table loaded by `load_typed`."""
    return {f.name: f.metadata[ROLE] for f in df.schema.fields if ROLE in f.metadata}


def load_typed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One table with lower-case names, types by role and the role in each column's metadata.

    Fails on an unknown table name; warns of declared columns that are missing and of
    others that are there. A text flag is 1 if it is exactly ``Y``, ``Yes`` or ``True``;
    null flags are 0. NaN, and the stand-in for no employment, become null."""
    if table not in DECLARED_TYPES:
        raise ValueError(f"unknown table {table!r}; known: {CREDIT_TABLES}")
    df = read_table(spark, base_dir, table)
    df = df.toDF(*[c.lower() for c in df.columns])
    missing, unexpected = (sorted(a - b) for a, b in ((set(DECLARED_TYPES[table]), set(df.columns)), (set(df.columns), set(DECLARED_TYPES[table]))))
    if missing or unexpected:
        warnings.warn(f"{table}: missing columns {missing}, unexpected columns {unexpected}", stacklevel=2)
    out = []
    for c, kind in df.dtypes:
        role = column_role(table, c, kind == "string")
        value = F.col(c)
        if role == "id":
            value = value.cast("string")
        elif role == "flag":
            value = F.coalesce(F.when(value.isin(*YES), 1).otherwise(0) if kind == "string" else value.cast("int"), F.lit(0))
        elif c == "days_employed":
            value = clean.sentinel_to_null(c)
        out.append(value.alias(c, metadata={ROLE: role}))
    return df.select(*out)


def typed_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every column of the eight tables holds after loading: its role, the number of
    values (``filled``) and, for flags and numbers, their sum (``total``)."""
    def held(table: str) -> DataFrame:
        df = load_typed(spark, base_dir, table)
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(role).alias("role"), F.count(c).alias("filled"),
                         (F.sum(F.col(c).cast("double")) if role in ("flag", "number") else F.lit(None).cast("double")).alias("total"))
                for c, role in column_roles(df).items()]
        return df.agg(F.array(*rows).alias("r")).select(F.inline("r"))

    return reduce(DataFrame.unionByName, map(held, CREDIT_TABLES))
