"""Typed loading, two-dimensional densities and model inputs, each computed a second time."""

import numpy as np
import pytest

from creditlens.plans import modeling as Md
from creditlens.plans.density import density_surface
from creditlens.plans.typed_load import column_roles, load_typed, typed_table_load
from creditlens.sources.schema import CREDIT_TABLES
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_table(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {(r.table_name, r.column_name): r for r in typed_table_load(spark, base).collect()}
    con = duck(base)
    assert {t for t, _ in found} == set(CREDIT_TABLES)
    for (table, column), r in found.items():
        text = con.execute(f"SELECT typeof({column}) FROM {table} LIMIT 1").fetchone()[0] == "VARCHAR"
        value = column
        if r.role == "flag":
            value = f"CASE WHEN {column} IN ('Y', 'Yes', 'True') THEN 1 ELSE 0 END" if text else f"coalesce({column}, 0)"
        elif r.role == "number":
            value = f"CASE WHEN NOT isnan({column}::DOUBLE) AND ('{column}' <> 'days_employed' OR {column} <> 365243) THEN {column} END"
        total = f"sum({value})" if r.role in ("flag", "number") else "NULL"
        filled, total = con.execute(f"SELECT count({value}), {total} FROM {table}").fetchone()
        assert r.filled == filled and (r.total == total if total is None else r.total == pytest.approx(total)), column


def test_roles_travel(spark, sf001):
    loaded = load_typed(spark, sf001, "application_train").select("sk_id_curr", "target", "reg_city_not_live_city", "code_gender", "amt_credit")
    assert list(column_roles(loaded).values()) == ["id", "flag", "flag", "category", "number"]
    with pytest.raises(ValueError, match="unknown table"):
        load_typed(spark, sf001, "loans")


def test_density_surface(spark, sf001):
    found = density_surface(spark, sf001).toPandas()
    assert len(found) == 3 * 2 * 2500
    for (a, b, target), part in found.groupby(["x_column", "y_column", "target"]):
        rows = duck(sf001).execute(f"SELECT {a}, {b} FROM application_train WHERE target = {target} AND {a} IS NOT NULL AND {b} IS NOT NULL").df().to_numpy()
        spread = np.cov(rows.T) * len(rows) ** (-1 / 3)
        away = part[["x", "y"]].to_numpy()[:, None] - rows
        direct = np.exp(-0.5 * np.einsum("gri,ij,grj->gr", away, np.linalg.inv(spread), away)).mean(axis=1) / (2 * np.pi * np.sqrt(np.linalg.det(spread)))
        assert np.abs(part.density - direct).max() < 0.01 * direct.max()


def test_model_inputs(spark, sf001):
    found = np.array([r.features for r in Md.model_input_preparation(spark, sf001).join(
        spark.read.parquet(f"{sf001}/application_train.parquet").select("sk_id_curr"), "sk_id_curr").collect()])
    train = Md.application_frame(spark, sf001, "application_train")
    spec = Md.drop_empty(Md.application_spec(train.columns), train)
    numbers, shown = found[:, :len(spec.numeric)], found[:, len(spec.numeric):]
    assert np.allclose(numbers.mean(axis=0), 0, atol=1e-9) and all(s < 1e-9 or abs(s - 1) < 1e-9 for s in numbers.std(axis=0))
    assert (shown.sum(axis=1) == len(spec.categorical)).all()  # nulls take the most frequent category
