"""Rank tests and summaries at their edges: balanced ranks, one value, no value."""

import pytest
from pyspark.sql import functions as F

from creditlens.operators.models import fit, logistic_regression, random_forest
from creditlens.operators.prepare import FeatureSpec
from creditlens.operators.stats import kruskal_table, mann_whitney_table


@pytest.fixture(scope="module")
def values(spark):
    rows = [("balanced", float(v), t) for v, t in ((1, 1), (4, 1), (2, 0), (3, 0))]
    rows += [("same", 5.0, t) for t in (0, 1, 1)] + [("single", 5.0, 1)]
    return spark.createDataFrame(rows, "column_name string, value double, target long")


def test_mann_whitney_edges(values):
    found = {r.column_name: r for r in mann_whitney_table(values).collect()}
    assert found["balanced"].u == 2 and found["balanced"].p == pytest.approx(1)
    assert found["same"].p == 1 and found["single"].p == 1


def test_kruskal_edges(values):
    found = {r.column_name: r for r in kruskal_table(values, "column_name", "target").collect()}
    assert found["balanced"].h == pytest.approx(0) and found["balanced"].p_raw == pytest.approx(1)
    assert all(found[c].h is None and found[c].p_raw == 1 for c in ("same", "single"))


def test_unknown_categories_and_many_values(spark):
    # Invented categories: far more than the usual number of bins.
    train = spark.range(900).select(F.concat(F.lit("v"), F.col("id") % 300).alias("c"),
                                    (F.col("id") % 2).alias("target"), F.col("id").cast("double").alias("x"))
    spec = FeatureSpec(["x"], ["c"])
    assert fit(random_forest(spec, num_trees=2), train).transform(train).count() == 900
    odd = spark.createDataFrame([("new", 0, 1.0), (None, 0, 1.0)], "c string, target int, x double")
    for row in fit(logistic_regression(spec, n_rows=900), train).transform(odd).collect():
        assert row.features.toArray()[1:].sum() == 0
