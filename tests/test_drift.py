"""Drift between two tables, on worked examples and against a direct count."""

import numpy as np
import pytest

from creditlens.plans.drift import column_drift, feature_drift
from creditlens.sources.tables import read_table


def test_worked_example(spark):
    train = spark.createDataFrame([(1.0, "a", None), (2.0, "a", None), (3.0, "b", None), (4.0, None, None)],
                                  "x double, c string, e double")
    test = spark.createDataFrame([(3.0, "a", 1.0), (4.0, "c", 1.0), (5.0, None, 1.0), (6.0, None, 1.0)],
                                 "x double, c string, e double")
    for new in (test, test.unionByName(test)):
        got = {r[0]: tuple(r)[1:] for r in column_drift(train, new).collect()}
        assert got["x"] == pytest.approx((0, 0, 0.5))
        assert got["c"] == pytest.approx((0.25, 0.5, 0.5))
        assert got["e"] == (1.0, 0.0, None)


def test_matches_direct_count(spark, sf001):
    got = {r["column_name"]: r for r in feature_drift(spark, sf001).collect()}
    a, b = [read_table(spark, sf001, f"application_{s}").toPandas() for s in ("train", "test")]
    assert set(got) == set(a.columns) & set(b.columns) - {"sk_id_curr"}
    for c in ("amt_credit", "ext_source_2", "cnt_children"):
        x, y = np.sort(a[c].dropna()), np.sort(b[c].dropna())
        grid = np.concatenate([x, y])
        gaps = np.searchsorted(x, grid, "right") / len(x) - np.searchsorted(y, grid, "right") / len(y)
        assert got[c]["distance"] == pytest.approx(abs(gaps).max())
    for c in ("occupation_type", "code_gender"):
        shares = a[c].value_counts(normalize=True).sub(b[c].value_counts(normalize=True), fill_value=0)
        assert got[c]["distance"] == pytest.approx(shares.abs().sum() / 2)
        assert got[c]["train_null_share"] == pytest.approx(a[c].isna().mean())
