"""Screening jobs against SQL statements and worked examples."""

import numpy as np
import pytest

from creditlens.plans import screening as Sc
from tests.helpers import assert_same_rows

CASES = [
    (Sc.clip_iqr, Sc.CLIP_IQR_SQL),
    (Sc.winsorize, Sc.WINSORIZE_SQL),
    (Sc.numeric_summary, Sc.NUMERIC_SUMMARY_SQL),
    (Sc.outlier_bounds, Sc.OUTLIER_BOUNDS_SQL),
    (Sc.numeric_histogram, Sc.NUMERIC_HISTOGRAM_SQL),
    (Sc.group_medians, Sc.GROUP_MEDIANS_SQL),
    (Sc.correlation_matrix, Sc.CORRELATION_MATRIX_SQL),
    (Sc.spearman_correlation, Sc.SPEARMAN_CORRELATION_SQL),
    (Sc.family_correlation, Sc.FAMILY_CORRELATION_SQL),
    (Sc.density_grid, Sc.DENSITY_GRID_SQL),
    (Sc.fisher_vs_rest, Sc.FISHER_VS_REST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base, rel=1e-5, abs_=1e-8)


def test_vif_example():
    # a = 1,2,3 and b = 1,1,2 give 28 for both
    x = np.array([[1, 1], [2, 1], [3, 2]], dtype=float)
    assert np.allclose(Sc.vif_from_gram(x.T @ x), [28, 28])


def test_rank_tests_examples(spark):
    from creditlens.operators import stats as S
    # Positives 1,2,2,5 and negatives 2,3,6,7.
    rows = [("f", 1, v) for v in (1.0, 2.0, 2.0, 5.0)] + [("f", 0, v) for v in (2.0, 3.0, 6.0, 7.0)]
    df = spark.createDataFrame(rows, "column_name string, target int, value double")
    mw = S.mann_whitney_table(df).first()
    assert mw["u"] == pytest.approx(3.0) and mw["p"] == pytest.approx(0.183150, abs=1e-6)
    z = S.ranksum_z_table(df, ["column_name"]).first()
    assert z["z"] == pytest.approx(-1.443376, abs=1e-6)
    assert z["p_raw"] == pytest.approx(0.148915, abs=1e-6)
    groups = df.withColumn("g", df.target.cast("string"))
    k = S.kruskal_table(groups, "column_name", "g").first()
    assert k["h"] == pytest.approx(2.1875) and k["p_raw"] == pytest.approx(0.139135, abs=1e-6)


def test_variance_inflation_runs(spark, sf001):
    out = Sc.variance_inflation(spark, sf001).toPandas()
    assert len(out) == 7 and (out["vif"] >= 1).all()


def test_rank_based_jobs_run(spark, sf001):
    assert Sc.mann_whitney(spark, sf001).count() == 7
    k = Sc.kruskal_wallis(spark, sf001).toPandas()
    assert len(k) == 7 and (k["p_adj"] <= 1).all()
    assert Sc.ranksum_within_segment(spark, sf001).count() > 0
    assert Sc.scaled_box_summary(spark, sf001).count() > 0


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_ranks_of_every_application_are_not_broadcast(spark, sf001):
    """Ranks have a row per application and pair of columns, whatever the file size suggests."""
    joins = [line for line in _plan(Sc.spearman_correlation(spark, sf001)).splitlines() if "(x#" in line or "(y#" in line]
    assert any("SortMergeJoin" in line for line in joins) and not any("BroadcastHashJoin" in line for line in joins)


def test_box_summary_broadcasts_quartiles_only(spark, sf001):
    """Joins keep the values in place and send the small table of each group's results."""
    plan = _plan(Sc.scaled_box_summary(spark, sf001))
    assert "BuildRight" in plan and "BuildLeft" not in plan
