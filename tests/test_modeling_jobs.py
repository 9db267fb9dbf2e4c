"""Metric, split and preparation jobs against SQL; classifiers by their laws."""

import pytest

from creditlens.plans import modeling as Md
from tests.helpers import assert_same_rows

CASES = [
    (Md.roc_curve_auc, Md.ROC_CURVE_AUC_SQL),
    (Md.average_precision, Md.AVERAGE_PRECISION_SQL),
    (Md.classification_metrics, Md.CLASSIFICATION_METRICS_SQL),
    (Md.stratified_folds, Md.STRATIFIED_FOLDS_SQL),
    (Md.stratified_holdout, Md.STRATIFIED_HOLDOUT_SQL),
    (Md.impute, Md.IMPUTE_SQL),
    (Md.standard_scale, Md.STANDARD_SCALE_SQL),
    (Md.one_hot_encode, Md.ONE_HOT_ENCODE_SQL),
    (Md.knn_classify, Md.KNN_CLASSIFY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base, rel=1e-6, abs_=1e-9)
