"""Cross-validation, ablation and tuning by their laws."""

import json


from creditlens.plans import validation as V
from tests.helpers import data_dir


def test_ablation(spark, sf001):
    found = V.feature_set_ablation(spark, sf001).collect()
    families = {"base", "building", "bureau", "previous_application", "installments_payments"}
    assert {(r.family, r.action) for r in found} == {(f, a) for f in families for a in ("added", "removed")} and len(found) == 10
    assert all(0 <= r.auc_mean <= 1 and r.auc_std >= 0 for r in found)
    assert len({round(r.auc_mean - r.delta, 9) for r in found}) == 1


def test_tuning(spark, tmp_path):
    base, path = data_dir("sf0.1"), str(tmp_path / "tuning")
    first = V.tune_hyperparameters(spark, base, 20, path).collect()
    assert [r.trial for r in first] == list(range(20)) and max(r.roc_auc for r in first) >= 0.65
    more = {r.trial: r for r in V.tune_hyperparameters(spark, base, 5, path).collect()}
    assert set(more) == set(range(25)) and all(more[r.trial].roc_auc == r.roc_auc for r in first)
    assert [r.roc_auc for r in more.values() if r.best] == [max(r.roc_auc for r in more.values())]
    assert json.loads(more[0].params).keys() == V.RANGES.keys()


def test_cross_validation(spark):
    found = {r.metric: r for r in V.cross_validate(spark, data_dir("sf0.1")).collect()}
    assert found.keys() == {"average_precision", "roc_auc", "f1_macro"} and found["roc_auc"]["mean"] >= 0.65
