"""Shapley values against full enumeration, reasons and importances by their laws."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from creditlens.operators import models as Mo
from creditlens.operators.explain import _permuted, permutation_importance, shapley_values, tree_nodes
from creditlens.operators.prepare import FeatureSpec
from creditlens.plans import validation as V


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    train, spec = V.labelled(spark, sf001)
    some = FeatureSpec(["ext_source_2", "ext_source_3", "days_birth", "amt_credit"], ["name_income_type", "code_gender"])
    return train, some, Mo.fit(Mo.boosted_trees(some, max_iter=8, max_depth=4, min_instances=5, feature_fraction="all"), train)


def expected(node: dict, row: np.ndarray, known: tuple) -> float:
    """A tree's value when only some features are known."""
    if "value" in node:
        return node["value"]
    if node["feature"] in known:
        x, test = row[node["feature"]], node["test"]
        return expected(node["left" if (x in test if isinstance(test, frozenset) else x <= test) else "right"], row, known)
    return sum(node[s]["rows"] / node["rows"] * expected(node[s], row, known) for s in ("left", "right"))


def test_shapley_values(fitted):
    train, spec, model = fitted
    found, base = shapley_values(model, train, "sk_id_curr")
    scored = {r.sk_id_curr: r for r in model.transform(train).select("sk_id_curr", "features", "rawPrediction").collect()}
    gbt = model.stages[-1]
    trees = [(w, tree_nodes(t._java_obj.rootNode())) for t, w in zip(gbt.trees, gbt.treeWeights)]
    rows = found.collect()
    assert len(rows) == len(scored)
    for r in rows:
        assert r.score == pytest.approx(scored[r.sk_id_curr].rawPrediction[1]) == pytest.approx(base + sum(r.parts))
    for r in rows[:12]:
        x = scored[r.sk_id_curr].features.toArray()
        worth = {s: sum(w * expected(t, x, s) for w, t in trees) for n in range(7) for s in combinations(range(6), n)}
        assert worth[()] == pytest.approx(base)
        for j in range(6):
            parts = [(s, tuple(sorted((*s, j)))) for s in worth if j not in s]
            phi = sum(factorial(len(s)) * factorial(5 - len(s)) / 720 * (worth[t] - worth[s]) for s, t in parts)
            assert r.parts[j] == pytest.approx(phi, abs=1e-9)


def test_decision_reasons(spark, sf001):
    found = V.decision_reasons(spark, sf001).toPandas().sort_values(["sk_id_curr", "rank"])
    assert (found.groupby("sk_id_curr")["rank"].apply(list).map(tuple) == (1, 2, 3)).all()
    assert found.base.nunique() == 1
    one = found.groupby("sk_id_curr").agg({"contribution": ["sum", lambda c: c.is_monotonic_decreasing], "score": "first", "rest": "first"})
    assert np.allclose(one.iloc[:, 0] + one.iloc[:, 3] + found.base.iloc[0], one.iloc[:, 2]) and one.iloc[:, 1].all()


def test_permutation_importance(fitted):
    train, spec, model = fitted
    found = permutation_importance(model, train, spec, "sk_id_curr", "target", 3).toPandas().set_index("feature")
    assert set(found.index) == set(spec.columns()) and sorted(found["rank"]) == list(range(1, 7))
    assert found["mean"].max() > 0.02 and found["std"].min() >= 0


def test_permutation_importance_scores_all_features_together(spark, sf001, fitted):
    """Five more features need no more jobs."""
    train, spec, model = fitted
    one = FeatureSpec(["ext_source_2"])
    small = Mo.fit(Mo.boosted_trees(one, max_iter=2, feature_fraction="all"), train)
    jobs = []
    for name, fit, some in (("one", small, one), ("six", model, spec)):
        spark.sparkContext.setJobGroup(f"importance-{name}", name)
        permutation_importance(fit, train, some, "sk_id_curr", "target", 2).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"importance-{name}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[0] and jobs[1] <= jobs[0] + 5


def test_each_feature_is_dealt_out_anew(spark):
    rows = spark.range(500).selectExpr("id AS _id", "array(id * 1.0D, id % 7 * 1.0D, -1.0D) AS x")
    found = _permuted(rows, {0: "a", 1: "b"}, 2, 42, 8).toPandas()
    for (place, repeat), part in found.groupby(["place", "repeat"]):
        own = part._id if place == 0 else part._id % 7
        assert sorted(part._id) == list(range(500)) and sorted(part.value) == sorted(own) and (part.value != own).mean() > 0.7
    assert len(found) == 2000
