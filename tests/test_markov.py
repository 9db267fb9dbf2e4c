"""The next-state predictor as a pipeline stage, and the outlook built on it."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from creditlens.operators import sequence as seq
from creditlens.operators.markov import Markov
from creditlens.plans.balance import markov_predict, transition_matrix
from creditlens.plans.outlook import credit_outlook
from creditlens.session import scratch_path
from creditlens.sources.tables import read_table


@pytest.fixture(scope="module")
def states(spark, sf001):
    return seq.one_state_per_month(read_table(spark, sf001, "bureau_balance"))


def test_saved_pipeline_predicts_the_same(spark, sf001, states):
    fitted = Pipeline(stages=[Markov()]).fit(seq.with_next_state(states))
    path = scratch_path(spark, "markov-pipeline")
    fitted.write().save(path)
    wanted = markov_predict(spark, sf001)
    for model in (fitted, PipelineModel.load(path)):
        found = model.transform(wanted.withColumnsRenamed({"current_state": "state", "predicted_state": "wanted"})).collect()
        assert found and all(r.predicted_state == r.wanted for r in found)
        assert all(r.probability == pytest.approx(r.distribution[r.wanted]) for r in found if r.wanted)


def test_unknown_states(spark):
    rows = spark.createDataFrame([("0", "1"), ("0", "C"), ("0", "?"), (None, "0"), ("5", None)], "state string, next_state string")
    found = {r.state: r for r in Markov().fit(rows).transform(rows).collect()}
    assert found["0"].predicted_state == "1" and found["0"].distribution["C"] == 0.5
    assert found[None].predicted_state is None and found["5"].distribution is None
    assert all(r.predicted_state is None for r in Markov().fit(rows.limit(0)).transform(rows).collect())


def test_outlook_follows_the_matrix(spark, sf001, states):
    matrix = transition_matrix(spark, sf001).toPandas().pivot(index="state", columns="next_state", values="probability")
    stays = matrix.isna().all(axis=1)
    once = np.where(stays.to_numpy()[:, None], np.eye(len(matrix)), matrix.fillna(0).to_numpy())
    late = [matrix.columns.get_loc(s) for s in seq.LATE_STATES]
    found = credit_outlook(spark, sf001).toPandas()
    assert len(found) == states.select(seq.CREDIT).distinct().count()
    for n in (1, 3, 6, 12):
        wanted = dict(zip(matrix.index, np.linalg.matrix_power(once, n)[:, late].sum(axis=1)))
        for state, p in found[["state", f"late_after_{n}"]].drop_duplicates().itertuples(index=False):
            assert np.isnan(p) if stays[state] else p == pytest.approx(wanted[state])
