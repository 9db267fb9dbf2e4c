"""Balance-table jobs against their SQL statements, on normal and odd data."""

import pytest

from creditlens.plans import balance as B
from creditlens.streaming import delinquency as Dq
from tests.helpers import assert_same_rows

CASES = [
    (B.recent_states, B.RECENT_STATES_SQL),
    (B.balance_features, B.BALANCE_FEATURES_SQL),
    (B.late_months_per_credit, B.LATE_MONTHS_PER_CREDIT_SQL),
    (B.history_span_per_credit, B.HISTORY_SPAN_PER_CREDIT_SQL),
    (B.history_span_frequency, B.HISTORY_SPAN_FREQUENCY_SQL),
    (B.distinct_states_per_credit, B.DISTINCT_STATES_PER_CREDIT_SQL),
    (B.most_varied_credits, B.MOST_VARIED_CREDITS_SQL),
    (B.short_history_balance_rows, B.SHORT_HISTORY_BALANCE_ROWS_SQL),
    (B.penultimate_state_pairs, B.PENULTIMATE_STATE_PAIRS_SQL),
    (B.lag_lead_windows, B.LAG_LEAD_WINDOWS_SQL),
    (B.transition_counts, B.TRANSITION_COUNTS_SQL),
    (B.transition_matrix, B.TRANSITION_MATRIX_SQL),
    (B.transition_edges, B.TRANSITION_EDGES_SQL),
    (B.markov_predict, B.MARKOV_PREDICT_SQL),
    (B.prediction_confusion, B.PREDICTION_CONFUSION_SQL),
    (B.state_sequence_preview, B.STATE_SEQUENCE_PREVIEW_SQL),
    (Dq.delinquency_monitor, Dq.DELINQUENCY_MONITOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_transition_probabilities_sum_to_one(spark, sf001):
    m = B.transition_matrix(spark, sf001).toPandas()
    sums = m.dropna(subset=["probability"]).groupby("state")["probability"].sum()
    assert ((sums - 1).abs() < 1e-9).all()
