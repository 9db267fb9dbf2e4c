"""Jobs over the monthly status of external credits (``bureau_balance``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import sequence as seq
from creditlens.session import materialize
from creditlens.sources.tables import read_table


def _balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bureau_balance").select(seq.CREDIT, seq.MONTH, seq.STATUS)


_DEDUP_SQL = """s AS (SELECT sk_id_bureau, months_balance, max(status) AS status
           FROM bureau_balance GROUP BY sk_id_bureau, months_balance)"""


def recent_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credit with a month-0 row, the four states on the rows just before it."""
    states = seq.one_state_per_month(_balance(spark, base_dir))
    return seq.states_before_anchor(states, 4).select(seq.CREDIT, "f_0", "f_1", "f_2", "f_3")


RECENT_STATES_SQL = f"""
WITH {_DEDUP_SQL},
w AS (SELECT sk_id_bureau, months_balance,
        lag(status, 1) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS f_0,
        lag(status, 2) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS f_1,
        lag(status, 3) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS f_2,
        lag(status, 4) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS f_3
      FROM s)
SELECT sk_id_bureau, f_0, f_1, f_2, f_3 FROM w WHERE months_balance = 0
"""


def balance_feature_table(balance: DataFrame, late_states=seq.LATE_STATES,
                          min_month_exclusive: int = -4) -> DataFrame:
    """Per credit: the two states before the month-0 row (``bur_bal_f_0``,
    ``bur_bal_f_1``) and the recent late-month count (``bur_bal_bad_payments``,
    null when zero). Credits with neither a month-0 row nor a late month are
    absent. One dedup aggregate, one window and one aggregate on the same key:
    the last two share the window's partitioning, so there is no extra shuffle."""
    states = seq.one_state_per_month(balance)
    w = Window.partitionBy(seq.CREDIT).orderBy(seq.MONTH)
    at0 = F.col(seq.MONTH) == 0
    late = F.col(seq.STATUS).isin(late_states) & (F.col(seq.MONTH) > min_month_exclusive)
    per_row = states.select(seq.CREDIT, seq.MONTH, seq.STATUS,
                            F.lag(seq.STATUS, 1).over(w).alias("_l1"),
                            F.lag(seq.STATUS, 2).over(w).alias("_l2"))
    agg = per_row.groupBy(seq.CREDIT).agg(
        F.max(at0).alias("_has0"),
        F.max(F.when(at0, F.col("_l1"))).alias("bur_bal_f_0"),
        F.max(F.when(at0, F.col("_l2"))).alias("bur_bal_f_1"),
        F.count_if(late).cast("bigint").alias("_bad"),
    )
    return agg.where(F.col("_has0") | (F.col("_bad") > 0)).select(
        seq.CREDIT, "bur_bal_f_0", "bur_bal_f_1",
        F.when(F.col("_bad") > 0, F.col("_bad")).alias("bur_bal_bad_payments"))


def balance_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-credit balance features, written to the shared checkpoint folder
    for the bureau job and returned from there."""
    return materialize(balance_feature_table(_balance(spark, base_dir)), spark,
                       "balance_features")


BALANCE_FEATURES_SQL = f"""
WITH {_DEDUP_SQL},
w AS (SELECT sk_id_bureau, months_balance,
        lag(status, 1) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS f0,
        lag(status, 2) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS f1
      FROM s),
r AS (SELECT sk_id_bureau, f0, f1 FROM w WHERE months_balance = 0),
b AS (SELECT sk_id_bureau,
             count(*) FILTER (WHERE months_balance > -4 AND status IN ('2','3','4','5')) AS c
      FROM s GROUP BY sk_id_bureau HAVING c > 0)
SELECT coalesce(r.sk_id_bureau, b.sk_id_bureau) AS sk_id_bureau,
       r.f0 AS bur_bal_f_0, r.f1 AS bur_bal_f_1, CAST(b.c AS BIGINT) AS bur_bal_bad_payments
FROM r FULL OUTER JOIN b ON r.sk_id_bureau = b.sk_id_bureau
"""


def late_months_per_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credit, rows in states 2-5 with month above -13, zero-filled;
    exact repeats removed first."""
    rows = seq.distinct_rows(_balance(spark, base_dir))
    return seq.late_month_counts(rows, seq.LATE_STATES, -13, zero_fill=True)


LATE_MONTHS_PER_CREDIT_SQL = """
WITH d AS (SELECT DISTINCT sk_id_bureau, months_balance, status FROM bureau_balance)
SELECT sk_id_bureau,
       CAST(count(*) FILTER (WHERE months_balance > -13 AND status IN ('2','3','4','5')) AS BIGINT)
         AS late_months
FROM d GROUP BY sk_id_bureau
"""


def history_span_table(balance: DataFrame) -> DataFrame:
    return balance.groupBy(seq.CREDIT).agg(
        F.min(seq.MONTH).alias("first_month"), F.max(seq.MONTH).alias("last_month"),
        F.count_distinct(seq.MONTH).cast("bigint").alias("n_months"))


def history_span_per_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last month and the number of distinct months per credit."""
    return history_span_table(_balance(spark, base_dir))


HISTORY_SPAN_PER_CREDIT_SQL = """
SELECT sk_id_bureau, min(months_balance) AS first_month, max(months_balance) AS last_month,
       CAST(count(DISTINCT months_balance) AS BIGINT) AS n_months
FROM bureau_balance GROUP BY sk_id_bureau
"""


def history_span_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many credits start, and how many end, at each month offset."""
    spans = _balance(spark, base_dir).groupBy(seq.CREDIT).agg(
        F.min(seq.MONTH).alias("first"), F.max(seq.MONTH).alias("last"))
    kinds = F.explode(F.array(
        F.struct(F.lit("first").alias("kind"), F.col("first").alias("month")),
        F.struct(F.lit("last").alias("kind"), F.col("last").alias("month"))))
    return (spans.select(kinds.alias("k")).select("k.kind", "k.month")
            .groupBy("kind", "month").agg(F.count(F.lit(1)).alias("n_credits")))


HISTORY_SPAN_FREQUENCY_SQL = """
WITH s AS (SELECT sk_id_bureau, min(months_balance) AS f, max(months_balance) AS l
           FROM bureau_balance GROUP BY sk_id_bureau)
SELECT 'first' AS kind, f AS month, CAST(count(*) AS BIGINT) AS n_credits FROM s GROUP BY f
UNION ALL
SELECT 'last' AS kind, l AS month, CAST(count(*) AS BIGINT) AS n_credits FROM s GROUP BY l
"""


def distinct_state_counts(balance: DataFrame) -> DataFrame:
    return balance.groupBy(seq.CREDIT).agg(
        F.count_distinct(seq.STATUS).cast("bigint").alias("n_states"))


def distinct_states_per_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct states each credit went through."""
    return distinct_state_counts(_balance(spark, base_dir))


DISTINCT_STATES_PER_CREDIT_SQL = """
SELECT sk_id_bureau, CAST(count(DISTINCT status) AS BIGINT) AS n_states
FROM bureau_balance GROUP BY sk_id_bureau
"""


def most_varied_credits(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` credits with the most distinct states, ties to smaller id.
    The limit is the report itself; Spark takes a top-k per partition and
    merges them, so no full sort happens."""
    top = (distinct_state_counts(_balance(spark, base_dir))
           .orderBy(F.desc("n_states"), F.asc(seq.CREDIT)).limit(k))
    w = Window.orderBy(F.desc("n_states"), F.asc(seq.CREDIT))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), seq.CREDIT, "n_states")


MOST_VARIED_CREDITS_SQL = """
WITH c AS (SELECT sk_id_bureau, count(DISTINCT status) AS n FROM bureau_balance GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, sk_id_bureau) AS BIGINT) AS rank,
       sk_id_bureau, CAST(n AS BIGINT) AS n_states
FROM c ORDER BY n DESC, sk_id_bureau LIMIT 10
"""


def short_history_balance_rows(spark: SparkSession, base_dir: str,
                               max_months_exclusive: int = 20) -> DataFrame:
    """Every balance row (repeats included) of credits whose history covers
    fewer than ``max_months_exclusive`` distinct months."""
    balance = _balance(spark, base_dir)
    short = (balance.groupBy(seq.CREDIT)
             .agg(F.count_distinct(seq.MONTH).alias("_m"))
             .where(F.col("_m") < max_months_exclusive).select(seq.CREDIT))
    return balance.join(short, seq.CREDIT, "left_semi")


SHORT_HISTORY_BALANCE_ROWS_SQL = """
SELECT b.sk_id_bureau, b.months_balance, b.status FROM bureau_balance b
WHERE b.sk_id_bureau IN (SELECT sk_id_bureau FROM bureau_balance GROUP BY 1
                         HAVING count(DISTINCT months_balance) < 20)
"""


def penultimate_state_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credit, the states at months -1 and 0 side by side (largest state
    text per month); credits lacking either month are absent. One aggregate
    on the credit id does the dedup and the pivot together."""
    m = F.col(seq.MONTH)
    out = _balance(spark, base_dir).where(m.isin(-1, 0)).groupBy(seq.CREDIT).agg(
        F.max(F.when(m == -1, F.col(seq.STATUS))).alias("penul"),
        F.max(F.when(m == 0, F.col(seq.STATUS))).alias("state"))
    return out.where(F.col("penul").isNotNull() & F.col("state").isNotNull())


PENULTIMATE_STATE_PAIRS_SQL = """
SELECT sk_id_bureau, max(status) FILTER (WHERE months_balance = -1) AS penul,
       max(status) FILTER (WHERE months_balance = 0) AS state
FROM bureau_balance GROUP BY sk_id_bureau
HAVING penul IS NOT NULL AND state IS NOT NULL
"""


def lag_lead_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten lagged and three future states per credit-month, months <= -3."""
    states = seq.one_state_per_month(_balance(spark, base_dir))
    return seq.lag_lead(states, lookback=10, forecast=3, max_month=-3)


def _lag_lead_sql() -> str:
    w = "OVER (PARTITION BY sk_id_bureau ORDER BY months_balance)"
    lags = ",\n        ".join(f"lag(status, {k + 1}) {w} AS f_{k}" for k in range(10))
    leads = ",\n        ".join(f"lead(status, {i}) {w} AS t_{i}" for i in range(3))
    return f"""
WITH {_DEDUP_SQL},
k AS (SELECT * FROM s WHERE months_balance <= -3),
w AS (SELECT sk_id_bureau, months_balance,
        {lags},
        {leads}
      FROM k)
SELECT * FROM w WHERE t_0 IS NOT NULL AND t_1 IS NOT NULL AND t_2 IS NOT NULL
"""


LAG_LEAD_WINDOWS_SQL = _lag_lead_sql()


def _transition_counts(spark, base_dir):
    return seq.transition_counts(seq.one_state_per_month(_balance(spark, base_dir)))


def transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of consecutive state pairs on the full 8 x 8 grid."""
    return _transition_counts(spark, base_dir)


_STATES_SQL = "(VALUES ('0'),('1'),('2'),('3'),('4'),('5'),('C'),('X'))"
_PAIRS_SQL = f"""
WITH {_DEDUP_SQL},
p AS (SELECT status AS state,
             lead(status) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS next_state
      FROM s),
g AS (SELECT a.v AS state, b.v AS next_state FROM {_STATES_SQL} a(v), {_STATES_SQL} b(v)),
c AS (SELECT g.state, g.next_state, CAST(count(p.state) AS BIGINT) AS n
      FROM g LEFT JOIN p ON g.state = p.state AND g.next_state = p.next_state
      GROUP BY g.state, g.next_state),
m AS (SELECT state, next_state, n,
             CASE WHEN sum(n) OVER (PARTITION BY state) = 0 THEN NULL
                  ELSE n / sum(n) OVER (PARTITION BY state) END AS probability
      FROM c)"""

TRANSITION_COUNTS_SQL = _PAIRS_SQL + "\nSELECT state, next_state, n FROM c"


def transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of each next state given the current state."""
    return seq.transition_matrix(_transition_counts(spark, base_dir))


TRANSITION_MATRIX_SQL = _PAIRS_SQL + "\nSELECT state, next_state, n, probability FROM m"


def transition_edges(spark: SparkSession, base_dir: str, threshold: float = 0.05) -> DataFrame:
    """Transitions with probability above ``threshold``, self-loops included,
    not renormalised: the edge list of the repayment-state chain."""
    m = seq.transition_matrix(_transition_counts(spark, base_dir))
    return m.where(F.col("probability") > threshold).select("state", "next_state", "probability")


TRANSITION_EDGES_SQL = _PAIRS_SQL + "\nSELECT state, next_state, probability FROM m WHERE probability > 0.05"


def markov_prediction_table(states: DataFrame) -> DataFrame:
    """Month-0 state of each credit predicted from its previous row's state
    with the transition matrix of all rows. The per-state best next state has
    at most one row per grid state, so it is broadcast."""
    best = seq.most_likely_next(seq.transition_matrix(seq.transition_counts(states)))
    last = (seq.states_before_anchor(states, 1)
            .where(F.col("f_0").isNotNull())
            .select(seq.CREDIT, F.col("f_0").alias("current_state"),
                    F.col("anchor_state").alias("actual_state")))
    return last.join(F.broadcast(best), "current_state", "left").select(
        seq.CREDIT, "current_state", "predicted_state", "probability", "actual_state")


def markov_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict each credit's month-0 state from the state one row before."""
    return markov_prediction_table(seq.one_state_per_month(_balance(spark, base_dir)))


_MARKOV_CTES = _PAIRS_SQL + """,
best AS (SELECT state, next_state, probability FROM (
           SELECT *, row_number() OVER (PARTITION BY state ORDER BY probability DESC, next_state) AS r
           FROM m WHERE probability IS NOT NULL) WHERE r = 1),
l AS (SELECT sk_id_bureau, months_balance, status,
             lag(status) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance) AS prev FROM s),
pred AS (SELECT l.sk_id_bureau, l.prev AS current_state, best.next_state AS predicted_state,
                best.probability, l.status AS actual_state
         FROM l LEFT JOIN best ON l.prev = best.state
         WHERE l.months_balance = 0 AND l.prev IS NOT NULL)"""

MARKOV_PREDICT_SQL = _MARKOV_CTES + "\nSELECT * FROM pred"


def prediction_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of (actual, predicted) month-0 states, as shares of the actual state."""
    pred = markov_predict(spark, base_dir).where(F.col("predicted_state").isNotNull())
    counts = pred.groupBy("actual_state", "predicted_state").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("actual_state"))
    return counts.select("actual_state", "predicted_state", "n",
                         (F.col("n") / total).alias("share"))


PREDICTION_CONFUSION_SQL = _MARKOV_CTES + """,
cc AS (SELECT actual_state, predicted_state, CAST(count(*) AS BIGINT) AS n
       FROM pred WHERE predicted_state IS NOT NULL GROUP BY actual_state, predicted_state)
SELECT actual_state, predicted_state, n, n / sum(n) OVER (PARTITION BY actual_state) AS share
FROM cc"""


def state_sequence_preview(spark: SparkSession, base_dir: str, rows: int = 100) -> DataFrame:
    """The first monthly status rows in the order of the credit id's digits, then
    month and status, each with the state that follows it in the same credit.

    One row more than shown is taken, since it may follow the last one."""
    order = [F.col(seq.CREDIT).cast("string").alias(seq.CREDIT), seq.MONTH, "status"]
    first = (read_table(spark, base_dir, "bureau_balance").select(*order)
             .orderBy(seq.CREDIT, seq.MONTH, "status").limit(rows + 1))
    by_place = Window.orderBy(seq.CREDIT, seq.MONTH, "status")
    follows = F.lead(seq.CREDIT).over(by_place) == F.col(seq.CREDIT)
    return first.select(
        F.row_number().over(by_place).cast("bigint").alias("position"), seq.CREDIT, seq.MONTH, "status",
        F.when(follows, F.lead("status").over(by_place)).alias("next_status"),
    ).where(F.col("position") <= rows)


STATE_SEQUENCE_PREVIEW_SQL = """
WITH r AS (SELECT CAST(sk_id_bureau AS VARCHAR) AS sk_id_bureau, months_balance, status FROM bureau_balance)
SELECT row_number() OVER (ORDER BY sk_id_bureau, months_balance, status) AS position,
       sk_id_bureau, months_balance, status,
       lead(status) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance, status) AS next_status
FROM r ORDER BY position LIMIT 100
"""
