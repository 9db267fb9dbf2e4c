"""Monthly repayment-state sequences.

A balance table has one row per credit and month with a state text: ``C``
closed, ``X`` unknown, ``0`` current, ``1``..``5`` increasingly late. Offsets
always count *rows* of a credit in month order, not calendar months.

Windows are partitioned by credit id only, and only after duplicates are
collapsed, so each window partition holds at most one row per month of one
credit's history, however the raw rows are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The repayment states in binary text order.
STATES = ["0", "1", "2", "3", "4", "5", "C", "X"]
LATE_STATES = ["2", "3", "4", "5"]

CREDIT = "sk_id_bureau"
MONTH = "months_balance"
STATUS = "status"


def one_state_per_month(balance: DataFrame, credit: str = CREDIT, month: str = MONTH,
                        status: str = STATUS) -> DataFrame:
    """One row per credit-month; a month re-sent with several states keeps the
    largest state text. Repeats collapse in the map-side partial aggregate."""
    return balance.groupBy(credit, month).agg(F.max(status).alias(status))


def distinct_rows(balance: DataFrame) -> DataFrame:
    """Exact repeat rows removed; re-sent months with another state stay."""
    return balance.select(CREDIT, MONTH, STATUS).distinct()


def _by_credit(credit: str = CREDIT, month: str = MONTH):
    return Window.partitionBy(credit).orderBy(month)


def lag_lead(states: DataFrame, lookback: int = 10, forecast: int = 3,
             max_month: int | None = None, status: str = STATUS) -> DataFrame:
    """Training windows: ``f_k`` is the state k+1 rows back, ``t_i`` the state
    i rows ahead (``t_0`` the row itself). Months above ``max_month`` are
    removed *before* the window, so they never leak into lags or targets.
    Rows lacking any target are dropped; missing lags stay null."""
    if max_month is not None:
        states = states.where(F.col(MONTH) <= max_month)
    w = _by_credit()
    lags = [F.lag(status, k + 1).over(w).alias(f"f_{k}") for k in range(lookback)]
    leads = [F.lead(status, i).over(w).alias(f"t_{i}") for i in range(forecast)]
    out = states.select(CREDIT, MONTH, *lags, *leads)
    for i in range(forecast):
        out = out.where(F.col(f"t_{i}").isNotNull())
    return out


def states_before_anchor(states: DataFrame, n: int, anchor_month: int = 0,
                         prefix: str = "f_") -> DataFrame:
    """For credits with a row at ``anchor_month``: the states 1..n rows before
    it as ``<prefix>0``..``<prefix>{n-1}``, plus the anchor state."""
    w = _by_credit()
    cols = [F.lag(STATUS, k + 1).over(w).alias(f"{prefix}{k}") for k in range(n)]
    return (states.select(CREDIT, MONTH, F.col(STATUS).alias("anchor_state"), *cols)
            .where(F.col(MONTH) == anchor_month).drop(MONTH))


def with_next_state(states: DataFrame) -> DataFrame:
    """Each row with the state of the credit's next row in month order."""
    return states.select(CREDIT, MONTH, F.col(STATUS).alias("state"),
                         F.lead(STATUS, 1).over(_by_credit()).alias("next_state"))


def state_grid(spark, states: list[str] = STATES) -> DataFrame:
    """The fixed state x state grid (len(states)^2 rows), built by two
    explodes of the state list rather than a join."""
    arr = F.array(*[F.lit(s) for s in states])
    return (spark.range(1).select(F.explode(arr).alias("state"))
            .select("state", F.explode(arr).alias("next_state")))


def transition_counts(states: DataFrame, grid_states: list[str] = STATES) -> DataFrame:
    """Counts of consecutive state pairs on the zero-filled state grid."""
    pairs = (with_next_state(states)
             .where(F.col("state").isin(grid_states) & F.col("next_state").isin(grid_states))
             .groupBy("state", "next_state").agg(F.count(F.lit(1)).alias("n")))
    grid = state_grid(states.sparkSession, grid_states)
    return (grid.join(F.broadcast(pairs), ["state", "next_state"], "left")
            .select("state", "next_state", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def transition_matrix(counts: DataFrame) -> DataFrame:
    """Probability of the next state given the current one; null for a state
    with no outgoing pairs. Input has at most one row per grid cell."""
    total = F.sum("n").over(Window.partitionBy("state"))
    return counts.select("state", "next_state", "n",
                         F.try_divide(F.col("n").cast("double"), total.cast("double"))
                         .alias("probability"))


def most_likely_next(matrix: DataFrame) -> DataFrame:
    """Per state, the next state with the highest probability (ties go to the
    smallest state text) and that probability."""
    w = Window.partitionBy("state").orderBy(F.desc("probability"), F.asc("next_state"))
    return (matrix.where(F.col("probability").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(F.col("state").alias("current_state"),
                    F.col("next_state").alias("predicted_state"),
                    F.col("probability")))


def late_month_counts(balance: DataFrame, late_states: list[str] = LATE_STATES,
                      min_month_exclusive: int | None = -13, zero_fill: bool = True) -> DataFrame:
    """Per credit, rows in a late state with ``months_balance`` above
    ``min_month_exclusive`` (all months when None). With ``zero_fill`` the
    count is 0 when there are none, else null."""
    cond = F.col(STATUS).isin(late_states)
    if min_month_exclusive is not None:
        cond = cond & (F.col(MONTH) > min_month_exclusive)
    cnt = F.count_if(cond).cast("bigint")
    value = cnt if zero_fill else F.when(cnt > 0, cnt)
    return balance.groupBy(CREDIT).agg(value.alias("late_months"))
