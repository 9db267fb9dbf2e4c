"""Where each external credit is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import sequence as seq
from creditlens.operators.markov import Markov
from creditlens.sources.tables import read_table


def credit_outlook(spark: SparkSession, base_dir: str, horizons: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Per external credit: its latest state, the likeliest next one, and the probability of
    being seriously late (states 2 to 5) after 1, 3, 6 and 12 further monthly reports, by the
    state changes of all credits. Unknown where the latest state was never seen to change."""
    states = seq.one_state_per_month(read_table(spark, base_dir, "bureau_balance")
                                     .select(seq.CREDIT, seq.MONTH, seq.STATUS))
    model = Markov().fit(seq.with_next_state(states))
    latest = states.groupBy(seq.CREDIT).agg(F.max_by(seq.STATUS, seq.MONTH).alias("state"))
    out = model.transform(latest).drop("distribution")
    for n in horizons:
        ahead = model.copy({model.steps: n, model.predictionCol: "_likeliest", model.probabilityCol: "_ahead"})
        late = sum((F.col("_ahead")[s] for s in seq.LATE_STATES), F.lit(0.0))
        out = ahead.transform(out).withColumn(f"late_after_{n}", late).drop("_likeliest", "_ahead")
    return out
