"""A next-state predictor as a pipeline stage: fitted on state changes, saved and loaded
with the pipeline it belongs to."""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.sequence import STATES


class _MarkovParams(HasInputCol, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    states = Param(Params._dummy(), "states", "the states, in the order that breaks ties", TypeConverters.toListString)
    steps = Param(Params._dummy(), "steps", "how many state changes to look ahead", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCol="state", labelCol="next_state", predictionCol="predicted_state",
                         probabilityCol="distribution", states=STATES, steps=1)


class MarkovModel(Model, _MarkovParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the likeliest state after ``steps`` changes, and a map of every state's probability.

    Both are null where the current state is null, unknown or was never seen to change. A
    chain that reaches such a state stays in it. Predictions are column expressions."""

    counts = Param(Params._dummy(), "counts", "changes seen, row by row of the matrix", TypeConverters.toListFloat)

    def __init__(self, counts: list[float] | None = None):
        super().__init__()
        if counts is not None:
            self._set(counts=counts)

    def probabilities(self) -> np.ndarray:
        """Matrix of each state's probabilities after ``steps`` changes (rows of unseen states: NaN)."""
        states = self.getOrDefault("states")
        counts = np.array(self.getOrDefault("counts")).reshape(len(states), len(states))
        seen = counts.sum(axis=1) > 0
        once = np.eye(len(states))
        once[seen] = counts[seen] / counts[seen].sum(axis=1, keepdims=True)
        ahead = np.linalg.matrix_power(once, self.getOrDefault("steps"))
        ahead[~seen] = np.nan
        return ahead

    def _transform(self, dataset: DataFrame) -> DataFrame:
        states = self.getOrDefault("states")
        best, spread = [], []
        for state, row in zip(states, self.probabilities()):
            if not np.isnan(row[0]):
                best += [F.lit(state), F.lit(states[int(np.argmax(row))])]
                spread += [F.lit(state), F.create_map(*[F.lit(v) for s, p in zip(states, row) for v in (s, float(p))])]
        current = F.col(self.getInputCol())

        def look_up(pairs: list, kind: str):
            return F.try_element_at(F.create_map(*pairs), current) if pairs else F.lit(None).cast(kind)

        return dataset.withColumns({self.getPredictionCol(): look_up(best, "string"),
                                    self.getProbabilityCol(): look_up(spread, "map<string,double>")})


class Markov(Estimator, _MarkovParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns how often each state is followed by each other one. Rows whose state or next
    state is null or not among ``states`` are passed over."""

    @keyword_only
    def __init__(self, *, inputCol="state", labelCol="next_state", predictionCol="predicted_state",
                 probabilityCol="distribution", states=STATES, steps=1):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MarkovModel:
        states = self.getOrDefault("states")
        place = {s: k for k, s in enumerate(states)}
        counts = np.zeros((len(states), len(states)))
        # At most one row per pair of states reaches the driver.
        seen = (dataset.select(F.col(self.getInputCol()).alias("a"), F.col(self.getLabelCol()).alias("b"))
                .where(F.col("a").isin(states) & F.col("b").isin(states)).groupBy("a", "b").count())
        for a, b, n in seen.collect():
            counts[place[a], place[b]] = n
        return self._copyValues(MarkovModel(counts.ravel().tolist()))
