"""Yes/no default decisions from a classifier whose classes weigh equally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import models as Mo
from creditlens.operators import split as Sp
from creditlens.operators.prepare import FeatureSpec
from creditlens.plans.modeling import KEY, LABEL, application_frame
from creditlens.plans.validation import labelled, side_by_side
from creditlens.session import checkpoint_dir, materialize
from creditlens.sources.tables import write_scores_csv


def _decide(spec: FeatureSpec, train: DataFrame, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Fit on ``train`` and add ``decision``: 1 for a default, 0 for none. Few
    applicants default, so unweighted probabilities would hardly ever reach a half."""
    model = Mo.fit(Mo.logistic_regression(spec, n_rows=train.count(), weighted=True), Mo.with_class_weights(train))
    scored = Mo.positive_probability(model, rows, keep)
    return scored.select(*keep, (F.col("probability") >= 0.5).cast("bigint").alias("decision"))


def decision_recall(spark: SparkSession, base_dir: str, k: int = 5) -> float:
    """Mean of the defaulters' and the others' recall over stratified folds, each
    decided by a model fitted on the other folds."""
    train, spec = labelled(spark, base_dir)
    folded = materialize(Sp.stratified_folds(train, LABEL, KEY, k), spark, "folds")
    right = F.avg((F.col("decision") == F.col(LABEL)).cast("double")).alias("recall")

    def recalls(f: int) -> list[float]:
        decided = _decide(spec, folded.where(F.col("fold") != f), folded.where(F.col("fold") == f), [LABEL])
        return [r["recall"] for r in decided.groupBy(LABEL).agg(right).collect()]

    found = [r for fold in side_by_side(recalls, range(k)) for r in fold]
    return sum(found) / len(found)


def default_decisions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide every unlabelled application and write id and decision as CSV."""
    train, spec = labelled(spark, base_dir)
    decided = _decide(spec, train, application_frame(spark, base_dir, "application_test"), [KEY])
    path = write_scores_csv(decided.withColumnRenamed("decision", LABEL), out_dir or f"{checkpoint_dir(spark)}/scores",
                            "default_decisions", score_col=LABEL)
    return spark.read.option("header", True).schema(f"{KEY} bigint, {LABEL} bigint").csv(path)
