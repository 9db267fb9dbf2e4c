"""Default-risk classifiers on MLlib: boosted trees, random forests and
logistic regression, their soft vote, and scoring helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.prepare import FeatureSpec, linear_pipeline, tree_pipeline, tree_stages
from creditlens.session import materialize

LABEL = "target"
WEIGHT = "_class_weight"
#: Bins for numeric columns.
MIN_BINS = 64
#: Rows of one task in repeated fits, about.
TASK_ROWS = 20_000


def boosted_classifier(max_iter: int = 50, max_depth: int = 2, step_size: float = 0.1, subsampling: float = 0.8,
                       min_instances: int = 30, feature_fraction: str = "0.3", seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees; shallow trees on a share of the features each
    round keep the model from chasing noise."""
    return GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                         stepSize=step_size, subsamplingRate=subsampling, minInstancesPerNode=min_instances,
                         featureSubsetStrategy=feature_fraction, seed=seed)


def boosted_trees(spec: FeatureSpec, weighted: bool = False, **settings):
    """`boosted_classifier` on raw columns. With ``weighted`` the classes weigh equally."""
    gbt = boosted_classifier(**settings)
    if weighted:
        gbt.setWeightCol(WEIGHT)
    return tree_pipeline(spec, gbt)


def forest_classifier(num_trees: int = 100, max_depth: int = 6, subsampling: float = 0.8,
                      seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=num_trees, maxDepth=max_depth,
                                  subsamplingRate=subsampling, featureSubsetStrategy="sqrt", seed=seed)


def random_forest(spec: FeatureSpec, **settings):
    """`forest_classifier` on raw columns."""
    return tree_pipeline(spec, forest_classifier(**settings))


@dataclass
class TreeInputs:
    """Stored feature vectors of labelled rows, for many fits of tree models. The
    preparation only numbers the categories, so it can be shared between folds."""

    rows: DataFrame
    names: list[str]
    bins: int

    def scores(self, classifier, fit_on: Column, score: Column, keep: list[str], spec: FeatureSpec | None = None) -> DataFrame:
        """Fit on some rows, on the columns of ``spec`` only, and score others."""
        rows = self.rows
        if spec is not None:
            at = {n: k for k, n in enumerate(self.names)}
            rows = VectorSlicer(inputCol="features", outputCol="_some", indices=[at[c] for c in spec.columns()]).transform(rows)
            rows = rows.drop("features").withColumnRenamed("_some", "features")
        model = classifier.setMaxBins(self.bins).fit(rows.where(fit_on))
        return positive_probability(model, rows.where(score), keep)


def tree_inputs(train: DataFrame, spec: FeatureSpec, keep: list[str]) -> TreeInputs:
    """Prepare the labelled rows once. Few rows go into one file: a tree's many short jobs
    then need one task each."""
    train = train.where(F.col(LABEL).isNotNull())
    stages, _ = tree_stages(spec)
    prepared = Pipeline(stages=stages).fit(train)
    widest = max([len(v) for s in prepared.stages if isinstance(s, StringIndexerModel) for v in s.labelsArray], default=0)
    rows = prepared.transform(train).select(*keep, F.col(LABEL).cast("double").alias(LABEL), "features")
    rows = rows.repartition(1 + train.count() // TASK_ROWS)
    return TreeInputs(materialize(rows, train.sparkSession, "tree-inputs"), spec.columns(), max(MIN_BINS, widest + 2))


def logistic_regression(spec: FeatureSpec, c: float = 0.005, l1_ratio: float = 0.0,
                        n_rows: int | None = None, max_iter: int = 25,
                        weighted: bool = False):
    """L2 (or elastic-net) logistic regression on imputed, scaled and
    one-hot encoded inputs; ``c`` is the inverse penalty per row. With
    ``weighted`` the classes weigh equally."""
    reg = 1.0 / (c * max(n_rows or 1, 1))
    lr = LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=reg,
                            elasticNetParam=l1_ratio, standardization=False, maxIter=max_iter)
    if weighted:
        lr.setWeightCol(WEIGHT)
    return linear_pipeline(spec, lr)


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add weights making both classes weigh half of the rows."""
    counts = {r[LABEL]: r["n"] for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    total = sum(counts.values())
    w = {k: total / (2.0 * v) for k, v in counts.items() if v}
    expr = F.lit(1.0)
    for k, v in w.items():
        expr = F.when(F.col(LABEL) == k, F.lit(v)).otherwise(expr)
    return train.withColumn(WEIGHT, expr)


def fit(pipeline, train: DataFrame) -> PipelineModel:
    """Fit on the labelled rows. Trees get as many bins as the widest category
    column needs: its values and one place for unknown ones."""
    rows = train.where(F.col(LABEL).isNotNull()).withColumn(LABEL, F.col(LABEL).cast("double"))
    stages = pipeline.getStages()
    texts = [c for s in stages if isinstance(s, StringIndexer) for c in s.getInputCols()]
    if texts and stages[-1].hasParam("maxBins"):
        # The sketch may count too few by a few per cent, so a tenth is added.
        widest = max(rows.agg(*[F.approx_count_distinct(c, 0.02) for c in texts]).first())
        stages[-1].setMaxBins(max(MIN_BINS, int(widest * 1.1) + 3))
    return pipeline.fit(rows)


def positive_probability(model: PipelineModel, df: DataFrame, keep: list[str],
                         name: str = "probability") -> DataFrame:
    """``keep`` columns and the model's probability of class 1."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias(name))


def soft_vote(models: list[PipelineModel], df: DataFrame, keep: list[str]) -> DataFrame:
    """Unweighted mean of the members' class-1 probabilities. Each member
    transforms the output of the previous one (its own columns renamed away),
    so the vote needs no join."""
    cur = df
    names = []
    for i, m in enumerate(models):
        cur = m.transform(cur)
        p = f"_p{i}"
        names.append(p)
        drop = [c for c in cur.columns if c not in df.columns and c not in names]
        cur = cur.withColumn(p, vector_to_array("probability")[1]).drop(*drop)
    mean = sum((F.col(p) for p in names), F.lit(0.0)) / len(names)
    return cur.select(*keep, mean.alias("probability"))
