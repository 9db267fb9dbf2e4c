"""Model explanation: permutation importance, and exact Shapley values of boosted trees.

A leaf of a tree gives its value to the rows that meet all conditions on its path. If only
some features of a row are known, each unknown one counts with the share of training
rows that went the leaf's way at its splits. For that game the Shapley values only depend
on which of the path's features meet their conditions, so each leaf has a small table of
them. The tables of all trees go to the tasks, which look up every row once."""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.metrics import auc_by_group
from creditlens.operators.prepare import FeatureSpec
from creditlens.session import materialize


def _permuted(rows: DataFrame, features: dict[int, str], repeats: int, seed: int, buckets: int) -> DataFrame:
    """Id, place in ``x``, repeat and another row's value there, for all given features at
    once. Rows fall into random buckets; inside a bucket, the id order meets a seeded hash
    order, so only ids and single values are shuffled and no order spans the table."""
    cells = [F.struct(F.lit(k).alias("place"), F.lit(name).alias("feature"), F.col("x")[k].alias("_own")) for k, name in features.items()]
    seeded = [F.lit(seed), F.col("feature"), F.col("repeat"), F.col("_id")]
    keyed = (rows.select("_id", F.inline(F.array(*cells))).withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .select("place", "repeat", "_id", "_own", F.pmod(F.xxhash64(*seeded), F.lit(buckets)).alias("_bucket"),
                     F.xxhash64(F.lit(1), *seeded).alias("_key")))
    bucket = Window.partitionBy("place", "repeat", "_bucket")
    whole = bucket.orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (keyed.withColumn("_to", F.row_number().over(bucket.orderBy("_id")))
            .withColumn("_dealt", F.collect_list("_own").over(whole))
            .select("_id", "place", "repeat", F.col("_dealt")[F.col("_to") - 1].alias("value")))


def permutation_importance(model: PipelineModel, rows: DataFrame, spec: FeatureSpec,
                           id_col: str, label_col: str, repeats: int = 10,
                           seed: int = 42, bucket_rows: int = 64) -> DataFrame:
    """ROC AUC lost per feature when it is shuffled: mean and population
    std over the repeats, ranked by mean descending. Features that the model does not
    use cannot lose anything and are not scored.

    Rows are prepared once; all features and repeats are shuffled and scored together."""
    spark, trees = rows.sparkSession, model.stages[-1]
    prepared = PipelineModel(model.stages[:-1]).transform(rows)
    rows = materialize(prepared.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"), vector_to_array("features").alias("x")),
                       spark, "permutation-rows")

    def aucs(df: DataFrame, *keys: str) -> DataFrame:
        scored = trees.transform(df.withColumn("features", array_to_vector("x")))
        scored = materialize(scored.select(*keys, "_label", vector_to_array("probability")[1].alias("_p")), spark, "permutation-scores")
        return auc_by_group(scored, "_p", "_label", list(keys))

    whole = aucs(rows.withColumn("_g", F.lit(0)), "_g").first()["roc_auc"]
    names = spec.columns()
    used = {k: names[k] for k, gain in enumerate(trees.featureImportances.toArray()) if gain > 0}
    found = [(name, 0.0) for k, name in enumerate(names) if k not in used]
    if used:
        # A row meets a value for each feature and repeat: too many for the planner's guess.
        other = _permuted(rows, used, repeats, seed, max(1, rows.count() // bucket_rows))
        x = F.concat(F.slice("x", F.lit(1), F.col("place")), F.array("value"), F.slice("x", F.col("place") + 2, F.lit(len(names))))
        shuffled = rows.hint("merge").join(other, "_id").withColumn("x", x)
        found += [(names[r["place"]], whole - r["roc_auc"]) for r in aucs(shuffled, "place", "repeat").collect()]
    out = spark.createDataFrame(found, "feature string, lost double").groupBy("feature").agg(
        F.avg("lost").alias("mean"), F.stddev_pop("lost").alias("std"))
    w = Window.orderBy(F.desc("mean"), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("bigint"))


def tree_nodes(node) -> dict:
    """A fitted tree as nested dicts: ``rows`` (training rows) and either ``value``, or
    ``feature``, ``test`` (a threshold, or the categories that go left), ``left``, ``right``."""
    out = {"rows": float(node.impurityStats().count())}
    if node.getClass().getSimpleName() == "LeafNode":
        return out | {"value": node.prediction()}
    split = node.split()
    by_category = split.getClass().getSimpleName() == "CategoricalSplit"
    return out | {"feature": split.featureIndex(), "left": tree_nodes(node.leftChild()), "right": tree_nodes(node.rightChild()),
                  "test": frozenset(split.leftCategories()) if by_category else split.threshold()}


def _goes_left(test, values: np.ndarray) -> np.ndarray:
    return np.isin(values, list(test)) if isinstance(test, frozenset) else values <= test


class _Leaf:
    """Path and Shapley table of one leaf. A path's features are numbered from 0; bit j of a
    row's code tells whether it meets all conditions on feature j."""

    def __init__(self, value: float, path: list[tuple]):
        shares: dict[int, float] = {}
        self.tests: dict[int, list] = {}
        for feature, test, left, share in path:
            shares[feature] = shares.get(feature, 1.0) * share
            self.tests.setdefault(feature, []).append((test, left))
        m, share = len(shares), np.array(list(shares.values()))
        codes = np.arange(1 << m)[:, None] >> np.arange(m) & 1
        self.value, self.expected = value, value * float(np.prod(share))
        self.table = np.zeros((1 << m, m))
        for j in range(m):
            others = [i for i in range(m) if i != j]
            for known in range(1 << len(others)):
                part = [i for k, i in enumerate(others) if known >> k & 1]
                weight = factorial(len(part)) * factorial(m - len(part) - 1) / factorial(m)
                rest = np.prod([share[i] for i in others if i not in part])
                self.table[:, j] += weight * rest * codes[:, part].all(axis=1) * (codes[:, j] - share[j]) * value


def _leaves(node: dict, weight: float, path: list[tuple]) -> Iterator[_Leaf]:
    if "value" in node:
        yield _Leaf(weight * node["value"], path)
        return
    for side in ("left", "right"):
        share = node[side]["rows"] / node["rows"]
        yield from _leaves(node[side], weight, [*path, (node["feature"], node["test"], side == "left", share)])


def _explain(leaves: list[_Leaf], width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            parts, score = np.zeros(x.shape), np.zeros(len(x))
            for leaf in leaves:
                code = np.zeros(len(x), np.int64)
                for j, (feature, tests) in enumerate(leaf.tests.items()):
                    meets = np.ones(len(x), bool)
                    for test, left in tests:
                        meets &= _goes_left(test, x[:, feature]) == left
                    code |= meets.astype(np.int64) << j
                for j, feature in enumerate(leaf.tests):
                    parts[:, feature] += leaf.table[code, j]
                score += np.where(code == (1 << len(leaf.tests)) - 1, leaf.value, 0.0)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(offsets, pa.array(parts.ravel())), pa.array(score)], ["id", "parts", "score"])

    return run


def shapley_values(model: PipelineModel, rows: DataFrame, id_col: str) -> tuple[DataFrame, float]:
    """Exact Shapley values of a boosted-tree pipeline's raw score (above 0: default is
    likelier than not). Returns a table of the id, ``parts`` (one contribution per
    input feature, in the pipeline's order) and ``score``, and the base: the mean score
    by training shares. A row's base and parts add up to its score."""
    trees = model.stages[-1]
    leaves = [leaf for tree, weight in zip(trees.trees, trees.treeWeights)
              for leaf in _leaves(tree_nodes(tree._java_obj.rootNode()), weight, [])]
    inputs = PipelineModel(model.stages[:-1]).transform(rows).select(F.col(id_col).alias("id"), vector_to_array("features").alias("x"))
    kind = inputs.schema["id"].dataType.simpleString()
    found = inputs.mapInArrow(_explain(leaves, trees.numFeatures), f"id {kind}, parts array<double>, score double")
    return found.withColumnRenamed("id", id_col), sum(leaf.expected for leaf in leaves)


def shapley_ranking(values: DataFrame, names: list[str]) -> DataFrame:
    """Features ranked by mean absolute Shapley value."""
    means = [F.struct(F.lit(n).alias("feature"), F.avg(F.abs(F.col("parts")[k])).alias("mean_abs_shap"),
                      F.avg(F.col("parts")[k]).alias("mean_shap")) for k, n in enumerate(names)]
    out = values.agg(F.array(*means).alias("m")).select(F.inline("m"))
    w = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("bigint"))
