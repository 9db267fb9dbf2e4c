"""Validation, tuning and explanation of default classifiers.

A few fits run side by side, each a distributed job over a stored training set,
so that short jobs do not wait for each other; all scoring and metrics are DataFrame
aggregates grouped by fold, model, trial or permutation, so one job
evaluates many of them at once."""

from __future__ import annotations

import json
import math
import random
import time
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens.operators import explain as Ex
from creditlens.operators import metrics as M
from creditlens.operators import models as Mo
from creditlens.operators import split as Sp
from creditlens.operators.prepare import FeatureSpec
from creditlens.plans.modeling import KEY, LABEL, application_frame, application_spec, drop_empty
from creditlens.plans.scoring import default_model_dir
from creditlens.session import materialize

#: Model fits that share the cluster.
FITS_AT_ONCE = 5

TREE_MODELS = {"boosted_trees": Mo.boosted_classifier, "random_forest": Mo.forest_classifier}


def labelled(spark: SparkSession, base_dir: str) -> tuple[DataFrame, FeatureSpec]:
    train = application_frame(spark, base_dir, "application_train")
    return train, drop_empty(application_spec(train.columns), train)


def holdout_auc(scored: DataFrame) -> float:
    return M.auc_by_group(scored.withColumn("_g", F.lit(0)), "probability", LABEL,
                          ["_g"]).first()["roc_auc"]


def folded_inputs(train: DataFrame, spec: FeatureSpec, k: int = 5, seed: int = 42) -> Mo.TreeInputs:
    """Stored tree features of all labelled rows with their stratified fold."""
    return Mo.tree_inputs(Sp.stratified_folds(train, LABEL, KEY, k, seed), spec, [KEY, "fold"])


def tree_fold_predictions(inputs: Mo.TreeInputs, classifier, k: int = 5, spec: FeatureSpec | None = None) -> DataFrame:
    """One held-out probability per row: each fold scored by a model fitted on the others,
    on the columns of ``spec`` only."""
    def held_out(f: int) -> DataFrame:
        return inputs.scores(classifier(), F.col("fold") != f, F.col("fold") == f, [KEY, "fold", LABEL], spec)

    return _written(side_by_side(held_out, range(k)), "fold_predictions")


def fold_predictions(train: DataFrame, spec: FeatureSpec, name: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Held-out probabilities of a named model. What a preparation learns from values is
    learned inside each fold."""
    if name in TREE_MODELS:
        return tree_fold_predictions(folded_inputs(train, spec, k, seed), TREE_MODELS[name], k)
    folded = materialize(Sp.stratified_folds(train, LABEL, KEY, k, seed), train.sparkSession, "folds")

    def held_out(f: int) -> DataFrame:
        fit_rows = folded.where(F.col("fold") != f)
        model = Mo.fit(Mo.logistic_regression(spec, n_rows=fit_rows.count()), fit_rows)
        return Mo.positive_probability(model, folded.where(F.col("fold") == f), [KEY, "fold", LABEL])

    return _written(side_by_side(held_out, range(k)), "fold_predictions")


def side_by_side(work, items) -> list:
    """Results of ``work`` for each item, with the Spark jobs of a few at a time."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(work), items)


def _written(parts: list[DataFrame], name: str) -> DataFrame:
    """The union of the parts, written once so that metrics do not score again."""
    return materialize(reduce(DataFrame.unionByName, parts), parts[0].sparkSession, name)


def fold_metrics(preds: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group (and fold): average precision, ROC AUC, macro F1 and
    accuracy at threshold 0.5."""
    g = list(group_cols) + ["fold"]
    auc = M.auc_by_group(preds, "probability", LABEL, g)
    ap = (M.precision_recall(preds, "probability", LABEL, g).groupBy(*g)
          .agg(F.first("ap").alias("average_precision")))
    hard = preds.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    rep = M.classification_report(hard, LABEL, "prediction", g)
    f1 = rep.groupBy(*g).agg(F.max(F.when(F.col("class_label") == "macro", F.col("f1"))).alias("f1_macro"),
                             F.max(F.when(F.col("class_label") == "accuracy", F.col("f1"))).alias("accuracy"))
    return auc.join(ap, g).join(f1, g)


def cross_validate(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Mean and population std over five stratified folds of average
    precision, ROC AUC and macro F1 of the boosted-tree model."""
    train, spec = labelled(spark, base_dir)
    preds = fold_predictions(train, spec, "boosted_trees", k)
    per_fold = fold_metrics(preds, [])
    metrics = ["average_precision", "roc_auc", "f1_macro"]
    wide = per_fold.agg(*[F.avg(m).alias(f"{m}__mean") for m in metrics],
                        *[F.stddev_pop(m).alias(f"{m}__std") for m in metrics])
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                        F.round(F.col(f"{m}__mean"), 4).alias("mean"),
                                        F.round(F.col(f"{m}__std"), 4).alias("std"))
                               for m in metrics]))
    return wide.select(rows.alias("r")).select("r.*")


def out_of_fold_predict(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Held-out boosted-tree probability per labelled application."""
    train, spec = labelled(spark, base_dir)
    preds = fold_predictions(train, spec, "boosted_trees", k)
    return preds.select(KEY, F.col("fold").cast("bigint").alias("fold"), LABEL, "probability")


def _knn_fold_predictions(spark, train: DataFrame, k_folds: int = 5, seed: int = 42) -> DataFrame:
    from creditlens.operators import prepare as P
    from creditlens.operators.neighbors import knn
    from creditlens.plans.modeling import KNN_FEATURES
    folded = materialize(Sp.stratified_folds(train, LABEL, KEY, k_folds, seed)
                         .select(KEY, LABEL, "fold", *KNN_FEATURES), spark, "folds")

    def held_out(f: int) -> DataFrame:
        fit_rows = folded.where(F.col("fold") != f)
        med = P.fit_medians(fit_rows, KNN_FEATURES)
        tr = P.apply_fills(fit_rows, med, [KEY, LABEL])
        te = P.apply_fills(folded.where(F.col("fold") == f), med, [KEY, LABEL])
        sc = P.fit_scaler(tr, KNN_FEATURES)
        tr, te = P.apply_scaler(tr, sc, [KEY, LABEL]), P.apply_scaler(te, sc, [KEY, LABEL])
        nn = knn(te, tr.withColumnRenamed(KEY, "ref_id"), KEY, "ref_id", KNN_FEATURES, 5)
        votes = nn.join(tr.select(F.col(KEY).alias("ref_id"), F.col(LABEL).alias("_y")), "ref_id") \
            .groupBy(KEY).agg(F.avg(F.col("_y").cast("double")).alias("probability"))
        return te.select(KEY, LABEL).join(votes, KEY).withColumn("fold", F.lit(f))

    return _written(side_by_side(held_out, range(k_folds)), "fold_predictions")


def model_leaderboard(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Cross-validated accuracy, ROC AUC and macro F1 of several named
    classifiers on shared folds, with duration and any failure, ranked by
    accuracy."""
    train, spec = labelled(spark, base_dir)
    train = materialize(train, spark, "labelled")
    rows = []
    for name in ["boosted_trees", "random_forest", "logistic_regression", "knn_classify"]:
        t0 = time.time()
        try:
            if name == "knn_classify":
                preds = _knn_fold_predictions(spark, train, k)
            else:
                preds = fold_predictions(train, spec, name, k)
            m = fold_metrics(preds, []).agg(F.avg("accuracy").alias("accuracy"),
                                           F.avg("roc_auc").alias("roc_auc"),
                                           F.avg("f1_macro").alias("f1_macro")).first()
            rows.append((name, m["accuracy"], m["roc_auc"], m["f1_macro"], time.time() - t0, None))
        except Exception as exc:
            rows.append((name, None, None, None, time.time() - t0, f"{type(exc).__name__}: {exc}"[:500]))
    out = spark.createDataFrame(rows, "model string, accuracy double, roc_auc double, "
                                      "f1_macro double, seconds double, error string")
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("accuracy"), F.asc("model"))
    return out.withColumn("rank", F.row_number().over(w).cast("bigint"))


# --- feature-family ablation -----------------------------------------------------------

def _family_matrix(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, FeatureSpec]]:
    """Training rows with bureau, earlier-application and instalment
    roll-ups attached, and the feature families over them."""
    from creditlens.operators.aggregate import aggregate_children
    from creditlens.plans.features import bureau_child, previous_children
    from creditlens.sources.schema import BUILDING_CATEGORICAL, BUILDING_NUMERIC
    train, spec = labelled(spark, base_dir)
    prev = {c.name: c for c in previous_children(spark, base_dir)}
    children = [bureau_child(spark, base_dir), prev["previous_application"], prev["installments_payments"]]
    for child in children:
        child.prefix = child.name
    matrix = aggregate_children(children, base=train)
    fams = {c.name: FeatureSpec([n for n in matrix.columns if n.startswith(f"{c.name}_")]) for c in children}
    building = set(BUILDING_NUMERIC) | set(BUILDING_CATEGORICAL)
    fams["building"] = FeatureSpec([c for c in spec.numeric if c in building],
                                   [c for c in spec.categorical if c in building])
    fams["base"] = FeatureSpec([c for c in spec.numeric if c not in building],
                               [c for c in spec.categorical if c not in building])
    matrix = materialize(matrix, spark, "ablation_matrix")
    fams = {k: drop_empty(v, matrix) for k, v in fams.items()}
    return matrix, fams


def _merge(specs: list[FeatureSpec]) -> FeatureSpec:
    return FeatureSpec([c for s in specs for c in s.numeric], [c for s in specs for c in s.categorical])


def feature_set_ablation(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five-fold ROC AUC with each family added to the base application
    columns or removed from the full set, and the change against the full set."""
    matrix, fams = _family_matrix(spark, base_dir)
    sets = {("full", "all"): _merge(list(fams.values()))}
    for fam in fams:
        sets[(fam, "added")] = _merge([fams["base"]] + ([] if fam == "base" else [fams[fam]]))
        sets[(fam, "removed")] = _merge([s for f, s in fams.items() if f != fam])

    inputs = folded_inputs(matrix, sets["full", "all"], k)

    def measured(change: tuple) -> tuple:
        preds = tree_fold_predictions(inputs, Mo.boosted_classifier, k, sets[change])
        m = M.auc_by_group(preds, "probability", LABEL, ["fold"]).agg(
            F.avg("roc_auc").alias("m"), F.stddev_pop("roc_auc").alias("s")).first()
        return *change, m["m"], m["s"]

    rows = side_by_side(measured, list(sets))
    full = [r for r in rows if r[0] == "full"][0][2]
    out = [(f, a, m, s, m - full) for f, a, m, s in rows if f != "full"]
    return spark.createDataFrame(out, "family string, action string, auc_mean double, "
                                      "auc_std double, delta double")


# --- tuning -----------------------------------------------------------------------------

TRIAL_SCHEMA = "trial bigint, params string, roc_auc double"
#: Trials drawn together, and the share of them that goes on with three times the trees.
WAVE, SURVIVORS = 10, 3

#: Boosted-tree settings by kind of range.
RANGES = {
    "max_iter": ("integer", 18, 90),
    "max_depth": ("integer", 2, 4),
    "step_size": ("log", 0.02, 0.3),
    "subsampling": ("float", 0.5, 1.0),
    "min_instances": ("integer", 5, 60),
    "feature_fraction": ("choice", "0.1", "0.3", "sqrt", "all"),
}


def draw_settings(rng: random.Random, near: dict | None = None) -> dict:
    """Settings from anywhere in the ranges, or near given ones."""
    out = {}
    for name, (kind, *limits) in RANGES.items():
        if kind == "choice":
            out[name] = near[name] if near and rng.random() < 0.7 else rng.choice(limits)
            continue
        low, high = (math.log(x) for x in limits) if kind == "log" else limits
        value = rng.uniform(low, high)
        if near:
            value = min(high, max(low, rng.gauss(math.log(near[name]) if kind == "log" else near[name], (high - low) / 8)))
        out[name] = round(value) if kind == "integer" else round(math.exp(value) if kind == "log" else value, 5)
    return out


def tune_hyperparameters(spark: SparkSession, base_dir: str, n_trials: int = 50,
                         trials_path: str | None = None, seed: int = 42) -> DataFrame:
    """Search of boosted-tree settings on one stratified holdout, by ROC AUC.

    Trials come in waves. The first wave draws from the whole ranges, later ones also near
    the best settings so far. All start with a ninth of their trees; the best three of
    ten go on with a third, the best one with all. ``max_iter`` in ``params`` is the number of
    trees that the trial's ``roc_auc`` belongs to. Trials are saved as Parquet after
    each wave, in a folder that belongs to the training rows; a rerun goes on from them. A
    final model with the best settings is fitted on every labelled row and saved beside
    them."""
    train, spec = labelled(spark, base_dir)
    path = trials_path or default_model_dir(spark, "tuning", train, spec)
    inputs = Mo.tree_inputs(Sp.stratified_holdout(train, LABEL, KEY, 0.2, seed), spec, [KEY, "part"])
    trials = saved_trials(spark, f"{path}/trials")

    def measured(settings: dict) -> tuple[float, dict]:
        scored = inputs.scores(Mo.boosted_classifier(**settings), F.col("part") == "train", F.col("part") == "test", [KEY, LABEL])
        return holdout_auc(scored), settings

    for begin in range(0, n_trials, WAVE):
        first = max([t for t, _, _ in trials], default=-1) + 1
        best = sorted(trials, key=lambda t: (-t[2], t[0]))[:5]
        wave = []
        for k in range(min(WAVE, n_trials - begin)):
            rng = random.Random(f"{seed}:{first + k}")
            near = json.loads(rng.choice(best)[1]) if best and k % 3 else None
            wave.append(draw_settings(rng, near))
        results: list = [None] * len(wave)
        going = list(range(len(wave)))
        for share in (9, 3, 1):
            shorter = [wave[k] | {"max_iter": max(2, wave[k]["max_iter"] // share)} for k in going]
            for k, result in zip(going, side_by_side(measured, shorter)):
                results[k] = max([r for r in (results[k], result) if r], key=lambda r: r[0])
            going = sorted(going, key=lambda k: -results[k][0])[:max(1, len(going) * SURVIVORS // WAVE)]
        new = [(first + k, json.dumps(s, sort_keys=True), auc) for k, (auc, s) in enumerate(results)]
        spark.createDataFrame(new, TRIAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/trials")
        trials += new
    best = max(trials, key=lambda t: (t[2], -t[0]))
    final = Mo.fit(Mo.boosted_trees(spec, **json.loads(best[1])), train)
    final.write().overwrite().save(f"{path}/best-model")
    return spark.createDataFrame(trials, TRIAL_SCHEMA).withColumn("best", F.col("trial") == F.lit(best[0]))


def saved_trials(spark: SparkSession, path: str) -> list[tuple]:
    """Trials of earlier runs; none if the folder does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return []
    return [tuple(r) for r in spark.read.schema(TRIAL_SCHEMA).parquet(path).orderBy("trial").collect()]


# --- explanation ------------------------------------------------------------------------

def _holdout_model(spark, base_dir, seed=42):
    train, spec = labelled(spark, base_dir)
    parts = Sp.stratified_holdout(train, LABEL, KEY, 0.2, seed).cache()
    model = Mo.fit(Mo.boosted_trees(spec), parts.where(F.col("part") == "train"))
    return model, parts.where(F.col("part") == "test").drop("part"), spec, train


def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 10) -> DataFrame:
    """ROC AUC lost on the holdout when each feature is shuffled, ten
    seeded repeats, ranked."""
    model, held, spec, _ = _holdout_model(spark, base_dir)
    rows = held.select(KEY, LABEL, *spec.columns())
    return Ex.permutation_importance(model, rows, spec, KEY, LABEL, repeats)


def feature_importances(model, spec: FeatureSpec) -> list[tuple[str, float]]:
    """Normalised total split gain per input feature of a fitted tree pipeline."""
    imp = model.stages[-1].featureImportances.toArray()
    names = spec.numeric + spec.categorical
    return [(n, float(v)) for n, v in zip(names, imp)]


def gain_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split-gain share of each feature used by the boosted-tree model."""
    train, spec = labelled(spark, base_dir)
    model = Mo.fit(Mo.boosted_trees(spec), train)
    rows = [(n, v) for n, v in feature_importances(model, spec) if v > 0]
    out = spark.createDataFrame(rows, "feature string, gain double")
    from pyspark.sql import Window
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("gain"), F.asc("feature"))).cast("bigint"))


def shapley_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by their mean absolute Shapley value in the boosted-tree model's
    raw score, over every labelled application."""
    train, spec = labelled(spark, base_dir)
    model = Mo.fit(Mo.boosted_trees(spec), train)
    values, _ = Ex.shapley_values(model, train.select(KEY, *spec.columns()), KEY)
    return Ex.shapley_ranking(values, spec.columns())


def decision_reasons(spark: SparkSession, base_dir: str, n_reasons: int = 3) -> DataFrame:
    """For every application to be scored, the columns that raise its predicted default
    risk most, as the reasons a lender gives for a refusal.

    One row per application and ``rank``: the ``feature`` and its exact Shapley value
    (``contribution``) in the raw ``score``, ties by name. ``base`` is the score before
    anything is known of an application, ``rest`` what the columns not listed add."""
    train, spec = labelled(spark, base_dir)
    model = Mo.fit(Mo.boosted_trees(spec), train)
    values, base = Ex.shapley_values(model, application_frame(spark, base_dir, "application_test"), KEY)
    names = F.array(*map(F.lit, spec.columns()))
    parts = F.transform(F.arrays_zip(F.col("parts"), names.alias("names")),
                        lambda x: F.struct((-x["parts"]).alias("less"), x["names"].alias("feature")))
    top = values.select(KEY, "score", F.slice(F.array_sort(parts), 1, n_reasons).alias("top"))
    listed = F.aggregate("top", F.lit(0.0), lambda total, x: total - x["less"])
    return top.select(KEY, "score", (F.col("score") - F.lit(base) - listed).alias("rest"), F.posexplode("top").alias("at", "x")).select(
        KEY, (F.col("at") + 1).cast("bigint").alias("rank"), "x.feature", (-F.col("x.less")).alias("contribution"), "score",
        F.lit(base).alias("base"), "rest")
