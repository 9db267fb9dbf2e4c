"""Modelling jobs: metrics of a risk score, stratified splits, feature
preparation, classifiers, scoring and neighbour voting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import clean
from creditlens.operators import metrics as M
from creditlens.operators import models as Mo
from creditlens.operators import prepare as P
from creditlens.operators import split as Sp
from creditlens.operators.neighbors import knn
from creditlens.sources.schema import DECLARED_TYPES, roles
from creditlens.sources.tables import read_table

KEY = "sk_id_curr"
LABEL = "target"


def application_frame(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Application rows ready for models: text flags as 0/1 and the
    ``days_employed`` sentinel as null."""
    t = read_table(spark, base_dir, table)
    cols = []
    for c in t.columns:
        if c in ("flag_own_car", "flag_own_realty"):
            cols.append(clean.flag_to_int(c).alias(c))
        elif c == "days_employed":
            cols.append(clean.sentinel_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return t.select(*cols)


def application_spec(columns: list[str], exclude: tuple = ()) -> P.FeatureSpec:
    """Every application column except the id and label, by role."""
    r = roles("application_train")
    numeric = [c for c in columns if r.get(c) in ("numeric", "flag") and c not in exclude]
    categorical = [c for c in columns if r.get(c) == "categorical" and c not in exclude]
    return P.FeatureSpec(numeric, categorical)


def drop_empty(spec: P.FeatureSpec, train: DataFrame) -> P.FeatureSpec:
    """Remove columns with no training value (they cannot be imputed)."""
    row = train.agg(*[F.count(c).alias(c) for c in spec.columns()]).first()
    keep = {c for c in spec.columns() if row[c] > 0}
    return P.FeatureSpec([c for c in spec.numeric if c in keep],
                         [c for c in spec.categorical if c in keep])


# --- metrics of a fixed risk score -------------------------------------------------------

def _risk_score(spark, base_dir):
    t = read_table(spark, base_dir, "application_train")
    return t.where(F.col("ext_source_2").isNotNull()).select(
        (-F.col("ext_source_2")).alias("score"), LABEL)


def roc_curve_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points and area of the negated second external score."""
    return M.roc_curve(_risk_score(spark, base_dir), "score", LABEL)


_SCORE_SQL = """s AS (SELECT -ext_source_2 AS sc, target FROM application_train WHERE ext_source_2 IS NOT NULL),
c AS (SELECT sc, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN target = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY sc),
t AS (SELECT sum(pos) AS pp, sum(neg) AS nn FROM c),
r AS (SELECT sc, pos, neg,
             sum(pos) OVER (ORDER BY sc DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (ORDER BY sc DESC ROWS UNBOUNDED PRECEDING) AS fp FROM c)"""

ROC_CURVE_AUC_SQL = f"""
WITH {_SCORE_SQL},
a AS (SELECT sum(neg * (tp - pos + pos / 2.0)) / (any_value(pp) * any_value(nn)) AS auc FROM r, t)
SELECT CAST(sc AS DOUBLE) AS threshold, fp / nn AS fpr, tp / pp AS tpr, auc FROM r, t, a
UNION ALL SELECT CAST('Infinity' AS DOUBLE), 0.0, 0.0, auc FROM a
"""


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points and average precision of the same score."""
    return M.precision_recall(_risk_score(spark, base_dir), "score", LABEL)


AVERAGE_PRECISION_SQL = f"""
WITH {_SCORE_SQL},
a AS (SELECT sum(pos / pp * tp / (tp + fp)) AS ap FROM r, t)
SELECT CAST(sc AS DOUBLE) AS threshold, tp / (tp + fp) AS precision, tp / pp AS recall, ap FROM r, t, a
"""


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of the rule 'default when the second external score < 0.5'."""
    t = read_table(spark, base_dir, "application_train").where(F.col("ext_source_2").isNotNull())
    pred = t.select(LABEL, (F.col("ext_source_2") < 0.5).cast("int").alias("prediction"))
    return M.classification_report(pred, LABEL, "prediction")


CLASSIFICATION_METRICS_SQL = """
WITH p AS (SELECT target AS y, CASE WHEN ext_source_2 < 0.5 THEN 1 ELSE 0 END AS yhat
           FROM application_train WHERE ext_source_2 IS NOT NULL),
k AS (SELECT cls, count(*) FILTER (WHERE y = cls AND yhat = cls) AS tp,
             count(*) FILTER (WHERE y <> cls AND yhat = cls) AS fp,
             count(*) FILTER (WHERE y = cls AND yhat <> cls) AS fn
      FROM p, (VALUES (0), (1)) v(cls) GROUP BY cls),
m AS (SELECT cls, coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS pr,
             coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS rc, tp + fn AS sup FROM k),
f AS (SELECT cls, pr, rc, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1, sup FROM m),
n AS (SELECT count(*) AS total, count(*) FILTER (WHERE y = yhat) AS correct FROM p)
SELECT CAST(cls AS VARCHAR) AS class_label, pr AS precision, rc AS recall, f1,
       CAST(sup AS BIGINT) AS support FROM f
UNION ALL SELECT 'macro', avg(pr), avg(rc), avg(f1), CAST(any_value(total) AS BIGINT) FROM f, n
UNION ALL SELECT 'weighted', sum(pr * sup) / any_value(total), sum(rc * sup) / any_value(total),
                 sum(f1 * sup) / any_value(total), CAST(any_value(total) AS BIGINT) FROM f, n
UNION ALL SELECT 'accuracy', NULL, NULL, correct / total, NULL FROM n
"""


# --- splits -----------------------------------------------------------------------------

def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five seeded folds keeping class shares (sizes differ by at most 1)."""
    t = read_table(spark, base_dir, "application_train").select(KEY, LABEL)
    return Sp.stratified_folds(t, LABEL, KEY, k, seed).select(KEY, LABEL, "fold")


STRATIFIED_FOLDS_SQL = Sp.folds_sql("application_train")


def stratified_holdout(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """An 80/20 split keeping class shares."""
    t = read_table(spark, base_dir, "application_train").select(KEY, LABEL)
    return Sp.stratified_holdout(t, LABEL, KEY, 0.2, seed).select(KEY, LABEL, "part")


STRATIFIED_HOLDOUT_SQL = Sp.holdout_sql("application_train")


# --- preparation ------------------------------------------------------------------------

IMPUTE_NUMERIC = ["amt_annuity", "amt_goods_price", "ext_source_1", "ext_source_2",
                  "ext_source_3", "own_car_age"]
IMPUTE_CATEGORICAL = ["occupation_type", "name_type_suite"]


def impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training medians for numbers and most frequent training values for
    categories, applied to train and test rows."""
    train = read_table(spark, base_dir, "application_train")
    test = read_table(spark, base_dir, "application_test")
    fills = {**P.fit_medians(train, IMPUTE_NUMERIC), **P.fit_modes(train, IMPUTE_CATEGORICAL)}
    both = train.select(KEY, *IMPUTE_NUMERIC, *IMPUTE_CATEGORICAL).unionByName(
        test.select(KEY, *IMPUTE_NUMERIC, *IMPUTE_CATEGORICAL))
    return P.apply_fills(both, fills, [KEY])


IMPUTE_SQL = ("WITH f AS (SELECT " + ", ".join(
    f"median({c}) AS {c}" for c in IMPUTE_NUMERIC) + ", " + ", ".join(
    f"(SELECT {c} FROM application_train WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}" for c in IMPUTE_CATEGORICAL)
    + " FROM application_train),\nb AS (SELECT sk_id_curr, " + ", ".join(IMPUTE_NUMERIC + IMPUTE_CATEGORICAL)
    + " FROM application_train UNION ALL SELECT sk_id_curr, " + ", ".join(IMPUTE_NUMERIC + IMPUTE_CATEGORICAL)
    + " FROM application_test)\nSELECT b.sk_id_curr, " + ", ".join(
    f"coalesce(b.{c}, f.{c}) AS {c}" for c in IMPUTE_NUMERIC + IMPUTE_CATEGORICAL) + " FROM b, f")

SCALE_COLUMNS = ["amt_income_total", "amt_credit", "days_birth", "ext_source_2"]


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean and population std applied to train and test rows."""
    train = read_table(spark, base_dir, "application_train")
    test = read_table(spark, base_dir, "application_test")
    params = P.fit_scaler(train, SCALE_COLUMNS)
    both = train.select(KEY, *SCALE_COLUMNS).unionByName(test.select(KEY, *SCALE_COLUMNS))
    return P.apply_scaler(both, params, [KEY])


STANDARD_SCALE_SQL = ("WITH f AS (SELECT " + ", ".join(
    f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in SCALE_COLUMNS)
    + " FROM application_train),\nb AS (SELECT sk_id_curr, " + ", ".join(SCALE_COLUMNS)
    + " FROM application_train UNION ALL SELECT sk_id_curr, " + ", ".join(SCALE_COLUMNS)
    + " FROM application_test)\nSELECT b.sk_id_curr, " + ", ".join(
    f"CASE WHEN b.{c} IS NULL THEN NULL WHEN f.{c}_s = 0 THEN 0.0 "
    f"ELSE (b.{c} - f.{c}_m) / f.{c}_s END AS {c}" for c in SCALE_COLUMNS) + " FROM b, f")

ONE_HOT_COLUMNS = ["name_income_type", "name_education_type", "name_contract_type"]


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators per training category (long form) for train and test rows;
    null and unseen values give all zeros."""
    train = read_table(spark, base_dir, "application_train")
    test = read_table(spark, base_dir, "application_test")
    vocab = P.vocabulary(train, ONE_HOT_COLUMNS)
    both = train.select(KEY, *ONE_HOT_COLUMNS).unionByName(test.select(KEY, *ONE_HOT_COLUMNS))
    return P.one_hot_long(both, vocab, KEY)


ONE_HOT_ENCODE_SQL = ("WITH v AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM application_train WHERE {c} IS NOT NULL"
    for c in ONE_HOT_COLUMNS) + "),\nb AS (" + " UNION ALL ".join(
    f"SELECT sk_id_curr, '{c}' AS column_name, {c} AS x FROM {t}"
    for t in ("application_train", "application_test") for c in ONE_HOT_COLUMNS)
    + ")\nSELECT b.sk_id_curr, v.column_name, v.value, "
      "CAST(CASE WHEN b.x = v.value THEN 1 ELSE 0 END AS BIGINT) AS indicator "
      "FROM b JOIN v ON b.column_name = v.column_name")


def model_input_preparation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full preparation fitted on training rows and applied to every application, as
    one feature array per row: numbers filled with the exact median and scaled by mean
    and population std, then an indicator per training category, nulls filled with the
    most frequent one. Unseen categories give all zeros."""
    train = application_frame(spark, base_dir, "application_train")
    test = application_frame(spark, base_dir, "application_test")
    spec = drop_empty(application_spec(train.columns), train)
    fills = P.fit_medians(train, spec.numeric) | P.fit_modes(train, spec.categorical)
    scale = P.fit_scaler(P.apply_fills(train, fills, []), spec.numeric)
    filled = P.apply_fills(train.drop(LABEL).unionByName(test), fills, [KEY])
    scaled = P.apply_scaler(filled, scale, [KEY, *spec.categorical])
    shown = [F.coalesce(F.col(c) == v, F.lit(False)).cast("double") for c, vs in P.vocabulary(train, spec.categorical).items() for v in vs]
    return scaled.select(KEY, F.array(*spec.numeric, *shown).alias("features"))


# --- classifiers ------------------------------------------------------------------------

def _train_test(spark, base_dir):
    train = application_frame(spark, base_dir, "application_train")
    test = application_frame(spark, base_dir, "application_test")
    spec = drop_empty(application_spec(train.columns), train)
    return train, test, spec


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree probability of default for every test application."""
    train, test, spec = _train_test(spark, base_dir)
    model = Mo.fit(Mo.boosted_trees(spec), train)
    return Mo.positive_probability(model, test, [KEY])


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest probability of default for every test application."""
    train, test, spec = _train_test(spark, base_dir)
    model = Mo.fit(Mo.random_forest(spec), train)
    return Mo.positive_probability(model, test, [KEY])


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic-regression probability of default for every test application."""
    train, test, spec = _train_test(spark, base_dir)
    model = Mo.fit(Mo.logistic_regression(spec, n_rows=train.count()), train)
    return Mo.positive_probability(model, test, [KEY])


def soft_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean probability of boosted trees, random forest and logistic regression."""
    train, test, spec = _train_test(spark, base_dir)
    members = [Mo.fit(Mo.boosted_trees(spec), train), Mo.fit(Mo.random_forest(spec), train),
               Mo.fit(Mo.logistic_regression(spec, n_rows=train.count()), train)]
    return Mo.soft_vote(members, test, [KEY])


KNN_FEATURES = ["amt_income_total", "amt_credit", "days_birth", "ext_source_2", "ext_source_3"]


def knn_classify(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Share of defaulters among the five nearest training applications of
    each test application (training medians for nulls, standardised)."""
    train = read_table(spark, base_dir, "application_train")
    test = read_table(spark, base_dir, "application_test")
    med = P.fit_medians(train, KNN_FEATURES)
    tr = P.apply_fills(train.select(KEY, LABEL, *[F.col(c).cast("double").alias(c) for c in KNN_FEATURES]),
                       med, [KEY, LABEL])
    te = P.apply_fills(test.select(KEY, *[F.col(c).cast("double").alias(c) for c in KNN_FEATURES]),
                       med, [KEY])
    scale = P.fit_scaler(tr, KNN_FEATURES)
    tr_s = P.apply_scaler(tr, scale, [KEY, LABEL])
    te_s = P.apply_scaler(te, scale, [KEY])
    nn = knn(te_s, tr_s.withColumnRenamed(KEY, "ref_id"), KEY, "ref_id", KNN_FEATURES, k)
    labels = tr_s.select(F.col(KEY).alias("ref_id"), LABEL)
    votes = nn.join(labels, "ref_id").groupBy(KEY).agg(
        F.avg(F.col(LABEL).cast("double")).alias("probability"))
    return te_s.select(KEY).join(votes, KEY, "left")


KNN_CLASSIFY_SQL = """
WITH m AS (SELECT """ + ", ".join(f"median({c}) AS {c}" for c in KNN_FEATURES) + """ FROM application_train),
tr0 AS (SELECT t.sk_id_curr, t.target, """ + ", ".join(f"coalesce(CAST(t.{c} AS DOUBLE), m.{c}) AS {c}" for c in KNN_FEATURES) + """ FROM application_train t, m),
te0 AS (SELECT t.sk_id_curr, """ + ", ".join(f"coalesce(CAST(t.{c} AS DOUBLE), m.{c}) AS {c}" for c in KNN_FEATURES) + """ FROM application_test t, m),
s AS (SELECT """ + ", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in KNN_FEATURES) + """ FROM tr0),
tr AS (SELECT sk_id_curr, target, """ + ", ".join(f"CASE WHEN s.{c}_s = 0 THEN 0.0 ELSE ({c} - s.{c}_m) / s.{c}_s END AS {c}" for c in KNN_FEATURES) + """ FROM tr0, s),
te AS (SELECT sk_id_curr, """ + ", ".join(f"CASE WHEN s.{c}_s = 0 THEN 0.0 ELSE ({c} - s.{c}_m) / s.{c}_s END AS {c}" for c in KNN_FEATURES) + """ FROM te0, s),
d AS (SELECT te.sk_id_curr AS q, tr.sk_id_curr AS r, tr.target,
             row_number() OVER (PARTITION BY te.sk_id_curr ORDER BY sqrt(""" + " + ".join(f"(te.{c} - tr.{c}) * (te.{c} - tr.{c})" for c in KNN_FEATURES) + """), tr.sk_id_curr) AS rk
      FROM te, tr)
SELECT q AS sk_id_curr, avg(CAST(target AS DOUBLE)) AS probability FROM d WHERE rk <= 5 GROUP BY q
"""
