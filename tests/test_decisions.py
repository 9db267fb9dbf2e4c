"""Default decisions find defaulters and others alike."""

from creditlens.plans.decisions import decision_recall, default_decisions
from tests.helpers import data_dir


def test_recall_over_folds(spark):
    assert decision_recall(spark, data_dir("sf0.1")) >= 0.6


def test_every_new_application_is_decided(spark, odd):
    rows = default_decisions(spark, odd)
    new = spark.read.parquet(f"{odd}/application_test.parquet")
    assert rows.count() == new.count() and rows.where("target IS NULL OR target NOT IN (0, 1)").count() == 0
