"""Properties of the model, split and sampling jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.plans import modeling as Md


def test_folds_are_balanced_and_stable(spark, sf001):
    a = Md.stratified_folds(spark, sf001).toPandas()
    b = Md.stratified_folds(spark, sf001).toPandas()
    assert a.sort_values("sk_id_curr").equals(b.sort_values("sk_id_curr"))
    sizes = a.groupby(["target", "fold"]).size().unstack()
    assert ((sizes.max(axis=1) - sizes.min(axis=1)) <= 1).all()
    assert a["sk_id_curr"].is_unique
