"""Application-table jobs against their SQL statements."""

import pytest

from creditlens.plans import applications as A
from tests.helpers import assert_same_rows

CASES = [
    (A.flags_to_int, A.FLAGS_TO_INT_SQL),
    (A.applicant_age, A.APPLICANT_AGE_SQL),
    (A.car_owner_missing_age, A.CAR_OWNER_MISSING_AGE_SQL),
    (A.missing_by_group, A.MISSING_BY_GROUP_SQL),
    (A.housing_column_selection, A.HOUSING_COLUMN_SELECTION_SQL),
    (A.sparse_column_report, A.SPARSE_COLUMN_REPORT_SQL),
    (A.missing_counts, A.MISSING_COUNTS_SQL),
    (A.category_distribution, A.CATEGORY_DISTRIBUTION_SQL),
    (A.proportion_ci, A.PROPORTION_CI_SQL),
    (A.category_vocabulary, A.CATEGORY_VOCABULARY_SQL),
    (A.faceted_category_counts, A.FACETED_CATEGORY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_housing_columns_order(spark, sf001):
    cols = A.housing_column_selection(spark, sf001).columns
    assert cols[0] == "sk_id_curr" and cols[15] == "totalarea_mode" and len(cols) == 20


def test_flag_values():
    from pyspark.sql import SparkSession
    from creditlens.functions.clean import flag_to_int
    spark = SparkSession.getActiveSession()
    # Made-up flag texts, including case and white-space variants.
    df = spark.createDataFrame([("Y",), ("No",), ("True",), (None,), ("y",), ("yes ",), ("False",)],
                               "f string")
    got = [r[0] for r in df.select(flag_to_int("f")).collect()]
    assert got == [1, 0, 1, 0, 0, 0, 0]
