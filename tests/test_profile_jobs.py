"""Column profile and schema audit."""

import pytest

from creditlens.plans import profile as Pr
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schema_audit_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(Pr.schema_audit(spark, base), Pr.SCHEMA_AUDIT_SQL, base)


def test_schema_audit_flags_drift(spark, sf001):
    declared = {"bureau": {"sk_id_curr": "bigint", "credit_type": "bigint", "not_there": "double"}}
    rows = {r["column_name"]: r for r in Pr.schema_audit(spark, sf001, declared).collect()}
    assert rows["not_there"]["present"] is False and rows["not_there"]["null_count"] is None
    assert rows["credit_type"]["uncastable"] > 0
    assert rows["amt_annuity"]["expected"] is False and rows["amt_annuity"]["uncastable"] is None


def test_column_profile_counts(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in Pr.column_profile(spark, odd).collect()}
    con = duck(odd)
    for t in Pr.PROFILED_TABLES:
        cols = [r[0] for r in con.execute(f"DESCRIBE {t}").fetchall()]
        for c in cols[:40]:
            n_null, n_distinct = con.execute(
                f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM {t}").fetchall()[0]
            r = got[(t, c)]
            assert (r["n_null"], r["n_distinct"]) == (n_null, n_distinct), (t, c)
            smallest = [x[0] for x in con.execute(
                f"SELECT DISTINCT {c} FROM {t} WHERE {c} IS NOT NULL ORDER BY 1 LIMIT 3").fetchall()]
            assert len(r["samples"]) == len(smallest)
    assert got[("bureau", "credit_type")]["description"] is not None
    assert got[("application_train", "sk_id_curr")]["description"] is not None
