"""The delinquency monitor over files that arrive in parts, late and twice."""

import pytest

from creditlens.streaming.delinquency import credit_states, current_states, delinquency_monitor, start_monitor

COLUMNS = "sk_id_bureau bigint, months_balance bigint, status string"


def test_late_and_repeated_files(spark, tmp_path):
    arrivals = [[(1, -2, "0"), (1, -1, "C"), (2, -5, "X")],
                [(1, -3, "4"), (1, -1, "2"), (2, -1, "1")],  # late, and a second status for a month
                [(1, -2, "0"), (1, -1, "C"), (2, -5, "X")],  # sent again
                [(2, -1, "5"), (3, -9, "C")]]
    source, sink, progress = [str(tmp_path / n) for n in ("in", "out", "progress")]
    for rows in arrivals:
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(source)
        start_monitor(spark, source, "*.parquet", sink, progress).awaitTermination()
    got = sorted(map(tuple, current_states(spark, sink).collect()))
    assert got == [(1, -1, "C", 1, "4"), (2, -1, "5", 1, "5"), (3, -9, "C", 0, None)]
    batches = spark.read.parquet(sink).count()
    start_monitor(spark, source, "*.parquet", sink, progress).awaitTermination()
    assert spark.read.parquet(sink).count() == batches


def test_small_files_share_a_batch(spark, tmp_path):
    source, sink, progress = [str(tmp_path / n) for n in ("in", "out", "progress")]
    spark.createDataFrame([(k, -1, "1") for k in range(8)], COLUMNS).repartition(4).write.parquet(source)
    start_monitor(spark, source, "*.parquet", sink, progress).awaitTermination()
    assert [r.batch for r in spark.read.parquet(sink).select("batch").distinct().collect()] == [0]
    assert current_states(spark, sink).count() == 8


@pytest.mark.parametrize("status,late,worst", [("1", 0, "1"), ("5", 1, "5"), ("X", 0, None)])
def test_single_row(spark, status, late, worst):
    row = credit_states(spark.createDataFrame([(7, 0, status)], COLUMNS)).first()
    assert tuple(row) == (7, 0, status, late, worst)


def test_table_stored_as_a_folder(spark, tmp_path):
    """Part files of a table are read, also by a monitor that starts again after new ones came."""
    path = f"{tmp_path}/bureau_balance.parquet"
    spark.createDataFrame([(1, -2, "0"), (2, -1, "3")], COLUMNS).repartition(2).write.parquet(path)
    assert delinquency_monitor(spark, str(tmp_path)).count() == 2
    spark.createDataFrame([(1, -1, "2")], COLUMNS).write.mode("append").parquet(path)
    assert {(r.sk_id_bureau, r.worst_status) for r in delinquency_monitor(spark, str(tmp_path)).collect()} == {(1, "2"), (2, "3")}
