"""Tests for scratch directories, broadcast size limits and task retries."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.comparing import assert_same_rows, run_sql
from wattloom import runtime
from wattloom.plans.daily import clean_daily_table
from wattloom.queries.cleaning_sql import REMOVE_OUTLIER_DAYS


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.new_scratch_path(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, rows, is_broadcast
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    runtime.prepare_lookup_table(spark.range(rows)).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(odd, odd_dir, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for this test.")

    days_df = odd("site_days")
    result = clean_daily_table(
        days_df.mapInArrow(fail_at_end_of_first_attempt, days_df.schema), str(tmp_path)
    )
    expected = run_sql(odd_dir, REMOVE_OUTLIER_DAYS)
    assert_same_rows(result["cleaned"], expected)
    assert (result.report["rows"], result.report["rows_kept"]) == (
        days_df.count(),
        len(expected),
    )
