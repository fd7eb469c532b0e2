"""Temporary tables of a run go when nothing reads them any more."""

import os

import pytest

from shelfwise.session import materialize, temporary_tables


def folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_results_outlive_their_block_only(spark):
    with temporary_tables(spark):
        with temporary_tables(spark):
            inner = folder(materialize(spark.range(3), "inner"))
            result = materialize(spark.range(4), "result", result=True)
        assert not os.path.exists(inner)
        assert result.count() == 4
        kept = materialize(result, "kept", result=True)
        passing = folder(result)
    assert not os.path.exists(passing)
    assert kept.count() == 4


def test_failed_runs_leave_no_tables(spark):
    with pytest.raises(RuntimeError), temporary_tables(spark):
        made = folder(materialize(spark.range(3), "failed"))
        raise RuntimeError
    assert not os.path.exists(made)
