"""Tests that every job with an exact result matches its reference SQL statement run in DuckDB."""

import pytest

from parcelcast import limits
from parcelcast.cli import discover_jobs
from parcelcast.statements import load_statement, list_statement_names
from tests.support import assert_same_table, run_duckdb_sql


def check(spark, job, input_dir):
    assert_same_table(
        discover_jobs()[job](spark, input_dir).toArrow(),
        run_duckdb_sql(load_statement(job), input_dir),
    )


@pytest.mark.parametrize("job", list_statement_names())
def test_job_matches_reference_sql_on_edge_case_tables(spark, awkward_dir, job):
    check(spark, job, awkward_dir)


@pytest.mark.parametrize("job", ["city_quarter_error_report", "format_labels"])
def test_job_matches_reference_sql_on_sample_tables(spark, small_dir, job):
    check(spark, job, small_dir)


@pytest.mark.parametrize(
    "job", ["city_quarter_error_report", "encode_categoricals", "baseline_backtest_mae"]
)
def test_job_matches_reference_sql_with_broadcast_disabled_and_skewed_keys(
    spark, awkward_dir, set_conf, job
):
    set_conf(limits.BROADCAST_BYTES, 0)
    set_conf(limits.ROWS_PER_TASK, 100)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    check(spark, job, awkward_dir)
