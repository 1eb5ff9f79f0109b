"""Tests for leave-one-out imputation error metrics."""

import re

from parcelcast import limits
from parcelcast.operators.diagnostics import leave_one_out_fill_errors
from tests.support import assert_same_rows, get_executed_plan


def test_finds_neighbours_across_range_buckets_without_full_shuffle(spark, set_conf):
    set_conf(limits.ROWS_PER_TASK, 16)
    df = spark.range(41).selectExpr(
        "0 AS g", "id", "double(id * id) AS x", "IF(id % 20 = 0, double(id), NULL) AS y"
    )
    errors_df = leave_one_out_fill_errors(df, ["x", "y"], "id", ["g"])
    metrics_df = errors_df.select(
        "column_name", "n_tested", "mae_forward", "mae_interpolated"
    )
    assert_same_rows(metrics_df, [("x", 39, 39.0, 1.0), ("y", 1, 20.0, 0.0)])
    assert not re.search(
        r"Exchange hashpartitioning\(g#\d+, column_name#\d+, \D",
        get_executed_plan(errors_df),
    )
