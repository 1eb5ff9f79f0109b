"""Tests for missing-value imputation and derived features."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import ArithmeticException

from parcelcast.operators import features, impute, ordered
from parcelcast.operators.buckets import compute_bucket_edges
from parcelcast.operators.columns import downcast_numeric
from tests.support import assert_same_rows, collect_column, get_executed_plan, make_df


def make_series_df(spark, values, dtype="double", keys=None):
    return make_df(
        spark, f"key long, x {dtype}", zip(keys or range(len(values)), values)
    )


def test_nan_to_null_only_affects_floating_point_columns(spark):
    df = make_df(
        spark, "a double, b float, c int", [(math.nan, math.nan, 0), (1.0, 2.0, 3)]
    )
    assert_same_rows(impute.nan_to_null(df), [(None, None, 0), (1.0, 2.0, 3)])


def test_sentinel_fill_handles_each_data_type(spark):
    day = dt.date(2020, 1, 1)
    df = make_df(
        spark,
        "a double, b long, c boolean, d string, e date",
        [(None,) * 5, (0.5, 1, False, "", day)],
    )
    assert_same_rows(
        impute.fill_sentinel(df, df.columns),
        [(-999.0, -999, -999, "-999", None), (0.5, 1, 0, "", day)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, None, 2], [1.0, 1.5, 2.0]), ([None, None], [None, None]), ([], [])],
)
def test_mean_fill_is_not_truncated_to_integers(spark, values, expected):
    assert (
        collect_column(
            impute.fill_mean(make_series_df(spark, values, "int"), ["x"]), "x", "key"
        )
        == expected
    )


def test_donor_mean_fill_is_per_group_including_null_keys(spark):
    rows = [("a", None, 10), ("a", 5, 30), (None, None, 7), ("b", None, None)]
    filled_df = impute.fill_donor_mean(
        make_df(spark, "g string, x double, donor double", rows), {"x": "donor"}, ["g"]
    )
    assert_same_rows(
        filled_df.drop("donor"), [("a", 20.0), ("a", 5.0), (None, 7.0), ("b", None)]
    )


def test_mode_fill_ignores_nulls_and_picks_lowest_on_ties(spark):
    filled_df = impute.fill_mode(
        make_series_df(spark, [None, 7, 7, None, 4, 4, None, 1]), "x"
    )
    assert collect_column(filled_df, "x", "key") == [4, 7, 7, 4, 4, 4, 4, 1]


def test_regression_fill_requires_two_distinct_predictor_values(spark):
    rows = [
        (1, 1, 3),
        (1, 2, 5),
        (1, 3, None),
        (1, 4, 9),
        (1, None, None),
        (2, 0.1, 1),
        (2, 0.1, 2),
        (2, 5, None),
    ]
    filled_df = impute.fill_regression(
        make_df(spark, "g int, x double, y double", rows), "y", "x", ["g"]
    )
    assert {
        (row.g, row.x): row.y
        for row in filled_df.where("x IS NULL OR x IN (3, 5)").collect()
    } == {
        (1, 3): pytest.approx(7),
        (1, None): None,
        (2, 5): None,
    }


def test_group_mean_is_null_for_null_keys(spark):
    df = make_df(spark, "city string, x double", [("a", 10), ("a", 30), (None, 5)])
    result = features.add_group_deviation(
        df, "city", "x", mean="mean", deviation="deviation"
    )
    assert_same_rows(
        result,
        [("a", 10.0, 20.0, 0.5), ("a", 30.0, 20.0, 0.5), (None, 5.0, None, None)],
    )


def test_downcast_skips_excluded_columns_and_raises_on_overflow(spark):
    df = make_df(spark, "id long, n long, x double", [(1 << 40, 1, 0.1)])
    assert downcast_numeric(df, {"id"}).dtypes == [
        ("id", "bigint"),
        ("n", "int"),
        ("x", "float"),
    ]
    with pytest.raises(ArithmeticException):
        downcast_numeric(df).collect()


def test_forward_fill_preserves_leading_nulls(spark):
    filled_df = ordered.forward_fill(
        make_series_df(spark, [None, "a", None, None, "", None], "string"), ["x"], "key"
    )
    assert collect_column(filled_df, "x", "key") == [None, "a", "a", "a", "", ""]


def test_interpolation_uses_row_position_not_key_distance(spark):
    df = make_series_df(
        spark, [None, 10, None, 40, None], keys=[-5, 0, 1, 100, 1 << 62]
    )
    assert collect_column(ordered.interpolate_linear(df, "x", "key"), "x", "key") == [
        None,
        10,
        25,
        40,
        40,
    ]


@pytest.mark.parametrize(
    ("position", "expected"), [(0, [1948, None, 1952]), (1, [2000, 1948, 1952])]
)
def test_override_replaces_null_or_non_null_value_at_position(
    spark, position, expected
):
    df = make_series_df(spark, [2000, None, 1952], keys=[3, 30, 300])
    assert (
        collect_column(ordered.override_at(df, "x", position, 1948, "key"), "x", "key")
        == expected
    )


@pytest.mark.parametrize("n_spans", [1, 7, 400])
def test_ordered_fill_matches_pandas_for_any_bucket_count(spark, n_spans):
    rng = np.random.default_rng(n_spans)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["a", "a", "b", "empty", None], 400),
            "key": np.arange(400) ** 3,
        }
    )
    pdf["x"] = np.where(
        (rng.random(400) < 0.5) | (pdf.g == "empty"), np.nan, rng.normal(size=400)
    )
    pdf.loc[100:260, "x"] = np.nan
    pdf["y"] = pdf.x
    df = impute.nan_to_null(
        make_df(
            spark, "g string, key long, x double, y double", pdf.itertuples(index=False)
        )
    )

    result = ordered.fill_in_order(
        df.repartition(5),
        "key",
        ["g"],
        carry=["x"],
        interpolate=["y"],
        position="pos",
        n_spans=n_spans,
    )
    groups = pdf.groupby("g", dropna=False)
    expected = pdf.assign(
        x=groups.x.ffill(),
        y=groups.y.transform(pd.Series.interpolate),
        pos=groups.cumcount(),
    )
    assert_same_rows(
        result,
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )


def test_ordered_fill_handles_empty_input(spark):
    assert (
        ordered.fill_in_order(
            make_series_df(spark, []), "key", interpolate=["x"], position="pos"
        ).collect()
        == []
    )


def test_gap_runs_are_classified_as_leading_inner_or_trailing(spark):
    rows = [(key, x, None) for key, x in enumerate([None, 1, None, None, 2, None])]
    df = make_df(spark, "key long, x int, y int", rows)
    expected = [
        ("x", 0, 1, "leading"),
        ("x", 2, 2, "inner"),
        ("x", 5, 1, "trailing"),
        ("y", 0, 6, "leading"),
    ]
    assert_same_rows(ordered.gap_runs(df, ["x", "y"], "key"), expected)


def test_range_buckets_stay_balanced_with_skewed_keys(spark):
    keys = np.arange(20_000) ** 4
    edges = compute_bucket_edges(
        spark.range(20_000).selectExpr("id * id * id * id AS key"), "key", 20
    )
    assert np.bincount(np.searchsorted(edges, keys)).max() < 2 * 20_000 / 20


def test_ordered_fill_does_not_shuffle_group_to_single_partition(spark):
    df = spark.range(500).selectExpr(
        "id % 2 AS g", "id AS key", "nullif(id % 3, 0) AS x", "id AS wide"
    )
    plan = get_executed_plan(ordered.fill_in_order(df, "key", ["g"], interpolate=["x"]))
    row_windows = [
        line for line in plan.splitlines() if "Window [" in line and "key#" in line
    ]
    assert row_windows and all(
        "windowspecdefinition(_span#" in line for line in row_windows
    )
    assert "SinglePartition" not in plan
