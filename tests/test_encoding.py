"""Tests for ordinal encoding and smoothed target encoding."""

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcast import limits
from parcelcast.operators.encoding import (
    OrdinalEncoder,
    TargetEncoder,
    target_encode_by_prior_days,
)
from tests.support import assert_same_rows, collect_column, make_df

CATEGORIES = {
    "text": ("string", ["a", "A", "", "null", None]),
    "long_text": ("string", ["x" * 5_000, "y"]),
    "number": ("double", [0.0, -0.0, 0.1, 1e21, None]),
    "narrow": ("float", [0.1, 3e10]),
    "whole": ("long", [1 << 53, (1 << 53) + 1, None]),
    "flag": ("boolean", [True, False, None]),
}
SCHEMA = "id int, label double, " + ", ".join(
    f"{name} {dtype}" for name, (dtype, _) in CATEGORIES.items()
)
IN_PLACE = {name: name for name in CATEGORIES}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    return [
        (
            row_id,
            rng.normal(),
            *[levels[rng.integers(len(levels))] for _, levels in CATEGORIES.values()],
        )
        for row_id in range(60)
    ]


def expected_target_encoding(row, train_rows):
    prior = statistics.fmean(other[1] for other in train_rows)
    category_labels = [
        [other[1] for other in train_rows if other[idx] == row[idx]]
        for idx in range(2, len(row))
    ]
    return (
        *row[:2],
        *[
            (sum(labels) + 20 * prior) / (len(labels) + 20)
            for labels in category_labels
        ],
    )


def test_ordinal_encoder_keeps_code_point_order_after_reload(spark, tmp_path):
    train_df = make_df(
        spark, "x string", zip(["b", "0", "A", "10", "9", "b", "\U0001f3e0", "Ａ"])
    )
    OrdinalEncoder.fit(train_df, ["x"]).save(str(tmp_path / "codes"))
    test_df = make_df(
        spark,
        "id int, x string",
        enumerate(["0", "10", "9", "A", "b", "Ａ", "\U0001f3e0", "new"]),
    )
    encoded_df = OrdinalEncoder.load(spark, str(tmp_path / "codes")).apply(
        test_df, ["x"]
    )
    assert collect_column(encoded_df, "x", "id") == list(range(8))


@pytest.mark.parametrize("broadcast_bytes", [10_000_000, 20_000])
def test_out_of_fold_target_encoding_matches_reference(
    spark, set_conf, rows, broadcast_bytes
):
    set_conf(limits.BROADCAST_BYTES, broadcast_bytes)
    df = make_df(spark, SCHEMA, rows)
    fold = F.col("id") % 3
    encoder = TargetEncoder.fit(
        df, list(CATEGORIES), F.col("label"), fold=fold, n_folds=3
    )
    expected = [
        expected_target_encoding(
            row, [other for other in rows if other[0] % 3 != row[0] % 3]
        )
        for row in rows
    ]
    assert_same_rows(encoder.apply(df, IN_PLACE, fold), expected)


def test_reloaded_target_encoder_uses_prior_for_unseen_categories(
    spark, tmp_path, rows
):
    TargetEncoder.fit(
        make_df(spark, SCHEMA, rows), list(CATEGORIES), F.col("label")
    ).save(str(tmp_path))
    test_rows = [*rows[:5], (99, 0.0, "new", None, 7.0, None, 7, True)]
    encoded_df = TargetEncoder.load(spark, str(tmp_path)).apply(
        make_df(spark, SCHEMA, test_rows), IN_PLACE
    )
    assert_same_rows(
        encoded_df, [expected_target_encoding(row, rows) for row in test_rows]
    )


def test_target_encoding_is_zero_without_out_of_fold_rows(spark):
    df = make_df(spark, "x string, label double", [("a", 5.0), ("a", 7.0)])
    encoder = TargetEncoder.fit(df, ["x"], F.col("label"), fold=F.lit(0), n_folds=2)
    assert_same_rows(encoder.apply(df, {"x": "x"}, F.lit(0)), [(0.0, 5.0), (0.0, 7.0)])


def test_prior_day_encoding_does_not_leak_same_day_labels(spark):
    day1 = dt.date(2020, 1, 1)
    day2 = dt.date(2020, 1, 2)
    rows = [(0, "a", 1.0, day1), (1, None, 3.0, day1)]
    rows += [(2, "a", 9.0, day2), (3, None, 9.0, day2), (4, "b", 9.0, day2)]
    df = make_df(spark, "id int, x string, label double, day date", rows)
    encoded_df = target_encode_by_prior_days(
        df, {"x": "encoded"}, "label", "day", smoothing=1
    )
    assert collect_column(encoded_df, "encoded", "id") == [0.0, 0.0, 1.5, 2.5, 2.0]
