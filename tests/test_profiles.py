"""Tests for column profiling, feature screening, correlations and medians."""

import datetime as dt
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from parcelcast import limits
from parcelcast.operators import medians, profile
from parcelcast.operators.correlation import pairwise_correlation
from parcelcast.operators.impute import nan_to_null
from parcelcast.operators.screening import (
    FeatureSelection,
    ScreeningRules,
    select_features,
)
from parcelcast.plans import profiling
from parcelcast.sources.schemas import ATTRIBUTES, DOUBLE_ATTRIBUTES, YEARS
from tests.support import assert_same_rows, get_executed_plan, make_df


def test_screening_threshold_boundaries(spark):
    columns = {
        "gaps_98": "IF(id < 40, id, NULL)",
        "gaps_over_98": "IF(id < 39, id, NULL)",
        "flag": "IF(id % 2 = 0, true, NULL)",
        "zeros": "IF(id % 2 = 0, 0D, -0D)",
        "empty": "CAST(NULL AS string)",
        "values_999": "id % 999",
        "values_999_and_null": "nullif(id % 1000, 0)",
        "huge_ids": "9007199254740992 + id % 2",
        "roomcnt": "id % 3",
        "unwanted": "id % 3",
    }
    df = spark.range(2_000).selectExpr(
        *[f"{sql} AS {name}" for name, sql in columns.items()]
    )
    assert select_features(
        df, df.columns, ScreeningRules(("unwanted",), ("cnt",))
    ) == FeatureSelection(
        selected=(
            "gaps_98",
            "values_999",
            "values_999_and_null",
            "huge_ids",
            "roomcnt",
        ),
        categorical=("gaps_98", "values_999", "huge_ids"),
        sparse=("gaps_over_98", "empty"),
        constant=("flag", "zeros"),
    )


def test_empty_table_profile_has_one_row_per_column(spark):
    empty_df = make_df(spark, "a int, b string", [])
    assert_same_rows(
        profile.exact_profile(empty_df, ["a", "b"]),
        [("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None)],
    )
    assert_same_rows(
        profile.table_shape({"empty": empty_df}, "a"), [("empty", 0, 2, 0)]
    )


def test_merged_value_ranges_detect_constant_columns(spark):
    schema = "same double, differs int, text string, empty int"
    dfs = [
        make_df(spark, schema, [row])
        for row in [(0.0, 9, "0.0", None), (-0.0, 10, "-0.0", None)]
    ]
    first_df, second_df = (profile.value_ranges(df, df.columns) for df in dfs)
    merged_df = profile.combine_value_ranges(first_df.union(second_df))
    assert [
        row.column_name for row in merged_df.where(profile.has_one_value()).collect()
    ] == ["same"]


def test_profiles_scan_each_table_once(spark, small_dir):
    for job in (
        profiling.null_profile,
        profiling.distinct_profile,
        profiling.approx_distinct_profile,
    ):
        assert get_executed_plan(job(spark, small_dir)).count("FileScan") == len(YEARS)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder_and_snapshots(request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, {
        year: pd.read_parquet(f"{input_dir}/properties_{year}.parquet")
        for year in YEARS
    }


def test_approx_distinct_counts_are_within_tolerance(spark, folder_and_snapshots):
    input_dir, tables = folder_and_snapshots
    scopes = {
        **{str(year): table for year, table in tables.items()},
        "all": pd.concat(tables.values()),
    }
    rows = profiling.approx_distinct_profile(spark, input_dir).collect()
    assert len(rows) == len(scopes) * len(ATTRIBUTES)
    for row in rows:
        non_null = scopes[row.scope][row.column_name].dropna()
        assert row.n_known == len(non_null)
        assert abs(row.approx_distinct - non_null.nunique()) <= max(
            2, 0.05 * non_null.nunique()
        )
        assert (row.approx_distinct == 0) == non_null.empty


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder_and_snapshots
):
    input_dir, tables = folder_and_snapshots
    rows = profiling.approx_quantile_profile(spark, input_dir).collect()
    assert len(rows) == len(YEARS) * len(DOUBLE_ATTRIBUTES) * len(profiling.PERCENTS)
    for row in rows:
        non_null = tables[row.snapshot][row.column_name].dropna()
        assert row.n_known == len(non_null) and (row.quantile is None) == non_null.empty
        if not non_null.empty:
            min_rank = (non_null < row.quantile).sum() + 1
            max_rank = (non_null <= row.quantile).sum()
            rank_tol = 0.001 * len(non_null) + 1
            assert (
                min_rank <= max_rank
                and min_rank - rank_tol
                <= len(non_null) * row.pct / 100
                <= max_rank + rank_tol
            )


def test_correlation_is_numerically_stable_across_batches_and_partitions(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(0)
    base = rng.integers(0, 10_000, 600).astype(float)
    pdf = pd.DataFrame(
        {"a": base, "b": rng.normal(base, 500), "c": base % 977, "constant": 0.1}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    large_offset_rows = pdf.assign(c=pdf.c + 7e13).itertuples(index=False)
    df = nan_to_null(
        make_df(
            spark, "a double, b double, c double, constant double", large_offset_rows
        )
    )

    rows = pairwise_correlation(df.repartition(3), df.columns[::-1]).collect()
    assert len(rows) == 6
    for row in rows:
        complete_pairs = pdf[[row.column_a, row.column_b]].dropna()
        expected = (
            None
            if row.column_b == "constant"
            else pytest.approx(complete_pairs.corr().iloc[0, 1], abs=1e-9)
        )
        assert (row.n_rows, row.correlation) == (len(complete_pairs), expected)


@pytest.fixture
def dated_values():
    rng = np.random.default_rng(1)
    values = np.where(
        rng.random(900) < 1 / 3, 0.5, np.round(rng.normal(0.4, 1, 900), 2)
    ).tolist()
    days = [
        dt.date(2020, 1, 1) + dt.timedelta(int(offset))
        for offset in rng.integers(0, 100, 900)
    ]
    rows = list(zip(rng.choice(["hot", "hot", "a", "b", None], 900), days, values))
    return [*rows, ("single", days[0], -1.0), ("gap", days[0], None), ("a", None, 99.0)]


@pytest.mark.parametrize("rows_per_task", [20, 10_000])
def test_lower_medians_are_exact(spark, set_conf, dated_values, rows_per_task):
    set_conf(limits.ROWS_PER_TASK, rows_per_task)
    groups = defaultdict(list)
    for group, _, value in dated_values:
        if value is not None:
            groups[group].append(value)
    df = make_df(spark, "g string, day date, x double", dated_values)
    expected = [
        (group, statistics.median_low(values)) for group, values in groups.items()
    ]
    assert_same_rows(medians.lower_medians(df, "x", ["g"]), expected)
    assert medians.lower_median(df, "x") == statistics.median_low(
        x for xs in groups.values() for x in xs
    )
    assert medians.lower_median(df.where("g = 'gap'"), "x") is None


def test_medians_before_cutoff_use_strictly_earlier_dates(spark, dated_values):
    cutoffs = [
        dt.date(2020, 1, 1),
        dt.date(2020, 1, 2),
        dt.date(2020, 2, 15),
        dt.date(2021, 1, 1),
        dt.date(2022, 1, 1),
    ]
    prior_values = defaultdict(list)
    for group, day, value in dated_values:
        for cutoff in cutoffs:
            if value is not None and day is not None and day < cutoff:
                prior_values[group, cutoff].append(value)
    df = make_df(spark, "g string, day date, x double", dated_values)
    expected = [
        (*key, statistics.median_low(values)) for key, values in prior_values.items()
    ]
    assert_same_rows(
        medians.lower_medians_before(df, "x", "day", cutoffs[::-1], ["g"]), expected
    )
    assert medians.lower_medians_before(df, "x", "day", [], ["g"]).collect() == []
