"""Tests comparing least absolute deviations (LAD) regression with brute-force reference solutions."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from parcelcast.models.robust_line import fit_lad_lines
from parcelcast.plans.error_reports import robust_tax_fit
from tests.support import make_df


def min_mae_by_pairs(x, y):
    """Return the minimum MAE by trying every pair of points, since some optimal line passes through two of them."""
    lines = [
        ((y[j] - y[i]) / (x[j] - x[i]), i)
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    ]
    return min(np.abs(y - y[i] - slope * (x - x[i])).mean() for slope, i in lines)


def min_mae_by_slope(x, y):
    """Return the minimum MAE by ternary search over the slope.

    With the intercept set to the median residual, the MAE is convex in the slope.
    """

    def compute_mae(slope):
        return np.abs(y - slope * x - np.median(y - slope * x)).mean()

    low, high = -10.0, 10.0
    for _ in range(200):
        third = (high - low) / 3
        low, high = (
            (low, high - third)
            if compute_mae(low + third) < compute_mae(high - third)
            else (low + third, high)
        )
    return compute_mae(low)


def assert_near_optimal_fit(row, x, y, min_mae):
    assert row.n_rows == len(x)
    assert row.mae == pytest.approx(
        np.abs(y - row.intercept - row.slope * x).mean(), rel=1e-6, abs=1e-7
    )
    assert row.mae <= max(1.001 * min_mae, min_mae + 1e-6)


def test_fit_is_near_optimal_for_edge_case_groups(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(1e5, 9e5, 60)
    groups = {
        "heavy_tails": (x, x / 80 + 100 * rng.standard_cauchy(60)),
        "far_point": (np.append(x, 1e10), np.append(x / 80 + rng.normal(size=60), 0)),
        "far_from_zero": (x / 1e4 + 1e8, rng.normal(size=60)),
        "exact": (x, 3 + x / 7),
        "mostly_exact": (x, np.where(np.arange(60) < 5, 1e7, 3 - x)),
        "flat": (x, np.full(60, 4.0)),
        "two_points": (np.array([1.0, 2.0]), np.array([5.0, -5.0])),
        None: (np.array([0.0, 0.0, 1.0, 1.0]), np.array([0.0, 2.0, 0.0, 2.0])),
    }
    rows = [
        (name, *point) for name, columns in groups.items() for point in zip(*columns)
    ]
    rows += [
        ("one_x", 0.1, 1.0),
        ("one_x", 0.1, 2.0),
        ("one_x", 5.0, None),
        ("flat", None, 9.0),
    ]
    fits = fit_lad_lines(
        make_df(spark, "g string, x double, y double", rows), "x", "y", ["g"]
    ).collect()
    assert {row.g for row in fits} == set(groups)
    for row in fits:
        assert_near_optimal_fit(row, *groups[row.g], min_mae_by_pairs(*groups[row.g]))


def test_empty_input_returns_no_fits(spark):
    assert (
        fit_lad_lines(make_df(spark, "x double, y double", []), "x", "y", []).collect()
        == []
    )


def test_robust_tax_fit_is_near_optimal_per_county(spark, medium_dir):
    fits = robust_tax_fit(spark, medium_dir).collect()
    assert fits
    for row in fits:
        parcels_pdf = pd.read_parquet(f"{medium_dir}/properties_{row.snapshot}.parquet")
        county_pdf = parcels_pdf[parcels_pdf.regionidcounty == row.regionidcounty]
        x, y = county_pdf[["taxvaluedollarcnt", "taxamount"]].dropna().to_numpy().T
        assert_near_optimal_fit(row, x, y, min_mae_by_slope(x, y))
