"""Compute bin edges from exact value counts over all training rows, so they are independent of partitioning."""

import json
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.operators.ordered import running_totals
from parcelcast.workspace import materialize_to_parquet

_LABEL_INDEX = -1
_N_QUARTILES = 4

# A heavy hitter needs one bin of its own and may split the surrounding bin in two.
_BINS_PER_HEAVY_HITTER = 2


def fit_bins(
    df: DataFrame, n_rows: int, max_bins: int
) -> tuple[list[np.ndarray], list[float]]:
    """Return the bin edges for each feature in ``inputs``, and the minimum, three quartiles and maximum of ``label``.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Otherwise, each heavy hitter (a value
    frequent enough to fill a bin, such as a missing-value sentinel) gets its own bin, and the remaining rows are split
    into equal-frequency bins.
    """
    label_and_inputs = F.array_prepend(
        F.col("inputs").cast("array<double>"), F.col("label")
    )
    exploded = df.select(F.posexplode(label_and_inputs)).selectExpr(
        f"pos + {_LABEL_INDEX} AS input", "col AS value"
    )
    counts = materialize_to_parquet(
        exploded.groupBy("input", "value").agg(F.count("*").alias("n"))
    )

    top_counts = defaultdict(list)
    rank = F.row_number().over(
        Window.partitionBy("input").orderBy(F.desc("n"), "value")
    )
    for row in (
        counts.withColumn("rank", rank).filter(F.col("rank") <= max_bins + 1).collect()
    ):
        top_counts[row.input].append((row.n, row.value))
    heavy_hitters = [
        {},
        *(
            _find_heavy_hitters(top_counts[i], n_rows, max_bins)
            for i in range(len(top_counts) - 1)
        ),
    ]
    n_bins = [
        _N_QUARTILES,
        *(
            max_bins - _BINS_PER_HEAVY_HITTER * len(hitters)
            for hitters in heavy_hitters[1:]
        ),
    ]
    n_remaining = [n_rows - sum(hitters.values()) for hitters in heavy_hitters]

    remaining = counts.filter(
        ~F.array_contains(
            _lookup_by_input(list(map(list, heavy_hitters)), "array<double>"),
            F.col("value"),
        )
    )
    bins = _lookup_by_input(n_bins, "long")
    total = _lookup_by_input(n_remaining, "long")
    cum_count = F.col("so_far")
    prev_cum_count = F.col("so_far") - F.col("n")
    is_bin_end = F.call_function("div", cum_count * bins, total) > F.call_function(
        "div", prev_cum_count * bins, total
    )
    cut_points = defaultdict(dict)
    for row in (
        running_totals(remaining, {"so_far": "n"}, "value", ["input"])
        .filter(is_bin_end | (prev_cum_count == 0))
        .collect()
    ):
        cut_points[row.input][row.value] = row.so_far

    label_cuts = cut_points[_LABEL_INDEX].items()
    quartiles = [
        min(value for value, rank in label_cuts if rank * _N_QUARTILES >= i * n_rows)
        for i in range(_N_QUARTILES + 1)
    ]
    return [
        _build_bin_edges(list(hitters), list(cut_points[i]))
        for i, hitters in enumerate(heavy_hitters[1:])
    ], quartiles


def _find_heavy_hitters(
    top_counts: Sequence[tuple[int, float]], n_rows: int, max_bins: int
) -> dict[float, int]:
    """Return the values that get a dedicated bin, mapped to their counts."""
    if len(top_counts) <= max_bins:
        return {value: n for n, value in top_counts}
    heavy_hitters, bins_left = {}, max_bins
    for n, value in sorted(top_counts, reverse=True):
        if n * bins_left < n_rows or bins_left <= _BINS_PER_HEAVY_HITTER:
            break
        heavy_hitters[value], n_rows, bins_left = (
            n,
            n_rows - n,
            bins_left - _BINS_PER_HEAVY_HITTER,
        )
    return heavy_hitters


def _lookup_by_input(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")[
        F.col("input") - _LABEL_INDEX
    ]


def _build_bin_edges(heavy_hitters: list[float], cut_points: list[float]) -> np.ndarray:
    """Merge heavy hitters and quantile cut points into right-inclusive bin edges.

    ``cut_points`` holds the minimum of the remaining values and the upper bound of each of their bins.
    """
    hitters = np.array(heavy_hitters, np.float32)
    quantiles = np.sort(np.array(cut_points, np.float32))
    # Only heavy hitters strictly inside the range of the remaining values also need a lower edge.
    interior_hitters = (
        hitters[(hitters > quantiles[0]) & (hitters < quantiles[-1])]
        if len(quantiles)
        else quantiles
    )
    upper_edges = quantiles[1:] if len(quantiles) > 1 else quantiles
    return np.unique(
        np.concatenate(
            [hitters, upper_edges, np.nextafter(interior_hitters, np.float32(-np.inf))]
        )
    )[:-1]
