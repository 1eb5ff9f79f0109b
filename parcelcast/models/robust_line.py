"""Least absolute deviations (LAD) regression for groups of any size, using a cutting-plane method (Levin, 1965).

A line is parameterised as (level at the mean x, slope), and its MAE is convex in those parameters. Each group tracks
a polygon of the lines that could still improve on its best fit by more than the tolerance. One Spark aggregation
evaluates the MAE and gradient on a grid of candidate lines, and each gradient clips the polygon. An empty polygon
proves that the best fit is within tolerance, a guarantee that iteratively reweighted least squares cannot give.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.operators.joins import Lookup
from parcelcast.shipping import register_pickle_by_value
from parcelcast.workspace import checkpoint

register_pickle_by_value(__name__)

_MAX_PASSES = 100
_ABSOLUTE_TOLERANCE = 1e-7

# Offsets of the candidate lines from a polygon's centre, as multiples of its two semi-axes.
_GRID = (-0.9, -0.45, -0.12, 0.0, 0.12, 0.45, 0.9)

_SEARCH_STATE_TYPE = """struct<
    mae: double, level: double, slope: double, polygon: array<array<double>>, trials: array<array<double>>
>"""


def fit_lad_lines(
    df: DataFrame, x: str, y: str, by: Sequence[str], tolerance: float = 5e-4
) -> DataFrame:
    """Fit a LAD line per group with at least two distinct ``x`` values, returning n_rows, slope, intercept and mae.

    The MAE is within a relative ``tolerance`` of the optimum. Rows with a null ``x`` or ``y`` are dropped.
    """
    if not by:
        return fit_lad_lines(
            df.withColumn("_all", F.lit(0)), x, y, ["_all"], tolerance
        ).drop("_all")
    pairs_df = df.select(
        *by, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    points_df = pairs_df.dropna(subset=["x", "y"])
    template_df = points_df.select(
        *by, F.array("x").alias("x"), F.array("y").alias("y")
    )
    blocks_df = checkpoint(points_df.mapInArrow(_pack, template_df.schema))

    @F.arrow_udf(_SEARCH_STATE_TYPE)
    def update_states(states: pa.Array, evaluations: pa.Array) -> pa.Array:
        group_inputs = zip(states.to_pylist(), evaluations.to_pylist())
        return pa.array(
            [_update_search_state(*args, tolerance) for args in group_inputs],
            states.type,
        )

    initial_df = _build_initial_polygons(
        blocks_df.select(*by, F.inline(F.arrays_zip("x", "y"))), by
    )
    state_df = checkpoint(
        initial_df.withColumn("search", update_states("search", "search.trials"))
    )
    n_stored_rows = None
    for _ in range(_MAX_PASSES):
        active_df = state_df.filter(F.size("search.trials") > 0)
        n_active_rows = active_df.agg(F.sum("n_rows")).first()[0]
        if not n_active_rows:
            intercept = F.col("search.level") - F.col("search.slope") * F.col("mean_x")
            return state_df.select(
                *by,
                "n_rows",
                "search.slope",
                intercept.alias("intercept"),
                "search.mae",
            )
        candidates = Lookup(
            active_df.select(*by, "mean_x", F.to_json("search.trials").alias("trials")),
            by,
        )
        n_stored_rows = n_stored_rows or n_active_rows
        if 4 * n_active_rows <= n_stored_rows:
            # Prune converged groups, which now account for most of the checkpointed points.
            blocks_df = checkpoint(
                candidates.attach(blocks_df)
                .dropna(subset="trials")
                .select(*template_df.columns)
            )
            n_stored_rows = n_active_rows
        evaluations_df = _evaluate_candidates(
            candidates.attach(blocks_df).dropna(subset="trials"), by
        )
        grouped = state_df.unionByName(
            evaluations_df, allowMissingColumns=True
        ).groupBy(*by)
        state_exprs = [
            F.first(name, ignorenulls=True).alias(name)
            for name in ("n_rows", "mean_x", "search")
        ]
        merged_df = grouped.agg(
            *state_exprs, F.collect_list("measured").alias("measured")
        )
        state_df = checkpoint(
            merged_df.withColumn("search", update_states("search", "measured")).drop(
                "measured"
            )
        )
    raise RuntimeError(f"The search for lines did not end within {_MAX_PASSES} passes")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect the x and y values into arrays, producing one row per batch and group."""
    for batch in batches:
        keys = batch.schema.names[:-2]
        grouped = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([("x", "list"), ("y", "list")])
        )
        yield from grouped.select([*keys, "x_list", "y_list"]).rename_columns(
            batch.schema.names
        ).to_batches()


def _build_initial_polygons(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a bounding box for each group's optimal line, which is no worse than the horizontal line at the mean y."""
    level_radius = F.stddev_pop("y") + _ABSOLUTE_TOLERANCE
    max_slope = (
        3
        * level_radius
        * (F.max("x") - F.min("x"))
        / F.nullif(F.var_pop("x"), F.lit(0.0))
    )
    signs = ((-1, -1), (1, -1), (1, 1), (-1, 1))
    bounding_box = F.array(
        *[
            F.array(F.avg("y") + level_sign * level_radius, slope_sign * max_slope)
            for level_sign, slope_sign in signs
        ]
    )
    initial_state = F.struct(
        F.lit(np.inf), F.lit(None), F.lit(None), bounding_box, F.array()
    ).cast(_SEARCH_STATE_TYPE)
    state_df = points_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg("x").alias("mean_x"),
        initial_state.alias("search"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    return state_df.filter("varies").drop("varies")


def _evaluate_candidates(blocks_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the MAE, level, slope and MAE gradient of each candidate line in each group."""

    @F.arrow_udf("array<array<double>>")
    def compute_block_sums(
        xs: pa.Array, ys: pa.Array, x_means: pa.Array, candidates: pa.Array
    ) -> pa.Array:
        sums = []
        for x, y, mean_x, lines in zip(
            xs, ys, x_means.to_pylist(), candidates.to_pylist()
        ):
            centred_x = x.values.to_numpy() - mean_x
            lines = np.array(json.loads(lines))
            errors = lines[:, :1] + lines[:, 1:] * centred_x - y.values.to_numpy()
            signs = np.sign(errors)
            columns = (
                np.abs(errors).sum(axis=1),
                lines,
                signs.sum(axis=1),
                signs @ centred_x,
            )
            sums.append(np.column_stack(columns).tolist())
        return pa.array(sums, pa.list_(pa.list_(pa.float64())))

    sums = F.explode(compute_block_sums("x", "y", "mean_x", "trials")).alias("sums")
    error, level, slope, *gradient = (F.col("sums")[i] for i in range(5))
    by_line = blocks_df.select(*by, F.size("x").alias("n"), sums).groupBy(
        *by, level.alias("level"), slope.alias("slope")
    )
    means = [F.sum(total) / F.sum("n") for total in (error, *gradient)]
    return by_line.agg(
        F.array(means[0], level, slope, *means[1:]).alias("measured")
    ).select(*by, "measured")


def _update_search_state(
    state: dict, evaluations: list[list[float]], tolerance: float
) -> dict:
    """Update one group's best line after a pass, clip its polygon and generate the next candidate lines."""
    evaluations = sorted(evaluations)
    if evaluations and evaluations[0][0] < state["mae"]:
        state["mae"], state["level"], state["slope"] = evaluations[0][:3]

    polygon = np.array(list(state["polygon"])).reshape(-1, 2)
    target_mae = min(state["mae"] / (1 + tolerance), state["mae"] - _ABSOLUTE_TOLERANCE)
    for mae, level, slope, *gradient in evaluations:
        polygon = _clip_polygon(
            polygon, mae + (polygon - (level, slope)) @ gradient - target_mae
        )
    if target_mae <= 0 or len(np.unique(polygon, axis=0)) < 3:
        return {**state, "polygon": [], "trials": []}
    return {
        **state,
        "polygon": polygon.tolist(),
        "trials": _sample_polygon_grid(polygon).tolist(),
    }


def _clip_polygon(polygon: np.ndarray, plane_values: np.ndarray) -> np.ndarray:
    """Clip a convex polygon to where a plane is at or below zero, given the plane's value at each vertex."""
    vertices = []
    for curr in range(len(polygon)):
        prev = curr - 1
        if (plane_values[prev] > 0) != (plane_values[curr] > 0):
            fraction = plane_values[prev] / (plane_values[prev] - plane_values[curr])
            vertices.append(polygon[prev] + fraction * (polygon[curr] - polygon[prev]))
        if plane_values[curr] <= 0:
            vertices.append(polygon[curr])
    return np.array(vertices).reshape(-1, 2)


def _sample_polygon_grid(polygon: np.ndarray) -> np.ndarray:
    """Sample a grid of points along a polygon's own axes, so that elongated polygons are also covered."""
    centre = polygon.mean(axis=0)
    semi_axes = np.linalg.qr(polygon - centre, mode="r") / np.sqrt(len(polygon))
    return np.unique(
        centre + np.array([(a, b) for a in _GRID for b in _GRID]) @ semi_axes, axis=0
    )
