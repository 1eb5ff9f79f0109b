"""Split selection and leaf fitting from histograms that Spark has aggregated over all rows.

Growing one tree at a time takes one pass over the data per level. Unless ``sequential`` is set, trees are pipelined
instead: each pass fits the leaf values of the oldest pending tree and adds a split to each newer one, so every pass
finishes one tree. A tree's splits are therefore chosen a few rounds early, but its leaf values are always fitted to
the residuals after all earlier trees.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np

from parcelcast.models.blocks import RESIDUAL_GRID, PassRequest, Test, Tree
from parcelcast.models.booster import Booster, BoostingRound, should_stop_early
from parcelcast.models.settings import BoostingSettings
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The result of one pass for one model: the training and validation error sums, each growing tree's next split and
# gain (None if no split helps), and the leaf values of the fully grown tree if there is one.
PassDecisions = tuple[np.ndarray, list[tuple[Test, float] | None], np.ndarray | None]

# Gains below this are rounding noise.
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class TrainingMetadata:
    """The binning and label scaling used to pack examples into blocks, plus row counts.

    Attributes:
        edges: The bin edges of each feature.
        start: The base prediction, used to centre the labels.
        spread: The scale used to normalise the centred labels.
        n_train: The number of training rows.
        n_valid: The number of validation rows.
    """

    edges: Sequence[np.ndarray]
    start: float
    spread: float
    n_train: int
    n_valid: int

    @cached_property
    def n_bins(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges], int)


@dataclass
class _PendingTree:
    """A tree that is still being grown or is awaiting evaluation."""

    columns: list[int]
    levels_left: int
    tests: list[Test] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    values: list[float] = field(default_factory=list)


class TrainingState:
    """The training state of a single model."""

    def __init__(self, settings: BoostingSettings, metadata: TrainingMetadata) -> None:
        self.settings = settings
        self.is_done = False
        self._scales = metadata
        self._rounds: list[BoostingRound] = []
        self._n_started = 0
        self._saplings: list[_PendingTree] = []
        self._unmeasured: _PendingTree | None = None
        self._trees: list[Tree] = []
        self._n_applied = 0

    def next_request(self) -> PassRequest:
        """Start a new tree if one is due, and build the aggregation request for the next pass."""
        settings = self.settings
        pending_trees = self._saplings
        if self._n_started < settings.rounds and not (
            settings.sequential and pending_trees
        ):
            splittable = np.flatnonzero(self._scales.n_bins > 1)
            columns = np.random.default_rng(
                [settings.seed, self._n_started, 1]
            ).permutation(splittable)
            n_columns = math.ceil(settings.column_sample * splittable.size)
            pending_trees.append(
                _PendingTree(sorted(columns[:n_columns].tolist()), settings.depth)
            )
            self._n_started += 1
        growing = [
            (tree.tests, tree.columns) for tree in pending_trees if tree.levels_left
        ]
        return PassRequest(
            unapplied=self._trees[self._n_applied :],
            growing=growing,
            complete=(
                pending_trees[0].tests if len(growing) < len(pending_trees) else None
            ),
            absolute=settings.loss == "absolute",
            row_sample=settings.row_sample,
            multiplier=int(
                np.random.default_rng([settings.seed, len(self._trees)]).integers(
                    1 << 63
                )
            )
            * 2
            + 1,
        )

    def absorb(self, decisions: PassDecisions) -> None:
        """Apply the results of the last pass, advancing every pending tree by one step."""
        error_sums, best_splits, leaf_values = decisions
        if self._unmeasured:
            self._record_round(self._unmeasured, error_sums)
        pending_trees = self._saplings
        self._unmeasured = (
            pending_trees.pop(0)
            if pending_trees and not pending_trees[0].levels_left
            else None
        )
        for tree, best_split in zip(pending_trees, best_splits):
            self._add_test(tree, best_split)
        if self._unmeasured:
            self._unmeasured.values = leaf_values.tolist()
            self._trees.append((self._unmeasured.tests, leaf_values))

    def hand_over_trees(self) -> list[Tree]:
        """Mark all finished trees as applied and return them, or an empty list if training is done.

        The caller is responsible for persisting the updated residuals.
        """
        self._n_applied = len(self._trees)
        return [] if self.is_done else list(self._trees)

    def booster(self) -> Booster:
        """Build a model from the rounds completed so far."""
        metadata = self._scales
        edges = tuple(tuple(feature_edges.tolist()) for feature_edges in metadata.edges)
        return Booster(
            self.settings,
            edges,
            metadata.start,
            tuple(self._rounds),
            metadata.n_train,
            metadata.n_valid,
        )

    def to_json(self) -> dict[str, Any]:
        """Serialise the current model between passes, including pending trees if training is unfinished."""
        pending_state = {
            "n_started": self._n_started,
            "saplings": list(map(vars, self._saplings)),
            "unmeasured": self._unmeasured and vars(self._unmeasured),
            "trees": [
                (splits, leaf_values.tolist()) for splits, leaf_values in self._trees
            ],
        }
        return {
            "model": self.booster().to_json(),
            "unfinished": None if self.is_done else pending_state,
        }

    def resume(self, saved_state: dict[str, Any]) -> None:
        """Restore the state from :meth:`to_json` to resume training on freshly packed blocks of the same examples."""
        self._rounds = list(Booster.from_json(saved_state["model"]).rounds)
        self.is_done = (pending_state := saved_state["unfinished"]) is None
        if pending_state:
            self._n_started = pending_state["n_started"]
            self._saplings = [
                _PendingTree(**tree_fields) for tree_fields in pending_state["saplings"]
            ]
            self._unmeasured = pending_state["unmeasured"] and _PendingTree(
                **pending_state["unmeasured"]
            )
            self._trees = [
                (splits, np.array(leaf_values))
                for splits, leaf_values in pending_state["trees"]
            ]

    def _add_test(
        self, tree: _PendingTree, best_split: tuple[Test, float] | None
    ) -> None:
        tree.levels_left -= 1
        if best_split:
            tree.tests.append(best_split[0])
            tree.gains.append(best_split[1])

    def _record_round(self, tree: _PendingTree, error_sums: np.ndarray) -> None:
        metadata = self._scales
        patience = self.settings.patience
        row_counts = metadata.n_train, metadata.n_valid
        maes = [
            total * metadata.spread / n if n else None
            for total, n in zip(error_sums.tolist(), row_counts)
        ]
        leaf_values = tuple(value * metadata.spread for value in tree.values)
        self._rounds.append(
            BoostingRound(
                tuple(map(tuple, tree.tests)), tuple(tree.gains), leaf_values, *maes
            )
        )
        self.is_done = len(self._rounds) == self.settings.rounds
        if patience and metadata.n_valid:
            self.is_done |= should_stop_early(
                [entry.valid_mae for entry in self._rounds], patience
            )


def compute_decisions(
    aggregates: list[np.ndarray],
    request: PassRequest,
    n_bins: np.ndarray,
    settings: BoostingSettings,
) -> PassDecisions:
    """Derive the error sums, best splits and leaf values from a request's aggregates over all rows."""
    error_sums, *histograms = aggregates
    best_splits = [
        find_best_split(histogram, columns, n_bins, settings)
        for (_, columns), histogram in zip(request.growing, histograms)
    ]
    return (
        error_sums,
        best_splits,
        (
            None
            if request.complete is None
            else settings.rate * compute_leaf_values(histograms[-1], settings)
        ),
    )


def find_best_split(
    histogram: np.ndarray,
    columns: list[int],
    n_bins: np.ndarray,
    settings: BoostingSettings,
) -> tuple[Test, float] | None:
    """Return the best split across all nodes of a tree level and its gain, or None if no split helps."""
    if not histogram.size:
        return None
    bins_per_column = n_bins[columns]
    offsets = bins_per_column.cumsum() - bins_per_column
    # Row counts and gradient sums by node and bin, updated in place because this runs for every level of every tree.
    left = histogram.astype(float)
    if settings.loss == "absolute":
        left[0] += left[1]
        left[1] -= histogram[0]

    # Each column's bins sum to the node total, so subtracting it resets the cumulative sum at column boundaries.
    parent = left[:, :, : bins_per_column[0]].sum(axis=2, keepdims=True)
    left[:, :, offsets[1:]] -= parent
    np.cumsum(left, axis=2, out=left)
    right = parent - left
    has_min_rows = (
        settings.min_leaf_rows == 1
        or np.minimum(left[0], right[0]) >= settings.min_leaf_rows
    )

    for n_rows, score in (left, right, parent):
        n_rows += max(settings.l2, _MIN_GAIN)
        score *= score
        score /= n_rows
    left[1] += right[1]
    left[1] -= parent[1]
    gains = left[1].sum(axis=0, where=has_min_rows)
    best_index = int(gains.argmax())
    if gains[best_index] < _MIN_GAIN:
        return None
    column_index = offsets.searchsorted(best_index, "right") - 1
    return (columns[column_index], int(best_index - offsets[column_index])), float(
        gains[best_index]
    )


def compute_leaf_values(
    leaf_stats: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Compute each leaf's median or mean residual, shrunk by the L2 penalty (Friedman, 2001)."""
    is_absolute_loss = settings.loss == "absolute"
    leaf_sizes = (
        leaf_stats.sum(axis=1, dtype=np.int64) if is_absolute_loss else leaf_stats[:, 0]
    )
    group_ids, leaf_to_group = np.unique(
        _merge_small_leaves(leaf_sizes, settings.min_leaf_rows), return_inverse=True
    )
    merged_stats = np.zeros((len(group_ids), leaf_stats.shape[1]))
    n_rows = np.bincount(leaf_to_group, leaf_sizes)
    for leaf in np.flatnonzero(leaf_sizes):
        merged_stats[leaf_to_group[leaf]] += leaf_stats[leaf]
    weighted_residuals = (
        n_rows * _grid_medians(merged_stats) if is_absolute_loss else merged_stats[:, 1]
    )
    return (weighted_residuals / np.maximum(n_rows + settings.l2, 1))[leaf_to_group]


def _merge_small_leaves(leaf_sizes: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Map each leaf to a merged group ID, skipping splits that give a child fewer than ``min_leaf_rows`` rows."""
    leaf_ids = np.arange(leaf_sizes.size)
    group_ids = np.zeros_like(leaf_ids)
    for bit in reversed(range(leaf_sizes.size.bit_length() - 1)):
        branches = (leaf_ids >> bit) & 1
        min_child_sizes = (
            np.bincount(2 * group_ids + branches, leaf_sizes, leaf_sizes.size)
            .reshape(-1, 2)
            .min(axis=1)
        )
        group_ids = (
            2 * group_ids + branches * (min_child_sizes >= min_leaf_rows)[group_ids]
        )
    return group_ids


def _grid_medians(counts: np.ndarray) -> np.ndarray:
    """Estimate the median of each histogram row over ``RESIDUAL_GRID``, assuming values are uniform within a bin."""
    cumulative_counts = counts.cumsum(axis=1)
    rows = np.arange(len(counts))
    median_rank = (cumulative_counts[:, -1] + 1) / 2
    medians = np.zeros(len(counts))
    for rank in (np.floor(median_rank), np.ceil(median_rank)):
        bin_index = (cumulative_counts >= rank[:, None]).argmax(axis=1)
        fraction_above = (cumulative_counts[rows, bin_index] - rank + 0.5) / np.maximum(
            counts[rows, bin_index], 1
        )
        medians += (
            RESIDUAL_GRID[bin_index + 1]
            - fraction_above * np.diff(RESIDUAL_GRID)[bin_index]
        ) / 2
    return medians
