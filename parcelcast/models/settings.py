"""Hyperparameters for gradient-boosted tree models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

LOSSES = ("absolute", "squared")

# A row's leaf index and its bin indices must each fit in one byte.
MAX_DEPTH = 8
MAX_BINS = 256


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters for a single model.

    Attributes:
        loss: ``absolute`` fits leaf medians and is robust to outliers; ``squared`` fits leaf means.
        rounds: The number of trees.
        depth: The tree depth, with one split per level.
        rate: The learning rate, which scales each tree's contribution.
        l2: The L2 penalty: the value of a leaf with n rows is scaled by ``n / (n + l2)``.
        min_leaf_rows: A split is skipped at any node where a child would have fewer rows than this.
        row_sample: The fraction of training rows sampled in each round.
        column_sample: The fraction of columns sampled for each tree.
        patience: Stop early after this many rounds without an improvement in validation error.
        seed: The random seed for row and column sampling, which differentiates ensemble members.
        max_bins: The maximum number of bins per feature.
        sequential: Start each tree only after the previous one is finished, which takes ``depth + 1`` passes over the
            data per tree. Otherwise each pass finishes one tree, using splits chosen in the previous ``depth`` passes.
    """

    loss: str = "absolute"
    rounds: int = 200
    depth: int = 6
    rate: float = 0.03
    l2: float = 3.0
    min_leaf_rows: int = 1
    row_sample: float = 0.8
    column_sample: float = 1.0
    patience: int | None = None
    seed: int = 0
    max_bins: int = 32
    sequential: bool = False

    def __post_init__(self) -> None:
        checks = {
            f"loss must be one of {', '.join(LOSSES)}": self.loss in LOSSES,
            "rounds must be at least 1": self.rounds >= 1,
            f"depth must be from 1 to {MAX_DEPTH}": 1 <= self.depth <= MAX_DEPTH,
            "rate must be above 0 and at most 1": 0 < self.rate <= 1,
            "l2 must not be negative": self.l2 >= 0,
            "min_leaf_rows must be at least 1": self.min_leaf_rows >= 1,
            "row_sample must be above 0 and at most 1": 0 < self.row_sample <= 1,
            "column_sample must be above 0 and at most 1": 0 < self.column_sample <= 1,
            "patience must be at least 1": self.patience is None or self.patience >= 1,
            "seed must not be negative": self.seed >= 0,
            f"max_bins must be from 2 to {MAX_BINS}": 2 <= self.max_bins <= MAX_BINS,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    def ensemble(self, n_members: int) -> list[BoostingSettings]:
        """Return a copy of these settings for each ensemble member, with consecutive seeds starting at ``seed``."""
        if n_members < 1:
            raise ValueError("An ensemble needs at least one member")
        return [replace(self, seed=self.seed + offset) for offset in range(n_members)]
