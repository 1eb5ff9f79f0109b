"""The trained gradient-boosted tree model and its scoring functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.models.blocks import ERROR_SUMS_SCHEMA, Model, Test, error_sums, predict
from parcelcast.models.settings import BoostingSettings


@dataclass(frozen=True)
class BoostingRound:
    """One tree, the gain of each of its splits, and the model's mean absolute errors after adding it."""

    tests: tuple[Test, ...]
    gains: tuple[float, ...]
    values: tuple[float, ...]
    train_mae: float | None
    valid_mae: float | None


@dataclass(frozen=True)
class Booster:
    """A base score (``start``) plus one tree per round, over inputs binned at ``edges``.

    Its size depends on the settings and the number of inputs, never on the number of rows.
    """

    settings: BoostingSettings
    edges: tuple[tuple[float, ...], ...]
    start: float
    rounds: tuple[BoostingRound, ...]
    n_train: int
    n_valid: int

    @property
    def best_round(self) -> int:
        """The number of trees with the lowest validation error, or all trees if there are no validation rows."""
        return (
            best_round([round_.valid_mae for round_ in self.rounds])
            if self.n_valid
            else len(self.rounds)
        )

    def cut(self, n_trees: int) -> Booster:
        """Return the model truncated to its first ``n_trees`` rounds."""
        return replace(self, rounds=self.rounds[:n_trees])

    def input_shares(self) -> np.ndarray:
        """Return each input's fraction of the total split gain, or all zeros if no tree has a split."""
        gains = np.zeros(len(self.edges))
        for round_ in self.rounds:
            for (column, _), gain in zip(round_.tests, round_.gains):
                gains[column] += gain
        return gains / gains.sum() if gains.any() else gains

    def to_json(self) -> dict[str, Any]:
        """Return the model as a JSON-serialisable dict."""
        return {
            **vars(self),
            "settings": asdict(self.settings),
            "rounds": [vars(round_) for round_ in self.rounds],
        }

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Booster:
        """Rebuild a model from the output of :meth:`to_json`."""
        data = _lists_to_tuples(data)
        rounds = tuple(BoostingRound(**entry) for entry in data["rounds"])
        return cls(
            **{
                **data,
                "settings": BoostingSettings(**data["settings"]),
                "rounds": rounds,
            }
        )


def best_round(errors: Sequence[float]) -> int:
    """Return the 1-based round with the lowest error, choosing the earliest on ties."""
    return int(np.argmin(errors)) + 1


def should_stop_early(errors: Sequence[float], patience: int) -> bool:
    """Return whether the error has not improved in the last ``patience`` rounds."""
    return len(errors) - best_round(errors) >= patience


def predict_boosters(
    boosters: Sequence[Booster],
    inputs: Column,
    variants: Sequence[Mapping[int, float]] = ({},),
) -> Column:
    """Return an array column of each booster's prediction for the float32 array ``inputs``, using one Arrow UDF.

    Each of the ``variants`` overrides some inputs by index. Predictions are ordered by variant and then by booster.
    """
    models = [_as_arrays(booster) for booster in boosters]

    @F.arrow_udf("array<double>")
    def boosted_trees(batch: pa.Array) -> pa.Array:
        return predict(batch, models, variants)

    return boosted_trees(inputs)


def compute_staged_errors(
    boosters: Sequence[Booster], df: DataFrame, inputs: Column, label: str, by: str
) -> DataFrame:
    """Compute each booster's ``mae`` after every round, grouped by ``seed``, ``iteration`` and ``by`` as a string."""
    models = {booster.settings.seed: _as_arrays(booster) for booster in boosters}
    eval_df = df.select(
        inputs, F.col(label).cast("double"), F.col(by).cast("string")
    ).toDF("inputs", "label", "part")
    sums_df = eval_df.mapInArrow(partial(error_sums, models=models), ERROR_SUMS_SCHEMA)
    mae = (F.sum("total") / F.sum("n_rows")).alias("mae")
    exploded_df = sums_df.select("*", F.posexplode("totals").alias("place", "total"))
    return exploded_df.groupBy(
        "seed", (F.col("place") + 1).alias("iteration"), F.col("part").alias(by)
    ).agg(mae)


def _as_arrays(booster: Booster) -> Model:
    trees = [
        (
            [
                (column, booster.edges[column][bin_idx])
                for column, bin_idx in round_.tests
            ],
            np.array(round_.values),
        )
        for round_ in booster.rounds
    ]
    return booster.start, trees


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
