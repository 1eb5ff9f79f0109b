"""Gradient boosting as a series of Spark aggregations.

The examples are binned once and cached as blocks. Each pass maps the blocks to small histograms of counts and
sums, then merges them by model with a tree aggregation. The final reducer selects the splits and leaf values, and
only those are collected to the driver. Several models share every pass.

MLlib's ``GBTRegressor`` has no leaf medians, leaf regularisation or early-stopping patience, gives its first tree
full weight, and takes a pass for every level of every tree of every model.
"""

from __future__ import annotations

import hashlib
import json
import math
import time
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parcelcast.concurrency import map_concurrently, get_available_cores
from parcelcast.limits import rows_per_task
from parcelcast.models import blocks
from parcelcast.models.binning import fit_bins
from parcelcast.models.blocks import BLOCK_SCHEMA
from parcelcast.models.booster import Booster
from parcelcast.models.growth import (
    PassDecisions,
    TrainingState,
    TrainingMetadata,
    compute_decisions,
)
from parcelcast.models.settings import BoostingSettings
from parcelcast.shipping import CachedPickleFunction
from parcelcast.sources import files
from parcelcast.workspace import checkpoint

# Every task returns a full set of histograms, so it needs thousands of rows to justify the overhead.
_LEAST_ROWS_PER_TASK = 15_000
_TASKS_PER_CORE = 1.5
_REDUCER_FAN_IN = 64
_PASSES_PER_REFRESH = 48
_SECONDS_BETWEEN_SAVES = 30

# For datasets up to this fraction of one task's rows, a shuffle takes longer than the pass, so reduce on the driver.
_DIRECT_SHARE = 0.15


@dataclass(frozen=True)
class Examples:
    """Checkpointed training and validation rows, with their counts and a content digest."""

    rows: DataFrame
    n_train: int
    n_valid: int
    digest: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        inputs: Column,
        label: str,
        keys: Sequence[str],
        validates: Column,
    ) -> Examples:
        """Build examples from a label and float32 ``inputs`` with no missing values. ``keys`` identify each row.

        Rows where ``validates`` is true are used only for evaluation. Sampling is based on a hash of the keys, so
        the same rows give the same model regardless of partitioning.
        """
        examples_df = checkpoint(
            df.select(
                inputs.alias("inputs"),
                F.col(label).cast("double").alias("label"),
                F.xxhash64(*keys).alias("draw"),
                validates.alias("validates"),
            )
        )
        n_rows, n_valid, n_labels, checksum = examples_df.agg(
            F.count("*"),
            F.count_if("validates"),
            F.count("label"),
            F.sum(F.xxhash64("*").cast("decimal(38,0)")),
        ).first()
        if n_labels < n_rows:
            raise ValueError(f"{n_rows - n_labels} examples have no {label}")
        if n_valid == n_rows:
            raise ValueError("There are no training rows")
        return cls(examples_df, n_rows - n_valid, n_valid, f"{n_rows}:{checksum}")


def fit_boosters(
    examples: Examples, members: Sequence[BoostingSettings], folder: str | None = None
) -> list[Booster]:
    """Train one model per entry of ``members``, sharing passes over the examples.

    If ``folder`` is set, each model is checkpointed there periodically and on completion, and a later call resumes
    from those checkpoints. File names include a hash of the examples, bin edges and settings, so a checkpoint from
    different data or settings is never loaded.
    """
    if len({settings.max_bins for settings in members}) != 1:
        raise ValueError("Models that are trained together must agree on max_bins")
    spark = examples.rows.sparkSession
    metadata = _scales(examples, members[0].max_bins)
    states = [TrainingState(settings, metadata) for settings in members]
    checkpoints = _ModelCheckpointStore(
        spark, folder, [examples.digest, [edges.tolist() for edges in metadata.edges]]
    )
    checkpoints.restore(states)
    unfinished = {
        model_id: state for model_id, state in enumerate(states) if not state.is_done
    }
    if unfinished:
        reduce_on_driver = (
            examples.n_train + examples.n_valid
            <= _DIRECT_SHARE * rows_per_task(examples.rows)
        )
        blocks_rdd = _packed(examples, metadata, len(unfinished))
        with _CachedBlocks(
            spark, blocks_rdd, metadata.n_bins, members, reduce_on_driver
        ) as cache:
            while unfinished:
                cache.refresh([state.hand_over_trees() for state in states])
                map_concurrently(
                    spark,
                    partial(_run_passes, cache),
                    _group_models(unfinished, cache.n_passes_at_once),
                )
                checkpoints.save(unfinished.values())
                unfinished = {
                    model_id: state
                    for model_id, state in unfinished.items()
                    if not state.is_done
                }
    return [state.booster() for state in states]


def _group_models(
    states: dict[int, TrainingState], n_groups: int
) -> list[dict[int, TrainingState]]:
    return [
        dict(list(states.items())[offset::n_groups])
        for offset in range(min(n_groups, len(states)))
    ]


def _run_passes(stored: _CachedBlocks, team: dict[int, TrainingState]) -> None:
    """Train a group of models until they finish or the cached residuals are due for a refresh."""
    for _ in range(_PASSES_PER_REFRESH):
        requests = {
            model_id: state.next_request()
            for model_id, state in team.items()
            if not state.is_done
        }
        if not requests:
            return
        for model_id, decisions in stored.tally(requests).items():
            team[model_id].absorb(decisions)


def _scales(examples: Examples, max_bins: int) -> TrainingMetadata:
    """Compute each input's bin edges and the label's median and spread from all training rows."""
    edges, (min_, low, median, high, max_) = fit_bins(
        examples.rows.filter("NOT validates"), examples.n_train, max_bins
    )
    return TrainingMetadata(
        edges,
        median,
        high - low or max_ - min_ or 1.0,
        examples.n_train,
        examples.n_valid,
    )


def _packed(examples: Examples, metadata: TrainingMetadata, n_models: int) -> RDD:
    """Pack the examples into an evenly partitioned RDD of blocks. Concurrent passes each use half the cores."""
    n_rows = examples.n_train + examples.n_valid
    n_cores = math.ceil(
        get_available_cores(examples.rows.sparkSession) / min(2, n_models)
    )
    n_tasks = max(
        2,
        min(n_cores, n_rows // _LEAST_ROWS_PER_TASK),
        math.ceil(n_rows / rows_per_task(examples.rows)),
    )
    if n_tasks > n_cores:
        # Round up to a multiple of the core count, because the busiest core determines the duration of a pass.
        n_tasks += -n_tasks % n_cores
    scaled_df = examples.rows.withColumn(
        "label", (F.col("label") - metadata.start) / metadata.spread
    )
    packed_df = scaled_df.repartition(n_tasks, "draw").mapInArrow(
        partial(blocks.pack, edges=metadata.edges), BLOCK_SCHEMA
    )
    return packed_df.rdd.map(Row.asDict).mapPartitions(blocks.gather)


class _ModelCheckpointStore:
    """Stores one checkpoint file per model. Checkpointing is disabled if no folder is given."""

    def __init__(
        self, spark: SparkSession, folder: str | None, trained_on: list
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._trained_on = trained_on
        self._last_saved = time.monotonic()

    def restore(self, states: Iterable[TrainingState]) -> None:
        """Restore the training state of every model that has a checkpoint."""
        for state in states:
            if self._folder and files.exists(self._spark, self._path(state)):
                state.resume(files.read_json(self._spark, self._path(state)))

    def save(self, states: Iterable[TrainingState]) -> None:
        """Checkpoint finished models, and unfinished ones too if the save interval has elapsed."""
        is_due = time.monotonic() - self._last_saved >= _SECONDS_BETWEEN_SAVES
        for state in states:
            if self._folder and (is_due or state.is_done):
                files.write_json(self._spark, self._path(state), state.to_json())
        if is_due:
            self._last_saved = time.monotonic()

    def _path(self, state: TrainingState) -> str:
        identity = json.dumps([self._trained_on, asdict(state.settings)])
        return f"{self._folder}/seed-{state.settings.seed}-{hashlib.sha256(identity.encode()).hexdigest()[:32]}.json"


class _CachedBlocks:
    """Blocks cached with their residuals, recoverable from one checkpoint if an executor is lost.

    Uses an RDD because hundreds of short DataFrame passes would spend most of their time in query planning.
    """

    def __init__(
        self,
        spark: SparkSession,
        packed: RDD,
        n_bins: np.ndarray,
        members: Sequence[BoostingSettings],
        are_few: bool,
    ) -> None:
        # Run passes for different models concurrently so that no core idles while one pass is evaluated.
        # Each pass reads all blocks, so limit concurrency to what is needed to keep the cores busy.
        n_cores = get_available_cores(spark)
        n_tasks = packed.getNumPartitions()
        self.n_passes_at_once = min(
            max(3, 1 + n_cores // (n_tasks + 1)),
            math.ceil(_TASKS_PER_CORE * n_cores / n_tasks),
        )
        self._spark = spark
        self._read = CachedPickleFunction(blocks.read_in_worker)
        self._tally = CachedPickleFunction(partial(blocks.tally, n_bins=n_bins))
        self._add = CachedPickleFunction(blocks.add_tallies)
        self._decide = CachedPickleFunction(
            lambda model_id, stats, request: compute_decisions(
                stats, request, n_bins, members[model_id]
            )
        )
        self._are_few = are_few
        self._packed = self._rdd = packed.persist(StorageLevel.MEMORY_AND_DISK)
        packed.checkpoint()
        packed.count()

    def __enter__(self) -> _CachedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        """Unpersist the cached RDD and delete the checkpoint that this object wrote."""
        self._rdd.unpersist()
        file_system, checkpoint_path = files.resolve_hadoop_path(
            self._spark, self._packed.getCheckpointFile()
        )
        file_system.delete(checkpoint_path, True)

    def tally(
        self, requests: dict[int, blocks.PassRequest]
    ) -> dict[int, PassDecisions]:
        """Run one pass and return each model's decisions, based on statistics aggregated over all rows."""
        decide_fn = self._decide
        stripped_requests = {
            model_id: request._replace(unapplied=())
            for model_id, request in requests.items()
        }

        def make_decisions(
            totals: blocks.ModelStats,
        ) -> list[tuple[int, PassDecisions]]:
            return [
                (model_id, decide_fn(model_id, stats, stripped_requests[model_id]))
                for model_id, stats in totals.items()
            ]

        stats_rdd = self._rdd.mapPartitions(self._read).map(
            partial(self._tally, requests=requests)
        )
        if self._are_few:
            return dict(make_decisions(stats_rdd.reduce(self._add)))
        return dict(
            self._summed_by_model(stats_rdd, list(requests))
            .flatMap(make_decisions)
            .collect()
        )

    def refresh(self, trees: list[list[blocks.Tree]]) -> None:
        """Invalidate the cache so that the next pass recomputes and caches the residuals for ``trees``."""
        self._rdd.unpersist()
        residuals_rdd = self._packed.map(partial(blocks.with_residuals, trees=trees))
        self._rdd = residuals_rdd.flatMap(blocks.to_records).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def _summed_by_model(self, stats_rdd: RDD, models: list[int]) -> RDD:
        """Sum statistics by model with a tree aggregation. Models share a reducer when the fan-in limit allows."""
        n_sources = stats_rdd.getNumPartitions()
        while True:
            n_reducers = math.ceil(n_sources / _REDUCER_FAN_IN)
            n_tasks = n_reducers * math.ceil(
                len(models) / max(1, _REDUCER_FAN_IN // n_sources)
            )

            def key_by_reducer(
                idx: int, partition: Iterable[blocks.ModelStats], n: int = n_reducers
            ) -> Iterable[tuple]:
                return (
                    (models.index(model_id) * n + idx % n, {model_id: stats[model_id]})
                    for stats in partition
                    for model_id in stats
                )

            keyed_rdd = stats_rdd.mapPartitionsWithIndex(key_by_reducer)
            stats_rdd = keyed_rdd.reduceByKey(
                self._add, n_tasks, partitionFunc=int
            ).values()
            if (n_sources := n_reducers) == 1:
                return stats_rdd
