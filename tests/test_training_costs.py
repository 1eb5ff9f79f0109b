"""Tests for how training is split into passes, tasks and cached records, each of which adds overhead."""

import gc
import pickle
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext

from parcelcast import limits
from parcelcast.concurrency import map_concurrently
from parcelcast.models import blocks, boosting
from parcelcast.models.boosting import fit_boosters
from parcelcast.models.settings import BoostingSettings
from tests.test_boosting import make_examples, make_packed_rows

STUMP = BoostingSettings(rounds=1, depth=1)


@pytest.fixture(scope="module")
def examples(spark):
    features = np.random.default_rng(7).normal(size=(900, 12)).astype(np.float32)
    return make_examples(spark, features, features.sum(axis=1, dtype=float))


@pytest.fixture
def passes(examples, monkeypatch):
    """Record the task and model counts of each training pass, with default parallelism set to 12."""
    calls = []
    original_tally = boosting._CachedBlocks.tally

    def tally_spy(cached_blocks, requests):
        calls.append((cached_blocks._rdd.getNumPartitions(), len(requests)))
        return original_tally(cached_blocks, requests)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    monkeypatch.setattr(boosting._CachedBlocks, "tally", tally_spy)
    return calls


def test_concurrent_training_jobs_share_cores(spark, examples, passes, monkeypatch):
    monkeypatch.setattr(boosting, "_LEAST_ROWS_PER_TASK", 10)

    def run_job(fit_flags):
        return map_concurrently(
            spark,
            lambda should_fit: should_fit and fit_boosters(examples, [STUMP]),
            fit_flags,
        )

    map_concurrently(spark, run_job, [[True, False], []])
    assert set(passes) == {(3, 1)}


def test_blocks_are_cached_as_small_records(monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 3_000)
    trees = [[], [([(0, 9)], np.array([1.0, 2.0]))]]
    original_blocks = [
        blocks.with_residuals(block, trees)
        for block in blocks.gather(make_packed_rows(6_000)[0])
    ]
    records = [
        pickle.dumps(record)
        for block in original_blocks
        for record in blocks.to_records(block)
    ]
    assert len(original_blocks) == 2 and max(map(len, records)) < 9 * 3_000
    for block, restored_block in zip(
        original_blocks, blocks.from_records(map(pickle.loads, records)), strict=True
    ):
        np.testing.assert_equal(restored_block, block)


def test_ensemble_scans_rows_once_per_round_when_cores_are_saturated(
    spark, examples, passes, set_conf
):
    set_conf(limits.ROWS_PER_TASK, 100)
    map_concurrently(
        spark,
        lambda should_fit: should_fit and fit_boosters(examples, STUMP.ensemble(6)),
        [True, False],
    )
    assert set(passes) == {(9, 6)}


def test_tasks_are_balanced_across_cores(spark, examples, passes, set_conf):
    set_conf(limits.ROWS_PER_TASK, 90)
    fit_boosters(examples, STUMP.ensemble(6))
    assert set(passes) == {(12, 3)}


def test_trees_with_same_split_features_share_one_histogram(monkeypatch):
    rows, bins, labels = make_packed_rows(6_000)
    joint_tables_spy = Mock(wraps=blocks._joint_tables)
    monkeypatch.setattr(blocks, "_joint_tables", joint_tables_spy)
    partial_trees = [
        ([(level % 2, 5 * level + depth) for level in range(depth)], [1])
        for depth in (5, 4, 3)
    ]
    request = blocks.PassRequest([], partial_trees, None, True, 1.0, 1)
    (block,) = blocks.gather(rows)
    _, *histograms = blocks.tally(
        blocks.with_residuals(block, [[]]),
        {0: request},
        bins.max(axis=1).astype(int) + 1,
    )[0]

    assert [len(call.args[2]) for call in joint_tables_spy.call_args_list] == [1]
    for (splits, _), histogram in zip(partial_trees, histograms, strict=True):
        leaves = sum(
            (bins[feature] > threshold) * (1 << bit)
            for bit, (feature, threshold) in enumerate(splits[::-1])
        )
        expected = np.zeros((2, 1 << len(splits), 32))
        np.add.at(expected, (1 * (labels > 0), leaves, bins[1]), ~block["validates"])
        np.testing.assert_array_equal(histogram, expected)


def test_read_in_worker_leaves_few_objects_for_gc_to_scan(spark):
    def count_gc_objects(records):
        pa.array([1]).to_pandas()
        gc.collect()
        list(read_blocks(records))
        yield len(gc.get_objects())

    read_blocks = blocks.read_in_worker
    assert (
        spark.sparkContext.parallelize([], 2).mapPartitions(count_gc_objects).max()
        < 21_000
    )


@pytest.fixture
def answers(monkeypatch):
    """Record, for each pass, the number of tasks returning results to the driver and the serialized size in bytes."""
    calls, original_collect = [], RDD.collect

    def collect_spy(rdd):
        results = original_collect(rdd)
        if isinstance(results[0], (tuple, dict)):
            calls.append((rdd.getNumPartitions(), len(pickle.dumps(results))))
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return calls


def test_single_task_returns_results_for_multiple_ensemble_members(
    spark, examples, passes, answers, set_conf
):
    set_conf(limits.ROWS_PER_TASK, 75)
    fit_boosters(examples, STUMP.ensemble(5))
    assert set(passes) == {(12, 2), (12, 3)} and {
        n_tasks for n_tasks, _ in answers
    } == {1}
