"""Tests for distributed gradient boosting against single-machine reference implementations."""

import json
import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from parcelcast import limits
from parcelcast.models import blocks, boosting
from parcelcast.models.binning import fit_bins
from parcelcast.models.booster import (
    Booster,
    best_round,
    should_stop_early,
    predict_boosters,
)
from parcelcast.models.boosting import Examples, fit_boosters
from parcelcast.models.settings import BoostingSettings
from tests.support import assert_same_rows, collect_column, make_df

N_ROWS, N_TRAIN = 900, 700
UNSAMPLED = BoostingSettings(rounds=10, depth=3, rate=0.1, l2=2.0, row_sample=1.0)
SAMPLED = BoostingSettings(rounds=60, depth=4, rate=0.1, column_sample=0.5)


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    features = np.column_stack(
        [
            rng.normal(size=N_ROWS),
            rng.integers(0, 4, N_ROWS),
            rng.normal(size=N_ROWS),
            np.ones(N_ROWS),
        ]
    )
    features[::17, 0] = -999
    labels = (
        5
        + np.tanh(features[:, 0])
        + (features[:, 1] == 2)
        + 0.2 * rng.standard_t(3, N_ROWS)
    )
    return features.astype(np.float32), labels


def make_training_df(spark, features, labels):
    return make_df(
        spark,
        "id int, inputs array<float>, label double",
        zip(range(len(labels)), features.tolist(), labels),
    )


def make_examples(spark, features, labels, n_train=N_TRAIN):
    return Examples.of(
        make_training_df(spark, features, labels),
        F.col("inputs"),
        "label",
        ["id"],
        F.col("id") >= n_train,
    )


def assign_leaves(booster, features, splits):
    leaves = np.zeros(len(features), int)
    for column, split_bin in splits:
        leaves = 2 * leaves + (features[:, column] > booster.edges[column][split_bin])
    return leaves


def replay_rounds(booster, features, labels):
    """Yield each boosting round with its leaf assignments and the residuals before and after it."""
    residuals = labels - booster.start
    for tree in booster.rounds:
        leaves = assign_leaves(booster, features, tree.tests)
        prev_residuals = residuals
        residuals = residuals - np.array(tree.values)[leaves]
        yield tree, leaves, prev_residuals, residuals


@pytest.fixture(scope="module")
def fitted(spark, data):
    configs = {
        "squared": replace(UNSAMPLED, loss="squared"),
        "absolute": UNSAMPLED,
        "sequential_squared": replace(UNSAMPLED, loss="squared", sequential=True),
        "sequential_absolute": replace(UNSAMPLED, sequential=True),
        "large_leaves": replace(UNSAMPLED, loss="squared", depth=5, min_leaf_rows=40),
        "sampled": SAMPLED,
        "other_seed": replace(SAMPLED, seed=1),
        "shorter": replace(SAMPLED, rounds=23),
        "impatient": BoostingSettings(
            loss="squared", rounds=1_000, depth=4, rate=0.5, patience=7
        ),
    }
    return dict(
        zip(configs, fit_boosters(make_examples(spark, *data), list(configs.values())))
    )


@pytest.mark.parametrize(
    "name", ["squared", "absolute", "sequential_squared", "sequential_absolute"]
)
def test_trees_choose_best_split_at_each_level(fitted, data, name):
    booster = fitted[name]
    features = data[0][:N_TRAIN]
    labels = data[1][:N_TRAIN]
    settings = booster.settings
    residual_history = [
        prev_residuals
        for _, _, prev_residuals, _ in replay_rounds(booster, features, labels)
    ]
    candidates = [
        (column, split_bin)
        for column, edges in enumerate(booster.edges)
        for split_bin in range(len(edges))
    ]

    def score_splits(splits, residuals):
        leaves = assign_leaves(booster, features, splits)
        gradient = (
            residuals
            if settings.loss == "squared"
            else np.where(residuals > 0, 1.0, -1.0)
        )
        return (
            np.bincount(leaves, gradient) ** 2 / (np.bincount(leaves) + settings.l2)
        ).sum()

    for round_idx, tree in enumerate(booster.rounds):
        assert len(tree.tests) == settings.depth
        for level in range(settings.depth):
            residuals = residual_history[
                (
                    round_idx
                    if settings.sequential
                    else max(round_idx + level - settings.depth, 0)
                )
            ]
            best_score = max(
                score_splits([*tree.tests[:level], split], residuals)
                for split in candidates
            )
            assert score_splits(tree.tests[: level + 1], residuals) == pytest.approx(
                best_score
            )


def test_squared_error_leaves_fit_residuals_of_all_previous_trees(fitted, data):
    for tree, leaves, residuals, _ in replay_rounds(
        fitted["squared"], data[0][:N_TRAIN], data[1][:N_TRAIN]
    ):
        sums, sizes = (
            np.bincount(leaves, weights, len(tree.values))
            for weights in (residuals, None)
        )
        values = np.array(tree.values)
        expected = UNSAMPLED.rate * sums / (sizes + UNSAMPLED.l2)
        np.testing.assert_allclose(values[sizes > 0], expected[sizes > 0], atol=1e-5)
        assert set(values[sizes == 0]) <= set(
            values[sizes > 0]
        ), "an empty leaf takes the value of its neighbour"


@pytest.mark.parametrize("name", ["absolute", "sequential_absolute"])
def test_absolute_error_leaves_fit_median_residual(fitted, data, name):
    for tree, leaves, residuals, _ in replay_rounds(
        fitted[name], data[0][:N_TRAIN], data[1][:N_TRAIN]
    ):
        for leaf in np.unique(leaves):
            leaf_residuals = residuals[leaves == leaf]
            raw_value = (
                tree.values[leaf]
                / UNSAMPLED.rate
                * (leaf_residuals.size + UNSAMPLED.l2)
                / leaf_residuals.size
            )
            assert raw_value == pytest.approx(
                np.median(leaf_residuals), rel=0.01, abs=0.001
            )


def test_leaves_respect_min_leaf_rows(fitted, data):
    for tree, leaves, _, _ in replay_rounds(
        fitted["large_leaves"], data[0][:N_TRAIN], data[1][:N_TRAIN]
    ):
        _, sizes = np.unique(np.array(tree.values)[leaves], return_counts=True)
        assert len(sizes) > 1 and sizes.min() >= 40


def test_learning_curves_match_mae_after_each_round(fitted, data):
    for booster in fitted.values():
        for tree, _, _, residuals in replay_rounds(booster, *data):
            errors = [part.mean() for part in np.split(np.abs(residuals), [N_TRAIN])]
            assert [tree.train_mae, tree.valid_mae] == pytest.approx(errors)


def test_model_beats_median_baseline_on_holdout_and_ranks_feature_importances(
    fitted, data
):
    baseline_mae = np.abs(data[1][N_TRAIN:] - np.median(data[1][:N_TRAIN])).mean()
    assert fitted["sampled"].rounds[-1].valid_mae < baseline_mae / 2
    importance = fitted["sampled"].input_shares()
    assert importance[0] > importance[1] > importance[2] > importance[
        3
    ] == 0 and importance.sum() == pytest.approx(1)


def test_seed_changes_model_and_shorter_run_is_prefix_of_longer_run(fitted):
    assert fitted["sampled"].rounds != fitted["other_seed"].rounds
    assert fitted["shorter"].rounds == fitted["sampled"].rounds[:23]


def test_early_stopping_triggers_exactly_after_patience_rounds(fitted):
    booster = fitted["impatient"]
    errors = [tree.valid_mae for tree in booster.rounds]
    assert len(errors) == booster.best_round + 7
    assert not any(should_stop_early(errors[:n], 7) for n in range(1, len(errors)))


def test_best_round_picks_earliest_on_ties():
    assert best_round([5, 4, 4, 6, 3]) == 5 and best_round([5, 4, 4, 6]) == 2
    assert should_stop_early([5, 4, 4, 6], 2) and not should_stop_early([5, 4, 4], 2)


def test_reloaded_model_predictions_match_local_tree_traversal(spark, fitted, data):
    reloaded = [
        Booster.from_json(json.loads(json.dumps(booster.to_json())))
        for booster in fitted.values()
    ]
    assert reloaded == list(fitted.values())
    scored_df = make_training_df(spark, *data).withColumn(
        "each", predict_boosters(reloaded, F.col("inputs"))
    )
    expected = [
        data[1] - list(replay_rounds(booster, *data))[-1][-1] for booster in reloaded
    ]
    np.testing.assert_allclose(
        np.array(collect_column(scored_df, "each", "id")).T, expected
    )


def trees_of(booster):
    return [(tree.tests, tree.values) for tree in booster.rounds]


def test_trees_are_independent_of_partitioning_and_validation_labels(
    spark, fitted, data, monkeypatch, set_conf
):
    set_conf(limits.ROWS_PER_TASK, 100)
    monkeypatch.setattr(boosting, "_REDUCER_FAN_IN", 3)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "41")
    labels = np.where(np.arange(N_ROWS) < N_TRAIN, data[1], -1e6)
    refitted = fit_boosters(
        make_examples(spark, data[0], labels),
        [fitted["squared"].settings, fitted["shorter"].settings],
    )
    assert list(map(trees_of, refitted)) == [
        trees_of(fitted["squared"]),
        trees_of(fitted["shorter"]),
    ]


def test_training_collects_only_small_results_to_driver(
    spark, fitted, data, monkeypatch, set_conf
):
    set_conf(limits.ROWS_PER_TASK, 300)
    result_sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        results = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    expected = [fitted["absolute"], fitted["squared"], fitted["large_leaves"]]
    refitted = fit_boosters(
        make_examples(spark, *data), [booster.settings for booster in expected]
    )
    assert list(map(trees_of, refitted)) == list(map(trees_of, expected))
    assert max(result_sizes) < 2_000


def test_training_recovers_from_cache_eviction_and_cleans_up_checkpoints(
    spark, fitted, data, monkeypatch
):
    original_tally = boosting._CachedBlocks.tally

    def tally_after_eviction(cached_blocks, *args):
        cached_blocks._rdd.unpersist(blocking=True)
        return original_tally(cached_blocks, *args)

    monkeypatch.setattr(boosting._CachedBlocks, "tally", tally_after_eviction)
    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 3)
    examples = make_examples(spark, *data)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    (booster,) = fit_boosters(examples, [fitted["shorter"].settings])
    assert trees_of(booster) == trees_of(fitted["shorter"])
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints


def test_interrupted_training_resumes_from_checkpoint(
    spark, fitted, data, tmp_path, monkeypatch
):
    passes = []
    original_tally = boosting._CachedBlocks.tally

    def tally_until_interrupted(cached_blocks, requests):
        passes.extend(requests)
        if passes.count(1) == 62:
            raise InterruptedError
        return original_tally(cached_blocks, requests)

    monkeypatch.setattr(boosting._CachedBlocks, "tally", tally_until_interrupted)
    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 6)
    monkeypatch.setattr(boosting, "_SECONDS_BETWEEN_SAVES", 0)
    uninterrupted = [fitted["shorter"], fitted["other_seed"]]
    configs = [booster.settings for booster in uninterrupted]
    with pytest.raises(InterruptedError):
        fit_boosters(make_examples(spark, *data), configs, str(tmp_path))

    passes.clear()
    resumed = fit_boosters(make_examples(spark, *data), configs, str(tmp_path))
    assert passes == [1] * 5
    for booster, expected in zip(resumed, uninterrupted):
        assert_same_rows(enumerate(trees_of(booster)), enumerate(trees_of(expected)))


def test_saved_model_is_not_reused_when_data_or_settings_change(spark, data, tmp_path):
    stump = BoostingSettings(rounds=1, depth=1)
    examples = make_examples(spark, *data)
    relabelled = make_examples(spark, data[0], np.append(0.0, data[1][1:]))
    runs = [
        (examples, stump),
        (examples, stump),
        (relabelled, stump),
        (examples, replace(stump, l2=1)),
    ]
    for dataset, settings in runs:
        fit_boosters(dataset, [settings], str(tmp_path))
    assert len(list(tmp_path.glob("seed-0-*.json"))) == 3


def test_absolute_error_is_robust_to_label_outliers(spark, fitted, data):
    labels = data[1].copy()
    labels[:N_TRAIN:50] = 1e9
    (booster,) = fit_boosters(
        make_examples(spark, data[0], labels), [fitted["sampled"].settings]
    )
    assert booster.rounds[-1].valid_mae < 1.2 * fitted["sampled"].rounds[-1].valid_mae


@pytest.mark.parametrize(
    "inputs", [np.zeros((1, 0)), np.ones((5, 2)), np.arange(6.0).reshape(6, 1)]
)
def test_constant_labels_yield_constant_predictions(spark, inputs):
    labels = np.full(len(inputs), 0.25)
    configs = [
        replace(UNSAMPLED, rounds=2, depth=1, loss=loss)
        for loss in ("absolute", "squared")
    ]
    for booster in fit_boosters(make_examples(spark, inputs, labels), configs):
        assert (booster.best_round, booster.rounds[-1].valid_mae) == (2, None)
        assert (
            booster.rounds[-1].train_mae == pytest.approx(0, abs=1e-15)
            and not booster.input_shares().any()
        )


def test_merging_histograms_does_not_overflow_uint8_counts():
    block_counts = {0: [np.array([200], np.uint8)]}
    assert blocks.add_tallies(block_counts, block_counts)[0][0] == 400


def make_packed_rows(n_rows):
    """Return packed rows, bins and labels for two 32-bin features, a correlated feature and nine binary features."""
    rng = np.random.default_rng(5)
    numeric_bins = rng.integers(0, 32, (2, n_rows))
    bins = np.vstack(
        [numeric_bins, numeric_bins[0] // 2, rng.integers(0, 2, (9, n_rows))]
    ).astype(np.uint8)
    labels = rng.integers(-99, 99, n_rows) / 64
    row_ids = np.arange(n_rows)
    arrays = {
        "bins": bins,
        "labels": labels,
        "draws": row_ids,
        "validates": row_ids % 5 == 0,
    }
    rows = [
        {name: array[..., idx].tobytes() for name, array in arrays.items()}
        for idx in np.array_split(row_ids, 6)
    ]
    return rows, bins, labels


def test_blocks_bundle_features_and_coalesce_up_to_row_limit(monkeypatch):
    rows, bins, _ = make_packed_rows(60_000)
    (block,) = blocks.gather(rows)
    assert len(block["codes"]) <= len(bins) / 3
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 20_000)
    assert [block["labels"].size for block in blocks.gather(rows)] == [20_000] * 3


@pytest.mark.parametrize("absolute", [True, False])
def test_bundled_features_and_merged_trees_match_reference_histograms(absolute):
    rows, bins, labels = make_packed_rows(60_000)
    n_bins = bins.max(axis=1).astype(int) + 1
    is_train = np.arange(labels.size) % 5 != 0

    def get_leaves(splits):
        return sum(
            (
                (bins[col] > split_bin) * (1 << bit)
                for bit, (col, split_bin) in enumerate(splits[::-1])
            ),
            0 * is_train,
        )

    trees = [
        ([(0, i), (1, 9), (3 + i, 0), (2, i), (1, 9)], np.arange(-16, 16) / 256)
        for i in range(9)
    ]
    partial_trees = [
        (trees[level][0][:level], list(range(level % 2, 12, 1 + level % 3)))
        for level in range(5, -1, -1)
    ]
    (block,) = blocks.gather(rows)
    request = blocks.PassRequest(trees[5:], partial_trees, None, absolute, 1.0, 1)
    _, *histograms = blocks.tally(
        blocks.with_residuals(block, [trees[:5]]), {0: request}, n_bins
    )[0]

    residuals = labels - sum(values[get_leaves(splits)] for splits, values in trees)
    statistics = (residuals <= 0, residuals > 0) if absolute else (1, residuals)
    for (splits, columns), histogram in zip(partial_trees, histograms, strict=True):
        for actual, statistic in zip(histogram, statistics, strict=True):
            expected = [
                np.zeros((1 << len(splits), n_bins[column])) for column in columns
            ]
            for column, column_histogram in zip(columns, expected):
                np.add.at(
                    column_histogram,
                    (get_leaves(splits), bins[column]),
                    1.0 * statistic * is_train,
                )
            np.testing.assert_array_equal(actual, np.hstack(expected))


def test_examples_require_labels_and_training_rows(spark):
    with pytest.raises(ValueError, match="1 examples have no label"):
        make_examples(spark, np.ones((2, 1)), [1.0, None])
    with pytest.raises(ValueError, match="no training rows"):
        make_examples(spark, np.ones((2, 1)), [1.0, 2.0], n_train=0)


def test_model_learns_sparse_feature_and_rare_flag(spark):
    rng, n_rows = np.random.default_rng(1), 70_000
    is_known = rng.random(n_rows) < 0.03
    has_flag = np.arange(n_rows) == 12_345
    sparse = np.where(is_known, rng.uniform(0, 100, n_rows), -999)
    features = np.column_stack([sparse, has_flag]).astype(np.float32)
    labels = is_known * sparse + 500.0 * has_flag
    settings = BoostingSettings(
        loss="squared", rounds=4, depth=5, rate=1, l2=0, row_sample=1, sequential=True
    )
    (booster,) = fit_boosters(
        make_examples(spark, features, labels, n_rows), [settings]
    )
    errors = np.abs(list(replay_rounds(booster, features, labels))[-1][-1])
    assert errors[is_known].mean() < 3 and errors[has_flag] < 1


@pytest.mark.parametrize("max_bins", [2, 10, 64])
def test_binning_isolates_frequent_values_and_balances_remaining_bins(spark, max_bins):
    values = np.arange(1_000.0)
    columns = [
        values,
        values % 10,
        np.where(values < 900, -999, values),
        np.where(values % 2, 500.5, values),
        np.ones(1_000),
    ]
    edges, quartiles = fit_bins(
        make_training_df(spark, np.column_stack(columns), values), 1_000, max_bins
    )
    uniform, discrete, sparse, skewed, constant = (
        np.bincount(cuts.searchsorted(col)) for cuts, col in zip(edges, columns)
    )
    assert quartiles == [0, 249, 499, 749, 999] and max(map(len, edges)) < max_bins
    assert (
        len(uniform) == max_bins
        and np.ptp(uniform) <= 1
        and constant.tolist() == [1_000]
    )
    if max_bins >= 10:
        assert discrete.tolist() == [100] * 10 and 500 in skewed
        assert (
            sparse[0] == 900 and len(sparse) >= max_bins - 1 and np.ptp(sparse[1:]) <= 1
        )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="loss must be.*depth must be"):
        BoostingSettings(loss="huber", depth=9)
