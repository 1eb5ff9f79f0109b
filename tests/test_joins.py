"""Tests for joins, lookups, reshaping, dataset splits and snapshot merges."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from parcelcast import limits
from parcelcast.operators import joins, reshape, snapshots, splits
from parcelcast.operators.joins import Lookup, enrich
from tests.support import assert_same_rows, collect_column, get_executed_plan, make_df


def test_null_keys_never_match_and_duplicate_keys_fan_out(spark):
    fact_df = make_df(spark, "key int", [(1,), (2,), (None,)])
    dim_df = make_df(spark, "key int, x string", [(1, "a"), (1, "b"), (None, "c")])
    expected = [(1, True, "a"), (1, True, "b"), (2, False, None), (None, False, None)]
    assert_same_rows(enrich(fact_df, dim_df, ["key"], matched="matched"), expected)


def test_join_keys_must_have_the_same_type(spark):
    with pytest.raises(TypeError, match="type of key"):
        enrich(make_df(spark, "key int", []), make_df(spark, "key long", []), ["key"])


def test_small_fact_table_filters_dimension_before_shuffle(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = enrich(
        spark.range(3), spark.range(100_000).withColumn("x", -F.col("id")), ["id"]
    )
    assert_same_rows(joined_df, [(0, 0), (1, -1), (2, -2)])
    plan = get_executed_plan(joined_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_large_fact_table_bloom_filters_dimension_without_losing_matches(
    spark, set_conf
):
    set_conf(limits.ROWS_PER_TASK, 500)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = spark.range(2_000).selectExpr("nullif(id * 25, 50) AS id")
    dim_df = spark.range(40_000).withColumn("x", -F.col("id"))
    joined_df = enrich(fact_df, dim_df, ["id"])
    assert_same_rows(joined_df, fact_df.join(dim_df, "id", "left"))
    assert "LeftSemi" in get_executed_plan(joined_df)
    assert joins._filter_by_bloom(fact_df, 2_000, dim_df, ["id"]).count() < 40_000 / 8


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, set_conf, hot_key):
    set_conf(limits.ROWS_PER_TASK, 500)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(30_000, numPartitions=24).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    dim_df = spark.range(20_000).selectExpr("id AS key", "-id AS x")

    joined_df = enrich(fact_df, dim_df, ["key"])
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", "left"))
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 30_000 / 4


@pytest.mark.parametrize(
    ("text_length", "strategy"), [(10, "BroadcastHashJoin"), (5_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, set_conf, text_length, strategy
):
    set_conf(limits.BROADCAST_BYTES, 1_000)
    text = "x" * text_length
    lookup = Lookup(
        make_df(spark, "key int, value string", [(1, text), (None, "gap")]), ["key"]
    )
    result = lookup.attach(make_df(spark, "key int", [(1,), (2,), (None,)]))
    assert_same_rows(result, [(1, text), (2, None), (None, "gap")])
    assert strategy in get_executed_plan(result)


def test_lookup_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="nested"):
        Lookup(make_df(spark, "key int, value array<int>", [(1, [1])]), ["key"])


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    batches = {
        "x": make_df(spark, "a int, b int", [(1, 2), (1, 2)]),
        "y": make_df(spark, "b int", [(3,)]),
    }
    assert_same_rows(
        reshape.union_batches(batches, "source"),
        [("x", 1, 2), ("x", 1, 2), ("y", None, 3)],
    )


@pytest.mark.parametrize("most_in_plan", [2, 3])
def test_arrays_explode_along_any_number_of_axes(spark, monkeypatch, most_in_plan):
    monkeypatch.setattr(reshape, "_MOST_AXES_IN_PLAN", most_in_plan)
    df = make_df(spark, "xs array<double>", [([1.0],)])
    axes_df = make_df(spark, "dim long", [(1,), (2,), (1 << 40,)])
    assert_same_rows(
        reshape.explode_axes(df, "xs", axes_df), [(1, 1.0), (2, None), (1 << 40, None)]
    )
    assert reshape.explode_axes(df, "xs", axes_df.filter("dim < 0")).collect() == []


def test_date_split_assigns_null_dates_to_train(spark):
    df = make_df(
        spark,
        "id int, day date",
        [(0, dt.date(2016, 9, 14)), (1, dt.date(2016, 9, 15)), (2, None)],
    )
    split_df = splits.split_by_date(df, "day", dt.date(2016, 9, 15))
    assert collect_column(split_df, "split", "id") == ["train", "valid", "train"]


def test_holdout_depends_only_on_key_and_seed(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id
            for row in splits.split_holdout(df, ["id"], 0.2, seed)
            .filter(splits.is_validation_row())
            .collect()
        }

    ids_df = spark.range(10_000)
    assert (
        get_holdout_ids(ids_df, 42)
        == get_holdout_ids(ids_df.repartition(3), 42)
        != get_holdout_ids(ids_df, 0)
    )
    assert abs(len(get_holdout_ids(ids_df, 42)) - 2_000) < 200


def test_trim_outliers_excludes_bounds_and_drops_missing_labels(spark):
    labels_df = make_df(spark, "x double", [(-2,), (-1.9,), (2,), (None,), (math.nan,)])
    assert_same_rows(splits.trim_outliers(labels_df, "x", -2, 2), [(-1.9,)])


def test_merge_is_idempotent_and_does_not_overwrite_newer_records(spark):
    old_rows = [
        (key, 2016, "inserted", x) for key, x in [(1, 1.0), (2, None), (3, 3.0)]
    ]
    target_df = make_df(
        spark,
        "key int, snapshot int, action string, x double",
        [*old_rows, (5, 2018, "updated", 5.0)],
    )
    source_df = make_df(
        spark, "key int, x double", [(2, None), (3, None), (4, None), (5, 0.0)]
    )
    expected = [
        (1, 2016, "retained", 1.0),
        (2, 2017, "unchanged", None),
        (3, 2017, "updated", None),
        (4, 2017, "inserted", None),
        (5, 2018, "updated", 5.0),
    ]
    merged_df = snapshots.merge_snapshot(target_df, source_df, 2017, "key", ["x"])
    assert_same_rows(merged_df, expected)
    assert_same_rows(
        snapshots.merge_snapshot(merged_df, source_df, 2017, "key", ["x"]), expected
    )
