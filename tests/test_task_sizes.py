"""Tests that the data held by each task stays bounded as tables grow."""

from collections import Counter

from pyspark.sql import functions as F

from parcelcast import limits
from parcelcast.operators.ordered import forward_fill
from parcelcast.sources.sinks import write_table
from tests.support import assert_same_rows


def test_forward_fill_scales_partitions_with_row_count(spark, set_conf):
    set_conf(limits.ROWS_PER_TASK, 400)
    set_conf("spark.sql.shuffle.partitions", 2)
    for factor in (1, 3):
        n_rows = factor * max(1_200, 150 * spark.sparkContext.defaultParallelism)
        filled_df = forward_fill(
            spark.range(n_rows).selectExpr("id", "IF(id % 70 = 0, id, NULL) AS x"),
            ["x"],
            "id",
        )
        rows = filled_df.withColumn("task", F.spark_partition_id()).collect()
        assert_same_rows(
            [row[:2] for row in rows], [(i, i - i % 70) for i in range(n_rows)]
        )
        assert max(Counter(row.task for row in rows).values()) <= 400


def test_low_cardinality_partitioned_write_skips_sort(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "int(id % 2) AS half")
    written_df = write_table(df, str(tmp_path / "table"), ["half"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_same_rows(written_df, df)
