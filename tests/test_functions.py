"""Tests for column expressions."""

import math
import random
import sys

import pytest
from pyspark.sql import functions as F

from parcelcast.functions.arithmetic import ratio, relative_deviation
from parcelcast.functions.csv_fields import split_fields
from parcelcast.functions.draws import assign_fold
from parcelcast.functions.geometry import Box, Polygon
from parcelcast.functions.sql_text import literal, quoted
from tests.support import make_df


def evaluate(spark, expression, schema, rows):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_ratio_is_null_when_result_is_not_finite(spark):
    rows = [
        (6.0, 3.0),
        (1.0, 0.0),
        (0.0, 0.0),
        (None, 2.0),
        (1e308, 1e-9),
        (math.nan, 1.0),
    ]
    assert evaluate(spark, ratio("a", "b"), "a double, b double", rows) == [
        2.0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_relative_deviation_keeps_the_sign_of_the_mean(spark):
    deviation = relative_deviation(F.col("x"), F.col("mean"))
    assert evaluate(
        spark, deviation, "x double, mean double", [(10, 20), (-10, -20), (1, 0)]
    ) == [0.5, -0.5, None]


def test_fold_is_never_negative_or_null(spark):
    assert evaluate(
        spark, assign_fold("key", 5), "key long", [(7,), (-7,), (None,)]
    ) == [2, 3, 0]


def test_split_fields(spark):
    lines = ["a,,NA", '"a,b","say ""hi""",""', '"NaN", x ,', '"open', 'a"b', '"a"b,c']
    fields = evaluate(spark, split_fields(F.col("line")), "line string", zip(lines))
    assert fields == [
        ["a", None, None],
        ["a,b", 'say "hi"', None],
        [None, " x ", None],
        None,
        None,
        None,
    ]


def test_box_includes_its_edges(spark):
    is_inside = Box(0, 0, 2, 1).contains(F.col("x"), F.col("y"))
    points = [(0, 0), (2, 1), (2.01, 1), (None, 0.5)]
    assert evaluate(spark, is_inside, "x double, y double", points) == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_concave_polygon_contains_points_in_either_winding_order(spark, step):
    polygon = Polygon(((0, 0), (8, 0), (8, 8), (4, 4), (0, 8))[::step])
    points = [(x, y) for x in range(-1, 10) for y in range(-1, 10)]
    is_inside = evaluate(
        spark,
        polygon.contains(F.col("x"), F.col("y")),
        "x double, y double",
        [*points, (1, None)],
    )
    assert is_inside == [
        0 <= x <= 8 and 0 <= y <= 4 + abs(x - 4) for x, y in points
    ] + [False]


def test_degenerate_regions_are_rejected():
    with pytest.raises(ValueError):
        Box(1, 0, 0, 1)
    with pytest.raises(ValueError):
        Polygon(((0, 0), (1, 1)))


def test_sql_quoting_escapes_special_characters(spark):
    name = "it's a `b`.c\\d"
    result = spark.range(1).selectExpr(f"{literal(name)} AS {quoted(name)}")
    assert result.first().asDict() == {name: name}
