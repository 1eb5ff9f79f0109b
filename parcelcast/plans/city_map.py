"""Datasets for a world map of city statistics with a linked parallel coordinates plot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.formatting import value_label
from parcelcast.functions.geometry import Box, Polygon, make_point
from parcelcast.operators.impute import nan_to_null
from parcelcast.operators.joins import enrich
from parcelcast.operators.reshape import explode_axes
from parcelcast.sources import schemas
from parcelcast.sources.inputs import Inputs
from parcelcast.workspace import resolve_output_dir

# Bounding box of the default map selection, in degrees.
EUROPE = Box(west=-10, south=35, east=30, north=60)


def city_map_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join coordinates to the city statistics and write each row as a JSON map point."""
    point = make_point(F.col("lon"), F.col("lat"), F.col("metrics"))
    points = _load_geocoded_cities(Inputs(spark, data_dir)).select(
        "city", point.alias("point")
    )
    points.toDF("name", "value").write.json(
        f"{resolve_output_dir(spark, output_dir)}/map_points", mode="overwrite"
    )
    return points


def select_region(
    spark: SparkSession, data_dir: str, *, region: Box | Polygon = EUROPE
) -> DataFrame:
    """Return the geocoded cities and their metrics, flagging those inside ``region`` as ``selected``."""
    selected = region.contains(F.col("lon"), F.col("lat")).alias("selected")
    return _load_geocoded_cities(Inputs(spark, data_dir)).select(
        "city", "lon", "lat", selected, "metrics"
    )


def metric_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each city's metrics array into one row per axis, with the axis index and name."""
    inputs = Inputs(spark, data_dir)
    return _explode_metrics(_load_city_metrics(inputs), inputs)


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a display label with thousands separators for each non-null city and metric value."""
    non_null_metrics = metric_axes(spark, data_dir).dropna(subset=["city", "value"])
    return non_null_metrics.select(
        "city", "dim", value_label("metric_name", "city", "value").alias("label")
    )


def region_metric_comparison(
    spark: SparkSession, data_dir: str, *, region: Box | Polygon = EUROPE
) -> DataFrame:
    """Compare every metric's range and mean between the cities inside and outside a map region."""
    cities = select_region(spark, data_dir, region=region).select("selected", "metrics")
    metric_values = nan_to_null(_explode_metrics(cities, Inputs(spark, data_dir)))
    return metric_values.groupBy("dim", "selected", "metric_name").agg(
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def _load_city_metrics(inputs: Inputs) -> DataFrame:
    return inputs.table("city_metrics", schemas.CITY_METRICS).select(
        *schemas.CITY_METRICS.names
    )


def _load_geocoded_cities(inputs: Inputs) -> DataFrame:
    """Load city metrics with coordinates, keeping only exact matches on city name.

    The coordinates table grows with the data, so the join has no broadcast hint.
    """
    coordinates = inputs.table("city_coords", schemas.CITY_COORDS).select(
        *schemas.CITY_COORDS.names
    )
    return enrich(
        _load_city_metrics(inputs), coordinates, ["city"], matched="placed"
    ).filter("placed")


def _explode_metrics(cities: DataFrame, inputs: Inputs) -> DataFrame:
    axes = inputs.table("metric_names", schemas.METRIC_NAMES).select(
        *schemas.METRIC_NAMES.names
    )
    return explode_axes(cities, "metrics", axes)
