"""Tax roll cleaning jobs: individual steps, the full pipeline and audits of its changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators import features, impute, ordered
from parcelcast.operators.columns import project
from parcelcast.operators.diagnostics import leave_one_out_fill_errors
from parcelcast.operators.reshape import aggregate_columns, repeat_for
from parcelcast.operators.snapshots import SNAPSHOT
from parcelcast.plans import preparation, recipe
from parcelcast.plans.recipe import MAIN_CLEANING, CleaningOptions
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.schemas import (
    ATTRIBUTES,
    CITY,
    DOUBLE_ATTRIBUTES,
    FILE_POS,
    PARCEL,
    YEARS,
)
from parcelcast.sources.sinks import write_table
from parcelcast.workspace import resolve_output_dir

_BY = [SNAPSHOT]
_KEY = (SNAPSHOT, PARCEL)


def clean_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: CleaningOptions = MAIN_CLEANING,
) -> DataFrame:
    """Clean both snapshots, add the twelve derived columns and write the result partitioned by snapshot."""
    cleaned = preparation.clean_snapshots(Inputs(spark, data_dir).snapshots(), options)
    return write_table(
        cleaned, f"{resolve_output_dir(spark, output_dir)}/clean_properties", _BY
    )


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each snapshot's rows from 0 in file order."""
    return ordered.row_position(
        _load_snapshot_columns(spark, data_dir, FILE_POS), FILE_POS, _BY
    ).drop(FILE_POS)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the seven area, value and tax ratios and the two sums from each parcel's values before imputation."""
    with_ratios = features.add_ratio_features(
        Inputs(spark, data_dir).snapshots(), recipe.RATIOS
    )
    return features.sum_features(with_ratios, recipe.SUMS).select(
        *_KEY, *recipe.RATIOS, *recipe.SUMS
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the columns where null means the parcel has none, and convert the spa flag to an integer."""
    parcels = _load_snapshot_columns(
        spark, data_dir, *recipe.ZERO_FILLED, *recipe.ZERO_FILLED_FLAGS
    )
    filled = impute.fill_constant(parcels, dict.fromkeys(recipe.ZERO_FILLED, 0))
    return features.flags_to_int(filled, recipe.ZERO_FILLED_FLAGS)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute living area, lot size, room count and tax value with the snapshot mean, counting the imputed values."""
    null_count = _count_nulls(recipe.MEAN_FILLED)
    parcels = _load_snapshot_columns(spark, data_dir, *recipe.MEAN_FILLED).withColumn(
        "n_filled", null_count
    )
    return impute.fill_mean(parcels, recipe.MEAN_FILLED, _BY).withColumn(
        "n_filled", F.col("n_filled") - null_count
    )


def fill_donor_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    donors: Mapping[str, str] = recipe.RATIO_DONORS,
) -> DataFrame:
    """Derive the seven ratios and impute each one's nulls with the snapshot mean of its donor ratio."""
    ratios = features.add_ratio_features(
        Inputs(spark, data_dir).snapshots(), recipe.RATIOS
    )
    return impute.fill_donor_mean(ratios.select(*_KEY, *recipe.RATIOS), donors, _BY)


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing building quality with the snapshot mode."""
    parcels = _load_snapshot_columns(spark, data_dir, recipe.QUALITY).withColumn(
        "filled", F.isnull(recipe.QUALITY)
    )
    filled = impute.fill_mode(parcels, recipe.QUALITY, _BY)
    return filled.withColumn("filled", F.col("filled") & F.isnotnull(recipe.QUALITY))


def fill_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing tax amounts by least-squares linear regression on the mean-imputed assessed value."""
    tax = recipe.TAX_AMOUNT
    parcels = _load_snapshot_columns(spark, data_dir, recipe.TAX_VALUE, tax).withColumn(
        "filled", F.isnull(tax)
    )
    filled = preparation.estimate_tax(
        impute.fill_mean(parcels, [recipe.TAX_VALUE], _BY)
    )
    return filled.select(
        *_KEY, tax, (F.col("filled") & F.isnotnull(tax)).alias("filled")
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing coordinates and region IDs in file order."""
    parcels = _load_snapshot_columns(spark, data_dir, FILE_POS, *recipe.FORWARD_FILLED)
    return ordered.forward_fill(parcels, recipe.FORWARD_FILLED, FILE_POS, _BY).drop(
        FILE_POS
    )


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate year built in file order from a fixed initial value, and derive each building's age."""
    year = recipe.YEAR_BUILT
    parcels = _load_snapshot_columns(spark, data_dir, FILE_POS, year)
    filled = ordered.fill_in_order(
        parcels, FILE_POS, _BY, interpolate=[year], first_value=recipe.FIRST_YEAR_BUILT
    )
    return features.age_feature(filled, recipe.AGE, year, recipe.AGE_AS_OF).drop(
        FILE_POS
    )


def city_value_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the city's mean structure value and each parcel's relative deviation from it, without imputation."""
    parcels = _load_snapshot_columns(spark, data_dir, CITY, recipe.STRUCTURE_VALUE)
    return preparation.with_city_deviation(parcels).drop(recipe.STRUCTURE_VALUE)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of consecutive nulls in the columns to be forward-filled or interpolated."""
    columns = [*recipe.FORWARD_FILLED, recipe.YEAR_BUILT]
    return ordered.gap_runs(
        _load_snapshot_columns(spark, data_dir, FILE_POS, *columns),
        columns,
        FILE_POS,
        _BY,
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, *, options: CleaningOptions = MAIN_CLEANING
) -> DataFrame:
    """Compare each attribute's null count and, for doubles, its mean before and after cleaning."""
    raw = Inputs(spark, data_dir).snapshots()
    cleaned = preparation.clean_snapshots(raw, options)
    join_keys = [SNAPSHOT, "column_name"]
    audit = _profile_nulls_and_means(raw, "before").join(
        _profile_nulls_and_means(cleaned, "after"), join_keys
    )
    return audit.select(
        *join_keys, "missing_before", "missing_after", "mean_before", "mean_after"
    )


def fill_method_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the leave-one-out error of the five imputation methods, to help choose one per attribute."""
    errors = leave_one_out_fill_errors(
        Inputs(spark, data_dir).snapshots(), DOUBLE_ATTRIBUTES, FILE_POS, _BY
    )
    attribute_grid = repeat_for(
        repeat_for(spark.range(1), SNAPSHOT, YEARS), "column_name", DOUBLE_ATTRIBUTES
    )
    return (
        attribute_grid.drop("id")
        .join(errors, [SNAPSHOT, "column_name"], "left")
        .fillna({"n_tested": 0})
    )


def _profile_nulls_and_means(snapshots: DataFrame, suffix: str) -> DataFrame:
    aggregates = {
        f"missing_{suffix}": "count(*) - count({column})",
        f"mean_{suffix}": "avg(IF(typeof({column}) = 'double', CAST({column} AS double), NULL))",
    }
    return aggregate_columns(snapshots, ATTRIBUTES, aggregates, _BY)


def _load_snapshot_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return project(Inputs(spark, data_dir).snapshots(), *_KEY, *columns)


def _count_nulls(columns: Sequence[str]) -> Column:
    return sum((F.isnull(name).cast("int") for name in columns), F.lit(0))
