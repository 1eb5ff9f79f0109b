"""Data preparation shared across jobs: cleaned snapshots, enriched sales and training sets."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelcast.functions.arithmetic import relative_deviation
from parcelcast.models.forecaster import ColumnRoles, TrainingSet
from parcelcast.operators import features, impute, splits
from parcelcast.operators.columns import (
    cast_columns,
    columns_of_type,
    downcast_numeric,
    project,
    require_columns,
)
from parcelcast.operators.encoding import OrdinalEncoder
from parcelcast.operators.joins import attach_statistics, enrich
from parcelcast.operators.ordered import fill_in_order
from parcelcast.operators.screening import (
    FeatureSelection,
    ScreeningRules,
    select_features,
)
from parcelcast.operators.snapshots import (
    SNAPSHOT,
    Period,
    join_matching_snapshot,
    scoring_grid,
)
from parcelcast.plans import recipe
from parcelcast.plans.recipe import CleaningOptions, TrainingOptions
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.schemas import (
    BATCH,
    CITY,
    FILE_POS,
    LABEL,
    PARCEL,
    SALE_DATE,
    SALE_ID,
)
from parcelcast.workspace import materialize_to_parquet

MATCHED = "matched"

_NON_FEATURE_COLUMNS = {
    SNAPSHOT,
    BATCH,
    SALE_ID,
    PARCEL,
    FILE_POS,
    LABEL,
    SALE_DATE,
    MATCHED,
    splits.SPLIT,
}


def candidate_features(df: DataFrame) -> list[str]:
    """Return all columns except the keys, label and metadata columns, in schema order."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def clean_snapshots(
    snapshots: DataFrame, options: CleaningOptions = recipe.MAIN_CLEANING
) -> DataFrame:
    """Impute missing values from per-snapshot statistics and add the twelve derived columns.

    Step order matters: ratios use unimputed values, while city means use zero-filled values and forward-filled
    cities. Rows are filled in file order and materialized; one more pass then computes all statistics.
    """
    filled_df = fill_in_order(
        snapshots,
        FILE_POS,
        [SNAPSHOT],
        carry=recipe.FORWARD_FILLED,
        interpolate=[recipe.YEAR_BUILT],
        first_value=options.first_year_built,
    )
    df = features.add_ratio_features(materialize_to_parquet(filled_df), recipe.RATIOS)
    source_cols = {
        **dict(zip(recipe.MEAN_FILLED, recipe.MEAN_FILLED)),
        **options.ratio_donors,
    }
    fill_cols = {name: f"_fill_{name}" for name in (*source_cols, recipe.QUALITY)}
    deviation = relative_deviation(F.col(recipe.STRUCTURE_VALUE), F.col("_city_mean"))
    cleaned_df = (
        attach_statistics(df, _cleaning_statistics(df, source_cols), [SNAPSHOT, CITY])
        .withColumns(
            {name: F.coalesce(name, fill_col) for name, fill_col in fill_cols.items()}
        )
        .transform(impute.fill_constant, dict.fromkeys(recipe.ZERO_FILLED, 0))
        .transform(features.flags_to_int, recipe.ZERO_FILLED_FLAGS)
        .transform(features.sum_features, recipe.SUMS)
        .transform(
            features.age_feature, recipe.AGE, recipe.YEAR_BUILT, options.age_as_of
        )
        .withColumns(
            {recipe.CITY_MEAN: F.col("_city_mean"), recipe.CITY_DEVIATION: deviation}
        )
        .drop("_city_mean", *fill_cols.values())
    )
    return estimate_tax(cleaned_df) if options.estimate_tax else cleaned_df


def _cleaning_statistics(df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Compute the mean structure value per snapshot and city, plus the snapshot's imputation means and quality mode.

    All statistics are derived from sums and counts grouped by snapshot, city and quality grade.
    """
    aggs = [
        F.struct(F.sum(src).alias("sum"), F.count(src).alias("n")).alias(name)
        for name, src in sources.items()
    ]
    value_sum = F.sum(F.coalesce(recipe.STRUCTURE_VALUE, F.lit(0.0))).alias("_value")
    agg_df = df.groupBy(SNAPSHOT, CITY, recipe.QUALITY).agg(
        F.count("*").alias("_n"), value_sum, *aggs
    )

    window = Window.partitionBy(SNAPSHOT)
    grade = F.col(recipe.QUALITY)
    fills = {
        name: F.try_divide(
            *(F.sum(F.col(name)[stat]).over(window) for stat in ("sum", "n"))
        )
        for name in sources
    }
    grade_count = F.sum("_n").over(
        window.orderBy(grade).rangeBetween(Window.currentRow, Window.currentRow)
    )
    fills[recipe.QUALITY] = F.min(
        F.when(grade.isNotNull(), F.struct("_rarity", grade))
    ).over(window)[recipe.QUALITY]
    exprs = {f"_fill_{name}": expr for name, expr in fills.items()}
    city_mean = F.when(F.isnotnull(CITY), F.sum("_value") / F.sum("_n")).alias(
        "_city_mean"
    )
    return (
        agg_df.withColumn("_rarity", -grade_count)
        .withColumns(exprs)
        .groupBy(SNAPSHOT, CITY, *exprs)
        .agg(city_mean)
    )


def with_city_deviation(
    snapshots: DataFrame, mean: str = "city_mean", deviation: str = "deviation"
) -> DataFrame:
    """Add the mean structure value per snapshot and city, and each parcel's deviation from it."""
    return features.add_group_deviation(
        snapshots,
        CITY,
        recipe.STRUCTURE_VALUE,
        mean=mean,
        deviation=deviation,
        by=[SNAPSHOT],
    )


def estimate_tax(snapshots: DataFrame) -> DataFrame:
    """Impute missing tax amounts with a per-snapshot least-squares regression on the assessed value."""
    return impute.fill_regression(
        snapshots, recipe.TAX_AMOUNT, recipe.TAX_VALUE, [SNAPSHOT]
    )


def with_date_parts(df: DataFrame, scoring_date: dt.date | None = None) -> DataFrame:
    """Replace the sale date with its four date parts. Scoring rows have no sale date and use ``scoring_date``."""
    dated_df = df.withColumn(SALE_DATE, F.lit(scoring_date)) if scoring_date else df
    return features.expand_date_features(dated_df, SALE_DATE, recipe.DATE_PREFIX)


def with_attributes(sales: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join sales to parcel attributes from one snapshot and add a ``matched`` flag."""
    return enrich(sales, snapshot.drop(FILE_POS), [PARCEL], matched=MATCHED)


def with_own_year_attributes(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join sales to parcel attributes from the snapshot matching their batch and add a ``matched`` flag."""
    return join_matching_snapshot(
        sales, snapshots.drop(FILE_POS), PARCEL, BATCH, MATCHED
    )


def enrich_template(template: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join the scoring template to parcel attributes from one snapshot and add a ``matched`` flag."""
    return enrich(
        template, snapshot.drop(FILE_POS), [PARCEL], matched=MATCHED, unique_keys=True
    )


def monthly_grid(
    template: DataFrame,
    snapshots: DataFrame,
    periods: Sequence[Period] = recipe.PERIODS,
) -> DataFrame:
    """Build one scoring row per parcel and ``period``, with that year's attributes and the month's date parts."""
    grid = scoring_grid(
        template,
        snapshots.drop(FILE_POS),
        PARCEL,
        periods,
        date=SALE_DATE,
        matched=MATCHED,
    )
    return with_date_parts(grid)


def date_split_sales(
    sales: DataFrame, snapshot: DataFrame, cutoff: dt.date = recipe.VALIDATION_START
) -> DataFrame:
    """Add attributes and date parts to sales, assigning those on or after ``cutoff`` to the validation split."""
    return with_date_parts(
        splits.split_by_date(with_attributes(sales, snapshot), SALE_DATE, cutoff)
    )


def date_split_rows(
    inputs: Inputs, cutoff: dt.date = recipe.VALIDATION_START
) -> DataFrame:
    """Materialize the date-split dataset: the first year's labelled sales joined to its raw snapshot."""
    year = inputs.names.years[0]
    return materialize_to_parquet(
        date_split_sales(inputs.labelled_sales(year), inputs.snapshot(year), cutoff)
    )


def main_training_rows(inputs: Inputs, cleaned_snapshots: DataFrame) -> DataFrame:
    """Build the main job's training data: all labelled sales joined to the same year's cleaned snapshot."""
    return with_date_parts(
        with_own_year_attributes(inputs.labelled_sales(), cleaned_snapshots)
    )


def screen_training_rows(df: DataFrame, rules: ScreeningRules) -> FeatureSelection:
    """Select features, ignoring any validation rows."""
    return select_features(
        df.filter(~splits.is_validation_row(df)), candidate_features(df), rules
    )


def apply_options(
    df: DataFrame, selection: FeatureSelection, options: TrainingOptions
) -> tuple[DataFrame, FeatureSelection]:
    """Drop outliers and correlated features as configured in ``options``. Validation rows are never dropped."""
    if options.trim_outliers:
        is_inlier = splits.strictly_between(
            LABEL, -recipe.OUTLIER_BOUND, recipe.OUTLIER_BOUND
        )
        df = df.filter(is_inlier | splits.is_validation_row(df))
    return df, (
        selection.without(recipe.CORRELATED) if options.drop_correlated else selection
    )


def training_set(df: DataFrame, selection: FeatureSelection) -> TrainingSet:
    """Prepare materialized sales for training. Target encodings never use labels from the same parcel."""
    key_cols = tuple(name for name in (BATCH, SALE_ID) if name in df.columns)
    return TrainingSet.prepare(
        df, selection, ColumnRoles(LABEL, key_cols, entity=PARCEL)
    )


@dataclass(frozen=True)
class NumericMatrices:
    """Training and scoring matrices for the random-holdout job, sharing the same non-null 32-bit ``features``."""

    features: tuple[str, ...]
    sales: DataFrame
    snapshot: DataFrame
    codes: OrdinalEncoder

    @classmethod
    def of(cls, inputs: Inputs) -> "NumericMatrices":
        """Downcast the first year's snapshot, add ratio features and fit an ordinal encoder on its labelled sales."""
        year = inputs.names.years[0]
        sales = inputs.labelled_sales(year)
        snapshot = matrix_snapshot(inputs.snapshot(year))
        cols = tuple(candidate_features(snapshot))
        df = materialize_to_parquet(
            impute.fill_sentinel(with_attributes(sales, snapshot), cols, sentinel=0)
        )
        encoder = OrdinalEncoder.fit(df, columns_of_type(snapshot.schema, StringType))
        return cls(
            cols,
            _encode_features(project(df, SALE_ID, PARCEL, LABEL, *cols), cols, encoder),
            snapshot,
            encoder,
        )

    def to_score(self, template: DataFrame) -> DataFrame:
        """Build the template's scoring matrix, using the same encoder and feature columns as the sales."""
        return build_scoring_matrix(template, self.snapshot, self.features, self.codes)

    def holdout_training_set(self) -> TrainingSet:
        """Build a training set with a random 20% of sales held out for validation."""
        split_df = splits.split_holdout(
            self.sales, [SALE_ID], recipe.HOLDOUT_FRACTION, recipe.HOLDOUT_SEED
        )
        return training_set(split_df, FeatureSelection(self.features))


def matrix_snapshot(snapshot: DataFrame) -> DataFrame:
    """Prepare a raw snapshot for the random-holdout job: drop two string columns, downcast and add three ratios."""
    ratios = {name: recipe.RATIOS[name] for name in recipe.MATRIX_RATIOS}
    return features.add_ratio_features(
        downcast_snapshot(snapshot.drop(*recipe.MATRIX_EXCLUDED)), ratios
    )


def build_scoring_matrix(
    template: DataFrame,
    snapshot: DataFrame,
    cols: tuple[str, ...],
    encoder: OrdinalEncoder,
) -> DataFrame:
    """Return the template's parcels with imputed, encoded features ``cols`` from a :func:`matrix_snapshot`."""
    require_columns(snapshot, cols, "The snapshot to score")
    scoring_df = impute.fill_sentinel(
        enrich_template(template, snapshot), cols, sentinel=0
    )
    return _encode_features(project(scoring_df, PARCEL, FILE_POS, *cols), cols, encoder)


def downcast_snapshot(snapshot: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Downcast numeric attributes to 32-bit floats, then convert coordinates to degrees and rescale the census code."""
    return features.rescale(
        downcast_numeric(snapshot, {PARCEL, FILE_POS, *exclude}, "float"),
        recipe.DIVISORS,
    )


def _encode_features(
    df: DataFrame, cols: tuple[str, ...], encoder: OrdinalEncoder
) -> DataFrame:
    return cast_columns(
        encoder.apply(df, columns_of_type(df.schema, StringType)),
        dict.fromkeys(cols, "float"),
    )
