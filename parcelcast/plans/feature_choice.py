"""Feature selection and categorical encoding jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.draws import assign_fold
from parcelcast.models.forecaster import ENCODING_FOLDS
from parcelcast.operators import impute
from parcelcast.operators.encoding import (
    OrdinalEncoder,
    TargetEncoder,
    target_encode_by_prior_days,
)
from parcelcast.operators.screening import (
    FeatureSelection,
    ScreeningRules,
    screen_columns,
)
from parcelcast.operators.snapshots import SNAPSHOT, join_every_snapshot
from parcelcast.operators.splits import is_validation_row
from parcelcast.plans import preparation, recipe
from parcelcast.sources.files import write_json
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.schemas import (
    BATCH,
    LABEL,
    PARCEL,
    SALE_DATE,
    SALE_ID,
    TEXT_ATTRIBUTES,
    YEARS,
)
from parcelcast.workspace import checkpoint, resolve_output_dir

# High-cardinality categorical columns, mapped to their encoded column names.
ENCODED_CATEGORIES = {
    "regionidcity": "city_enc",
    "regionidzip": "zip_enc",
    "regionidneighborhood": "neighborhood_enc",
    "propertycountylandusecode": "landuse_enc",
}


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from the cleaned main training set and identify the categorical ones."""
    inputs = Inputs(spark, data_dir)
    df = preparation.main_training_rows(
        inputs, preparation.clean_snapshots(inputs.snapshots())
    )
    report, _ = _screen_and_save(
        df,
        recipe.MAIN_SCREENING,
        f"{resolve_output_dir(spark, output_dir)}/features.json",
    )
    return report.select(
        "column_name",
        "missing_fraction",
        "sparse",
        "constant",
        "excluded",
        "selected",
        "categorical",
    )


def select_features_date_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from uncleaned sales before the cutoff only, to avoid leaking validation data."""
    inputs = Inputs(spark, data_dir)
    year = recipe.TRAINING_YEAR
    df = preparation.date_split_sales(
        inputs.labelled_sales(year), inputs.snapshot(year)
    ).filter(~is_validation_row())
    path = f"{resolve_output_dir(spark, output_dir)}/date_split_features.json"
    report, selection = _screen_and_save(df, recipe.DATE_SPLIT_SCREENING, path)
    position = F.array_position(
        F.lit(list(selection.selected)).cast("array<string>"), F.col("column_name")
    )
    feature_index = (
        F.when(F.col("selected"), position - 1).cast("int").alias("feature_index")
    )
    return report.select(
        "column_name",
        "n_missing",
        "n_distinct",
        "sparse",
        "constant",
        "selected",
        feature_index,
        "categorical",
    )


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a sorted ordinal encoding on sold parcels' string columns, save it and apply it to the template."""
    inputs = Inputs(spark, data_dir)
    year = recipe.TRAINING_YEAR
    text_df = inputs.snapshot(year).select(PARCEL, *TEXT_ATTRIBUTES)
    train_df = preparation.with_attributes(inputs.labelled_sales(year), text_df)
    encoder = OrdinalEncoder.fit(
        impute.fill_sentinel(train_df, TEXT_ATTRIBUTES, sentinel=0), TEXT_ATTRIBUTES
    )
    encoder.save(f"{resolve_output_dir(spark, output_dir)}/label_codes")
    scoring_df = preparation.enrich_template(inputs.template(), text_df).select(
        PARCEL, *TEXT_ATTRIBUTES
    )
    return encoder.apply(
        impute.fill_sentinel(scoring_df, TEXT_ATTRIBUTES, sentinel=0), TEXT_ATTRIBUTES
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply smoothed out-of-fold target encoding to the training sales, excluding each parcel's own labels."""
    sales = _sales_with_categories(Inputs(spark, data_dir)).withColumn(
        "fold", assign_fold(PARCEL, ENCODING_FOLDS)
    )
    fold = F.col("fold")
    encoder = TargetEncoder.fit(
        sales, list(ENCODED_CATEGORIES), F.col(LABEL), fold=fold, n_folds=ENCODING_FOLDS
    )
    return encoder.apply(sales, ENCODED_CATEGORIES, fold).select(
        BATCH, SALE_ID, fold, *ENCODED_CATEGORIES.values()
    )


def encode_scoring_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a smoothed target encoder on all sales, save it and apply it to the template for both years."""
    inputs = Inputs(spark, data_dir)
    encoder = TargetEncoder.fit(
        _sales_with_categories(inputs), list(ENCODED_CATEGORIES), F.col(LABEL)
    )
    encoder.save(f"{resolve_output_dir(spark, output_dir)}/encoding")
    scoring_df = join_every_snapshot(
        inputs.template(), _load_categories(inputs), PARCEL, YEARS, unique_keys=True
    )
    return encoder.apply(scoring_df, ENCODED_CATEGORIES).select(
        SNAPSHOT, PARCEL, *ENCODED_CATEGORIES.values()
    )


def encode_by_earlier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each sale's categories using strictly earlier sales, to avoid leaking future labels."""
    dated_sales = _sales_with_categories(Inputs(spark, data_dir)).dropna(
        subset=SALE_DATE
    )
    encoded_df = target_encode_by_prior_days(
        dated_sales, ENCODED_CATEGORIES, LABEL, SALE_DATE
    )
    return encoded_df.select(BATCH, SALE_ID, *ENCODED_CATEGORIES.values())


def _screen_and_save(
    df: DataFrame, rules: ScreeningRules, path: str
) -> tuple[DataFrame, FeatureSelection]:
    candidates = preparation.candidate_features(df)
    report = checkpoint(screen_columns(df, candidates, rules))
    selection = FeatureSelection.from_screen(report, candidates)
    write_json(df.sparkSession, path, vars(selection))
    return report, selection


def _load_categories(inputs: Inputs) -> DataFrame:
    return inputs.snapshots().select(SNAPSHOT, PARCEL, *ENCODED_CATEGORIES)


def _sales_with_categories(inputs: Inputs) -> DataFrame:
    return checkpoint(
        preparation.with_own_year_attributes(
            inputs.labelled_sales(), _load_categories(inputs)
        )
    )
