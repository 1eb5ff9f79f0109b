"""Input profiling jobs: table sizes, null counts, value distributions, correlations and join coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators import profile
from parcelcast.operators.correlation import pairwise_correlation
from parcelcast.operators.diagnostics import distribution_distances
from parcelcast.operators.joins import enrich
from parcelcast.operators.reshape import union_batches
from parcelcast.operators.screening import is_constant
from parcelcast.operators.snapshots import SNAPSHOT, count_changes
from parcelcast.plans import preparation, recipe
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.schemas import (
    ATTRIBUTES,
    BATCH,
    DOUBLE_ATTRIBUTES,
    LABEL,
    PARCEL,
    SALE_DATE,
    YEARS,
)

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Categorical columns that may contain unseen values at scoring time.
MONITORED_CATEGORIES = (
    "heatingtypeid",
    "regionidcity",
    "regionidzip",
    "regionidneighborhood",
    "propertycountylandusecode",
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, column and distinct parcel counts for each of the five input tables."""
    tables = Inputs(spark, data_dir).stored_tables(YEARS)
    return profile.table_shape(tables, PARCEL).withColumnRenamed("n_keys", "n_parcels")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per attribute and flag columns that are too sparse to use."""
    null_counts = profile.null_profile(
        Inputs(spark, data_dir).snapshots(), ATTRIBUTES, [SNAPSHOT]
    )
    return null_counts.withColumn("sparse", recipe.MAIN_SCREENING.is_sparse())


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per attribute and flag constant columns."""
    counts = profile.exact_profile(
        Inputs(spark, data_dir).snapshots(), ATTRIBUTES, [SNAPSHOT]
    )
    return counts.select(
        SNAPSHOT,
        "column_name",
        "n_distinct",
        "n_distinct_with_null",
        is_constant().alias("constant"),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for each attribute, per snapshot and across both."""
    return profile.approx_distinct_profile(
        Inputs(spark, data_dir).snapshots(), ATTRIBUTES, SNAPSHOT
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every double attribute to detect outliers that distort means and ratios."""
    return profile.approx_quantile_profile(
        Inputs(spark, data_dir).snapshots(), DOUBLE_ATTRIBUTES, PERCENTS, [SNAPSHOT]
    )


def downcast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that lose precision or distinct values when downcast to 32 bits."""
    return profile.narrowing_loss(
        Inputs(spark, data_dir).snapshots(), DOUBLE_ATTRIBUTES, [SNAPSHOT]
    )


def correlated_features(
    spark: SparkSession, data_dir: str, *, above: float = 0.9, least_rows: int = 30
) -> DataFrame:
    """Find highly correlated attribute pairs in which one attribute may be redundant."""
    inputs = Inputs(spark, data_dir)
    correlations = {
        year: pairwise_correlation(inputs.snapshot(year), DOUBLE_ATTRIBUTES)
        for year in YEARS
    }
    return union_batches(correlations, SNAPSHOT).filter(
        (F.col("n_rows") >= least_rows) & (F.abs("correlation") > above)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per attribute between the snapshots, for parcels present in both."""
    old_snapshot, new_snapshot = map(Inputs(spark, data_dir).snapshot, YEARS)
    return count_changes(old_snapshot, new_snapshot, PARCEL, ATTRIBUTES)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring parcels with categories that do not appear in the training year's sales."""
    inputs = Inputs(spark, data_dir)
    template = inputs.template()
    snapshots = {
        year: inputs.snapshot(year).select(PARCEL, *MONITORED_CATEGORIES)
        for year in YEARS
    }
    sales = preparation.with_attributes(
        inputs.labelled_sales(recipe.TRAINING_YEAR), snapshots[recipe.TRAINING_YEAR]
    )
    reports = {
        year: profile.unseen_levels(
            preparation.enrich_template(template, snapshots[year]),
            sales,
            MONITORED_CATEGORIES,
        )
        for year in YEARS
    }
    return union_batches(reports, SNAPSHOT).withColumnRenamed(
        "n_unseen_rows", "n_unseen_parcels"
    )


def training_scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the training and scoring data for each numeric attribute.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the CDFs of non-null values.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.labelled_sales()
    template = inputs.template()
    train_df = preparation.with_own_year_attributes(sales, inputs.snapshots())
    scoring_dfs = {
        year: preparation.enrich_template(template, inputs.snapshot(year))
        for year in YEARS
    }
    n_train = F.lit(sales.count())
    n_score = F.lit(template.count())
    return distribution_distances(
        train_df, scoring_dfs, DOUBLE_ATTRIBUTES, SNAPSHOT
    ).select(
        SNAPSHOT,
        "column_name",
        F.col("n_baseline").alias("n_train_known"),
        F.col("n_other").alias("n_score_known"),
        F.try_divide(n_train - F.col("n_baseline"), n_train).alias(
            "train_missing_fraction"
        ),
        F.try_divide(n_score - F.col("n_other"), n_score).alias(
            "score_missing_fraction"
        ),
        "distance",
    )


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sales batch for null keys, labels and dates, unmatched parcels, wrong years and duplicates."""
    inputs = Inputs(spark, data_dir)
    template = inputs.template()
    reports = {
        year: _coverage(inputs.sales(year), year, inputs.snapshot(year), template)
        for year in YEARS
    }
    return union_batches(reports, BATCH)


def _coverage(
    sales: DataFrame, year: int, snapshot: DataFrame, template: DataFrame
) -> DataFrame:
    """Compute one batch's coverage metrics, aggregating sales by parcel before the joins to avoid data skew."""
    row_count = F.col("count")
    parcel_stats = (
        sales.groupBy(PARCEL, LABEL, SALE_DATE)
        .count()
        .groupBy(PARCEL)
        .agg(
            F.sum(row_count).alias("n_sales"),
            F.sum(F.when(F.isnull(LABEL), row_count)).alias("n_no_label"),
            F.sum(F.when(F.isnull(SALE_DATE), row_count)).alias("n_no_date"),
            F.sum(F.when(F.year(SALE_DATE) != year, row_count)).alias("n_other_year"),
            F.sum(row_count - 1).alias("n_repeats"),
        )
    )
    for flag_col, lookup_df in {"known": snapshot, "listed": template}.items():
        parcel_stats = enrich(
            parcel_stats,
            lookup_df.select(PARCEL),
            [PARCEL],
            matched=flag_col,
            unique_keys=True,
        )
    n_sales = F.col("n_sales")
    has_key = F.isnotnull(PARCEL)
    return parcel_stats.agg(
        F.sum(n_sales).alias("n_sales"),
        F.sum(F.when(~has_key, n_sales)).alias("n_no_parcel"),
        F.sum(F.when(has_key & ~F.col("known"), n_sales)).alias("n_unmatched"),
        F.sum(F.when(has_key & ~F.col("listed"), n_sales)).alias("n_unlisted"),
        *[
            F.sum(name).alias(name)
            for name in ("n_no_label", "n_no_date", "n_other_year", "n_repeats")
        ],
        F.max(F.when(has_key, n_sales)).alias("max_sales_per_parcel"),
    ).fillna(0)
