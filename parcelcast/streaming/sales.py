"""Streaming jobs for sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.dates import month_label
from parcelcast.models.forecaster import PREDICTION
from parcelcast.operators.columns import project
from parcelcast.operators.profile import (
    combine_value_ranges,
    has_one_value,
    value_ranges,
)
from parcelcast.operators.reshape import union_batches
from parcelcast.plans import preparation, recipe
from parcelcast.plans.modelling import saved_model
from parcelcast.plans.preparation import MATCHED
from parcelcast.sources import schemas
from parcelcast.sources.csv_files import (
    OK,
    SKIPPED,
    is_rejected,
    parse_lines,
    rejected_lines,
)
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.schemas import (
    ATTRIBUTES,
    BATCH,
    CITY,
    LABEL,
    PARCEL,
    SALE_DATE,
    SALE_ID,
    YEARS,
)
from parcelcast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    RunningSummary,
    append_to_table,
    read_table_stream,
    write_batch,
)
from parcelcast.workspace import resolve_output_dir


def stream_load_transaction_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest a stream of sales CSV lines, quarantine invalid lines and return per-file load statistics."""
    base_dir = resolve_output_dir(spark, output_dir)
    load_stats = RunningSummary(
        f"{base_dir}/load_ledger", _compute_load_stats, _merge_load_stats
    )

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        valid_df = lines.filter(F.col("status") == OK).drop("line_text", "status")
        write_batch(valid_df, f"{base_dir}/arrived_transactions", batch_id)
        write_batch(rejected_lines(lines), f"{base_dir}/arrived_quarantine", batch_id)

    stream = read_table_stream(
        spark, data_dir, "transaction_lines", schemas.LINES, pace
    )
    return load_stats.follow(parse_lines(stream, schemas.SALE_LINE), pace, load_batch)


def stream_enrich_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Join incoming sales to their year's snapshot, add date parts and append them to the training table."""
    snapshots = Inputs(spark, data_dir).snapshots()

    def enrich_batch(sales: DataFrame) -> DataFrame:
        enriched_df = preparation.with_date_parts(
            preparation.with_own_year_attributes(sales, snapshots)
        )
        return project(
            enriched_df,
            BATCH,
            SALE_ID,
            PARCEL,
            LABEL,
            MATCHED,
            *ATTRIBUTES,
            *recipe.DATE_PARTS,
        )

    stream = union_batches(
        {year: _read_sales_stream(spark, data_dir, year, pace) for year in YEARS}, BATCH
    )
    return append_to_table(
        stream,
        enrich_batch,
        f"{resolve_output_dir(spark, output_dir)}/enriched_transactions",
        pace,
    )


def stream_city_month_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally aggregate pricing errors by city and month, including late-arriving sales."""
    parcel_cities = (
        Inputs(spark, data_dir).snapshot(recipe.SCORING_YEAR).select(PARCEL, CITY)
    )

    def summarize(sales: DataFrame) -> DataFrame:
        return (
            preparation.with_attributes(sales, parcel_cities)
            .groupBy(CITY, month_label(SALE_DATE).alias("period"))
            .agg(
                F.count("*").alias("n_sales"),
                F.avg(LABEL).alias("mean_error"),
                F.avg(F.abs(LABEL)).alias("mean_abs_error"),
                F.count_if(F.abs(LABEL) >= recipe.OUTLIER_BOUND).alias("n_outliers"),
            )
        )

    errors = RunningSummary(
        f"{resolve_output_dir(spark, output_dir)}/city_month_errors",
        summarize,
        _merge_error_stats,
    )
    stream = _read_sales_stream(spark, data_dir, recipe.SCORING_YEAR, pace)
    return errors.follow(stream.dropna(subset=[LABEL, SALE_DATE]), pace)


def stream_column_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally profile attributes as sales arrive, flagging those that are constant or too sparse to train on."""
    snapshot = Inputs(spark, data_dir).snapshot(recipe.SCORING_YEAR)
    profile = RunningSummary(
        f"{resolve_output_dir(spark, output_dir)}/column_profile",
        lambda sales: value_ranges(
            preparation.with_attributes(sales, snapshot), ATTRIBUTES
        ),
        combine_value_ranges,
    )
    ranges = profile.follow(
        _read_sales_stream(spark, data_dir, recipe.SCORING_YEAR, pace).dropna(
            subset=LABEL
        ),
        pace,
    )
    flags = recipe.MAIN_SCREENING.is_sparse().alias("sparse"), has_one_value().alias(
        "constant"
    )
    return ranges.select("column_name", "n_rows", "n_missing", *flags)


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Score incoming sales with the previous year's saved model and append the predictions and errors to a table."""
    base_dir = resolve_output_dir(spark, output_dir)
    year = recipe.SCORING_YEAR
    snapshot = Inputs(spark, data_dir).snapshot(year)
    model = saved_model(spark, data_dir, base_dir, model_dir)

    def score_batch(sales: DataFrame) -> DataFrame:
        scored_df = model.predict(
            preparation.with_date_parts(preparation.with_attributes(sales, snapshot))
        )
        abs_error = F.abs(F.col(LABEL) - F.col(PREDICTION)).alias("abs_error")
        return scored_df.select(SALE_ID, PARCEL, LABEL, PREDICTION, abs_error)

    stream = _read_sales_stream(spark, data_dir, year, pace)
    return append_to_table(stream, score_batch, f"{base_dir}/scored_transactions", pace)


def _read_sales_stream(
    spark: SparkSession, data_dir: str, year: int, pace: Pace
) -> DataFrame:
    return read_table_stream(
        spark, data_dir, f"transactions_{year}", schemas.SALES, pace
    )


def _compute_load_stats(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == SKIPPED).alias("n_skipped"),
        F.count_if(F.col("status") == OK).alias("n_loaded"),
        F.count_if(is_rejected()).alias("n_rejected"),
        F.min(SALE_DATE).alias("first_date"),
        F.max(SALE_DATE).alias("last_date"),
    )


def _merge_load_stats(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_name").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_lines", "n_skipped", "n_loaded", "n_rejected")
        ],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _merge_error_stats(groups: DataFrame) -> DataFrame:
    n_sales = F.col("n_sales")
    return groups.groupBy(CITY, "period").agg(
        F.sum(n_sales).alias("n_sales"),
        *[
            (F.sum(n_sales * F.col(name)) / F.sum(n_sales)).alias(name)
            for name in ("mean_error", "mean_abs_error")
        ],
        F.sum("n_outliers").alias("n_outliers"),
    )
