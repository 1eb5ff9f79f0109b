"""Median-based baselines that provide benchmark errors for models and a fallback forecast file."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.arithmetic import mean_absolute_error
from parcelcast.functions.dates import month_label
from parcelcast.models.forecaster import PREDICTION
from parcelcast.models.group_medians import boost_group_medians
from parcelcast.operators.joins import Lookup, enrich
from parcelcast.operators.medians import lower_medians_before
from parcelcast.operators.ordered import row_position
from parcelcast.operators.snapshots import SNAPSHOT, scoring_grid
from parcelcast.plans import preparation, recipe
from parcelcast.plans.forecast_file import (
    forecast_path,
    month_by_month,
    read_forecasts,
    write_forecasts,
)
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.schemas import CITY, FILE_POS, LABEL, PARCEL, SALE_DATE
from parcelcast.sources.sinks import format_decimals
from parcelcast.workspace import checkpoint, make_unique_path, resolve_output_dir

# Grouping columns that the boosted group-median model cycles through.
MEDIAN_GROUPS = (
    "bedroomcnt",
    "regionidcity",
    "propertylandusetypeid",
    "taxdelinquencyflag",
)


def baseline_backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baselines by month: zero, the overall historical median and the city's historical median."""
    sales = _load_dated_sales(Inputs(spark, data_dir)).withColumn(
        "cutoff", F.trunc(SALE_DATE, "month")
    )
    cutoffs = [row.cutoff for row in sales.select("cutoff").distinct().collect()]
    label = F.col(LABEL)
    return (
        _with_historical_medians(sales, sales, cutoffs)
        .groupBy(month_label("cutoff").alias("period"))
        .agg(
            F.count("*").alias("n_sales"),
            mean_absolute_error(label, 0.0).alias("mae_zero"),
            mean_absolute_error(label, F.col("overall_median")).alias("mae_overall"),
            mean_absolute_error(label, F.col(PREDICTION)).alias("mae_city"),
        )
    )


def baseline_submission_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: int = 1,
    single_file: bool = False,
) -> DataFrame:
    """Write a complete forecast file from city medians of earlier sales, and return its numbered lines."""
    path = forecast_path(resolve_output_dir(spark, output_dir), "baseline", version)
    forecasts = write_forecasts(
        _median_forecasts(Inputs(spark, data_dir)), path, single_file
    )
    numbered = format_decimals(
        row_position(forecasts, FILE_POS), recipe.FORECAST_DECIMALS
    )
    line_text = F.concat_ws(",", PARCEL, *recipe.PERIOD_COLUMNS.values())
    return numbered.select(
        PARCEL, (F.col("row_pos") + 1).alias("line_no"), line_text.alias("line_text")
    )


def forecast_file_errors(
    spark: SparkSession, data_dir: str, *, forecast_file: str | None = None
) -> DataFrame:
    """Evaluate a forecast file (the baseline by default) against the sales in its six forecast months.

    For each month, returns the number of labelled sales and how many of them have a forecast. The MAE of the
    file and of a zero baseline are both computed over the sales that have a forecast.
    """
    inputs = Inputs(spark, data_dir)
    if forecast_file is None:
        forecast_file = make_unique_path(spark, "baseline")
        write_forecasts(_median_forecasts(inputs), forecast_file, single_file=False)
    sales = inputs.labelled_sales().select(
        PARCEL, month_label(SALE_DATE).alias("period"), LABEL
    )
    period_sales = sales.filter(F.col("period").isin(*recipe.PERIOD_COLUMNS))
    label, forecast = F.col(LABEL), F.col(PREDICTION)
    return (
        enrich(period_sales, read_forecasts(spark, forecast_file), [PARCEL, "period"])
        .groupBy("period")
        .agg(
            F.count("*").alias("n_sales"),
            F.count(forecast).alias("n_forecast"),
            mean_absolute_error(label, forecast).alias("mae"),
            mean_absolute_error(label, F.when(forecast.isNotNull(), 0.0)).alias(
                "mae_zero"
            ),
        )
    )


def boosted_group_medians(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = 12,
    rate: float = 0.5,
) -> DataFrame:
    """Fit and save an interpretable model by boosting group medians of residuals, and return its learning curve."""
    inputs = Inputs(spark, data_dir)
    year = recipe.TRAINING_YEAR
    split_sales = preparation.date_split_sales(
        inputs.labelled_sales(year), inputs.snapshot(year)
    )
    model = boost_group_medians(split_sales, LABEL, MEDIAN_GROUPS, iterations, rate)
    model.save(f"{resolve_output_dir(spark, output_dir)}/group_median_model")
    return model.curve


def _median_forecasts(inputs: Inputs) -> DataFrame:
    grid = scoring_grid(
        inputs.template(),
        _load_parcel_cities(inputs),
        PARCEL,
        recipe.PERIODS,
        date="cutoff",
    )
    cutoffs = [period.first_day for period in recipe.PERIODS]
    return month_by_month(
        _with_historical_medians(grid, _load_dated_sales(inputs), cutoffs)
    )


def _load_parcel_cities(inputs: Inputs) -> DataFrame:
    return inputs.snapshots().select(SNAPSHOT, PARCEL, CITY)


def _load_dated_sales(inputs: Inputs) -> DataFrame:
    sales = preparation.with_own_year_attributes(
        inputs.labelled_sales().dropna(subset=SALE_DATE), _load_parcel_cities(inputs)
    )
    return checkpoint(sales.select(CITY, SALE_DATE, LABEL))


def _with_historical_medians(
    df: DataFrame, sales: DataFrame, cutoffs: Sequence[dt.date]
) -> DataFrame:
    """Add overall_median and the city median (as ``prediction``), computed from sales before each row's ``cutoff``."""
    # Sales with a null city get no city median, so null can serve as the key for the overall median.
    overall_key = F.lit(None).cast("long")
    history = sales.dropna(subset=CITY).unionByName(sales.withColumn(CITY, overall_key))
    medians = Lookup(
        lower_medians_before(history, LABEL, SALE_DATE, cutoffs, [CITY]),
        [CITY, "cutoff"],
    )
    cutoff = F.col("cutoff")
    enriched = medians.look_up(
        df, {"overall_median": (overall_key, cutoff), PREDICTION: (F.col(CITY), cutoff)}
    )
    return enriched.fillna({"overall_median": 0.0}).withColumn(
        PREDICTION, F.coalesce(PREDICTION, "overall_median")
    )
