"""Reports on observed pricing errors, and a robust regression of tax amount on assessed value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.dates import month_label
from parcelcast.functions.geometry import Box, Polygon
from parcelcast.models.robust_line import fit_lad_lines
from parcelcast.operators.impute import fill_constant
from parcelcast.operators.joins import enrich
from parcelcast.operators.reshape import period_means
from parcelcast.operators.snapshots import SNAPSHOT
from parcelcast.plans import preparation, recipe
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.schemas import BATCH, CITY, FILE_POS, LABEL, PARCEL, SALE_DATE

# The default map region, as (longitude, latitude) vertices in millionths of a degree.
STUDY_REGION = Polygon(
    (
        (-127_700_000, 36_600_000),
        (-127_200_000, 36_600_000),
        (-127_200_000, 37_100_000),
        (-127_450_000, 36_900_000),
        (-127_700_000, 37_100_000),
    )
)


def city_quarter_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sale count, mean absolute error and mean structure value deviation per city and quarter."""
    inputs = Inputs(spark, data_dir)
    structure_values = inputs.snapshots().select(
        SNAPSHOT, PARCEL, CITY, recipe.STRUCTURE_VALUE
    )
    parcels = preparation.with_city_deviation(
        fill_constant(structure_values, {recipe.STRUCTURE_VALUE: 0})
    )
    sales = preparation.with_date_parts(
        preparation.with_own_year_attributes(inputs.sales(), parcels)
    )
    return sales.groupBy(CITY, "transaction_year", "transaction_quarter").agg(
        F.count("*").alias("n_sales"),
        F.avg(F.abs(LABEL)).alias("mean_abs_error"),
        F.avg("deviation").alias("mean_deviation"),
    )


def monthly_errors_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the observed errors into the forecast file layout, for comparing forecasts with actuals."""
    inputs = Inputs(spark, data_dir)
    period = month_label(SALE_DATE)
    sales = inputs.labelled_sales().filter(period.isin(*recipe.PERIOD_COLUMNS))
    monthly_means = period_means(period, F.col(LABEL), recipe.PERIOD_COLUMNS)
    parcel_errors = sales.groupBy(PARCEL).agg(
        *monthly_means, F.count("*").alias("n_sales")
    )
    return enrich(
        inputs.template().drop(FILE_POS), parcel_errors, [PARCEL], unique_keys=True
    ).fillna({"n_sales": 0})


def region_error_report(
    spark: SparkSession, data_dir: str, *, region: Polygon | Box = STUDY_REGION
) -> DataFrame:
    """Compare assessed values and pricing errors for parcels inside a region, outside it, or missing coordinates."""
    inputs = Inputs(spark, data_dir)
    lon, lat = F.col("longitude"), F.col("latitude")
    zone = F.when(lon.isNull() | lat.isNull(), "unplaced").when(
        region.contains(lon, lat), "inside"
    )
    parcels = inputs.snapshots().select(
        SNAPSHOT, PARCEL, recipe.TAX_VALUE, zone.otherwise("outside").alias("zone")
    )
    parcel_errors = (
        inputs.labelled_sales()
        .groupBy(F.col(BATCH).alias(SNAPSHOT), PARCEL)
        .agg(F.count("*").alias("n_sales"), F.sum(F.abs(LABEL)).alias("abs_error"))
    )
    return (
        enrich(parcels, parcel_errors, [SNAPSHOT, PARCEL], unique_keys=True)
        .groupBy(SNAPSHOT, "zone")
        .agg(
            F.count("*").alias("n_parcels"),
            F.avg(recipe.TAX_VALUE).alias("mean_tax_value"),
            F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_sales"),
            (F.sum("abs_error") / F.sum("n_sales")).alias("mean_abs_error"),
        )
    )


def robust_tax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations (LAD) regression of tax amount on assessed value, per snapshot and county."""
    parcels = Inputs(spark, data_dir).snapshots().dropna(subset="regionidcounty")
    return fit_lad_lines(
        parcels, recipe.TAX_VALUE, recipe.TAX_AMOUNT, [SNAPSHOT, "regionidcounty"]
    )
