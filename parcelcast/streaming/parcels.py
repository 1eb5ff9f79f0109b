"""Streaming jobs for parcel records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators.reshape import union_batches
from parcelcast.operators.snapshots import SNAPSHOT
from parcelcast.plans import recipe
from parcelcast.sources import schemas
from parcelcast.sources.schemas import CITY, PARCEL, YEARS
from parcelcast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    RunningSummary,
    read_table_stream,
)
from parcelcast.workspace import resolve_output_dir

# Sum values as decimals so that retracting a superseded record leaves no rounding error. Any remainder outside
# the decimal's range or scale is summed separately as a double.
_AMOUNT_TYPE = "decimal(27,9)"
_N_FROM_LATEST_YEAR = f"n_from_{YEARS[-1]}"


def stream_city_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update the mean structure value per city as newer parcel records supersede older ones.

    Each parcel's records are held in Spark's RocksDB state store. A micro-batch emits only per-city deltas, so its
    cost does not grow with the number of parcels already processed.
    """
    streams = {
        year: read_table_stream(
            spark, data_dir, f"properties_{year}", schemas.PROPERTIES, pace
        )
        for year in YEARS
    }
    means = RunningSummary(
        f"{resolve_output_dir(spark, output_dir)}/city_means",
        _compute_city_deltas,
        _merge_city_deltas,
    )
    return means.follow(_record_changes(union_batches(streams, SNAPSHOT)), pace).drop(
        "total", "remainder"
    )


def _record_changes(records: DataFrame) -> DataFrame:
    """Return the ``current`` record and the ``previous`` (pre-batch) record for each parcel in a micro-batch."""
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_time = F.current_timestamp()
    value = F.coalesce(recipe.STRUCTURE_VALUE, F.lit(0.0))
    record = F.struct(SNAPSHOT, CITY, value.alias("value"), batch_time.alias("arrived"))
    first_per_year = [
        F.first(F.when(F.col(SNAPSHOT) == year, F.col("record")), ignorenulls=True)
        for year in YEARS
    ]
    parcels = (
        records.withColumn("record", record)
        .groupBy(PARCEL)
        .agg(F.array(*first_per_year).alias("records"))
    )
    prior_records = F.filter("records", lambda x: x.arrived != batch_time)
    return parcels.select(
        F.array_max("records").alias("current"),
        F.array_max(prior_records).alias("previous"),
    )


def _compute_city_deltas(changes: DataFrame) -> DataFrame:
    signed = F.explode(
        F.create_map(F.lit(1), F.col("current"), F.lit(-1), F.col("previous"))
    ).alias("sign", "record")
    sign = F.col("sign")
    value = sign * F.col("record.value")
    amount = F.coalesce(value.try_cast(_AMOUNT_TYPE), F.lit(0).cast(_AMOUNT_TYPE))
    return changes.select(signed).select(
        F.col("record")[CITY].alias(CITY),
        sign.alias("n_parcels"),
        F.when(F.col("record")[SNAPSHOT] == YEARS[-1], sign)
        .otherwise(0)
        .alias(_N_FROM_LATEST_YEAR),
        amount.cast("decimal(38,9)").alias("total"),
        (value - amount).alias("remainder"),
        F.lit(None).cast("double").alias("city_mean"),
    )


def _merge_city_deltas(changes: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(name)
        for name in ("n_parcels", _N_FROM_LATEST_YEAR, "total", "remainder")
    ]
    cities = (
        changes.dropna(subset=CITY)
        .groupBy(CITY)
        .agg(*totals)
        .filter(F.col("n_parcels") > 0)
    )
    return cities.withColumn(
        "city_mean", (F.col("total") + F.col("remainder")) / F.col("n_parcels")
    )
