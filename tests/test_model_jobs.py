"""Tests for model training jobs, covering holdout accuracy and consistency between jobs."""

import json
import statistics
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from parcelcast.models.forecaster import ColumnRoles, TrainingSet
from parcelcast.models.settings import BoostingSettings
from parcelcast.operators.screening import FeatureSelection
from parcelcast.plans import recipe
from parcelcast.streaming.sales import stream_score_transactions
from tests.awkward_tables import make_edge_case_tables, true_signal
from tests.support import make_df

FAST_BOOSTING = BoostingSettings(rounds=20, depth=3, rate=0.15)
FAST_HOLDOUT_BOOSTING = replace(recipe.HOLDOUT_BOOSTING, rate=0.15, patience=10)
MONTHS = list(recipe.PERIOD_COLUMNS.values())
TABLES = make_edge_case_tables()


def labelled_sales(*years):
    sales = pd.concat(
        [
            TABLES[f"transactions_{year}"].to_pandas(date_as_object=False)
            for year in years
        ]
    )
    return sales.dropna(subset="logerror").assign(
        valid=lambda pdf: pdf.transactiondate >= "2016-09-15"
    )


def mean_absolute_error(predictions, labels):
    return np.abs(labels - predictions).mean()


def check_forecast_file(result, path):
    """Validate the forecast file's format and contents against `result`, and return the rows as a pandas DataFrame."""
    parts = [
        part.read_text().splitlines()
        for part in ([path] if path.is_file() else sorted(path.glob("part-*")))
    ]
    assert {part[0] for part in parts} == {
        "ParcelId,201610,201611,201612,201710,201711,201712"
    }
    assert result.dtypes == [
        ("parcelid", "bigint"),
        *[(month, "double") for month in MONTHS],
    ]
    forecasts = result.toPandas().set_index("parcelid")
    ordered_forecasts = forecasts.loc[
        TABLES["scoring_template"].sort_by("file_pos")["parcelid"].to_pylist()
    ]
    assert (
        len(forecasts) == len(ordered_forecasts)
        and np.isfinite(forecasts.to_numpy()).all()
    )
    expected = ordered_forecasts.to_csv(header=False, float_format="%.4f").splitlines()
    assert [line for part in parts for line in part[1:]] == expected
    assert (forecasts.loc[11] == forecasts.loc[12]).all()
    return forecasts


def gain_over_median(sales, median):
    """Return the MAE improvement, scaled so the median baseline scores 0 and the true signal scores 1."""
    forecasts = (
        median,
        sales.prediction,
        sales.parcelid.map(true_signal()).fillna(median),
    )
    baseline_mae, model_mae, oracle_mae = (
        mean_absolute_error(forecast, sales.logerror) for forecast in forecasts
    )
    return (baseline_mae - model_mae) / (baseline_mae - oracle_mae)


def forecast_gain(forecasts, sales):
    monthly_forecasts = forecasts.reset_index().melt(
        "parcelid", var_name="month", value_name="prediction"
    )
    scored_sales = sales.assign(month=sales.transactiondate.dt.strftime("m%Y%m")).merge(
        monthly_forecasts
    )
    return gain_over_median(scored_sales, sales.logerror.median())


def test_target_encoding_counts_all_sales_and_variants_match_row_predictions(spark):
    # Month 1 (label 1): 60 sales of one parcel and 20 with a null parcel. Month 2 (label 0): 120 distinct parcels.
    sales = (
        [(7, 1, 1.0)] * 60
        + [(None, 1, 1.0)] * 20
        + [(100 + i, 2, 0.0) for i in range(120)]
    )
    df = make_df(
        spark,
        "id int, parcel long, month int, y double",
        [(i, *sale) for i, sale in enumerate(sales)],
    )
    training_set = TrainingSet.prepare(
        df,
        FeatureSelection(("month",), ("month",)),
        ColumnRoles("y", ("id",), "parcel"),
    )
    month1, month2 = training_set.space.inputs_of(spark, [{"month": 1}, {"month": 2}])
    assert [month1[1], month2[1]] == pytest.approx(
        [(80 + 20 * 0.4) / (80 + 20), 20 * 0.4 / (120 + 20)]
    )

    model = training_set.fit([replace(FAST_BOOSTING, loss="squared", rounds=3)])
    row_predictions = dict(
        model.predict(df.where("id IN (0, 199)")).select("id", "prediction").collect()
    )
    variant_predictions = model.predict_variants(
        df.drop("month"), {"first": {"month": 1}, "second": {"month": 2}}
    ).first()
    assert (
        variant_predictions["first"]
        == row_predictions[0]
        != row_predictions[199]
        == variant_predictions["second"]
    )
