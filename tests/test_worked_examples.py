"""Tests that run jobs on a few synthetic parcels and sales and compare the output with hand-computed rows."""

import datetime as dt
import math

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from parcelcast.cli import discover_jobs
from parcelcast.operators.joins import enrich
from parcelcast.plans import preparation, recipe
from parcelcast.sources import schemas
from parcelcast.sources.inputs import Inputs
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows

AREA = "calculatedfinishedsquarefeet"
LOT = "lotsizesquarefeet"
VALUE, CITY = recipe.STRUCTURE_VALUE, schemas.CITY

PROPERTIES_2016 = {
    "parcelid": [1, 2, 3, 4],
    "file_pos": [10, 20, 90, 95],
    AREA: [100, math.nan, 300, 200],
    LOT: [200, 400, 0, 200],
    VALUE: [30, None, 60, 8],
    CITY: [7, None, 7, 9],
    "taxvaluedollarcnt": [100, 300, None, None],
    "taxamount": [10, 10, None, None],
    "yearbuilt": [2000, None, 1952, None],
    "buildingqualitytypeid": [5, 4, None, None],
    "latitude": [36_700_000, 37_050_001, None, 36_600_000],
    "longitude": [-127_500_000, -127_450_000, -127_500_000, -127_200_000],
}
PROPERTIES_2017 = {
    "parcelid": [1, 2, 3, 5],
    "file_pos": [1, 2, 3, 4],
    AREA: [100, 50, 301, 70],
    CITY: [7, 8, None, 8],
}
SALES_2016 = [
    (1, 0.1, "2016-10-05"),
    (1, 0.1, "2016-10-05"),
    (1, -0.5, "2016-10-20"),
    (3, None, "2016-11-01"),
    (4, 0.4, "2017-12-31"),
    (5, 0.2, None),
    (None, 0.3, None),
]
SALES_2017 = [(2, -0.6, "2017-02-01")]


def make_table(schema, columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_sales_table(sales):
    parcel_ids, labels, iso_dates = zip(*sales)
    dates = [iso_date and dt.date.fromisoformat(iso_date) for iso_date in iso_dates]
    return make_table(
        schemas.SALES,
        dict(zip(schemas.SALES.names, (range(len(sales)), parcel_ids, labels, dates))),
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines = [
        "parcelid,area",
        "1,5,2.5,TRUE,x" + "," * 45,
        "2,,3,false,4" + "," * 45,
        "3,cut off",
    ]
    return write_edge_case_tables(
        tmp_path_factory.mktemp("worked"),
        properties_2016=make_table(schemas.PROPERTIES, PROPERTIES_2016),
        properties_2017=make_table(schemas.PROPERTIES, PROPERTIES_2017),
        transactions_2016=make_sales_table(SALES_2016),
        transactions_2017=make_sales_table(SALES_2017),
        scoring_template=make_table(
            schemas.TEMPLATE, {"parcelid": [1, 4, 5], "file_pos": [1, 2, 3]}
        ),
        property_lines=make_table(
            schemas.LINES,
            {"line_id": range(4), "file_name": "aaaa", "line_text": lines},
        ),
        city_metrics=pa.table(
            {
                "city": ["In", "In", "Out", "in"],
                "metrics": [[1.0, 5.0], [3.0], [None, 7.0], [9.0]],
            }
        ),
        city_coords=pa.table(
            {"city": ["In", "Out"], "lon": [30.0, 30.5], "lat": [35.0, 40.0]}
        ),
        metric_names=pa.table(
            {"dim": [0, 1, 2], "metric_name": ["Name", "Rent", "Pay"]}
        ),
    )


@pytest.fixture(scope="module")
def result(spark, folder):
    return (
        lambda job, *columns, where="true": discover_jobs()[job](spark, folder)
        .where(where)
        .select(*columns or "*")
    )


def test_cleaning_steps_run_in_order(result):
    columns = (
        AREA,
        "living_area_prop",
        "landperprice",
        "buildingqualitytypeid",
        "life",
        CITY,
    )
    columns += (recipe.CITY_MEAN, recipe.CITY_DEVIATION)
    df = result("clean_properties", "parcelid", *columns, where="snapshot = 2016")
    # Ratios are computed before areas are imputed, so missing ratios get the mean of 0.5 and 1.
    # Land price is imputed with the mean of 100/10 and 300/10. The cleaned years are 1948, 1950, 1952, 1952.
    # Parcel 2 is imputed with city 7 and a value of 0 before the city mean is computed: (30 + 0 + 60) / 3.
    expected = [
        (1, 100.0, 0.5, 20.0, 5.0, 70.0, 7, 30.0, 0.0),
        (2, 200.0, 0.75, 20.0, 4.0, 68.0, 7, 30.0, 1.0),
        (3, 300.0, 0.75, 20.0, 4.0, 66.0, 7, 30.0, 1.0),
        (4, 200.0, 1.0, 20.0, 4.0, 66.0, 9, 8.0, 0.0),
    ]
    assert_same_rows(df, expected)


def test_cleaning_audit(result):
    df = result(
        "cleaning_audit",
        where=f"snapshot = 2016 AND column_name IN ('{AREA}', '{VALUE}', '{CITY}')",
    )
    expected_doubles = [
        (2016, AREA, 1, 0, 200.0, 200.0),
        (2016, VALUE, 1, 0, 98 / 3, 24.5),
    ]
    assert_same_rows(df, [*expected_doubles, (2016, CITY, 1, 0, None, None)])


def test_snapshot_changes(result):
    df = result(
        "snapshot_changes", where=f"column_name IN ('{AREA}', '{CITY}', '{VALUE}')"
    )
    assert_same_rows(
        df, [(AREA, 1, 1, 1, 0, 0), (CITY, 1, 0, 1, 1, 0), (VALUE, 0, 0, 0, 2, 1)]
    )


def test_downcast_loss_report(result):
    # Between 2**25 and 2**26, float32 can only represent multiples of four.
    df = result("downcast_loss_report", where="column_name = 'latitude'")
    assert_same_rows(
        df, [(2016, "latitude", 3, 1, 1.0, 3, 3), (2017, "latitude", 0, 0, None, 0, 0)]
    )


def test_unseen_categories(result):
    # The training set has cities 7, 9 and null. The scoring template has the same in 2016, and 7, null and 8 in 2017.
    df = result("unseen_categories", where=f"column_name = '{CITY}'")
    assert_same_rows(df, [(2016, CITY, 3, 0, 0), (2017, CITY, 3, 1, 1)])


def test_join_coverage_report(result):
    expected = [(2016, 7, 1, 1, 1, 1, 2, 1, 1, 3), (2017, 1, 0, 0, 1, 0, 0, 0, 0, 1)]
    assert_same_rows(result("join_coverage_report"), expected)


def test_monthly_errors_wide(result):
    expected = [
        (1, -0.1, *[None] * 5, 3),
        (4, *[None] * 5, 0.4, 1),
        (5, *[None] * 6, 0),
    ]
    assert_same_rows(result("monthly_errors_wide"), expected)


def test_city_quarter_error_report(result):
    # City 7 has values 30 and 60, each with a relative deviation of 1/3 from the mean. In 2017, city 8 has a mean of 0.
    expected = [
        (7, 2016, 4, 4, 0.7 / 3, 1 / 3),
        (9, 2017, 4, 1, 0.4, 0.0),
        (8, 2017, 1, 1, 0.6, None),
    ]
    assert_same_rows(
        result("city_quarter_error_report"),
        [*expected, (None, None, None, 2, 0.25, None)],
    )


def test_region_error_report(result):
    # Parcel 4 lies on a vertex of the region polygon, and parcel 2 lies in the concavity on its northern side.
    expected = [
        (2016, "inside", 2, 100.0, 4, 0.275),
        (2016, "outside", 1, 300.0, 0, None),
    ]
    missing_coords = [
        (2016, "unplaced", 1, None, 0, None),
        (2017, "unplaced", 4, None, 1, 0.6),
    ]
    assert_same_rows(result("region_error_report"), expected + missing_coords)


def test_region_metric_comparison(result):
    inside = [(1, True, "Rent", 2, 1.0, 2.0, 3.0), (2, True, "Pay", 1, 5.0, 5.0, 5.0)]
    outside = [
        (1, False, "Rent", 0, None, None, None),
        (2, False, "Pay", 1, 7.0, 7.0, 7.0),
    ]
    assert_same_rows(result("region_metric_comparison"), inside + outside)


def test_fill_method_errors(result):
    # For lot sizes 200, 400, 0, 200, masking 400 gives imputed values 0, 400/3, 200, 200, 100; masking 0 gives
    # 0, 800/3, 200, 400, 300. For areas 100, null, 300, 200, only 300 is masked, giving 0, 150, 100, 100, 500/3.
    df = result(
        "fill_method_errors",
        where=f"snapshot = 2016 AND column_name IN ('{LOT}', '{AREA}', 'taxamount')",
    )
    errors = [
        (2016, LOT, 2, 200.0, 800 / 3, 200.0, 300.0, 300.0),
        (2016, AREA, 1, 300.0, 150.0, 200.0, 200.0, 400 / 3),
    ]
    assert_same_rows(df, [*errors, (2016, "taxamount", 0, *[None] * 5)])


def test_training_scoring_drift(result):
    # Non-null training areas are 50, 100, 100, 100, 200. Scoring areas are 100, 200 in 2016 and 70, 100 in 2017.
    df = result(
        "training_scoring_drift",
        where=f"column_name = '{AREA}' OR (column_name, snapshot) = ('fips', 2016)",
    )
    area_drift = [
        (2016, AREA, 5, 2, 2 / 7, 1 / 3, 0.3),
        (2017, AREA, 5, 2, 2 / 7, 1 / 3, 0.3),
    ]
    assert_same_rows(df, [*area_drift, (2016, "fips", 0, 0, 1.0, 1.0, None)])


def test_cleaning_and_enrichment_trigger_few_spark_jobs(spark, folder):
    def count_spark_jobs(job_group, action):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    inputs = Inputs(spark, folder)
    snapshots = inputs.snapshots()
    sales = inputs.sales()
    assert (
        count_spark_jobs("cleaning", lambda: preparation.clean_snapshots(snapshots))
        <= 16
    )
    assert (
        count_spark_jobs("enriching", lambda: enrich(sales, snapshots, ["parcelid"]))
        <= 2
    )
