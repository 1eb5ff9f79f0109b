"""Tests for job output files and the command-line interface."""

import json

import numpy as np
import pandas as pd
import pytest

from parcelcast import cli
from parcelcast.functions.geometry import Box
from parcelcast.plans import baselines, city_map, feature_choice, recipe
from parcelcast.sources.schemas import ATTRIBUTES
from tests.support import assert_same_rows


def test_feature_lists_are_saved_in_schema_order(spark, awkward_dir, tmp_path):
    screening_rows = feature_choice.select_features_date_split(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    saved = json.loads((tmp_path / "date_split_features.json").read_text())
    for flag in ("selected", "categorical"):
        flagged_columns = {row.column_name for row in screening_rows if row[flag]}
        assert saved[flag] == [
            name
            for name in (*ATTRIBUTES, *recipe.DATE_PARTS)
            if name in flagged_columns
        ]


def test_baseline_file_matches_returned_lines(spark, awkward_dir, tmp_path):
    lines_df = baselines.baseline_submission_csv(
        spark, awkward_dir, str(tmp_path), version=7, single_file=True
    )
    header, *written_lines = (tmp_path / "baseline_007.csv").read_text().splitlines()
    assert header == "ParcelId,201610,201611,201612,201710,201711,201712"
    assert_same_rows(
        lines_df.select("line_no", "line_text"), enumerate(written_lines, start=1)
    )


def test_partial_forecast_file_can_be_evaluated(spark, awkward_dir, tmp_path):
    path = tmp_path / "partial.csv"
    path.write_text(
        "ParcelId,201610,201611,201612,201710,201711,201712\n11,10,10,10,10,10,\n"
    )
    errors_df = baselines.forecast_file_errors(
        spark, awkward_dir, forecast_file=str(path)
    )
    metrics = {row.period: row for row in errors_df.collect()}
    assert (metrics["201712"].n_forecast, metrics["201712"].mae) == (0, None)
    assert (
        0 < metrics["201610"].n_forecast < metrics["201610"].n_sales
        and 9.5 < metrics["201610"].mae < 10.5
    )


def test_map_points_are_written_as_name_and_value_records(spark, awkward_dir, tmp_path):
    points_df = city_map.city_map_points(spark, awkward_dir, str(tmp_path))
    parts = tmp_path.glob("map_points/part-*")
    records = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert (
        len(records) == points_df.count()
        and {"name": "Nowhere", "value": [None, 40.0, 999.995, 0.375]} in records
    )


def test_cli_runs_job_and_writes_result(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "select_region",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--region",
            "[90, -5, 110, 5]",
        ]
    )
    assert "Far" in capsys.readouterr().out
    expected = city_map.select_region(spark, awkward_dir, region=Box(90, -5, 110, 5))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "results" / "select_region")), expected
    )
    assert [row.city for row in expected.where("selected").collect()] == ["Far"]


def test_cli_options_override_individual_settings():
    argv = "submission_matched_snapshots --input a --output b --rounds 9 --estimate-tax --single-file".split()
    job_kwargs = cli.build_job_kwargs(
        cli.discover_jobs()[argv[0]], vars(cli.build_parser().parse_args(argv))
    )
    assert (
        job_kwargs["settings"].rounds,
        job_kwargs["settings"].depth,
        job_kwargs["n_members"],
    ) == (9, 6, 6)
    assert job_kwargs["cleaning"].estimate_tax and job_kwargs["single_file"]
