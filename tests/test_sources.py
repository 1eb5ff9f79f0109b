"""Tests for sources, sinks and the shared working directory."""

import datetime as dt
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from parcelcast import workspace
from parcelcast.operators.columns import SchemaError
from parcelcast.sources import files
from parcelcast.sources.csv_files import parse_lines, read_lines, scan_csv
from parcelcast.sources.inputs import Inputs
from parcelcast.sources.sinks import write_csv
from parcelcast.sources.versioned import VersionedTable
from tests.awkward_tables import make_edge_case_tables, write_edge_case_tables
from tests.support import assert_same_rows, collect_column, make_df


def test_scan_csv_applies_declared_types_and_infers_the_rest(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        'Id,day,whole,gappy,flag,text,empty\n1,2020-01-31,1,NA,true,"a,""b""",\n2,,2,3,FALSE,7,NaN\n'
    )
    df = scan_csv(
        spark,
        str(path),
        StructType.fromDDL("id int, day date"),
        rename={"Id": "id"},
        position="pos",
    )
    expected_dtypes = [
        "int",
        "date",
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
        "bigint",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes and df.columns[
        0
    ] == "id"
    expected = [
        (1, dt.date(2020, 1, 31), 1, None, True, 'a,"b"', None, 0),
        (2, None, 2, 3.0, False, "7", None, 1),
    ]
    assert_same_rows(df, expected)


def test_scan_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "table.csv").write_text("x\n1\nmany\n")
    with pytest.raises(PySparkException, match="many"):
        scan_csv(
            spark, str(tmp_path / "table.csv"), StructType.fromDDL("x double")
        ).collect()


def test_quoted_and_unquoted_fields_parse_identically(spark):
    # Quoted lines are validated field by field, so this compares the parser's fast path with its slow path.
    samples = {
        "id long not null": ["7", "-007", "+7", "", "NA", "9" * 18, "9" * 19, "7 "],
        "x double": ["0.1", "-0", "1.", "1e3", "", "NaN", "9" * 99, "9" * 400, "1f"],
        "flag boolean": ["true", "False", "", "t"],
        "day date": [
            "2020-02-28",
            "2020-02-29",
            "2021-02-29",
            "1500-03-01",
            "2020-13-01",
            "",
        ],
        "text string": [
            "a",
            " a ",
            " ",
            "NA",
            "NaN",
            "NAP",
            "NA b",
            "",
            "\\",
            "#",
            "\t",
            "null",
            "\ufeffé",
        ],
    }
    schema = StructType.fromDDL(", ".join(samples))
    rng = random.Random(0)
    rows = [
        [rng.choice(choices[:1] * 5 + choices) for choices in samples.values()]
        for _ in range(3_000)
    ]

    def parse(template):
        lines = enumerate(",".join(map(template.format, row)) for row in rows)
        return (
            parse_lines(make_df(spark, "line_id int, line_text string", lines), schema)
            .drop("line_text")
            .collect()
        )

    parsed = parse("{}")
    assert parsed == parse('"{}"')
    assert {row.status for row in parsed} == {
        "ok",
        "bad_id",
        "missing_id",
        "bad_x",
        "bad_flag",
        "bad_date",
    }


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    set_conf("spark.sql.files.openCostInBytes", "0")
    sizes = {"a": 900, "b": 30}
    lines = {
        name: [f"{name} {i}" if i % 7 else "" for i in range(sizes[name])]
        for name in sizes
    }
    for name, file_lines in lines.items():
        (tmp_path / name).write_text("\r\n".join(file_lines) + "\r\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert collect_column(lines_df, "line_text", "line_id") == lines["a"] + lines["b"]
    assert collect_column(lines_df, "line_id", "line_id") == list(range(930))


def test_errors_report_missing_columns_and_tables(spark, tmp_path):
    incomplete_table = make_edge_case_tables()["properties_2016"].drop_columns(
        ["yearbuilt", "fips"]
    )
    inputs = Inputs(
        spark, write_edge_case_tables(tmp_path, properties_2016=incomplete_table)
    )
    with pytest.raises(
        SchemaError, match="properties_2016 lacks the columns: yearbuilt, fips"
    ):
        inputs.snapshots()
    with pytest.raises(FileNotFoundError, match="properties_1999"):
        inputs.snapshot(1999)


@pytest.mark.parametrize("single_file", [False, True])
def test_write_csv_sorts_rows_and_overwrites_on_rerun(
    spark, tmp_path, set_conf, single_file
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = tmp_path / "forecast.csv"
    for n_rows in (700, 500):
        df = (
            spark.range(n_rows)
            .selectExpr("id", "-id AS place", "id * 10.5D AS x")
            .repartition(4)
        )
        write_csv(df, str(path), "place", decimals=2, single_file=single_file)
    parts = [
        part.read_text().splitlines()
        for part in ([path] if single_file else sorted(path.glob("part-*")))
    ]
    assert {part[0] for part in parts} == {"id,x"} and (len(parts) == 1) == single_file
    assert [line for part in parts for line in part[1:]] == [
        f"{n},{n * 10.5:.2f}" for n in reversed(range(500))
    ]
    assert not list(tmp_path.glob("*draft*"))


def test_write_json_round_trips_and_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "new" / "note.json")
    for content in ({"a": 1}, {"é": [0.1, None]}):
        files.write_json(spark, path, content)
        assert files.read_json(spark, path) == content
    assert not list(tmp_path.rglob("*draft*"))


def test_failed_commit_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest_version() is None
    table.commit(spark.range(3))
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    assert table.read().count() == 3
    table.commit(spark.range(5))
    assert (table.latest_version(), table.read().count(), table.read(0).count()) == (
        1,
        5,
        3,
    )
    with pytest.raises(ValueError, match="already at version 1"):
        table.commit(spark.range(1), 1)


def test_intermediate_results_are_materialized_in_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(shared_dir) in file
        for file in workspace.materialize_to_parquet(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
