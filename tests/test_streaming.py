"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelcast.statements import load_statement
from parcelcast.streaming import parcels, sales
from parcelcast.streaming.runner import Pace
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_table, run_duckdb_sql

STREAMED_TABLES = {
    sales.stream_load_transaction_csv: ["transaction_lines"],
    sales.stream_enrich_transactions: ["transactions_2016", "transactions_2017"],
    sales.stream_city_month_errors: ["transactions_2017"],
    sales.stream_column_screen: ["transactions_2017"],
    parcels.stream_city_means: ["properties_2016", "properties_2017"],
}


def set_up_stream_inputs(input_dir: Path, streamed_tables: list[str]):
    """Write the static tables and return a function that appends one third of each streamed table."""
    tables = make_edge_case_tables()
    input_dir.mkdir()
    for name, table in tables.items():
        if name in streamed_tables:
            (input_dir / f"{name}.parquet").mkdir()
        else:
            pq.write_table(table, input_dir / f"{name}.parquet")

    def write_batch(batch_index: int) -> None:
        # Each table starts at a different chunk, so some records arrive out of order.
        for offset, name in enumerate(streamed_tables):
            chunk_size = len(tables[name]) // 3 + 1
            chunk = tables[name].slice(
                (batch_index + offset) % 3 * chunk_size, chunk_size
            )
            pq.write_table(chunk, input_dir / "incoming")
            (input_dir / "incoming").rename(
                input_dir / f"{name}.parquet" / f"wave-{batch_index}.parquet"
            )

    return write_batch


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, job):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_batch = set_up_stream_inputs(input_dir, STREAMED_TABLES[job])
    write_batch(0)
    write_batch(1)
    job(spark, str(input_dir), str(output_dir), pace=Pace(files_per_batch=1))
    delete_last_commit(output_dir)
    write_batch(2)
    result = job(
        spark, str(input_dir), str(output_dir), pace=Pace(files_per_batch=1)
    ).toArrow()
    assert_same_table(result, run_duckdb_sql(load_statement(job.__name__), input_dir))

    if job is sales.stream_load_transaction_csv:
        for table, count_col in {
            "arrived_transactions": "n_loaded",
            "arrived_quarantine": "n_rejected",
        }.items():
            assert spark.read.parquet(str(output_dir / table)).count() == sum(
                result[count_col].to_pylist()
            )


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_empty_stream_returns_no_rows_or_zero_counts(spark, tmp_path, job):
    set_up_stream_inputs(tmp_path / "in", STREAMED_TABLES[job])
    rows = job(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {tuple(row[1:]) for row in rows} == (
        {(0, 0, False, False)} if job is sales.stream_column_screen else set()
    )


def test_polling_stream_processes_new_files(spark, tmp_path):
    job = sales.stream_city_month_errors
    input_dir = tmp_path / "in"
    write_batch = set_up_stream_inputs(input_dir, STREAMED_TABLES[job])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job,
            spark,
            str(input_dir),
            str(tmp_path / "out"),
            pace=Pace(poll_seconds=0.1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_index in range(3):
                write_batch(batch_index)
                # The first call may return on a poll that started before the file was written.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_table(
        future.result().toArrow(),
        run_duckdb_sql(load_statement(job.__name__), input_dir),
    )


@pytest.mark.parametrize(
    "job", [sales.stream_city_month_errors, sales.stream_enrich_transactions]
)
def test_restart_raises_on_missing_checkpoint(spark, tmp_path, job):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_batch = set_up_stream_inputs(input_dir, STREAMED_TABLES[job])
    write_batch(0)
    job(spark, str(input_dir), str(output_dir))
    shutil.copytree(
        output_dir, tmp_path / "restored", ignore=shutil.ignore_patterns("*_checkpoint")
    )
    write_batch(1)
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        job(spark, str(input_dir), str(tmp_path / "restored"))


def test_stream_uses_rocksdb_state_store_and_prunes_old_versions(spark, tmp_path):
    job = parcels.stream_city_means
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_batch = set_up_stream_inputs(input_dir, STREAMED_TABLES[job])
    for batch_index in range(3):
        write_batch(batch_index)
    job(
        spark,
        str(input_dir),
        str(output_dir),
        pace=Pace(files_per_batch=1, keep_versions=2),
    )
    assert sorted(
        version.name[0] for version in (output_dir / "city_means" / "data").iterdir()
    ) == ["1", "2"]
    assert list(output_dir.glob("city_means_checkpoint/state/0/*/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="transaction_lines"):
        sales.stream_load_transaction_csv(spark, str(tmp_path))
