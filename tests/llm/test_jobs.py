"""Tests that job output on the sample tables matches the reference SQL."""

import pytest

from parcelcast.cli import main
from parcelcast.llm import jobs, statements
from tests.support import assert_same_table, run_duckdb_sql

STATEMENTS = {
    jobs.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    jobs.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    jobs.quality_verdicts: statements.QUALITY_COUNTS_SQL,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, job):
    expected = run_duckdb_sql(STATEMENTS[job], small_dir)
    assert_same_table(
        job(spark, small_dir).select(expected.column_names).toArrow(), expected
    )


def test_cli_writes_secret_report(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("parcelcast.cli.build_session", lambda master: spark)
    main(["secret_report", "--input", small_dir, "--output", str(tmp_path)], [jobs])
    report = spark.read.parquet(str(tmp_path / "results" / "secret_report"))
    assert report.count() == jobs.read_table(spark, small_dir, "documents").count()
    assert report.filter(
        "NOT contains(spans, 'random') AND sha2(spans, 256) != base_sha256"
    ).isEmpty()


@pytest.mark.parametrize(
    "command, table, n_covered",
    [
        (
            ["document_fingerprints", "--bins", "64"],
            "documents",
            "count_if(size(fingerprint) = 4)",
        ),
        (
            ["trimmed_texts", "--window-words", "50"],
            "documents",
            "count_if(n_removed = 0 OR n_removed >= 50)",
        ),
        (
            ["formatted_chats", "--turn-end", "</turn>"],
            "conversations",
            "sum(regexp_count(formatted, '</turn>'))",
        ),
        (
            ["mixture_budgets", "--max-epochs", "1"],
            "documents",
            "sum(n_docs) FILTER (WHERE budget = n_tokens)",
        ),
    ],
)
def test_cli_options_apply_to_all_rows(
    spark, small_dir, tmp_path, monkeypatch, command, table, n_covered
):
    monkeypatch.setattr("parcelcast.cli.build_session", lambda master: spark)
    main([*command, "--input", small_dir, "--output", str(tmp_path)], [jobs])
    result = spark.read.parquet(str(tmp_path / "results" / command[0]))
    assert (
        result.selectExpr(n_covered).first()[0]
        == jobs.read_table(spark, small_dir, table).count()
    )
