"""Tests for the effect of each corpus pipeline stage. The documents and the email address are synthetic."""

import pytest

import corpus_pipeline
from parcelcast.llm.tokenization import DEFAULT_MODEL_FILE, decode_documents, load_model
from parcelcast.workspace import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, make_words, split_words, make_text
from tests.llm.model_files import write_unigram_model
from tests.support import make_df

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
EMAIL_ADDRESS = "someone@example.org"


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    write_unigram_model(
        tmp_path / DEFAULT_MODEL_FILE, dict.fromkeys(["▁", *make_words(0, 50)], -3.5)
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(0, 130, 2)]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    clean_texts = [
        f"{make_text(seed, 150)} {EMAIL_ADDRESS if seed % 10 == 0 else ''}"
        for seed in range(100)
    ]
    low_quality_texts = [" | ".join(make_words(seed, 50)) for seed in range(100, 130)]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *clean_texts[:5],
        *(f"{text} again" for text in clean_texts[:5]),
        *EDGE_CASE_TEXTS,
    ]
    langs = ["en", None]
    sources = ["src0", "src10", None]
    rows = [
        (i, text, langs[i % 2], sources[i % 3], 0, "own")
        for i, text in enumerate(texts)
    ]
    docs = make_df(spark, SCHEMA, [*rows, rows[1]])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(spark, SCHEMA, []).dtypes
        docs = materialize_to_parquet(stage(spark, docs, folder))
        text_docs = (
            docs if "text" in docs.columns else decode_documents(docs, load_model())
        )
        results[name] = sorted(map(tuple, text_docs.select("doc_id", "text").collect()))

    def count_words(stage_name):
        return sum(len(split_words(text)) for _, text in results[stage_name])

    assert [doc_id for doc_id, _ in results["quality_rules"]] == [
        0,
        1,
        *range(1, 100),
        *range(130, 140),
    ]
    assert results["near_dedup"] == list(enumerate(clean_texts))
    assert [
        doc_id for doc_id, text in results["pii"] if text != clean_texts[doc_id]
    ] == list(range(0, 100, 10))
    assert not any(EMAIL_ADDRESS in text for _, text in results["pii"])
    assert (
        set(results["mixing"]) < set(results["pii"])
        and 0.8 <= count_words("mixing") / count_words("pii") < 0.86
    )
    assert results["sentencepiece"] == results["mixing"]


def test_empty_corpus(spark, folder):
    make_df(spark, SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
