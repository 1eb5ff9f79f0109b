"""Tests that fingerprints estimate the Jaccard similarity of shingle sets for both long and very short texts."""

from statistics import fmean

import pytest

from parcelcast.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_words,
    uses_python_workers,
    word_ngrams,
)
from tests.support import make_df


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(bins=512, bits=1)]
)
def test_similarity_estimate_is_unbiased_across_text_lengths(spark, fingerprinter):
    rows = []
    for n_words in (8, 40, 1200):
        for seed in range(60):
            left = make_words(seed, n_words)
            n_shared = seed % 5 * n_words // 4
            right = left[:n_shared] + make_words(1000 + seed, n_words - n_shared)
            left_set = set(word_ngrams(left, 5))
            right_set = set(word_ngrams(right, 5))
            rows.append(
                (
                    n_words,
                    len(left_set & right_set) / len(left_set | right_set),
                    " ".join(left),
                    " ".join(right),
                )
            )
    pairs = make_df(spark, "n_words int, exact double, left string, right string", rows)
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("left"), fingerprinter.fingerprint("right")
    )
    results = pairs.select("n_words", "exact", similarity).collect()

    assert all(
        0 <= estimate <= 1 and (exact < 1 or estimate == 1)
        for _, exact, estimate in results
    )
    for length in (8, 40, 1200):
        errors = [
            estimate - exact
            for n_words, exact, estimate in results
            if n_words == length
        ]
        assert abs(fmean(errors)) < 0.02 and max(map(abs, errors)) < 0.15


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, " one\n")],
        "fingerprint",
        "a.b",
    )
    result = with_fingerprints(docs)
    hex_by_text = dict(result.select("text", to_hex("fingerprint")).collect())

    assert result.columns == docs.columns and not uses_python_workers(result)
    assert (
        hex_by_text[None]
        == hex_by_text[""]
        == hex_by_text[" \t\r\n"]
        != hex_by_text["one"]
        == hex_by_text[" one\n"]
    )
    assert len(set(hex_by_text.values())) == 5 and {
        len(fingerprint) for fingerprint in hex_by_text.values()
    } == {256}
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []


def test_fingerprint_size_must_be_word_aligned():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
