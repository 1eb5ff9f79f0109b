"""Tests that substring deduplication by prefix doubling matches a brute-force index of all windows."""

import math
import random

import pytest

from parcelcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_words,
    split_words,
    make_text,
    word_ngrams,
)
from tests.support import assert_same_rows, get_executed_plan


def brute_force_substring_dedup(rows, window_words):
    ranked = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, words in sorted(ranked):
        for window in word_ngrams(words, window_words):
            first_seen.setdefault(window, rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked):
        starts = [
            i
            for i, window in enumerate(word_ngrams(words, window_words))
            if first_seen[window] < rank
        ]
        removed = {i + offset for i in starts for offset in range(window_words)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.fixture(scope="module")
def rows():
    rng, passage = random.Random(0), make_words(0, 60)
    excerpts = [
        make_words(seed, seed % 7)
        + passage[seed % 9 :][: 10 + seed % 25]
        + make_words(-seed, 5)
        for seed in range(1, 90)
    ]
    random_sequences = [rng.choices("ab", k=rng.randint(0, 80)) for _ in range(60)]
    texts = [
        *map(" ".join, excerpts + random_sequences),
        *EDGE_CASE_TEXTS,
        *[make_text(5, 20_000)] * 2,
        "echo " * 40,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=-5),
        *[(500, make_text(500, 30))] * 2,
        (None, " ".join(passage)),
    ]


@pytest.mark.parametrize(
    "window_words, seed_words, block_bytes",
    [(13, 4, 3 << 20), (13, 3, 4_000), (1, 4, 50_000)],
)
def test_matches_brute_force(spark, rows, window_words, seed_words, block_bytes):
    docs = make_documents_df(spark, rows, "text_block", "n_words")
    result = remove_repeated_passages(docs, window_words, seed_words, block_bytes).drop(
        "removed"
    )
    assert_same_rows(result, brute_force_substring_dedup(rows, window_words))


def test_reports_removed_ranges_and_shuffles_texts_once(spark):
    shared = make_text(1, 13)
    result = remove_repeated_passages(
        make_documents_df(
            spark, [(1, shared), (2, f"x {shared} y {shared}"), (3, shared)]
        )
    )
    removed = {row.doc_id: list(map(tuple, row.removed)) for row in result.collect()}
    assert removed == {1: [], 2: [(1, 14), (15, 28)], 3: [(0, 13)]}
    assert get_executed_plan(result).count("ReusedExchange") == 3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_tables_and_texts(spark, rows):
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        [(doc_id, 0, 0, "", []) for doc_id, _ in rows],
    )
