"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from parcelcast import limits
from parcelcast.llm import near_dedup
from parcelcast.llm.components import connected_components
from parcelcast.llm.minmax import MinMaxHash
from parcelcast.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_words,
    make_words,
    split_words,
    make_text,
    word_ngrams,
)
from tests.support import assert_same_rows, make_df


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_near_dedup(rows, shingle_words):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        shingles[doc_id] = (
            set(word_ngrams(words, min(shingle_words, len(words)))) if words else set()
        )
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def test_matches_brute_force(spark, monkeypatch):
    overrides = {
        "_TILE_SIDE": 16,
        "_TILE_SIDE_SHINGLES": 2_000,
        "_CLOSEST_PAIRS": 1,
        "_FEW_PARTNERS": 0,
        "_FEW_LINKS": 5,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(near_dedup, name, value)
    base = make_words(1, 100)
    passage = make_words(2, 60)
    long_sequence = make_words(3, 300)
    groups = (
        [mutate_words(base, seed, seed % 9) for seed in range(150)],
        [passage + make_words(100 + seed, 5 + seed % 20) for seed in range(120)],
        [long_sequence[start : start + 100] for start in range(0, 200, 10)],
        [
            list("abcde"),
            list("abcdef"),
            list("uvwx"),
            list("uvwxy"),
            ["ONE"],
            ["É"],
            ["é"],
        ],
    )
    texts = [
        *(" ".join(words) for group in groups for words in group),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        *(make_text(4, size) for size in (20_000, 17_000, 13_000)),
        " ".join(mutate_words(make_words(4, 20_000), 0, 1_400)),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, start=-3), (0, texts[3])]

    result = find_near_duplicate_groups(
        make_documents_df(spark, rows, "node", "kept", "set_key"),
        MinMaxHash(shingle_words=2),
    )
    assert_same_rows(result, brute_force_near_dedup(rows, 2))


def test_finds_match_when_top_ranked_candidates_fail_verification(spark, monkeypatch):
    # With zeroed parity bits, all pairs have the same estimated distance, so the smallest ids are verified first.
    monkeypatch.setattr(
        near_dedup, "parity_bits", lambda hashes: np.zeros(32, np.int64)
    )
    monkeypatch.setattr(near_dedup, "_TILE_SIDE_SHINGLES", 1_000)
    words = [f"w{i}" for i in range(300)]
    starts = [*range(10), *range(40, 30, -1), *range(63, 73)]
    rows = [(i, " ".join(words[start : start + 201])) for i, start in enumerate(starts)]
    expected = brute_force_near_dedup(rows, 2)
    assert [row[2] for row in expected] == [0] * 20 + [20] * 10
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), MinMaxHash(shingle_words=2)
        ),
        expected,
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (8, make_text(2, 200)),
        (9, None),
        (10, None),
        (None, text),
    ]
    docs = make_documents_df(spark, rows, "row", "repeat", "text_hash", "a.b")
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result, [(*rows[i], *["kept as is"] * 4) for i in (0, 3, 4, 5, 6)])


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_min_and_max_hashes_give_unbiased_similarity_estimates():
    hasher = MinMaxHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}w{i}" for i in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
    matches = signatures[0::2] == signatures[1::2]
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.8, 0.8], abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.6 * 0.8 * 0.2 / hasher.permutations
    assert matches.reshape(-1, hasher.band_width).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.015
    )


@pytest.mark.parametrize("rows_per_task", [40, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, set_conf, rows_per_task):
    set_conf(limits.ROWS_PER_TASK, rows_per_task)
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (200, 200),
        (201, 202),
        (202, 201),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        connected_components(make_df(spark, "a long, b long", edges), len(edges)),
        expected,
    )
