"""Tests for source mixing: budgets are checked against hand-computed values, and samples against a full sort per leaf."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from parcelcast.llm.mixing import (
    MixRecipe,
    compute_leaf_budgets,
    mix_sources,
    select_mixture,
)
from tests.support import assert_same_rows, get_executed_plan, make_df

RECIPE = MixRecipe(
    domain_of={"wiki": "reference", "books": "reference"},
    weights={"domain": {"web": 1.0, "reference": 1.0}, "lang": {"en": 3.0, "xx": 0.0}},
    budget_tokens=2_000,
)
SIZES = {
    ("en", "crawl"): 9_000,
    ("de", "crawl"): 100,
    ("xx", "crawl"): 500,
    ("en", "wiki"): 200,
    ("en", "books"): 900,
}
SIZES |= {("de", "wiki"): 400}


def make_docs_df(spark, rows):
    return make_df(spark, "doc_id long, text string, lang string, source string", rows)


@pytest.mark.parametrize(
    "changes, budgets",
    [
        # English wiki's 175-token shortfall is reallocated to its sibling, and German web's 150 to English web.
        ({}, [900, 100, 0, 200, 550, 250]),
        # The remaining 500 tokens are reallocated to web only after the reference domain is exhausted.
        ({"budget_tokens": 4_000}, [2_400, 100, 0, 200, 900, 400]),
        (
            {"budget_tokens": None, "budget_share": 5.0, "max_epochs": 1.5},
            [13_500, 150, 0, 300, 1_350, 600],
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, changes, budgets):
    docs = make_docs_df(
        spark,
        [
            (doc_id, "w " * size, *leaf)
            for doc_id, (leaf, size) in enumerate(SIZES.items())
        ],
    )
    result = compute_leaf_budgets(docs, replace(RECIPE, **changes)).select(
        "lang", "source", "budget"
    )
    assert_same_rows(result, [(*leaf, budget) for leaf, budget in zip(SIZES, budgets)])


def test_selects_shortest_prefix_meeting_each_leaf_budget(spark):
    leaves = [
        leaf
        for leaf, size in {**SIZES, (None, None): 300}.items()
        for _ in range(size // 10)
    ]
    docs = make_docs_df(
        spark, [(i, "w " * (i % 21), *leaf) for i, leaf in enumerate(leaves)]
    )
    recipe = replace(RECIPE, budget_tokens=6_000, max_epochs=3.0, seed=7)
    sort_key_cols = [
        F.shiftrightunsigned(
            F.expr(f"xxhash64(xxhash64(7, doc_id, text), {epoch}L)"), 1
        )
        for epoch in range(3)
    ]
    candidates_by_leaf = defaultdict(list)
    for doc_id, _, lang, source, sort_keys in docs.withColumn(
        "places", F.array(*sort_key_cols)
    ).collect():
        candidates_by_leaf[lang, source] += [
            (epoch, sort_key, doc_id)
            for epoch, sort_key in enumerate(sort_keys, start=1)
        ]

    expected = []
    for leaf in compute_leaf_budgets(docs, recipe).collect():
        selected_tokens = 0
        for epoch, _, doc_id in sorted(candidates_by_leaf[leaf.lang, leaf.source]):
            if selected_tokens < leaf.budget or epoch <= leaf.budget // leaf.n_tokens:
                expected.append((doc_id, epoch, doc_id % 21))
                selected_tokens += doc_id % 21
    mixed = mix_sources(docs, recipe).select("doc_id", "epoch", "n_tokens")
    assert_same_rows(mixed, expected)
    assert len(
        Counter(epoch for _, epoch, _ in expected)
    ) == 3 and "hashpartitioning" not in get_executed_plan(mixed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a"),
        *[(2, "w w", "en", "a")] * 2,
        (None, "w " * 50_000, None, None),
        (3, "", "de", "b"),
    ]
    docs = make_docs_df(spark, rows).selectExpr(
        "*", "'own' AS epoch", "'own' AS row", "'own' AS `a.b`"
    )
    assert_same_rows(
        select_mixture(docs, MixRecipe()),
        [(*row, "own", "own", "own") for row in rows[:4]],
    )
    empty_result = mix_sources(docs.limit(0), RECIPE)
    assert (
        empty_result.columns[4:] == ["row", "a.b", "domain", "epoch", "n_tokens"]
        and empty_result.collect() == []
    )


def test_weights_must_not_be_negative():
    with pytest.raises(ValueError):
        MixRecipe(weights={"lang": {"en": -1.0}})
