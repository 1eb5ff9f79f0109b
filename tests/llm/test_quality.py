"""Tests that quality metrics match a Python reference and that learned rules generalize to held-out documents."""

import random
from collections import Counter

import numpy as np

from parcelcast.llm.decision_list import DecisionList, learn_decision_list
from parcelcast.llm.quality import (
    assess_quality,
    drop_low_quality_documents,
    fit_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_words,
    uses_python_workers,
    split_words,
    make_text,
    word_ngrams,
)
from tests.support import assert_same_rows, make_df

_BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return doc_id, *metrics, len(repeated), failed, not failed


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "#<\r\n", "\n \n"], k=rng.randint(0, 90)))
        for _ in range(80)
    ]
    boundary_texts = [
        f"a b c d e {make_text(1, n_words)} a b c d e" for n_words in (39, 40)
    ]
    rows = [
        *enumerate(
            [
                *random_texts,
                *boundary_texts,
                *EDGE_CASE_TEXTS,
                make_text(2, 20_000),
                "la " * 20_000,
            ]
        ),
        (0, ""),
        (None, ""),
    ]
    result = assess_quality(
        make_documents_df(spark, rows, "counts", "kept"), DecisionList()
    )
    assert not uses_python_workers(result)
    assert_same_rows(
        result.select(*_BASE_COLUMNS),
        [brute_force_quality_metrics(*row) for row in rows],
    )


def test_rules_generalize_to_unlabelled_documents(spark):
    # Synthetic low-quality data: 10% of the texts are symbol-heavy, and another 10% are uppercase.
    corruptions = {
        0: lambda words: "### ".join(words),
        1: lambda words: " ".join(words).upper(),
    }
    rows = [
        (i, corruptions.get(i % 10, " ".join)(make_words(i, 30 + i % 70)))
        for i in range(600)
    ]
    labels = [(i, int(i % 10 not in corruptions)) for i in range(300)]
    noisy_labels = [(5, 0), (None, 0), (7, None), (9_999, 0)]
    docs = make_documents_df(spark, rows, "is_poor", "kept")
    rules = fit_quality_rules(
        docs, make_labels_df(spark, labels + noisy_labels), max_examples=250
    )

    filtered_docs = drop_low_quality_documents(docs, rules)
    assert len(rules.rules) == 2 and filtered_docs.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [
        i for i in range(600) if i % 10 not in corruptions
    ]


def test_learns_no_rules_without_training_examples(spark):
    empty_docs = make_documents_df(spark, [])
    assert (
        fit_quality_rules(empty_docs, make_labels_df(spark, [(1, 0)])) == DecisionList()
    )
    assert (
        fit_quality_rules(
            make_documents_df(spark, [(1, "a"), (2, None)]),
            make_labels_df(spark, [(1, 0), (2, 0)]),
        ).rules
        == ()
    )
    assert assess_quality(empty_docs, DecisionList()).collect() == []


def test_learns_conjunction_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4_000) for name in "xyz"}
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4)
    (rule,) = learn_decision_list(
        features, true_labels ^ (rng.random(4_000) < 0.03)
    ).rules
    assert (
        np.logical_and.reduce([condition.holds(features) for condition in rule])
        == true_labels
    ).mean() > 0.99


def test_prefers_causal_feature_over_correlated_feature():
    for seed in range(30):
        rng = np.random.default_rng(seed)
        is_low_quality = np.arange(300) < 15
        # The correlated feature is an outlier for most low-quality rows, but has no signal for a third of them.
        correlated = rng.random(300) + 50 * (
            is_low_quality & (np.arange(300) % 3 != seed % 3)
        )
        rules = learn_decision_list(
            {"companion": correlated, "cause": rng.random(300) + 1.5 * is_low_quality},
            is_low_quality,
        ).rules
        assert [[condition.feature for condition in rule] for rule in rules] == [
            ["cause"]
        ]


def test_learns_word_repetition_rule_without_repeated_ngrams(spark):
    # Synthetic low-quality data: every fifth text has each word twice in a row.
    rows = [
        (i, " ".join(np.repeat(make_words(i, 40), 1 + (i % 5 == 0))[:40]))
        for i in range(200)
    ]
    docs = make_documents_df(spark, rows)
    rules = fit_quality_rules(
        docs, make_labels_df(spark, [(i, int(i % 5 > 0)) for i in range(100)])
    )
    result = assess_quality(docs, rules).select("doc_id", "base_failed", "kept")
    assert_same_rows(result, [(i, False, i % 5 > 0) for i in range(200)])


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(1)
    assert (
        learn_decision_list({"x": rng.random(2_000)}, rng.random(2_000) < 0.2).rules
        == ()
    )
