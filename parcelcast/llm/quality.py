"""Quality filtering by two fixed rules and a learned decision list. All per-document work runs in Spark SQL."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.decision_list import DecisionList, learn_decision_list
from parcelcast.llm.expressions import WORD, let, null_to_empty, window_hashes, words

_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5
_START_BITS = (1 << 31) - 1

# Features available to the learned rules, each defined as a (numerator, denominator) pair of counts.
_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn the rules that reject documents labelled ``quality = 0``.

    Training uses the ``max_examples`` labelled documents with the smallest id hashes; only their features are collected
    to the driver. Null labels are ignored, and a document with multiple labels gets the lowest. Unless both classes are
    present, the decision list is empty and rejects nothing.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_poor")
        .agg(F.min(let(text_counts("text"), _build_features)).alias("features"))
    )
    rows = sorted(examples.collect())
    features = {
        name: np.array([row.features[i] for row in rows])
        for i, name in enumerate(_FEATURES)
    }
    return learn_decision_list(features, np.array([row.is_poor for row in rows], bool))


def assess_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the :func:`text_counts`, ``base_failed``, ``kept`` and ``rejected_by`` for each input row.

    ``base_failed`` flags texts with fewer than 10 words or over 20% of their words in repeated 5-grams, including null
    and empty texts. ``rejected_by`` describes the first matching learned rule. A document is kept if it passes both
    checks. Other columns are ignored.
    """
    assessed = docs.select("doc_id", F.inline(F.array(_build_assessment(rules))))
    return assessed.select("doc_id", "counts.*", "base_failed", "kept", "rejected_by")


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows kept by :func:`assess_quality`, with all columns."""
    return docs.filter(_build_assessment(rules).kept)


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the whole text; all are 0 for null.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``. ``n_lines`` counts the
    lines containing a word, and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the
    words in 5-grams that occur more than once, and ``n_stutters`` the words that equal the previous word.
    """
    text = null_to_empty(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(parts: Column) -> Column:
        consecutive_repeats = F.filter(
            parts.words, lambda word, i: word == F.get(parts.words, i - 1)
        )
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_stutters": F.size(consecutive_repeats),
            "n_lines": F.size(parts.lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_exclamations": count_matches("!"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(F.struct(words(text).alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the hashes, with each n-gram's start offset in the low bits, leaves few candidates to compare word for word.
    """

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(_START_BITS).cast("int")
        ngram = F.concat_ws(" ", F.slice(tokens, start + 1, _REPEAT_WINDOW))
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = window_hashes(tokens, _REPEAT_WINDOW)
    keys = F.transform(
        hashes,
        lambda ngram_hash, start: ngram_hash.bitwiseAND(~_START_BITS).bitwiseOR(start),
    )
    candidates = F.transform(
        _filter_duplicate_keys(keys, lambda key: key.bitwiseAND(~_START_BITS)),
        key_to_ngram,
    )
    return let(
        F.sort_array(
            _filter_duplicate_keys(candidates, lambda ngram: ngram.words).start
        ),
        count_covered_words,
    )


def _filter_duplicate_keys(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. ``key_fn`` must return a prefix of the item's sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key_fn(item).isin(
                *(key_fn(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)


def _build_features(counts: Column) -> Column:
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in _FEATURES.items()
    }
    return F.struct(*(ratio.alias(name) for name, ratio in ratios.items()))


def _build_assessment(rules: DecisionList) -> Column:
    def apply_rules(counts: Column) -> Column:
        is_repetitive = (
            100 * counts.n_repeat_words > _MAX_REPEAT_PERCENT * counts.n_words
        )
        base_failed = (counts.n_words < _MIN_WORDS) | is_repetitive
        rejected_by = rules.first_match(_build_features(counts))
        return F.struct(
            counts.alias("counts"),
            base_failed.alias("base_failed"),
            (~base_failed & rejected_by.isNull()).alias("kept"),
            rejected_by.alias("rejected_by"),
        )

    return let(text_counts("text"), apply_rules)
