"""Synthetic test corpus and pure-Python reference implementations of word splitting and n-grams."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()

_OTHER_SPACES = "no\N{NO-BREAK SPACE}break\N{EM SPACE}here 😀 \x00 \x1c"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "two\x0bwords",
    _OTHER_SPACES,
    "x" * 30_000,
)


def make_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int) -> str:
    """Return the output of :func:`make_words` as a space-separated string."""
    return " ".join(make_words(seed, n_words))


def mutate_words(words: Sequence[str], seed: int, n_changes: int) -> list[str]:
    """Return a copy of ``words`` with ``n_changes`` randomly chosen words replaced."""
    indices = set(random.Random(seed).sample(range(len(words)), n_changes))
    return [f"new{seed}x{i}" if i in indices else word for i, word in enumerate(words)]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length ``n``."""
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], *extra_cols: str
) -> DataFrame:
    """Build a multi-partition documents DataFrame, adding ``extra_cols`` to test collisions with internal columns."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.selectExpr("*", *(f"'kept as is' AS `{name}`" for name in extra_cols))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan uses Python workers."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
