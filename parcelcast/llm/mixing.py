"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domain, language and source. Each leaf then selects a prefix of
its documents, in a different random order each epoch. The cutoff is computed from token counts alone, so document text
is never shuffled and no source needs a full sort, even one that makes up most of the corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.expressions import words
from parcelcast.llm.staging import materialize
from parcelcast.operators.joins import Lookup

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for the target data mixture.

    Attributes:
        domain_of: Mapping from source to domain. Unmapped sources use ``default_domain``.
        weights: Relative sibling weights for ``domain``, ``lang`` and ``source``. Unlisted and null nodes default to 1.
        budget_tokens: Total token budget. Defaults to ``budget_share`` times the size of the corpus.
        max_epochs: Maximum number of passes over a source.
        seed: Random seed for the document order in each epoch.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := self.weights.keys() - set(LEVELS):
            raise ValueError(f"Unknown levels: {', '.join(sorted(unknown))}")
        weights = (
            weight for level in self.weights.values() for weight in level.values()
        )
        if (
            min(self.budget_tokens or 0, self.budget_share, self.max_epochs, *weights)
            < 0
        ):
            raise ValueError("Weights, budget and epochs must not be negative")


def mix_sources(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Sample ``docs``, returning one row per document and epoch with ``domain``, ``epoch`` and ``n_tokens`` added.

    ``token_count`` defaults to the word count. Each leaf fills its budget from :func:`compute_leaf_budgets`, exceeding
    it by less than the size of its last document. Null languages and sources form regular leaves, and null text has no
    tokens. Rows with the same ID and text share a sort key and are sampled together. The three added columns overwrite
    any existing columns with the same names.
    """
    added_cols = ("domain", "epoch", "n_tokens")
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return _chosen(docs, recipe, token_count).select(*input_cols, *added_cols)


def select_mixture(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return the same rows as :func:`mix_sources`, with only the original columns of ``docs``."""
    return _chosen(docs, recipe, token_count).select("row.*")


def compute_leaf_budgets(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None = None
) -> DataFrame:
    """Compute ``n_docs``, ``n_tokens`` and the token ``budget`` for each (domain, language, source).

    A parent's budget is split among its children by weight. Budget beyond a child's capacity is redistributed to its
    siblings, and the shortfall passes to the parent's siblings only once all of the children are at capacity.
    """
    return _allocate_budgets(_select_mix_columns(docs, recipe, token_count), recipe)


def _chosen(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None
) -> DataFrame:
    annotated_df = _select_mix_columns(docs, recipe, token_count)
    sizes_df = materialize(annotated_df.drop("row"))
    cutoff_lookup = Lookup(
        _with_epoch_cutoffs(sizes_df, _allocate_budgets(sizes_df, recipe)), LEVELS
    )
    n_copies = F.col("full_epochs") + F.when(
        _last_epoch_sort_key() <= F.col("last_place"), 1
    ).otherwise(0)
    return cutoff_lookup.attach(annotated_df).withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies)))
    )


def _select_mix_columns(
    docs: DataFrame, recipe: MixRecipe, token_count: Column | None
) -> DataFrame:
    token_count = F.size(words("text")) if token_count is None else token_count
    return docs.select(
        _lookup_or_default(
            F.col("source"), recipe.domain_of, recipe.default_domain
        ).alias("domain"),
        "lang",
        "source",
        F.greatest(token_count, F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("draw"),
        F.struct("*").alias("row"),
    )


def _lookup_or_default(
    key: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _allocate_budgets(sizes_df: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Allocate the token budget level by level, using DataFrames with one row per tree node."""
    weights = [
        _lookup_or_default(F.col(level), recipe.weights.get(level, {}), 1.0)
        for level in LEVELS
    ]
    leaves_df = materialize(
        sizes_df.groupBy(*LEVELS).agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
    )
    capacity = F.when(
        F.least(*weights) > 0, F.floor(F.col("n_tokens") * recipe.max_epochs)
    ).otherwise(0)
    total_budget = recipe.budget_tokens
    if total_budget is None:
        total_budget = recipe.budget_share * (
            leaves_df.agg(F.sum("n_tokens")).first()[0] or 0
        )
    leaf_path = F.array(*LEVELS)

    def aggregate_level(depth: int) -> DataFrame:
        parent = F.slice(leaf_path, 1, depth).alias("parent")
        path = F.slice(leaf_path, 1, depth + 1).alias("path")
        grouped = leaves_df.groupBy(parent, path, weights[depth].alias("weight"))
        return grouped.agg(F.sum(capacity).alias("capacity")).filter("capacity > 0")

    nodes_df = _water_fill(aggregate_level(0).withColumn("shared", F.lit(total_budget)))
    for depth in range(1, len(LEVELS)):
        nodes_df = _water_fill(
            aggregate_level(depth).join(nodes_df.toDF("parent", "shared"), "parent")
        )
    budgets_df = (
        leaves_df.withColumn("path", leaf_path)
        .join(nodes_df, "path", "left")
        .drop("path")
    )
    return budgets_df.withColumn(
        "budget", F.round(F.coalesce("budget", F.lit(0))).cast("long")
    )


def _water_fill(children_df: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, weight * level)`` to each child, at the water level that exhausts the parent's budget.

    Children saturate in order of capacity / weight. Each position gives a candidate level; the maximum is the solution.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    saturated_capacity = F.sum("capacity").over(asc_window) - F.col("capacity")
    desc_window = parent_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    levels_df = children_df.withColumn(
        "level",
        (F.col("shared") - saturated_capacity) / F.sum("weight").over(desc_window),
    )
    return levels_df.select(
        "path",
        F.least("capacity", F.col("weight") * F.max("level").over(parent_window)).alias(
            "budget"
        ),
    )


def _last_epoch_sort_key() -> Column:
    """Return a document's sort key, in ``[0, 2**63)``, for its leaf's final partial epoch."""
    return F.shiftrightunsigned(F.xxhash64("draw", "full_epochs"), 1)


def _with_epoch_cutoffs(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the sort key cutoff, ``last_place``, for its final partial epoch.

    A leaf with n documents is split into √n buckets by sort key range. A cumulative sum finds the bucket where the
    budget is reached, and only that bucket's documents are sorted.
    """
    n_tokens = F.greatest("n_tokens", F.lit(1))
    targets = budgets_df.select(
        *LEVELS,
        F.call_function("div", F.col("budget"), n_tokens).alias("full_epochs"),
        (F.col("budget") % n_tokens).alias("missing"),
        F.call_function("div", F.lit(2**63 - 1), F.ceil(F.sqrt("n_docs"))).alias(
            "cell_width"
        ),
    )
    targets = Lookup(targets, LEVELS)
    keyed_df = targets.attach(sizes_df).withColumn("place", _last_epoch_sort_key())
    keyed_df = keyed_df.withColumn("cell", F.expr("place div cell_width"))
    cutoff_buckets = Lookup(_find_budget_cutoff(keyed_df, "cell"), LEVELS)
    cutoffs_df = _find_budget_cutoff(
        cutoff_buckets.attach(keyed_df.drop("missing")).filter("cell = last_cell"),
        "place",
    )
    combined_df = targets.table.unionByName(cutoffs_df, allowMissingColumns=True)
    return combined_df.groupBy(*LEVELS).agg(
        *(F.max(name).alias(name) for name in ("full_epochs", "last_place"))
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` value where cumulative tokens reach ``missing``, and the budget left before it."""
    totals_df = df.groupBy(*LEVELS, "missing", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_col)
    ) - F.col("n_tokens")
    return (
        totals_df.withColumn("missing", F.col("missing") - preceding_tokens)
        .filter("missing BETWEEN 1 AND n_tokens")
        .select(*LEVELS, F.col(order_col).alias(f"last_{order_col}"), "missing")
    )
