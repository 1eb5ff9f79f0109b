"""Near-duplicate detection using LSH banding of min-max hash signatures, verified against the full shingle sets.

A skewed bucket may hold a large share of the corpus, so its candidate pairs are never fully enumerated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each member of a bucket is compared with the bucket's leader, which connects a large group in linear time.
3. Members outside a bucket's largest component are compared with the other components in tiles of bounded size. A
   distance bound prunes most candidates, and since one edge merges two components, only the closest pairs are verified.
4. If all of those pairs fail, the two components are compared exhaustively, in tiles that emit one edge for them.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.batches import to_list_array, with_arrow_columns
from parcelcast.llm.components import connected_components
from parcelcast.llm.minmax import MinMaxHash
from parcelcast.llm.parity import (
    PAIR_SCHEMA,
    find_closest_pairs,
    hamming_distance,
    may_meet_threshold,
    parity_bits,
)
from parcelcast.llm.staging import compact, materialize, materialize_with_metrics
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_EDGE_SCHEMA = "node long, other_node long"

_TILE_SIDE = 4096
_TILE_SIDE_SHINGLES = 1 << 19
_CLOSEST_PAIRS = 4
# Resample leaders while members average over _FEW_PARTNERS candidates and at least 1 in _FEW_LINKS sets gains an edge.
_FEW_PARTNERS = 2048
_FEW_LINKS = 100


def find_near_duplicate_groups(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``hashing.percent``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept. Null
    texts and texts without words have no edges. Rows with a null ``doc_id`` have no edges or component and are kept.
    Duplicate rows get identical results, and other columns are ignored.
    """
    return _build_duplicate_groups(docs, hashing).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns. Duplicate rows are kept once."""
    kept_keys = (
        _build_duplicate_groups(docs, hashing)
        .filter("kept")
        .select("doc_id", "text_hash")
    )
    keyed_rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        keyed_rows.join(kept_keys, ["doc_id", "text_hash"], "left_semi")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .select("row.*")
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def _build_duplicate_groups(docs: DataFrame, hashing: MinMaxHash) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    sketch_schema = "n_shingles long, set_key binary, buckets array<long>"
    sketches = materialize(
        with_arrow_columns(
            texts, ["text"], partial(_compute_sketches, hashing), sketch_schema
        )
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    eligible = sketches.filter(is_eligible)
    roots = _find_bucket_components(
        _find_candidate_buckets(eligible),
        texts.select(F.col("doc_id").alias("node"), "text"),
        hashing,
    )

    doc_columns = ["doc_id", "text_hash", "n_shingles"]
    representatives = eligible.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    return (
        _join_skewed(eligible, _with_roots(representatives, roots), "set_key", F.hex)
        .select(*doc_columns, F.col("root").alias("component_id"))
        .union(sketches.filter(~is_eligible).select(*doc_columns, "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the representatives in buckets with multiple distinct sets, each with its bucket's ``leader``.

    Half of the buckets use the smallest set as leader: among documents that quote the same passage, it is the closest
    to all others. Among edited copies it has lost the most shingles, so the other half use the smallest id.
    """
    bucket = F.explode("buckets").alias("bucket")
    set_hash = F.xxhash64("set_key").alias("set_hash")
    leaders = (
        sketches.select(bucket, set_hash, "n_shingles", "doc_id")
        .groupBy("bucket")
        .agg(
            F.min(
                F.struct(F.col("n_shingles") * F.col("bucket").bitwiseAND(1), "doc_id")
            ).doc_id.alias("leader"),
            (F.min("set_hash") != F.max("set_hash")).alias("is_shared"),
        )
    )
    representatives = sketches.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
    )
    shared_buckets = leaders.filter("is_shared").drop("is_shared")
    return materialize(
        _join_skewed(representatives.select(bucket, "node"), shared_buckets, "bucket")
    )


def _join_skewed(
    df: DataFrame,
    aggregated_df: DataFrame,
    on: str,
    encode_key: Callable[[str], Column] = F.bitwise_not,
) -> DataFrame:
    """Join on a one-to-one encoding of the join key to force a shuffle on both sides.

    Adaptive query execution only splits a skewed partition if both sides are shuffled for the join, and a DataFrame
    already aggregated on the join key would not be.
    """
    join_key = encode_key(on).alias("key")
    return (
        df.select("*", join_key)
        .join(aggregated_df.select("*", join_key).drop(on), "key")
        .drop("key")
    )


def _with_roots(
    nodes: DataFrame, roots: DataFrame, node: str = "node", root: str = "root"
) -> DataFrame:
    return nodes.join(roots.toDF(node, root), node, "left").withColumn(
        root, F.coalesce(root, node)
    )


def _find_bucket_components(
    members: DataFrame, texts: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Return the connected components (``node``, ``root``) formed by verified edges between members of a bucket."""
    candidates = texts.join(members.select("node").distinct(), "node", "left_semi")
    set_schema = "size long, parity array<long>, buckets array<long>, shingles binary"
    sets = with_arrow_columns(
        candidates, ["text"], partial(_compute_shingle_sets, hashing), set_schema
    )
    sets, metrics = materialize_with_metrics(sets, sets=F.count("*"))
    search = _ComponentSearch(members.drop("leader"), sets, metrics["sets"], hashing)

    pairs = members.filter("node != leader").select(
        "node", F.col("leader").alias("other_node")
    )
    for attempt in count():
        n_edges = search.follow_leaders(pairs)
        buckets, remaining = search.unsettled_buckets()
        if (
            remaining["partners"] <= _FEW_PARTNERS * remaining["members"]
            or n_edges * _FEW_LINKS < metrics["sets"]
        ):
            break
        pairs = search.new_leader_pairs(buckets, attempt)
    if remaining["members"]:
        search.meet_in_tiles(buckets, remaining["members"])
    return search.roots


class _ComponentSearch:
    """Tracks the connected components of bucket members as candidate pairs are verified."""

    def __init__(
        self, members: DataFrame, sets: DataFrame, n_sets: int, hashing: MinMaxHash
    ) -> None:
        self.roots = members.select("node", F.col("node").alias("root")).limit(0)
        self._members = members
        self._outlines = sets.drop("shingles")
        self._shingles = sets.select("node", "shingles")
        self._n_sets = n_sets
        self._hashing = hashing

    def follow_leaders(self, pairs: DataFrame) -> int:
        """Verify each member against its closest leader and return the number of edges found."""
        distance = hamming_distance(F.col("parity"), F.col("other_parity")).alias(
            "distance"
        )
        closest_pairs = (
            pairs.distinct()
            .join(_with_other_prefix(self._outlines), "other_node")
            .join(self._outlines, "node")
            .filter(
                may_meet_threshold(
                    F.col("size"), F.col("other_size"), distance, self._hashing.percent
                )
            )
            .groupBy("node")
            .agg(F.min(F.struct(distance, "other_node")).other_node.alias("other_node"))
        )
        return self._test(closest_pairs)[1]["links"]

    def unsettled_buckets(self) -> tuple[DataFrame, dict[str, int]]:
        """Return buckets spanning multiple components (the largest is ``main_root``), plus member and pair counts."""
        largest = F.max(F.struct("count", "root"))
        n_members = F.sum("count")
        main_root = largest.root.alias("main_root")
        buckets = (
            _with_roots(self._members, self.roots)
            .groupBy("bucket", "root")
            .count()
            .groupBy("bucket")
            .agg(
                n_members.alias("n_across"),
                (n_members - largest["count"]).alias("n_down"),
                main_root,
            )
            .filter("n_down > 0")
        )
        n_pairs = F.sum(F.col("n_across").cast("double") * F.col("n_down"))
        return materialize_with_metrics(
            compact(buckets, self._n_sets), members=F.sum("n_across"), partners=n_pairs
        )

    def new_leader_pairs(self, buckets: DataFrame, attempt: int) -> DataFrame:
        """Sample a random leader per bucket and pair it with each member in a different component."""
        members = _with_roots(
            self._members.join(buckets, "bucket", "left_semi"), self.roots
        )
        leader = F.min(
            F.struct(F.xxhash64("bucket", "node", F.lit(attempt)), "node", "root")
        )
        leaders = members.groupBy("bucket").agg(
            leader.node.alias("other_node"), leader.root.alias("other_root")
        )
        return (
            _join_skewed(members, leaders, "bucket")
            .filter("root != other_root")
            .select("node", "other_node")
        )

    def meet_in_tiles(self, buckets: DataFrame, n_members: int) -> None:
        """Compare all components that share a bucket, closest pairs first, and merge those that match."""
        members = _with_roots(self._members.join(buckets, "bucket"), self.roots).join(
            self._outlines, "node"
        )
        tiles = _tile_buckets(members, _TILE_SIDE, has_column=F.lit(True))
        percent = self._hashing.percent
        n_pairs = _CLOSEST_PAIRS
        # Most tiles have only two or three members, so batch many tiles into each group.
        groups = tiles.groupBy(
            F.pmod("tile", F.lit(math.ceil(4 * n_members / _TILE_SIDE)))
        )
        pairs = groups.applyInArrow(
            lambda group: find_closest_pairs(group, percent, n_pairs), PAIR_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("root", "other_root").orderBy(
                "distance", "node", "other_node"
            )
        )
        closest_pairs = pairs.select("node", "other_node", rank.alias("rank")).filter(
            F.col("rank") <= n_pairs
        )

        last_failed = (F.col("rank") == n_pairs) & ~F.col("linked")
        tested_pairs, metrics = self._test(
            closest_pairs, doubts=F.count_if(last_failed)
        )
        if metrics["doubts"]:
            unresolved_pairs = _with_roots(
                tested_pairs.filter(last_failed), self.roots, "other_node", "main_root"
            )
            self._compare_whole(
                _with_roots(unresolved_pairs, self.roots).filter("root != main_root")
            )

    def _compare_whole(self, doubts: DataFrame) -> None:
        """Search exhaustively for one edge between each unresolved pair of components, ``root`` and ``main_root``."""
        root_pairs = doubts.select(
            F.explode(F.array("root", "main_root")).alias("root"), "main_root"
        ).distinct()
        members = _join_skewed(
            _with_roots(self._outlines.select("node", "size"), self.roots),
            root_pairs,
            "root",
        )
        members, remaining = materialize_with_metrics(
            compact(members, self._n_sets), members=F.count("*")
        )
        if not remaining["members"]:
            return
        shingle_counts = members.groupBy("main_root").agg(
            F.expr("sum(size) FILTER (WHERE root != main_root)").alias("n_down"),
            F.expr("sum(size) FILTER (WHERE root = main_root)").alias("n_across"),
        )
        members = _join_skewed(members, shingle_counts, "main_root").withColumn(
            "bucket", F.col("main_root")
        )
        tiles = _tile_buckets(
            members.join(self._shingles, "node"),
            _TILE_SIDE_SHINGLES,
            F.expr("root = main_root"),
        )
        hashing = self._hashing
        edges = tiles.groupBy("tile").applyInArrow(
            lambda tile: _find_first_edges(hashing, tile), _EDGE_SCHEMA
        )
        self._merge(edges, remaining["members"])

    def _test(
        self, pairs: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Verify pairs on their full shingle sets, flag matches as ``linked`` and merge their components."""
        paired_sets = pairs.join(self._shingles, "node").join(
            _with_other_prefix(self._shingles), "other_node"
        )
        tested_pairs = with_arrow_columns(
            paired_sets,
            ["shingles", "other_shingles"],
            partial(_verify_pairs, self._hashing),
            "linked boolean",
        )
        tested_pairs, metrics = materialize_with_metrics(
            compact(tested_pairs, self._n_sets),
            links=F.count_if("linked"),
            **metric_exprs,
        )
        if metrics["links"]:
            self._merge(
                tested_pairs.filter("linked").select("node", "other_node"),
                metrics["links"],
            )
        return tested_pairs, metrics

    def _merge(self, links: DataFrame, n_edges: int) -> None:
        self.roots = connected_components(
            self.roots.union(links), self._n_sets + n_edges
        )


def _tile_buckets(members: DataFrame, tile_side: int, has_column: Column) -> DataFrame:
    """Split each bucket into ``n_down / tile_side`` by ``n_across / tile_side`` tiles and replicate members to them.

    A member outside the main component is assigned a row of tiles, and one matching ``has_column`` a column.
    """
    n_rows = F.ceil(F.col("n_down") / tile_side)
    n_columns = F.ceil(F.col("n_across") / tile_side)
    is_outside = F.col("root") != F.col("main_root")
    row = F.when(is_outside, F.pmod(F.xxhash64("node"), n_rows))
    column = F.when(has_column, F.pmod(F.xxhash64("node"), n_columns))
    row_cells = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_cells = F.sequence(column, n_rows * n_columns - 1, n_columns)
    cell = F.col("cell")
    tile_exprs = {
        "tile": F.xxhash64("bucket", cell),
        "in_row": row.eqNullSafe(F.call_function("div", cell, n_columns)),
        "in_column": column.eqNullSafe(cell % n_columns),
        "is_outside": is_outside,
    }
    cells = F.explode(
        F.coalesce(F.array_union(row_cells, column_cells), row_cells, column_cells)
    )
    return members.withColumn("cell", cells).withColumns(tile_exprs).drop("cell")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _compute_sketches(
    hashing: MinMaxHash, texts: pa.Array
) -> tuple[list[int], list[bytes], pa.Array]:
    sets = hashing.shingle_sets(texts)
    buckets = hashing.buckets(sets)
    set_keys = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
    return (
        list(map(len, sets)),
        set_keys,
        to_list_array(buckets.ravel(), np.full(len(sets), buckets.shape[1])),
    )


def _compute_shingle_sets(hashing: MinMaxHash, texts: pa.Array) -> tuple[list, ...]:
    sets = hashing.shingle_sets(texts)
    summaries = map(len, sets), map(parity_bits, sets), hashing.buckets(sets)
    return *map(list, summaries), [shingles.tobytes() for shingles in sets]


def _verify_pairs(hashing: MinMaxHash, *sides: pa.Array) -> tuple[list[bool]]:
    left, right = (
        [np.frombuffer(buffer, np.uint64) for buffer in side.to_pylist()]
        for side in sides
    )
    return (list(map(hashing.are_linked, left, right)),)


def _find_first_edges(hashing: MinMaxHash, tile: pa.Table) -> pa.Table:
    """Return one edge for each component in the tile's rows that has a match in its columns."""
    rows, columns = (
        tile.filter(tile[side]).to_pydict() for side in ("in_row", "in_column")
    )
    sets = (
        [np.frombuffer(buffer, np.uint64) for buffer in side["shingles"]]
        for side in (rows, columns)
    )
    edges = {
        rows["root"][i]: (rows["node"][i], columns["node"][j])
        for i, j in hashing.first_partners(*sets)
    }
    return pa.table(
        list(np.array(list(edges.values()), np.int64).reshape(-1, 2).T),
        names=["node", "other_node"],
    )
