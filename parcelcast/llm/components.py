"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.limits import rows_per_task
from parcelcast.llm.staging import compact, materialize, materialize_with_metrics
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component. Roots are omitted.

    ``max_edges`` is an upper bound on the edge count. Each task first reduces its partition to pointers to local roots.
    In each iteration, a node then keeps only its smallest parent, relinks its other parents to that one, and moves to
    its grandparent (pointer jumping), which halves long paths. Both joins read materialized tables, so adaptive query
    execution can split partitions skewed by high-degree nodes.
    """
    parents_df = materialize(
        compact(edges_df, max_edges).mapInArrow(
            _find_partition_roots, "node long, root long"
        )
    )
    is_distributed = max_edges > rows_per_task(edges_df)
    while is_distributed:
        min_parent_df = materialize(
            parents_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        relinked_df = (
            parents_df.join(min_parent_df, "node")
            .filter("root != lowest")
            .select(
                F.col("root").alias("node"),
                F.col("lowest").alias("root"),
                F.lit(True).alias("moved"),
            )
        )
        shortcut_df = min_parent_df.join(
            min_parent_df.toDF("lowest", "beyond"), "lowest", "left"
        ).select(
            "node",
            F.coalesce("beyond", "lowest").alias("root"),
            F.col("beyond").isNotNull().alias("moved"),
        )
        parents_df, metrics = materialize_with_metrics(
            shortcut_df.unionByName(relinked_df), moves=F.count_if("moved")
        )
        if not metrics["moves"]:
            break
    return parents_df.select("node", "root")


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, edges = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
