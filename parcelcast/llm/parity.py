"""A cheap, guaranteed lower bound on the size of the symmetric difference of two sets.

A set's hashes are assigned to 2,048 bins, and one bit per bin records whether its count is odd. Each bit that differs
between two sets implies an element that is in only one of them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_COLUMNS = ["root", "other_root", "distance", "node", "other_node"]
PAIR_SCHEMA = ", ".join(f"{name} long" for name in _PAIR_COLUMNS)

_N_BITS = 2048
_PAIR_BATCH_SIZE = 4096

ColumnOrArray = Column | np.ndarray


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the parity bits of one set, packed into longs."""
    return np.packbits(
        np.bincount((hashes % _N_BITS).astype(np.intp), minlength=_N_BITS) & 1
    ).view(np.int64)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of differing bits."""
    counts = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)


def may_meet_threshold(
    size: ColumnOrArray,
    other_size: ColumnOrArray,
    distance: ColumnOrArray,
    percent: int,
) -> ColumnOrArray:
    """Return false only if the set sizes and minimum difference ``distance`` rule out meeting the Jaccard threshold."""
    similar_sizes = (100 * size >= percent * other_size) & (
        100 * other_size >= percent * size
    )
    return similar_sizes & (
        (100 + percent) * distance <= (100 - percent) * (size + other_size)
    )


def find_closest_pairs(tiles: pa.Table, percent: int, n_pairs: int) -> pa.Table:
    """Return the ``n_pairs`` closest pairs that may meet the threshold, per tile and pair of components.

    If both nodes are outside the main component, the one with the larger root is on the row side. A pair is only
    considered in the first bucket its nodes share.
    """
    tiles = tiles.sort_by([("tile", "ascending"), ("node", "ascending")])
    names = (
        "tile",
        "bucket",
        "in_row",
        "in_column",
        "is_outside",
        "node",
        "root",
        "size",
    )
    tile, bucket, in_row, in_column, is_outside, node, root, size = (
        tiles[name].to_numpy() for name in names
    )
    bits = _to_matrix(tiles["parity"]).view(np.uint64)
    bands = _to_matrix(tiles["buckets"])
    results = [np.empty((len(_PAIR_COLUMNS), 0), np.int64)]
    for members in np.split(
        np.arange(len(tiles)), np.flatnonzero(tile[1:] != tile[:-1]) + 1
    ):
        all_rows = members[in_row[members]]
        columns = members[in_column[members]]
        column_bits = bits[columns]
        step = 1 + _PAIR_BATCH_SIZE // (1 + len(columns))
        tile_pairs = results[:1]
        for start in range(0, len(all_rows), step):
            rows = all_rows[start : start + step, None]
            distances = (
                np.bitwise_count(bits[rows] ^ column_bits)
                .sum(axis=2, dtype=np.int16)
                .astype(np.int64)
            )
            should_compare = ~is_outside[columns] | (root[columns] < root[rows])
            i, j = np.nonzero(
                should_compare
                & may_meet_threshold(size[rows], size[columns], distances, percent)
            )
            if len(i):
                left, right = rows[i, 0], columns[j]
                pairs = np.stack(
                    [root[left], root[right], distances[i, j], node[left], node[right]]
                )
                first_shared_bucket = bands[
                    left, (bands[left] == bands[right]).argmax(axis=1)
                ]
                tile_pairs.append(
                    _keep_closest_pairs(
                        pairs[:, first_shared_bucket == bucket[left]], n_pairs
                    )
                )
        if len(tile_pairs) > 1:
            results.append(_keep_closest_pairs(np.hstack(tile_pairs), n_pairs))
    return pa.table(list(np.hstack(results)), names=_PAIR_COLUMNS)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _keep_closest_pairs(pairs: np.ndarray, n_pairs: int) -> np.ndarray:
    pairs = pairs[:, np.lexsort(pairs[2::-1])]
    exceeds_limit = (pairs[:2, n_pairs:] == pairs[:2, :-n_pairs]).all(axis=0)
    return np.delete(pairs, n_pairs + np.flatnonzero(exceeds_limit), axis=1)
