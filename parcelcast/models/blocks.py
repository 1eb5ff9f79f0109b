"""Executor-side operations on a block of rows: binning, tree evaluation and residual histograms.

Trees are symmetric (oblivious): all nodes at one level use the same split, so a row's leaf index is its split
results read as bits. A split ``(column, threshold)``, typed as ``Test``, checks whether the row's value in that
column exceeds ``threshold``. Training compares bin indices, while scoring compares raw input values.

Building histograms dominates the cost, so columns are stored in *feature bundles*: one code per row encodes its bins
in several columns. Rows are counted once per bundle, and each column's exact histogram is summed from those counts.
"""

import gc
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import filterfalse, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Test = tuple[int, float]
Tree = tuple[Sequence[Test], np.ndarray]

# A trained model: its base score and its trees.
Model = tuple[float, Sequence[Tree]]

# Block keys: bundles, codes (n_bundles x n_rows), draws (per-row sampling hashes), validates (per-row validation
# flags), and either labels (per row) or residuals (n_models x n_rows).
Block = dict[str, Any]

# Maps each column in a bundle to its code-to-bin lookup table.
FeatureBundle = dict[int, np.ndarray]

# The statistics computed for each model's request. Results from different blocks are merged by element-wise addition.
ModelStats = dict[int, list[np.ndarray]]

BLOCK_SCHEMA = "bins binary, labels binary, draws binary, validates binary"
ERROR_SUMS_SCHEMA = "seed long, part string, n_rows long, totals array<double>"

# Residuals are scaled by the label spread. Leaf medians come from a histogram whose grid is linear near zero, in
# steps of 1/2048, and then widens by 1.6% per cell. Magnitudes beyond about 2,000 are clipped to the outermost cells.
_GRID_HALF_WIDTH = 752
_GRID_STEP = 1 / 64
_GRID_UNIT = 1 / 32
RESIDUAL_GRID = _GRID_UNIT * np.sinh(
    _GRID_STEP * (np.arange(-_GRID_HALF_WIDTH, _GRID_HALF_WIDTH + 2) - 0.5)
)

# Residuals are rounded to multiples of this before they are summed, which makes the sums exact and so
# independent of row order and partitioning.
_SUM_UNIT = 2.0**-16

# Limits on nodes, codes and splits that keep histograms and lookup tables within the CPU cache.
_MAX_JOINT_NODES = 96
_MAX_CODES = 1024
_MAX_MERGED_SPLITS = 13

# Histograms have a fixed cost regardless of row count, so blocks are large and small blocks use small bundles.
_BLOCK_ROWS = 1 << 19
_MIN_ROWS_PER_CODE = 192
_SMALL_BUNDLE_CODES = 128

# Chunk size that keeps rows in the CPU cache while a series of trees is evaluated.
_CACHED_ROWS = 1 << 15

# A worker only exceeds this many long-lived objects once it has imported large modules.
_OBJECT_COUNT_THRESHOLD = 20_000


class PassRequest(NamedTuple):
    """The statistics that one model needs from one training pass.

    Attributes:
        unapplied: Finished trees that are not yet reflected in the cached residuals.
        growing: The current splits and candidate columns of each tree that needs another split.
        complete: The splits of the fully grown tree that still needs leaf values, if any.
        absolute: Whether the model minimises absolute rather than squared error.
        row_sample: The fraction of training rows to sample.
        multiplier: An odd multiplier used to rehash the per-row sampling hashes.
    """

    unapplied: Sequence[Tree]
    growing: Sequence[tuple[Sequence[Test], list[int]]]
    complete: Sequence[Test] | None
    absolute: bool
    row_sample: float
    multiplier: int


def compute_leaf_indices(matrix: np.ndarray, tests: Sequence[Test]) -> np.ndarray:
    """Return each row's leaf index, with the first split as the highest bit. ``matrix`` is (n_columns, n_rows)."""
    if len(tests) > 8:
        return compute_leaf_indices(matrix, tests[:-8]) * np.uint16(
            1 << 8
        ) + compute_leaf_indices(matrix, tests[-8:])
    leaves = np.zeros(matrix.shape[1], np.uint8)
    for column, threshold in tests:
        leaves += leaves
        leaves += (matrix[column] > threshold).view(np.uint8)
    return leaves


def sum_tree_predictions(matrix: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
    """Return the sum of each row's leaf values over all trees."""
    total = np.zeros(matrix.shape[1])
    trees = list(trees)
    for start in range(0, total.size, _CACHED_ROWS):
        chunk = matrix[:, start : start + _CACHED_ROWS]
        sums = total[start : start + _CACHED_ROWS]
        for splits, leaf_values in trees:
            sums += leaf_values.take(compute_leaf_indices(chunk, splits))
    return total


def predict(
    inputs: pa.Array, models: Sequence[Model], variants: Sequence[Mapping[int, float]]
) -> pa.Array:
    """Return a list of predictions for each input vector, ordered by variant and then by model.

    All variants override the same few inputs. Trees that do not split on those inputs are evaluated only once.
    """
    matrix = _to_column_major(inputs).copy()
    variant_columns = variants[0].keys()

    def uses_variant(tree: Tree) -> bool:
        return any(column in variant_columns for column, _ in tree[0])

    shared = [
        bias + sum_tree_predictions(matrix, filterfalse(uses_variant, trees))
        for bias, trees in models
    ]
    results = []
    for variant in variants:
        for column, value in variant.items():
            matrix[column] = value
        results += [
            base + sum_tree_predictions(matrix, filter(uses_variant, trees))
            for base, (_, trees) in zip(shared, models)
        ]
    offsets = np.arange(len(inputs) + 1, dtype=np.int32) * len(results)
    return pa.ListArray.from_arrays(offsets, np.column_stack(results).ravel())


def error_sums(
    batches: Iterator[pa.RecordBatch], models: Mapping[int, Model]
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of absolute errors after each tree, per batch, model and ``part`` value."""
    for batch in batches:
        matrix = _to_column_major(batch["inputs"])
        groups = batch["part"].dictionary_encode("encode")
        group_ids = groups.indices.to_numpy()
        for seed, (bias, trees) in models.items():
            residuals = batch["label"].to_numpy() - bias
            totals = []
            for tree in trees:
                residuals -= sum_tree_predictions(matrix, [tree])
                totals.append(np.bincount(group_ids, np.abs(residuals)))
            stats = {
                "part": groups.dictionary,
                "n_rows": np.bincount(group_ids),
                "totals": list(np.transpose(totals)),
            }
            yield pa.record_batch({"seed": [seed] * len(groups.dictionary), **stats})


def pack(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialise each batch into one ``BLOCK_SCHEMA`` row. A value's bin is the number of edges below it."""
    for batch in batches:
        arrays = {
            "bins": np.array(
                list(map(np.searchsorted, edges, _to_column_major(batch["inputs"]))),
                np.uint8,
            ),
            "labels": batch["label"].to_numpy(),
            "draws": batch["draw"].to_numpy(),
            "validates": batch["validates"].to_numpy(zero_copy_only=False),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def gather(rows: Iterable[Mapping[str, bytes]]) -> Iterator[Block]:
    """Concatenate ``BLOCK_SCHEMA`` rows into blocks of bounded size, and bundle each block's features."""
    buffer, n_rows = [], 0
    for row in rows:
        buffer.append(row)
        n_rows += len(row["validates"])
        if n_rows >= _BLOCK_ROWS:
            yield _build_block(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield _build_block(buffer)


def with_residuals(block: Block, trees: Sequence[Sequence[Tree]]) -> Block:
    """Replace a block's labels with each model's residuals after applying its trees."""
    bins = _unpack_split_bins(
        block, (splits for model_trees in trees for splits, _ in model_trees)
    )
    residuals = np.stack(
        [_subtract_trees(block["labels"], bins, model_trees) for model_trees in trees]
    )
    return {key: value for key, value in block.items() if key != "labels"} | {
        "residuals": residuals
    }


def to_records(block: Block) -> Iterator[Any]:
    """Split a block with residuals into small records, which transfer to Python much faster than one large record."""
    yield block["bundles"], len(block["residuals"])
    yield from (
        block["draws"],
        block["validates"],
        *block["codes"],
        *block["residuals"],
    )


def from_records(records: Iterable[Any]) -> Iterator[Block]:
    """Lazily rebuild blocks from the output of :func:`to_records`, without copying their arrays."""
    records = iter(records)
    for bundles, n_models in records:
        hashes, valid_mask, *codes = islice(records, 2 + len(bundles))
        residuals = list(islice(records, n_models))
        yield {
            "bundles": bundles,
            "draws": hashes,
            "validates": valid_mask,
            "codes": codes,
            "residuals": residuals,
        }


def read_in_worker(records: Iterable[Any]) -> Iterator[Block]:
    """Exempt the worker's imported modules from garbage collection, then call :func:`from_records`.

    A Python worker collects garbage after every task, and scanning its modules can take as long as a short pass.
    """
    if len(gc.get_objects(generation=2)) > _OBJECT_COUNT_THRESHOLD:
        gc.collect()
        gc.freeze()
    return from_records(records)


def tally(
    block: Block, requests: Mapping[int, PassRequest], n_bins: np.ndarray
) -> ModelStats:
    """Compute each model's requested statistics for one block."""
    tree_splits = [
        splits
        for request in requests.values()
        for splits, _ in (*request.unapplied, *request.growing)
    ]
    bins = _unpack_split_bins(
        block, tree_splits + [request.complete or () for request in requests.values()]
    )
    return {
        model_id: list(
            _compute_request_stats(
                block, bins, block["residuals"][model_id], request, n_bins
            )
        )
        for model_id, request in requests.items()
    }


def add_tallies(left: ModelStats, right: ModelStats) -> ModelStats:
    """Merge the statistics of two sets of rows by element-wise addition."""
    return {
        model_id: list(map(_add, left[model_id], right[model_id])) for model_id in left
    }


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two arrays, keeping counts in the smallest dtype that holds their sum to reduce network transfer."""
    if left.dtype.kind != "u":
        return left + right
    return np.add(
        left,
        right,
        dtype=np.min_scalar_type(int(left.max(initial=0)) + int(right.max(initial=0))),
    )


def _to_column_major(inputs: pa.Array) -> np.ndarray:
    values = inputs.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(inputs), values.size // len(inputs)).T
    )


def _build_block(rows: Sequence[Mapping[str, bytes]]) -> Block:
    dtypes = {"labels": np.float64, "draws": np.uint64, "validates": np.bool_}
    block = {
        name: np.concatenate([np.frombuffer(row[name], dtype) for row in rows])
        for name, dtype in dtypes.items()
    }
    bins = np.hstack(
        [
            np.frombuffer(row["bins"], np.uint8).reshape(-1, len(row["validates"]))
            for row in rows
        ]
    )
    block["bundles"], block["codes"] = _bundle_features(bins)
    return block


def _bundle_features(bins: np.ndarray) -> tuple[list[FeatureBundle], np.ndarray]:
    """Greedily add each column to the bundle that grows least. Only observed bin combinations get a code."""
    max_codes = min(
        _MAX_CODES, max(_SMALL_BUNDLE_CODES, bins.shape[1] // _MIN_ROWS_PER_CODE)
    )
    n_bins = [int(column_bins.max()) + 1 for column_bins in bins]
    bundles = []
    sizes = []
    codes = np.zeros(bins.shape, np.uint16)

    def combine_codes(idx: int, column: int) -> np.ndarray:
        return codes[idx] * np.uint32(n_bins[column]) + bins[column]

    for column in sorted(range(len(bins)), key=n_bins.__getitem__, reverse=True):
        new_sizes = [
            np.count_nonzero(np.bincount(combine_codes(idx, column)))
            for idx in range(len(bundles))
        ]
        candidates = [idx for idx, size in enumerate(new_sizes) if size <= max_codes]
        idx = min(
            candidates,
            key=lambda idx: new_sizes[idx] / sizes[idx],
            default=len(bundles),
        )
        if not candidates:
            bundles.append({})
            sizes.append(1)
        joint_codes = combine_codes(idx, column)
        is_observed = np.bincount(joint_codes) > 0
        old_codes, code_to_bin = np.divmod(np.flatnonzero(is_observed), n_bins[column])
        bundles[idx] = {
            other: lookup[old_codes] for other, lookup in bundles[idx].items()
        }
        bundles[idx][column] = code_to_bin.astype(np.uint8)
        codes[idx], sizes[idx] = (is_observed.cumsum() - 1).take(
            joint_codes
        ), code_to_bin.size
    return bundles, codes[: len(bundles)]


def _unpack_split_bins(block: Block, trees: Iterable[Sequence[Test]]) -> np.ndarray:
    """Decode bundles into an (n_columns, n_rows) bin matrix. Columns that no tree splits on are left uninitialised."""
    split_columns = {column for splits in trees for column, _ in splits}
    bins = np.empty((sum(map(len, block["bundles"])), block["draws"].size), np.uint8)
    for bundle, codes in zip(block["bundles"], block["codes"]):
        if columns := split_columns & bundle.keys():
            indices = codes.astype(np.intp)
            for column in columns:
                bundle[column].take(indices, out=bins[column], mode="clip")
    return bins


def _group_by_shared_splits(
    trees: Sequence[Sequence[Test]], most: int, size: Callable[[set[Test]], int] = len
) -> list[tuple[list[Test], list[int]]]:
    """Group trees into (distinct splits, tree indices) pairs, limiting the ``size`` of the splits to ``most``."""
    groups = []
    for tree_idx, splits in enumerate(trees):
        split_set = set(map(tuple, splits))
        candidates = [group for group in groups if size(group[0] | split_set) <= most]
        if not candidates:
            groups.append((set(), []))
        shared_splits, tree_indices = min(
            candidates, key=lambda group: len(split_set - group[0]), default=groups[-1]
        )
        shared_splits |= split_set
        tree_indices.append(tree_idx)
    return [
        (sorted(shared_splits), tree_indices) for shared_splits, tree_indices in groups
    ]


def _max_reachable_nodes(tests: set[Test]) -> int:
    """Return the maximum number of reachable nodes. Splitting one column n times gives only n + 1 ranges."""
    return math.prod(
        n_splits + 1 for n_splits in Counter(column for column, _ in tests).values()
    )


def _map_shared_leaves(
    shared_splits: Sequence[Test], tests: Sequence[Test]
) -> np.ndarray:
    """Map each leaf of the tree over ``shared_splits`` to the matching leaf of the tree over the subset ``tests``."""
    leaves = np.zeros(1, np.intp)
    for shared_split in reversed(shared_splits):
        offset = sum(
            1 << bit
            for bit, split in enumerate(reversed(tests))
            if tuple(split) == shared_split
        )
        leaves = np.concatenate([leaves, leaves + offset])
    return leaves


def _subtract_trees(
    residuals: np.ndarray, bins: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    """Subtract tree predictions from the residuals. For large blocks, merge trees first to reduce per-row lookups."""
    if residuals.size > _CACHED_ROWS:
        trees = [
            (
                shared,
                sum(
                    trees[idx][1].take(_map_shared_leaves(shared, trees[idx][0]))
                    for idx in tree_indices
                ),
            )
            for shared, tree_indices in _group_by_shared_splits(
                [splits for splits, _ in trees], _MAX_MERGED_SPLITS
            )
        ]
    return residuals - sum_tree_predictions(bins, trees)


def _compute_request_stats(
    block: Block,
    bins: np.ndarray,
    residuals: np.ndarray,
    request: PassRequest,
    n_bins: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield train/validation error sums, a split histogram per growing tree, and any complete tree's leaf histogram."""
    residuals = _subtract_trees(residuals, bins, request.unapplied)
    yield np.bincount(block["validates"], np.abs(residuals), minlength=2)

    hashes = (block["draws"] * np.uint64(request.multiplier)) >> np.uint64(32)
    is_sampled = ~block["validates"] & (hashes < int(request.row_sample * 2**32))
    # For absolute error, order rows by residual sign so that only half of a histogram is in the CPU cache at a time.
    is_positive = is_sampled & (residuals > 0) & request.absolute
    sample_indices = np.concatenate(
        [np.flatnonzero(is_sampled ^ is_positive), np.flatnonzero(is_positive)]
    )
    residuals = residuals.take(sample_indices)
    quantised = (
        _to_grid_cells(residuals)
        if request.absolute
        else np.rint(residuals / _SUM_UNIT) * _SUM_UNIT
    )
    gradients = (residuals > 0) if request.absolute else quantised
    yield from _build_split_histograms(
        block, bins, sample_indices, gradients, request.growing, n_bins
    )
    if request.complete is not None:
        leaves = (
            compute_leaf_indices(bins, request.complete)
            .take(sample_indices)
            .astype(np.intp)
        )
        yield _build_leaf_histogram(
            leaves, 1 << len(request.complete), quantised, request.absolute
        )


def _build_split_histograms(
    block: Block,
    bins: np.ndarray,
    drawn: np.ndarray,
    gradients: np.ndarray,
    growing: Sequence[tuple[Sequence[Test], list[int]]],
    n_bins: np.ndarray,
) -> list[np.ndarray]:
    """Build each tree's histogram over its candidate columns, marginalised from one joint histogram per tree group."""
    groups = _group_by_shared_splits(
        [splits for splits, _ in growing], _MAX_JOINT_NODES, _max_reachable_nodes
    )
    layouts = []
    for shared, tree_indices in groups:
        leaves = compute_leaf_indices(bins, shared).take(drawn).astype(np.intp)
        reached = np.bincount(leaves, minlength=1 << len(shared)) > 0
        trees = [growing[idx][0] for idx in tree_indices]
        masks = [
            np.arange(1 << len(splits))[:, None]
            == _map_shared_leaves(shared, splits)[reached]
            for splits in trees
        ]
        layouts.append(
            ((reached.cumsum() - 1).astype(np.uint32).take(leaves), np.vstack(masks))
        )

    dtype = (
        np.min_scalar_type(drawn.size) if gradients.dtype == bool else gradients.dtype
    )
    histograms = {}
    for (_, tree_indices), joint_histogram in zip(
        groups, _joint_tables(block, drawn, layouts, gradients, n_bins)
    ):
        ends = np.cumsum([1 << len(growing[idx][0]) for idx in tree_indices])
        for idx, histogram in zip(
            tree_indices, np.split(joint_histogram.astype(dtype), ends, axis=1)
        ):
            is_candidate = (
                np.bincount(growing[idx][1], minlength=n_bins.size).repeat(n_bins) > 0
            )
            histograms[idx] = histogram.compress(is_candidate, axis=2)
    return [histograms[idx] for idx in range(len(growing))]


def _joint_tables(
    block: Block,
    drawn: np.ndarray,
    layouts: Sequence[tuple[np.ndarray, np.ndarray]],
    gradients: np.ndarray,
    n_bins: np.ndarray,
) -> list[np.ndarray]:
    """Build a (2, n_leaves, total_bins) histogram for each tree group, concatenating the bins of all columns.

    A group's layout holds each sampled row's joint node and a leaf-by-node membership mask. For boolean gradients,
    the two statistics are the counts of false and true rows, which float32 represents exactly within a block.
    Otherwise they are the row count and the gradient sum, which are accumulated together as one complex number.
    """
    if not layouts:
        return []
    is_boolean = gradients.dtype == bool
    dtype = np.float32 if is_boolean else np.float64
    starts = n_bins.cumsum() - n_bins
    weights = (
        np.broadcast_to(dtype(1), drawn.size) if is_boolean else 1 + 1j * gradients
    )
    stride = max(
        (bins.size for bundle in block["bundles"] for bins in bundle.values()),
        default=0,
    )
    offsets = [
        (2 * nodes + gradients if is_boolean else nodes) * np.uint32(stride)
        for nodes, _ in layouts
    ]
    histograms = [
        np.zeros((len(leaf_mask), 2, n_bins.sum()), dtype) for _, leaf_mask in layouts
    ]
    for bundle, codes in zip(block["bundles"], block["codes"]):
        sums = [
            np.zeros((leaf_mask.shape[1], 2 * stride), dtype)
            for _, leaf_mask in layouts
        ]
        for chunk_start in range(0, drawn.size, _CACHED_ROWS):
            chunk = slice(chunk_start, chunk_start + _CACHED_ROWS)
            chunk_codes = codes.take(drawn[chunk]).astype(np.uint32)
            for by_node, group_offsets in zip(sums, offsets):
                cells = (chunk_codes + group_offsets[chunk]).astype(np.intp)
                np.add.at(by_node.ravel().view(weights.dtype), cells, weights[chunk])
        bin_mask = np.vstack(
            [
                np.arange(n_bins[col], dtype=np.uint8)[:, None] == bins
                for col, bins in bundle.items()
            ]
        )
        bin_mask = bin_mask.view(np.uint8).astype(dtype).T
        bin_indices = np.concatenate(
            [np.arange(starts[col], starts[col] + n_bins[col]) for col in bundle]
        )
        for by_node, (_, leaf_mask), histogram in zip(sums, layouts, histograms):
            by_leaf = leaf_mask.astype(dtype) @ by_node
            by_code = (
                by_leaf if is_boolean else by_leaf.reshape(-1, stride, 2).mT
            ).reshape(-1, stride)
            histogram[:, :, bin_indices] = (
                by_code[:, : len(bin_mask)] @ bin_mask
            ).reshape(-1, 2, bin_indices.size)
    return [histogram.swapaxes(0, 1) for histogram in histograms]


def _build_leaf_histogram(
    leaves: np.ndarray, n_leaves: int, quantised: np.ndarray, absolute: bool
) -> np.ndarray:
    """Return each leaf's row counts per ``RESIDUAL_GRID`` cell, or its row count and residual sum for squared error."""
    if absolute:
        n_cells = RESIDUAL_GRID.size - 1
        return _count_cells(
            leaves * n_cells + quantised, (n_leaves, n_cells), most=leaves.size
        )
    return np.column_stack(
        [
            np.bincount(leaves, minlength=n_leaves),
            np.bincount(leaves, quantised, n_leaves),
        ]
    )


def _to_grid_cells(residuals: np.ndarray) -> np.ndarray:
    steps = np.rint(np.arcsinh(residuals / _GRID_UNIT) / _GRID_STEP).clip(
        -_GRID_HALF_WIDTH, _GRID_HALF_WIDTH
    )
    return steps.astype(np.intp) + _GRID_HALF_WIDTH


def _count_cells(cells: np.ndarray, shape: tuple[int, ...], most: int) -> np.ndarray:
    """Count the occurrences of each flat cell index, using the smallest dtype that holds ``most``."""
    return (
        np.bincount(cells, minlength=math.prod(shape))
        .astype(np.min_scalar_type(most))
        .reshape(shape)
    )
