"""Cross-document substring deduplication using iterative window doubling.

Every full window of words starts as a candidate with a short seed: its minimizer, the sub-window with the smallest
hash. The seed depends only on the words, so equal windows have equal seeds, and adjacent windows usually share one.
Only seeds that also occur in another document are extended to twice their length. This repeats until a candidate is
pruned or reaches the full window length.

Documents are hash-partitioned into fixed blocks. At each level a block sends its distinct hashes to hash buckets and
receives one duplicate flag per hash. This limits skew: even a very common passage reaches its bucket once per block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from parcelcast.llm.batches import (
    Words,
    hash_windows,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# One row per block and bucket. A row with a negative bucket only passes the block's candidate mask to the next level.
_QUERY_SCHEMA = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int64()), ("payload", pa.binary())]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("text", pa.string()),
        ("removed", pa.list_(_SPAN_TYPE)),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    seed_words: int = 4,
    block_bytes: int = 3 << 20,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words, joined by
    single spaces) and ``removed`` (zero-based, end-exclusive word index ranges). Windows are taken from the original
    text and compared by 128-bit hashes. ``seed_words`` and ``block_bytes`` affect only performance.

    Null text is treated as empty. Duplicates within a document, or across rows with the same ``doc_id``, are kept.
    A null ``doc_id`` sorts last. Other columns are ignored.
    """
    if min(window_words, seed_words, block_bytes) < 1:
        raise ValueError("Window, seed and block sizes must be positive")
    lengths = [min(seed_words, window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))

    n_bytes, n_rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    n_blocks = math.ceil(((n_bytes or 0) + 16 * n_rows) / block_bytes)
    n_blocks = max(n_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    blocks = docs.select(
        block_id.alias("text_block"), F.col("doc_id").cast("long"), "text"
    ).groupBy("text_block")

    levels = [_Level(length, lengths[0], window_words, n_blocks) for length in lengths]
    stage_df = blocks.applyInArrow(
        lambda texts: levels[0].start(texts), from_arrow_schema(_QUERY_SCHEMA)
    )
    for level in levels:
        stage_df = _resolve_queries(level, blocks, stage_df)
    return stage_df


def _resolve_queries(
    level: "_Level", blocks: GroupedData, queries: DataFrame
) -> DataFrame:
    """Resolve one level's hash queries and return the next level's queries, or the final result."""
    responses = queries.groupBy("bucket").applyInArrow(
        lambda table: level.answer(table), queries.schema
    )
    step, schema = (
        (level.remove, _RESULT_SCHEMA)
        if level.is_full
        else (level.extend, _QUERY_SCHEMA)
    )
    cogrouped = blocks.cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda texts, block_responses: step(texts, block_responses),
        from_arrow_schema(schema),
    )


class _DocumentBlock:
    """A block of documents sorted by ``doc_id``, with a mask of the full windows that are still candidates."""

    def __init__(self, docs: pa.Table, seed_words: int, window_words: int) -> None:
        self.number = docs["text_block"][0].as_py()
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Words.of(self.docs["text"].combine_chunks())
        n_windows = np.maximum(self.words.counts - window_words + 1, 0)
        self.starts = concat_ranges(self.words.firsts, n_windows)
        self.owners = np.repeat(
            self.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), n_windows
        )
        self.seed_offsets = self._seed_offsets(seed_words, window_words)
        self.alive = np.ones(len(self.starts), bool)

    def _seed_offsets(self, seed_words: int, window_words: int) -> np.ndarray:
        n_words = len(self.words.hashes)
        seed_hashes = hash_windows(
            self.words.hashes, np.arange(n_words - seed_words + 1), seed_words, seed=3
        )
        n_positions = max(n_words - window_words + 1, 0)
        min_hashes = seed_hashes[:n_positions]
        offsets = np.zeros(n_positions, np.int32)
        for offset in range(1, window_words - seed_words + 1):
            shifted_hashes = seed_hashes[offset : offset + n_positions]
            offsets = np.maximum(
                offsets, (shifted_hashes < min_hashes) * np.int32(offset)
            )
            min_hashes = np.minimum(min_hashes, shifted_hashes)
        return offsets[self.starts]

    def without_candidates(self, window_words: int) -> pa.Table:
        """Return the documents with all words covered by a candidate window removed."""
        counts = self.words.counts
        starts = self.starts[self.alive]
        coverage_deltas = np.zeros(len(self.words.hashes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + window_words] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        positions = np.flatnonzero(is_covered)
        rows = np.repeat(np.arange(len(counts)), counts)[positions]
        n_removed = np.bincount(rows, minlength=len(counts))
        kept_words = to_list_array(
            self.words.strings(np.flatnonzero(~is_covered)), counts - n_removed
        )

        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | (np.diff(rows, prepend=-1) > 0)
        )
        span_starts = positions[run_starts] - self.words.firsts[rows[run_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts, span_starts + np.diff(run_starts, append=len(positions))],
            fields=list(_SPAN_TYPE),
        )
        removed = to_list_array(
            spans, np.bincount(rows[run_starts], minlength=len(counts))
        )
        return pa.table(
            [
                self.docs["doc_id"],
                counts,
                n_removed,
                pc.binary_join(kept_words, " "),
                removed,
            ],
            schema=_RESULT_SCHEMA,
        )


@dataclass(frozen=True)
class _WindowIndex:
    """A block's distinct windows of one length in bucket order, with a mapping from each candidate to its entry."""

    keys: np.ndarray
    buckets: np.ndarray
    first_owners: np.ndarray
    last_owners: np.ndarray
    of_candidate: np.ndarray


@dataclass(frozen=True)
class _Level:
    """The ``applyInArrow`` functions for one window length."""

    length: int
    seed_words: int
    window_words: int
    n_buckets: int

    @property
    def is_full(self) -> bool:
        return self.length == self.window_words

    def start(self, docs: pa.Table) -> pa.Table:
        """Build the initial queries from the seeds of all windows in a block."""
        return self._ask(_DocumentBlock(docs, self.seed_words, self.window_words))

    def extend(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Double the length of duplicated windows and build their queries. A block without candidates emits none."""
        if not len(responses):
            return _QUERY_SCHEMA.empty_table()
        next_level = _Level(
            min(2 * self.length, self.window_words),
            self.seed_words,
            self.window_words,
            self.n_buckets,
        )
        return next_level._ask(self._survivors(docs, responses))

    def remove(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the full windows that also occur in an earlier document."""
        return self._survivors(docs, responses).without_candidates(self.window_words)

    def answer(self, queries: pa.Table) -> pa.Table:
        """Flag each bucket entry that occurs in another block or, for full windows, in an earlier document."""
        if queries["bucket"][0].as_py() < 0:
            return queries
        width = 3 if self.is_full else 1
        block_entries = [
            np.frombuffer(payload, np.int64).reshape(-1, width)
            for payload in queries["payload"].to_pylist()
        ]
        entries = np.concatenate(block_entries)
        order, group_starts, group_ids = _group_rows(entries[:, :2])
        if self.is_full:
            is_duplicate = (
                entries[:, 2]
                > np.minimum.reduceat(entries[order, 2], group_starts)[group_ids]
            )
        else:
            is_duplicate = np.diff(group_starts, append=len(order))[group_ids] > 1
        block_flags = np.split(
            is_duplicate,
            counts_to_offsets([len(chunk) for chunk in block_entries])[1:-1],
        )
        payloads = [np.packbits(flags).tobytes() for flags in block_flags]
        return pa.table(
            [queries["block"], queries["bucket"], payloads], schema=_QUERY_SCHEMA
        )

    def _ask(self, block: _DocumentBlock) -> pa.Table:
        if not block.alive.any():
            return _QUERY_SCHEMA.empty_table()
        entries = self._entries(block)
        query_rows = (
            np.column_stack([entries.keys, entries.first_owners])
            if self.is_full
            else entries.keys
        )
        bucket_starts = np.flatnonzero(np.diff(entries.buckets, prepend=-1))
        buckets = [-1 - block.number, *entries.buckets[bucket_starts]]
        payloads = [
            chunk.tobytes()
            for chunk in (
                np.packbits(block.alive),
                *np.split(query_rows, bucket_starts[1:]),
            )
        ]
        return pa.table(
            [[block.number] * len(buckets), buckets, payloads], schema=_QUERY_SCHEMA
        )

    def _survivors(self, docs: pa.Table, responses: pa.Table) -> _DocumentBlock:
        block = _DocumentBlock(docs, self.seed_words, self.window_words)
        if not len(responses):
            block.alive[:] = False
            return block
        packed_mask, *payloads = responses.sort_by("bucket")["payload"].to_pylist()
        block.alive = _unpack_bits(packed_mask, len(block.starts))
        entries = self._entries(block)
        flags = np.concatenate(
            list(
                map(
                    _unpack_bits,
                    payloads,
                    np.unique(entries.buckets, return_counts=True)[1],
                )
            )
        )
        doc_ids = (
            block.owners[block.alive]
            if self.is_full
            else entries.last_owners[entries.of_candidate]
        )
        is_duplicate = flags[entries.of_candidate] | (
            doc_ids > entries.first_owners[entries.of_candidate]
        )
        block.alive[np.flatnonzero(block.alive)] = is_duplicate
        return block

    def _entries(self, block: _DocumentBlock) -> _WindowIndex:
        offsets = np.minimum(
            block.seed_offsets[block.alive], self.window_words - self.length
        )
        positions = block.starts[block.alive] + offsets
        is_new = np.diff(positions, prepend=-1) != 0
        positions, doc_ids = positions[is_new], block.owners[block.alive][is_new]
        hash_seeds = (1, 2) if self.is_full else (1,)
        hashes = [
            hash_windows(block.words.hashes, positions, self.length, seed)
            for seed in hash_seeds
        ]
        keys = np.column_stack(hashes).view(np.int64)
        order, group_starts, group_ids = _group_rows(keys)
        keys = keys[order[group_starts]]
        doc_ids = doc_ids[order]
        return _WindowIndex(
            keys=keys,
            buckets=((keys[:, 0] >> 32) + (1 << 31)) * self.n_buckets >> 32,
            first_owners=np.minimum.reduceat(doc_ids, group_starts),
            last_owners=np.maximum.reduceat(doc_ids, group_starts),
            of_candidate=group_ids[np.cumsum(is_new) - 1],
        )


def _group_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal rows. Return the sort order, each group's start offset in that order, and each row's group id."""
    order = np.argsort(keys[:, 0])
    first_differs, last_differs = (
        np.diff(keys[:, column].take(order)) != 0 for column in (0, -1)
    )
    if (last_differs & ~first_differs).any():
        # Two keys collide on only their first 64 bits. This is rare, so falling back to a slower sort is acceptable.
        order = np.lexsort(keys.T[::-1])
        last_differs = np.diff(keys[order, -1]) != 0
    is_group_start = np.concatenate([[True], first_differs | last_differs])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order, np.flatnonzero(is_group_start), group_ids


def _unpack_bits(payload: bytes, n_bits: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(payload, np.uint8), count=n_bits).astype(bool)
