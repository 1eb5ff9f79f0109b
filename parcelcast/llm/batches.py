"""Helpers for processing Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of about this size.
_SLICE_SIZE = 1 << 20
_LONG_WORD_BYTES = 64


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array | Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to ``input_cols`` and replace them with the columns declared in ``output_ddl``.

    ``func`` takes one Arrow array per input and returns one array or list per output. Other columns pass through,
    unless an output column has the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    col_names = [name.lower() for name in df.columns]
    input_idx = [col_names.index(name.lower()) for name in input_cols]
    passthrough_idx = [
        i
        for i, name in enumerate(col_names)
        if i not in input_idx and name not in output_schema.names
    ]
    fields = [df.schema[i] for i in passthrough_idx] + output_schema.fields
    # Use positional names so that columns with duplicate or dotted names can pass through.
    schema = StructType(
        [StructField(f"out_{i}", field.dataType) for i, field in enumerate(fields)]
    )
    output_types = to_arrow_schema(output_schema).types
    positional_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, input_idx[0]):
                results = func(*(chunk.column(i) for i in input_idx))
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, output_types, strict=True)
                ]
                yield pa.record_batch(
                    [chunk.column(i) for i in passthrough_idx] + columns,
                    names=positional_names,
                )

    renamed_df = df.toDF(*(f"in_{i}" for i in range(len(col_names))))
    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *(field.name for field in fields)
    )


def _slice_batch(batch: pa.RecordBatch, size_col_idx: int) -> Iterator[pa.RecordBatch]:
    column = batch.column(size_col_idx)
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(column).fill_null(0).to_numpy(), dtype=np.int64)
        // _SLICE_SIZE
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of rows containing an RE2 match. This fast prefilter lets most texts skip a Python search."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(
    values: np.ndarray, starts: np.ndarray, window_size: int, seed: int = 1
) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the window at each start index. ``values`` must already be hashes."""
    hashes = np.zeros(len(starts), np.uint64)
    multiplier = scramble(np.array([seed], np.uint64)) | 1
    for offset in range(window_size):
        hashes ^= values[offset:].take(starts)
        hashes *= multiplier
    return scramble(hashes)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, split on ASCII whitespace. Null texts have no words.

    ``bounds`` holds the interleaved start and end offsets of each word in ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        # Padding separates the texts and keeps an 8-byte read from any position in a word in bounds.
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(
                texts.cast(pa.string()).fill_null(""), "", " " * 8
            )
        )
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = bounds[::2].copy()
        hashes = _hash_words(data, starts, bounds[1::2] - starts)
        return cls(data, bounds, hashes, np.diff(starts.searchsorted(offsets)))

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return counts_to_offsets(self.counts)[:-1]

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        offsets = np.append(self.bounds, len(self.data)).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self.bounds), *map(pa.py_buffer, (offsets, self.data))
        ).take(2 * indices)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized 8-byte steps. The few very long words are hashed individually."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    length_hashes = scramble(np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64)).take(
        lengths, mode="clip"
    )
    hashes = scramble(
        uint64_view[starts] & masks.take(lengths, mode="clip") ^ length_hashes
    )
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        chunks = uint64_view[starts[pending_idx] + offset] & masks.take(
            lengths[pending_idx] - offset, mode="clip"
        )
        hashes[pending_idx] = scramble(hashes[pending_idx] ^ chunks)
        pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
    for i in pending_idx:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
