"""A byte-level double-array trie (Aoe, 1989) with vectorized prefix search from multiple start offsets."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_N_BYTES = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node ``n`` transitions to ``base[n] + b`` on byte ``b`` if ``check[base[n] + b] == n``. Node 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie using first-fit base allocation. Keys must be non-empty and values non-negative."""
        base, check, value = {}, {}, {}
        occupied = bytearray(3 * _N_BYTES)
        first_free = _N_BYTES
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            min_byte = min(children)
            slot = first_free = occupied.find(0, first_free)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            occupied.extend(bytes(max(slot + 3 * _N_BYTES - len(occupied), 0)))
            base[node] = slot - min_byte
            for byte, child_keys in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, child_keys))
        size = max(base.values(), default=0) + _N_BYTES
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, -1),
            _to_dense_array(value, size, -1),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, values) for all keys that are a prefix of each ``data[start:limit]``, shortest first."""
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            has_transition = self.check[children] == nodes
            length += 1
            matched = np.flatnonzero(has_transition & (self.value[children] >= 0))
            yield starts[matched], starts[matched] + length, self.value[
                children[matched]
            ]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]


def _to_dense_array(
    values_by_index: dict[int, int], size: int, default: int
) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(values_by_index)] = list(values_by_index.values())
    return array
