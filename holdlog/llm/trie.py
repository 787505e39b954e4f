"""A double-array trie of byte strings (Aoe, 1989) with vectorized matching from all start offsets."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_FAN_OUT = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie in which node `n` transitions on byte `b` to `base[n] + b` if `check[base[n] + b] == n`.

    Node 0 is the root. `value` is -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        occupied = bytearray(b"\1" * _FAN_OUT)
        bases = {}
        parents = {}
        node_values = {}
        stack = [(0, 0, sorted(values))]
        search_start_by_degree = {}
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                node_values[node], keys = values[keys[0]], keys[1:]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key, index=depth: key[index])
            }
            if not branches:
                continue
            # Skip slots already rejected for a node of the same degree, as this one is unlikely to fit there.
            bases[node] = _allocate_slots(
                occupied, list(branches), search_start_by_degree.get(len(branches), 0)
            )
            search_start_by_degree[len(branches)] = bases[node] + min(branches)
            for byte, group in branches.items():
                parents[bases[node] + byte] = node
                stack.append((bases[node] + byte, depth + 1, group))
        size = max(bases.values(), default=0) + _FAN_OUT
        return cls(
            _to_dense_array(bases, size, 0),
            _to_dense_array(parents, size, -1),
            _to_dense_array(node_values, size, -1),
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of all keys found in `data`, shortest first.

        A match starting at `i` cannot extend past `limits[i]`.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            valid_indices = np.flatnonzero(self.check[children] == nodes)
            starts = starts[valid_indices]
            nodes = children[valid_indices]
            depth = depth + 1
            values = self.value[nodes]
            match_indices = np.flatnonzero(values >= 0)
            yield starts[match_indices], values[match_indices]
            in_bounds = starts + depth < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]


def _allocate_slots(occupied: bytearray, labels: list[int], start: int) -> int:
    """Allocate free slots for the sorted `labels`, searching from `start`, and return their base offset."""
    slot = start - 1
    while True:
        slot = occupied.find(0, slot + 1)
        if slot < 0:
            slot = len(occupied)
        occupied.extend(bytes(max(slot + _FAN_OUT - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
