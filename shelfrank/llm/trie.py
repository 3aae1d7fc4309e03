"""A double-array trie over byte strings (Aoe, 1989), with vectorized matching at every offset."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """Trie where byte ``b`` leads to ``child = base[node] + b`` if ``check[child] == node``."""

    def __init__(self, entries: Mapping[bytes, int]):
        occupied = bytearray(b"\1" + bytes(512))
        bases, parents, values = {}, {}, {}
        queue = deque([(0, 0, sorted(entries))])
        search_start = 0
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # A single child takes the first free slot. Sibling groups search from the last group's.
            min_byte = min(children)
            slot = occupied.find(
                0, max(min_byte, search_start if len(children) > 1 else 0)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            if len(children) > 1:
                search_start = slot
            bases[node] = slot - min_byte
            occupied.extend(bytes(max(0, slot + 513 - len(occupied))))
            for byte, group in children.items():
                child = bases[node] + byte
                occupied[child], parents[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense_array(sparse: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied), fill_value, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        self.base = to_dense_array(bases, 0)
        self.check = to_dense_array(parents, -1)
        self.value = to_dense_array(values, -1)

    def matches(self, data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and values of matching keys, for each key length 1, 2, ...

        The last byte of ``data`` must be a sentinel that does not occur in any key.
        """
        results = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(starts):
            children = self.base.take(nodes) + data[len(results) :].take(starts)
            active = np.flatnonzero(self.check.take(children) == nodes)
            starts = starts.take(active)
            nodes = children.take(active)
            values = self.value.take(nodes)
            terminal = np.flatnonzero(values >= 0)
            results.append((starts.take(terminal), values.take(terminal)))
        return results
