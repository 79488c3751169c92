"""A double-array trie (Aoe, 1989) over bytes, with vectorized matching from every position in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie in which state ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    ``value`` is -1 for non-terminal states.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie first-fit: in descending fan-out order, give each node the lowest base that fits its children."""
        children = defaultdict(list)
        for prefix in sorted(
            {key[:end] for key in values for end in range(1, len(key) + 1)}
        ):
            children[prefix[:-1]].append(prefix[-1])
        # Bit i of ``occupied`` represents slot ``first_free + i``; all lower slots are occupied or reserved.
        slots = {b"": 0}
        bases = {}
        first_free = _ALPHABET_SIZE
        occupied = 0
        for prefix, labels in sorted(children.items(), key=lambda node: -len(node[1])):
            collisions = 0
            for label in labels:
                collisions |= occupied >> (label - labels[0])
            bases[prefix] = base = first_free + _lowest_zero_bit(collisions) - labels[0]
            for label in labels:
                slots[prefix + bytes([label])] = base + label
                occupied |= 1 << (base + label - first_free)
            shift = _lowest_zero_bit(occupied)
            first_free = first_free + shift
            occupied = occupied >> shift
        size = max(slots.values()) + _ALPHABET_SIZE
        trie = cls(
            np.zeros(size, np.int32),
            np.full(size, -1, np.int32),
            np.full(size, -1, np.int32),
        )
        trie.base[[slots[prefix] for prefix in bases]] = list(bases.values())
        trie.check[list(slots.values())[1:]] = [
            slots[prefix[:-1]] for prefix in slots if prefix
        ]
        trie.value[[slots[key] for key in values]] = list(values.values())
        return trie

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``. No match extends past ``limits[start]``."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            is_child = self.check[next_states] == states
            starts = starts[is_child]
            states = next_states[is_child]
            length = length + 1
            values = self.value[states]
            yield length, starts[values >= 0], values[values >= 0]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]


def _lowest_zero_bit(bits: int) -> int:
    return (bits ^ (bits + 1)).bit_length() - 1
