"""A double-array trie over bytes (Aoe, 1989)."""

from collections.abc import Iterator, Mapping
from itertools import count, groupby

import numpy as np

_ALPHABET_SIZE = 256
_EMPTY = -1


class DoubleArrayTrie:
    """A trie where byte ``b`` moves state ``s`` to ``t = base[s] + b`` if ``check[t] == s``.

    State 0 is the root. ``value`` holds the value of the key that ends in a state, or -1.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        self.base = [0]
        self.check = [_EMPTY]
        self.value = [_EMPTY]
        occupied = bytearray(b"\1")
        stack = [(0, 0, sorted(entries))]
        first_free = _ALPHABET_SIZE
        self._reserve(occupied, 3 * _ALPHABET_SIZE)
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                self.value[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            first_free = occupied.index(0, first_free)
            base = self.base[state] = self._free_base(
                occupied, first_free, list(children)
            )
            for byte, group in children.items():
                occupied[base + byte], self.check[base + byte] = 1, state
                stack.append((base + byte, depth + 1, group))
        self.base, self.check, self.value = np.array(
            [self.base, self.check, self.value], np.int32
        )

    def occurrences(
        self, text: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and values of all keys found in a byte array, one length at a time.

        The traversal is vectorised over all start positions. A match that starts at ``i`` cannot
        extend past ``limits[i]``.
        """
        starts = np.arange(len(text), dtype=np.int32)
        states = np.zeros(len(text), np.int32)
        for length in count(1):
            next_states = self.base[states] + text.take(
                starts + length - 1, mode="clip"
            )
            is_valid = (self.check[next_states] == states) & (
                starts + length <= limits[starts]
            )
            starts = starts[is_valid]
            states = next_states[is_valid]
            if not len(starts):
                return
            is_key = self.value[states] != _EMPTY
            yield starts[is_key], starts[is_key] + length, self.value[states[is_key]]

    def _free_base(
        self, occupied: bytearray, first_free: int, labels: list[int]
    ) -> int:
        """Find the lowest base at which the slots for all the sorted ``labels`` are free."""
        slot = first_free
        while True:
            self._reserve(occupied, slot + 2 * _ALPHABET_SIZE)
            base = slot - labels[0]
            if not any(occupied[base + label] for label in labels):
                return base
            slot = occupied.index(0, slot + 1)

    def _reserve(self, occupied: bytearray, size: int) -> None:
        if (missing := size - len(occupied)) > 0:
            occupied.extend(bytes(missing))
            self.base.extend([0] * missing)
            self.check.extend([_EMPTY] * missing)
            self.value.extend([_EMPTY] * missing)
