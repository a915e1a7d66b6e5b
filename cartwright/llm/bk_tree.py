"""BK-tree for similarity search by Hamming distance (Burkhard and Keller, 1973)."""

from collections.abc import Iterator, Sequence

_UINT64_MASK = 2**64 - 1


def hamming_distance(left: int, right: int) -> int:
    """Count the bits that differ between two signed or unsigned 64-bit values."""
    return ((left ^ right) & _UINT64_MASK).bit_count()


class BKTree:
    """A BK-tree rooted at node 0, with each node's children keyed by their distance to it.

    ``values`` and ``children`` are plain lists, so a tree can be stored in a DataFrame row.
    """

    def __init__(
        self, values: Sequence[int], children: Sequence[dict[int, int]]
    ) -> None:
        self.values = values
        self.children = children

    @classmethod
    def of(cls, values: Sequence[int]) -> "BKTree":
        """Build a tree by inserting the values in order."""
        children: list[dict[int, int]] = [{} for _ in values]
        for new_node, value in enumerate(values):
            node = 0
            while node != new_node:
                node = children[node].setdefault(
                    hamming_distance(value, values[node]), new_node
                )
        return cls(values, children)

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the indices of nodes within Hamming distance ``radius`` of the query.

        By the triangle inequality, a subtree can be pruned if its edge distance differs from the
        query's distance to the parent by more than ``radius``.
        """
        stack = [0] if self.values else []
        while stack:
            node = stack.pop()
            distance = hamming_distance(query, self.values[node])
            if distance <= radius:
                yield node
            for edge_distance, child in self.children[node].items():
                if -radius <= edge_distance - distance <= radius:
                    stack.append(child)
