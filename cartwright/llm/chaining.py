"""Collinear chaining of seed matches between two texts, and alignment along the chains.

An *anchor* is the pair of positions of a shared seed in the *target* (the later text) and the
*source* (the earlier text). A *chain* is a sequence of anchors whose positions increase in both.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from operator import ne
from typing import NamedTuple

Anchor = tuple[int, int]

EDIT_PENALTY = 3
"""An extension past the outer anchors must gain more than this many words per edit."""

MAX_EDITS_WITHOUT_GAIN = 4


class Alignment(NamedTuple):
    """An aligned span ``[first, end)`` of target words and its edit count against the source."""

    first: int
    end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximums, with O(log n) updates and queries."""

    def __init__(self, size: int, least: tuple) -> None:
        self._least = least
        self._nodes = [least] * (size + 1)

    def offer(self, position: int, value: tuple) -> None:
        """Store the value at the position if it is greater than the current one."""
        nodes, index = self._nodes, position + 1
        while index < len(nodes) and nodes[index] < value:
            nodes[index] = value
            index += index & -index

    def below(self, position: int) -> tuple:
        """Return the maximum value over all positions strictly less than ``position``."""
        nodes, max_value = self._nodes, self._least
        while position:
            if nodes[position] > max_value:
                max_value = nodes[position]
            position &= position - 1
        return max_value


def compute_chain_scores(
    anchors: Sequence[Anchor], reward: int
) -> tuple[list[int], list[int]]:
    """Return the best chain score ending at each anchor, and its predecessor's index or -1.

    Anchors must be in strictly ascending target order. Each anchor adds ``reward``, and each gap
    is penalized by its combined length in both texts. The penalty decomposes into one term per
    anchor, so finding the best predecessor is a prefix-maximum query over source positions.
    """
    ranks = {
        source: rank
        for rank, source in enumerate(sorted({anchor[1] for anchor in anchors}))
    }
    tree = MaxFenwickTree(len(ranks), least=(0, -1))
    scores, predecessors = [], []
    for index, (target, source) in enumerate(anchors):
        prefix_max, best_index = tree.below(ranks[source])
        score_after_gap = prefix_max - target - source
        scores.append(reward + max(score_after_gap, 0))
        predecessors.append(best_index if score_after_gap > 0 else -1)
        tree.offer(ranks[source], (scores[-1] + target + source, index))
    return scores, predecessors


def find_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Yield disjoint chains of anchors, best first, split at gaps of over ``max_gap`` words."""
    scores, predecessors = compute_chain_scores(anchors, reward=2 * max_gap)
    is_used = [False] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        reversed_chain: list[Anchor] = []
        while index >= 0 and not is_used[index]:
            target, source = anchors[index]
            if (
                reversed_chain
                and max(reversed_chain[-1][0] - target, reversed_chain[-1][1] - source)
                > max_gap
            ):
                yield reversed_chain[::-1]
                reversed_chain = []
            reversed_chain.append((target, source))
            is_used[index], index = True, predecessors[index]
        if reversed_chain:
            yield reversed_chain[::-1]


def align_chain(
    target: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    max_edits: int,
    margin: int,
) -> Iterator[Alignment]:
    """Align the words between anchors, extending up to ``margin`` words past the outer anchors.

    The alignment is split wherever the gap between adjacent anchors needs over ``max_edits`` edits.
    """

    def extend_span(first: Anchor, last: Anchor, edits: int) -> Alignment:
        texts = (target, source)
        left_flanks = (
            text[max(pos - margin, 0) : pos][::-1] for text, pos in zip(texts, first)
        )
        right_flanks = (text[pos : pos + margin] for text, pos in zip(texts, last))
        (left_len, left_edits), (right_len, right_edits) = _extend_alignment(
            *left_flanks
        ), _extend_alignment(*right_flanks)
        return Alignment(
            first[0] - left_len, last[0] + right_len, edits + left_edits + right_edits
        )

    start, total_edits = chain[0], 0
    for left, right in pairwise(chain):
        edits = edit_distance(
            target[left[0] : right[0]], source[left[1] : right[1]], max_edits
        )
        if edits is None:
            yield extend_span(start, left, total_edits)
            start, total_edits = right, 0
        else:
            total_edits += edits
    yield extend_span(start, chain[-1], total_edits)


def edit_distance(seq: list[int], other: list[int], limit: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``limit``."""
    if seq == other:
        return 0
    # Up to two substitutions are optimal, since an insertion plus a deletion already costs two.
    if len(seq) == len(other) and (mismatches := sum(map(ne, seq, other))) <= min(
        2, limit
    ):
        return mismatches
    for edits, wavefront in enumerate(islice(_iter_wavefronts(seq, other), limit + 1)):
        if wavefront.get(len(other) - len(seq)) == len(seq):
            return edits
    return None


def _extend_alignment(seq: list[int], other: list[int]) -> tuple[int, int]:
    """Return the length in ``seq`` and the edit count of the best-scoring prefix alignment."""
    best_score = best_length = best_edits = 0
    for edits, wavefront in enumerate(_iter_wavefronts(seq, other)):
        for diagonal, length in wavefront.items():
            score = length + min(diagonal, 0) - EDIT_PENALTY * edits
            if score > best_score:
                best_score = score
                best_length = length
                best_edits = edits
        if edits - best_edits == MAX_EDITS_WITHOUT_GAIN:
            break
        if not edits and not _may_resume(seq, other, best_length):
            break
    return best_length, best_edits


def _may_resume(seq: list[int], other: list[int], first: int) -> bool:
    """Check for a shared n-gram long enough to offset an edit shortly after the first mismatch."""

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        window = words[first : first + EDIT_PENALTY * MAX_EDITS_WITHOUT_GAIN + 1]
        return zip(*(window[offset:] for offset in range(EDIT_PENALTY)))

    return not set(iter_ngrams(seq)).isdisjoint(iter_ngrams(other))


def _iter_wavefronts(seq: list[int], other: list[int]) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest offset in ``seq`` for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    seq_len = len(seq)
    other_len = len(other)
    while True:
        for diagonal, pos in wavefront.items():
            while (
                pos < seq_len
                and pos + diagonal < other_len
                and seq[pos] == other[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        for diagonal, pos in list(wavefront.items()):
            can_advance_other = pos + diagonal < other_len
            if pos < seq_len:
                if can_advance_other and wavefront[diagonal] <= pos:
                    wavefront[diagonal] = pos + 1
                if wavefront.get(diagonal - 1, -1) <= pos:
                    wavefront[diagonal - 1] = pos + 1
            if can_advance_other and wavefront.get(diagonal + 1, -1) < pos:
                wavefront[diagonal + 1] = pos
