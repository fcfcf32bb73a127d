"""The per-task step of a set-similarity join: a trie of sets, traversed by many probe sets at once.

All sets are arrays sorted ascending in the same global order. A probe's overlap with the path to a node is computed once
for all the sets below that node. The probe is pruned when that overlap, plus the smaller of its own remaining length and
that of the longest set below, cannot reach the threshold. Subtrees with no active probes are skipped.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Pruning bounds are rechecked after this many elements of an edge, so the match count of a chunk fits in a byte.
_STRIDE = 255


class PrefixTree:
    """A path-compressed trie. The sets are sorted lexicographically, so each node is a contiguous range of them."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._positions = sorted(
            range(len(sets)), key=lambda position: sets[position].tobytes()
        )
        self._paths = [sets[position] for position in self._positions]
        self._sizes = np.array([len(path) for path in self._paths])
        self._fork_depths = np.array(
            [
                _common_prefix_length(*neighbours)
                for neighbours in pairwise(self._paths)
            ],
            np.int64,
        )

    def join(self, probes: Sequence[np.ndarray], threshold_percent: int) -> np.ndarray:
        """Return a boolean matrix of stored sets by probes, true where Jaccard similarity reaches `threshold_percent`."""
        matches = np.zeros((len(self._paths), len(probes)), bool)
        if not matches.size:
            return matches
        index = _ProbeIndex(probes)

        def meets_threshold(
            overlaps: np.ndarray, active_probes: np.ndarray, size: int
        ) -> np.ndarray:
            return overlaps * (100 + threshold_percent) >= threshold_percent * (
                index.sizes[active_probes] + size
            )

        stack = [
            (
                0,
                len(self._paths),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack:
            start, stop, depth, active_probes, overlaps = stack.pop()
            path = self._paths[start]
            sizes = self._sizes[start:stop]
            fork_depths = self._fork_depths[start : stop - 1]
            edge_end = fork_depths.min(initial=len(path))
            min_size = sizes.min()
            max_size = sizes.max()
            while depth < edge_end and active_probes.size:
                remaining = np.minimum(
                    index.count_from(path[depth], active_probes), max_size - depth
                )
                can_match = meets_threshold(
                    overlaps + remaining, active_probes, min_size
                )
                chunk = path[depth : min(depth + _STRIDE, edge_end)]
                active_probes, depth = active_probes[can_match], depth + len(chunk)
                overlaps = overlaps[can_match] + index.count_among(chunk, active_probes)
            if len(sizes) == 1:
                matches[self._positions[start], active_probes] = meets_threshold(
                    overlaps, active_probes, min_size
                )
            elif active_probes.size:
                children = pairwise(
                    [
                        start,
                        *(np.flatnonzero(fork_depths == edge_end) + start + 1),
                        stop,
                    ]
                )
                stack += [
                    (*child, depth, active_probes, overlaps) for child in children
                ]
        return matches


class _ProbeIndex:
    """An inverted index from each element to a bitmap of the probes that contain it."""

    def __init__(self, probes: Sequence[np.ndarray]):
        self.sizes = np.array([len(probe) for probe in probes])
        self._elements, positions = np.unique(
            np.concatenate(probes), return_inverse=True
        )
        probe_ids = np.repeat(np.arange(len(probes)), self.sizes)
        self._holders = np.zeros((len(self._elements), len(probes) // 8 + 1), np.uint8)
        bits = (128 >> (probe_ids & 7)).astype(np.uint8)
        np.add.at(
            self._holders.ravel(),
            positions * self._holders.shape[1] + (probe_ids >> 3),
            bits,
        )
        self._by_owner, self._ends = probe_ids * len(
            self._elements
        ) + positions, np.cumsum(self.sizes)

    def count_from(self, element: int, probe_ids: np.ndarray) -> np.ndarray:
        """Count the elements greater than or equal to `element` in each of the given probes."""
        position = self._elements.searchsorted(element)
        return self._ends[probe_ids] - self._by_owner.searchsorted(
            probe_ids * len(self._elements) + position
        )

    def count_among(self, elements: np.ndarray, probe_ids: np.ndarray) -> np.ndarray:
        """Count how many of `elements` (at most 255) each of the given probes contains."""
        positions = self._elements.searchsorted(elements)
        matched_positions = positions[
            self._elements.take(positions, mode="clip") == elements
        ]
        return np.unpackbits(self._holders[matched_positions], axis=1).sum(
            axis=0, dtype=np.uint8
        )[probe_ids]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
