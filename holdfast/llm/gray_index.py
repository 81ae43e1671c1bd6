"""A hierarchical index for Hamming-distance search over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4
_VISITS_PER_BATCH = 1 << 14


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's rank in Gray code order, where consecutive codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ fingerprints >> np.uint64(shift)
    return fingerprints


class GrayIndex:
    """A tree over distinct fingerprints, sorted in Gray code order to cluster those that share many bits.

    Each node stores a mask and a pattern for the bits common to its subtree, excluding bits already covered by an
    ancestor. The masks on a root-to-leaf path therefore cover each bit exactly once, so the mismatches along the
    path sum to the Hamming distance and a search can prune a subtree as soon as they exceed the threshold.
    """

    def __init__(self, fingerprints: np.ndarray):
        distinct = np.unique(fingerprints)
        self.fingerprints = all_set = any_set = distinct[
            np.argsort(gray_rank(distinct))
        ]
        self._patterns = [all_set]
        self._masks = [~np.zeros_like(all_set)]
        while len(all_set) > 1:
            starts = np.arange(0, len(all_set), FANOUT)
            all_set = np.bitwise_and.reduceat(all_set, starts)
            any_set = np.bitwise_or.reduceat(any_set, starts)
            shared_mask = ~(all_set ^ any_set)
            self._masks[-1] &= ~np.repeat(shared_mask, FANOUT)[: len(self._masks[-1])]
            self._patterns.append(all_set)
            self._masks.append(shared_mask)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the unique index pairs of ``fingerprints`` within ``max_distance`` bits, in bounded-size batches."""
        probes = np.arange(1, len(self.fingerprints))
        stack = [
            (
                len(self._masks) - 1,
                probes,
                np.zeros_like(probes),
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            level, probes, nodes, distances = stack.pop()
            if len(probes) > _VISITS_PER_BATCH:
                halves = zip(
                    *(np.array_split(array, 2) for array in (probes, nodes, distances))
                )
                stack.extend((level, *half) for half in halves)
            elif level == 0:
                yield nodes, probes
            elif len(probes):
                stack.append(
                    (
                        level - 1,
                        *self._descend(
                            level - 1, probes, nodes, distances, max_distance
                        ),
                    )
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the smallest index in its connected component.

        Two fingerprints share an edge if they differ by at most ``max_distance`` bits.
        """
        roots = np.arange(len(self.fingerprints))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        return roots

    def _descend(
        self,
        level: int,
        probes: np.ndarray,
        parents: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ):
        """Expand to the children at ``level`` that are within ``max_distance`` and cover an index before the probe."""
        children = parents[:, None] * FANOUT + np.arange(FANOUT)
        diff_bits = self.fingerprints[probes, None] ^ self._patterns[level].take(
            children, mode="clip"
        )
        distances = distances[:, None] + np.bitwise_count(
            diff_bits & self._masks[level].take(children, mode="clip")
        )
        selected = np.flatnonzero(
            (distances <= max_distance) & (children * FANOUT**level < probes[:, None])
        )
        return (
            probes[selected // FANOUT],
            children.take(selected),
            distances.take(selected),
        )
