"""Set-similarity self-join within one tile, using dual traversal of a signature tree.

Each leaf is a set. Every node stores the bitwise OR of its leaves' token bitmaps and the range of
their sizes. A node pair is expanded only if its overlap upper bound could meet the Jaccard
threshold and its sets are not already in one connected component. The remaining candidate leaf
pairs are verified exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 4
MAX_BITS = 2**14
_PAIR_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. The children of node ``i`` start at index ``i * FAN_OUT``."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    # Per-set maxima in each subtree: tokens shared with other sets, and those lost to bit collisions.
    max_shared: np.ndarray
    max_hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self), FAN_OUT)
        upper_bounds = (self.max_size, self.max_shared, self.max_hidden)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.min_size, starts),
            *(np.maximum.reduceat(values, starts) for values in upper_bounds),
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, threshold: Fraction) -> np.ndarray:
        max_overlap = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap += np.minimum(self.max_hidden[a], self.max_hidden[b])
        for bound in (self.max_size, self.max_shared):
            max_overlap = np.minimum(max_overlap, np.minimum(bound[a], bound[b]))
        return _is_similar(max_overlap, self.min_size[a] + self.min_size[b], threshold)


class SignatureTree:
    """A tree index over sets, each an array of distinct tokens with a component label.

    Sets with the same label are known to be connected. ``checked`` counts the exact comparisons.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, max_bits: int = MAX_BITS
    ):
        sizes = np.array([len(tokens) for tokens in sets])
        _, component_ids, component_sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        # Sort so that adjacent sets are connected or similar in size, keeping node bounds tight.
        self._order = np.lexsort(
            (sizes, np.where(component_sizes[component_ids] > 1, component_ids, -1))
        )
        self._sets = [sets[i] for i in self._order]
        self._labels = labels[self._order]
        self._levels = [_build_leaves(self._sets, sizes[self._order], max_bits)]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())
        self.checked = 0

    def connect(self, threshold: Fraction) -> np.ndarray:
        """Return the lowest label in each set's connected component.

        Two sets are linked if their Jaccard similarity is at least ``threshold``.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, a, b = stack.pop()
            is_disconnected = self._apart(height, a, b)
            a, b = a[is_disconnected], b[is_disconnected]
            is_candidate = self._levels[height].may_link(a, b, threshold)
            a, b = a[is_candidate], b[is_candidate]
            if height == 0:
                self._check(a, b, threshold)
                continue
            a, b = _child_pairs(a, b, len(self._levels[height - 1]))
            for start in range(0, len(a), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((height - 1, a[batch], b[batch]))
        return self._labels[np.argsort(self._order)]

    def _apart(self, height: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        starts = np.arange(0, len(self._labels), FAN_OUT**height)
        min_labels = np.minimum.reduceat(self._labels, starts)
        max_labels = np.maximum.reduceat(self._labels, starts)
        return np.minimum(min_labels[a], min_labels[b]) != np.maximum(
            max_labels[a], max_labels[b]
        )

    def _check(self, a: np.ndarray, b: np.ndarray, threshold: Fraction) -> None:
        labels = self._labels
        for i, j in zip(a.tolist(), b.tolist()):
            if labels[i] == labels[j]:
                continue
            self.checked += 1
            x, y = self._sets[i], self._sets[j]
            overlap = len(np.intersect1d(x, y, assume_unique=True))
            if _is_similar(overlap, len(x) + len(y), threshold):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label


def _is_similar(overlap, total_size, threshold: Fraction):
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _build_leaves(
    sets: Sequence[np.ndarray], sizes: np.ndarray, max_bits: int
) -> _Level:
    """Build the leaf level. Tokens unique to one set get no bit, as they add to no overlap."""
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    num_bits = min(int(is_shared.sum()) // 64 * 64 + 64, max_bits)
    shared_mask = is_shared[token_ids]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[shared_mask]
    bits = np.zeros((len(sets), num_bits), bool)
    bits[set_indices, (np.cumsum(is_shared) % num_bits)[token_ids[shared_mask]]] = True
    shared_counts = np.bincount(set_indices, minlength=len(sets))
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    return _Level(
        bitmaps, sizes, sizes, shared_counts, shared_counts - bits.sum(axis=1)
    )


def _child_pairs(
    a: np.ndarray, b: np.ndarray, num_child_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    a = (a[:, None] * FAN_OUT + left).ravel()
    b = (b[:, None] * FAN_OUT + right).ravel()
    is_valid = (a <= b) & (b < num_child_nodes)
    return a[is_valid], b[is_valid]
