"""Answer-level skipping: delta-encode similar sets against a leader and reuse its overlaps.

Only the leaders of two bundles are fully intersected. A member's overlap with another set is its
leader's overlap, plus the member's added shingles in that set, minus its removed shingles in that
set. The cost of each additional near-duplicate therefore scales with its delta, not its size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gridload.llm.jaccard.sets import Similarity
from gridload.llm.ragged import lengths_to_bounds, parent_indices, sums

# Maximum number of shingles per block when multiplying dense delta matrices.
_BLOCK_SIZE = 4096


class Bundle(NamedTuple):
    """Sets identified by ``ids``, stored as symmetric differences from ``leader``.

    ``changes`` holds the concatenated deltas, and ``n_changes`` holds the length of each.
    """

    ids: np.ndarray
    n_changes: np.ndarray
    leader: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sets: Sequence[np.ndarray]) -> "Bundle":
        """Build a bundle from sorted sets, using the first as the leader."""
        changes = [
            np.setxor1d(sets[0], other, assume_unique=True) for other in sets[1:]
        ]
        n_changes = np.array([0, *map(len, changes)])
        return cls(ids, n_changes, sets[0], np.concatenate([sets[0][:0], *changes]))

    @classmethod
    def from_bytes(cls, content: bytes) -> "Bundle":
        """Deserialise a bundle written by ``to_bytes``."""
        values = np.frombuffer(content, np.int64)
        n_members, leader_size = values[:2]
        return cls(
            *np.split(values[2:], np.cumsum([n_members, n_members, leader_size]))
        )

    def to_bytes(self) -> bytes:
        """Serialise the bundle for storage in a binary column."""
        return np.concatenate(
            [[len(self.ids), len(self.leader)], *self], dtype=np.int64
        ).tobytes()

    def signs(self) -> np.ndarray:
        """Return 1 for each change that adds a shingle and -1 for each that removes one."""
        return np.where(contains(self.leader, self.changes), -1, 1)

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each member."""
        return len(self.leader) + sums(self.signs(), lengths_to_bounds(self.n_changes))

    def member(self, index: int) -> np.ndarray:
        """Reconstruct the shingle set of the member at ``index``."""
        start = self.n_changes[:index].sum()
        delta = self.changes[start : start + self.n_changes[index]]
        return np.setxor1d(self.leader, delta, assume_unique=True)

    def overlaps_with(self, shingles: np.ndarray) -> np.ndarray:
        """Compute each member's overlap with a sorted set from the leader's overlap."""
        deltas = self.signs() * contains(shingles, self.changes)
        return contains(shingles, self.leader).sum() + sums(
            deltas, lengths_to_bounds(self.n_changes)
        )


def contains(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a mask of the ``targets`` present in ``sorted_values``, which must be non-empty."""
    return (
        sorted_values.take(np.searchsorted(sorted_values, targets), mode="clip")
        == targets
    )


def pairwise_overlaps(left: Bundle, right: Bundle) -> np.ndarray:
    """Return the exact overlap matrix, with left members as rows and right members as columns."""
    leader_overlaps = right.overlaps_with(left.leader)
    deltas = left.overlaps_with(right.leader) - leader_overlaps[0]
    overlaps = leader_overlaps + deltas[:, None]
    # Left deltas were computed against the right leader, so correct for shingles both sides change.
    shared_changes = np.intersect1d(left.changes, right.changes)
    for start in range(0, len(shared_changes), _BLOCK_SIZE):
        block = shared_changes[start : start + _BLOCK_SIZE]
        overlaps += (_delta_matrix(left, block) @ _delta_matrix(right, block).T).astype(
            np.int64
        )
    return overlaps


def _delta_matrix(bundle: Bundle, shingles: np.ndarray) -> np.ndarray:
    mask = contains(shingles, bundle.changes)
    columns = np.searchsorted(shingles, bundle.changes[mask])
    matrix = np.zeros((len(bundle.ids), len(shingles)), np.float32)
    matrix[parent_indices(bundle.n_changes)[mask], columns] = bundle.signs()[mask]
    return matrix


class Links(NamedTuple):
    """Edges between sets. ``jaccard`` is NaN for edges that only record connectivity."""

    left_id: np.ndarray
    right_id: np.ndarray
    jaccard: np.ndarray

    @classmethod
    def between(cls, left: Bundle, right: Bundle, similarity: Similarity) -> "Links":
        """Find all links between two bundles, or within one if ``left is right``."""
        overlaps = pairwise_overlaps(left, right)
        left_sizes = left.sizes()
        right_sizes = right.sizes()
        is_linked = overlaps >= similarity.least_overlap(
            left_sizes[:, None], right_sizes
        )
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if left is right else is_linked
        )
        n_shared = overlaps[rows, columns]
        jaccard = n_shared / (left_sizes[rows] + right_sizes[columns] - n_shared)
        return cls(left.ids[rows], right.ids[columns], jaccard)

    def spanning(self) -> "Links":
        """Return a spanning forest linking each ``right_id`` to its component's smallest id."""
        nodes = np.union1d(self.left_id, self.right_id)
        left = np.searchsorted(nodes, self.left_id)
        right = np.searchsorted(nodes, self.right_id)
        roots = np.arange(len(nodes))
        while len(left):
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            roots_differ = roots[left] != roots[right]
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return Links(
            nodes[roots[non_roots]], nodes[non_roots], np.full(len(non_roots), np.nan)
        )
