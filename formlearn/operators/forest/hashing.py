"""Deterministic sampling for random forests, based on hashes of the seed, tree, row and node.

Any task can recompute any sample, so no random state is stored or shuffled, and neither task
retries nor partitioning affect the forest.
"""

import math

import numpy as np

_ROWS, _FEATURES = 0, 1

# The cumulative Poisson(1) distribution, scaled to the range of a 64-bit hash.
_POISSON_PMF = [1 / math.e / math.factorial(n) for n in range(16)]
_POISSON_THRESHOLDS = (np.cumsum(_POISSON_PMF) * 2.0**64).astype(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _tree_keys(seed: int, stream_id: int, tree_ids: np.ndarray) -> np.ndarray:
    return splitmix64(
        splitmix64(np.array([2 * seed + stream_id])) + tree_ids.astype(np.uint64)
    )


def bootstrap_weights(
    seed: int, tree_ids: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return Poisson(1) bootstrap counts per tree and row, computed independently of other rows."""
    hashes = splitmix64(
        _tree_keys(seed, _ROWS, tree_ids)[:, None] ^ splitmix64(row_ids)
    )
    return np.searchsorted(_POISSON_THRESHOLDS, hashes)


def sample_candidate_features(
    seed: int, tree_ids: np.ndarray, node_ids: np.ndarray, width: int
) -> np.ndarray:
    """Sample floor(sqrt(width)) features per node without replacement, using Floyd's algorithm."""
    state = _tree_keys(seed, _FEATURES, tree_ids) ^ splitmix64(node_ids)
    sampled = np.empty((math.isqrt(width), len(state)), np.int64)
    for i, upper_bound in enumerate(range(width - len(sampled), width)):
        state = splitmix64(state)
        candidates = (state % np.uint64(upper_bound + 1)).astype(np.int64)
        sampled[i] = np.where(
            (sampled[:i] == candidates).any(axis=0), upper_bound, candidates
        )
    return np.ascontiguousarray(sampled.T)


def child_numbers(node_ids: np.ndarray) -> np.ndarray:
    """Return each node's left and right child IDs: 2n and 2n+1.

    These would overflow beyond depth 62, so deeper nodes use negative hashes instead.
    """
    parents, offsets = node_ids[:, None], np.arange(2)
    hashed = splitmix64(splitmix64(parents) + offsets.astype(np.uint64)) | np.uint64(
        2**63
    )
    return np.where(
        (parents > 0) & (parents < 2**62), 2 * parents + offsets, hashed.view(np.int64)
    )
