"""Partition a block into bounding boxes so that queries can skip those beyond their bound.

A box bounds its rows only on the few features it was split on. A query's distance to the box is
a lower bound on its distance to every row inside. This prunes most boxes when a few features,
such as ratings and flags, dominate the distance.
"""

from collections.abc import Iterator

import numpy as np

_SAMPLE_ROWS = 64
# Scaling a sum of squares down by this factor covers rounding differences due to summation order.
_SHRINK_FACTOR = 1 - 1e-9


class BoundingBoxes:
    """Row groups of `vectors`, bisected until they have at most `size` rows or no useful split."""

    def __init__(self, vectors: np.ndarray, groups: list[np.ndarray], size: int):
        self.members = []
        self._ranges = []
        stack = [(rows, {}) for rows in groups[::-1]]
        while stack:
            rows, ranges = stack.pop()
            if len(rows) > size and (children := _split_box(vectors, rows)):
                stack += [
                    (child_rows, ranges | child_ranges)
                    for child_rows, child_ranges in children
                ]
            else:
                self.members.append(rows)
                self._ranges.append(ranges)

    def gaps(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per box, a lower bound on each query's squared distance to the box's rows."""
        features = set().union(*self._ranges)
        columns = {feature: queries[:, feature].astype(float) for feature in features}
        for ranges in self._ranges:
            total = np.zeros(len(queries))
            for feature, interval in ranges.items():
                total += (columns[feature] - columns[feature].clip(*interval)) ** 2
            yield total * _SHRINK_FACTOR

    def share_within(self, queries: np.ndarray, bounds: np.ndarray) -> float:
        """Return the fraction of pairs that cannot be pruned given the squared `bounds`."""
        scan_fractions = [
            np.mean(box_distances <= bounds) for box_distances in self.gaps(queries)
        ]
        return np.average(scan_fractions, weights=list(map(len, self.members)))


def _split_box(vectors: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, dict]]:
    """Split at the mean of the highest-variance feature and return each side's rows and range."""
    # Drop the minimum and maximum so that a single outlier cannot determine the split.
    sample = np.sort(vectors[rows[:: 1 + len(rows) // _SAMPLE_ROWS]].T.astype(float))[
        :, 1:-1
    ]
    if not sample.size:
        return []
    feature = sample.var(axis=1).argmax()
    values = vectors[rows, feature].astype(float)
    is_left = values <= sample[feature].mean()
    masks = [is_left, ~is_left]
    if min(map(np.count_nonzero, masks)) * _SAMPLE_ROWS < len(rows):
        return []
    return [
        (rows[mask], {feature: (values[mask].min(), values[mask].max())})
        for mask in masks
    ]
