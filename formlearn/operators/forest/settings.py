"""Random forest hyperparameters and search grids."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

FOREST_PARAMETERS = (
    "n_estimators",
    "max_depth",
    "min_samples_split",
    "min_samples_leaf",
)
PARAMETER_FIELDS = ", ".join(f"{name} int" for name in FOREST_PARAMETERS)

N_BINS = 256
MAX_LABELS = 1000

_NO_DEPTH_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class TrainingDataConfig:
    """Options for preparing training data that is reused across fits.

    Each feature is discretized into at most `n_bins` bins; None allows a split between any two
    values. Exceeding `max_labels` is an error, because every node stores a count per label.
    `task_rows` is the maximum number of rows per task; it never affects the fitted trees.
    """

    n_bins: int | None = N_BINS
    max_labels: int = MAX_LABELS
    task_rows: int | None = None


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. `max_depth=None` is unlimited; minimums count distinct training rows."""

    n_estimators: int = 64
    max_depth: int | None = 12
    min_samples_split: int = 2
    min_samples_leaf: int = 2
    seed: int = 42

    def __post_init__(self):
        if min(self.n_estimators, self.depth_limit, self.min_samples_leaf) < 1:
            raise ValueError(
                "n_estimators, max_depth and min_samples_leaf must be at least 1."
            )
        if self.min_samples_split < 2:
            raise ValueError("min_samples_split must be at least 2.")

    @property
    def depth_limit(self) -> int:
        return _NO_DEPTH_LIMIT if self.max_depth is None else self.max_depth

    @property
    def parameters(self) -> tuple[int | None, ...]:
        return tuple(getattr(self, name) for name in FOREST_PARAMETERS)

    def covers(self, other: "ForestSettings") -> bool:
        """Return whether `other`'s forest can be derived by dropping or pruning this one's trees.

        A node's split depends only on the seed, its position, its rows and the minimum leaf size,
        so the truncated forest is identical to one fitted with `other`.
        """
        return (
            (self.seed, self.min_samples_leaf) == (other.seed, other.min_samples_leaf)
            and self.n_estimators >= other.n_estimators
            and self.depth_limit >= other.depth_limit
            and self.min_samples_split <= other.min_samples_split
        )


def covering_settings(cuts: Sequence[ForestSettings]) -> ForestSettings:
    """Return the minimal settings covering all `cuts`, which must share leaf size and seed."""
    return replace(
        max(cuts, key=lambda cut: cut.depth_limit),
        n_estimators=max(cut.n_estimators for cut in cuts),
        min_samples_split=min(cut.min_samples_split for cut in cuts),
    )


@dataclass(frozen=True)
class ForestGrid:
    """Hyperparameter search grid. The default has 1,280 combinations."""

    n_estimators: tuple[int, ...] = (8, 16, 32, 64, 100, 128, 200, 300)
    max_depth: tuple[int | None, ...] = (6, 8, 10, 12, 14, 16, 20, None)
    min_samples_split: tuple[int, ...] = (2, 5, 10, 20)
    min_samples_leaf: tuple[int, ...] = (1, 2, 4, 8, 12)
    seed: int = 42

    def __post_init__(self):
        for name, values in self.axes().items():
            if not values or len(set(values)) < len(values):
                raise ValueError(f"{name} needs at least one value, and none twice.")

    def axes(self) -> dict[str, tuple[int | None, ...]]:
        return {name: getattr(self, name) for name in FOREST_PARAMETERS}

    def points(self) -> list[ForestSettings]:
        """Return all combinations in grid order, with the last parameter varying fastest."""
        return [
            ForestSettings(*values, self.seed)
            for values in product(*self.axes().values())
        ]

    @property
    def size(self) -> int:
        return math.prod(map(len, self.axes().values()))

    def stride(self, parameter: str) -> int:
        """Return the index distance in `points` between consecutive values of `parameter`."""
        inner_params = FOREST_PARAMETERS[FOREST_PARAMETERS.index(parameter) + 1 :]
        return math.prod(len(getattr(self, name)) for name in inner_params)
