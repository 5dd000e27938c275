"""Feature recipes that define which answers are used as features and how they are encoded."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column

from formlearn.codebook import Codebook
from formlearn.operators.cleaning import build_answer_columns
from formlearn.operators.vocabulary import MAX_TERMS
from formlearn.schema import MULTISELECTS, RATINGS, TEXTS

FEATURE_GROUPS = {
    "ratings": RATINGS,
    "best_tasks": ("best_tasks",),
    "subopt_tasks": ("subopt_tasks",),
    "text": TEXTS,
}


def get_group_questions(groups: Collection[str]) -> list[str]:
    """Return the questions in the given feature groups. Unknown group names are ignored."""
    return [name for group in groups for name in FEATURE_GROUPS.get(group, ())]


@dataclass(frozen=True)
class Recipe:
    """Feature encoding config. The order is ratings, option flags, terms; any column names work.

    `on_unparsable` controls how training handles a rating that is present but not numeric: drop
    the row, impute the median, or raise an error. Scoring always imputes the median.

    Vectors are dense, so their size grows with `max_terms`, the vocabulary size per text column.
    For many thousands of terms, prefer `text_vectors.full_vocabulary_tfidf`.
    """

    ratings: tuple[str, ...] = RATINGS
    multiselects: tuple[str, ...] = MULTISELECTS
    texts: tuple[str, ...] = TEXTS
    scale_ratings: bool = False
    basic_options_only: bool = False
    max_terms: int = MAX_TERMS
    tfidf: bool = False
    on_unparsable: Literal["drop", "impute", "error"] = "drop"

    def __post_init__(self):
        if self.max_terms < 0:
            raise ValueError("max_terms must not be negative.")
        if self.on_unparsable not in ("drop", "impute", "error"):
            raise ValueError("on_unparsable must be 'drop', 'impute' or 'error'.")

    @property
    def questions(self) -> tuple[str, ...]:
        return (*self.ratings, *self.multiselects, *self.texts)

    def parse(self, codebook: Codebook) -> dict[str, Column]:
        """Return a column expression that parses the answer to each of the recipe's questions."""
        return build_answer_columns(
            codebook, self.ratings, self.multiselects, self.texts
        )

    def only(self, questions: Collection[str]) -> "Recipe":
        """Return a copy of this recipe restricted to the given questions."""
        return replace(
            self,
            ratings=tuple(name for name in self.ratings if name in questions),
            multiselects=tuple(name for name in self.multiselects if name in questions),
            texts=tuple(name for name in self.texts if name in questions),
        )


# Baseline: two raw ratings and the basic option list.
BASIC = Recipe(ratings=RATINGS[:2], texts=(), basic_options_only=True)

# For nearest neighbours: all raw ratings, all options and term counts.
COUNTS = Recipe()

# For random forests: two imputed and scaled ratings, the basic option list and TF-IDF.
TFIDF = Recipe(
    ratings=RATINGS[:2],
    scale_ratings=True,
    basic_options_only=True,
    tfidf=True,
    on_unparsable="impute",
)
