"""Splitting responses into train, validation and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    md5,
    substring,
    when,
)

from formlearn.operators.joins import salted_join
from formlearn.operators.ranking import SortKeys, keys_at_ranks, with_row_number

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Shares:
    """Fractions of students in the train and validation splits. The rest form the test split."""

    train: float = 0.8
    val: float = 0.1

    def __post_init__(self):
        if self.train < 0 or self.val < 0 or self.train + self.val > 1:
            raise ValueError("Shares must not be negative or add up to more than 1.")

    def cuts(self, n_students: int) -> tuple[int, int]:
        """Return the zero-based student offsets at which the validation and test splits start."""
        n_train = int(n_students * self.train)
        return n_train, n_train + int(n_students * self.val)


KNN_SPLIT_RATIOS = Shares(0.8, 0.05)
FOREST_SPLIT_RATIOS = Shares(0.8, 0.1)


def shuffle_key(seed: int) -> Column:
    """Build a seeded pseudorandom sort key for students: MD5 of `seed:id`, then the id itself."""
    student_id = col("student_id").cast("string")
    digest = md5(concat(lit(f"{seed}:"), student_id))
    unsigned_id = student_id.try_cast("bigint").bitwiseXOR(lit(-(2**63)))
    return concat(digest, coalesce(lpad(F.hex(unsigned_id), 16, "0"), student_id))


def students(responses: DataFrame) -> DataFrame:
    """Return the distinct non-null `student_id` values."""
    return responses.select("student_id").dropna().distinct()


def exact_splits(
    responses: DataFrame, split_ratios: Sequence[Shares], seed: int = DEFAULT_SEED
) -> list[Column]:
    """Build one split expression per entry of `split_ratios`. A null `student_id` yields null.

    Students are ordered by `shuffle_key` and divided into splits of exact size. Only the boundary
    keys are looked up, so assigning rows takes two comparisons and no join, regardless of how
    many rows a student has.
    """
    key = shuffle_key(seed)
    # Cache the keys, as the boundary search may take several passes. Lost blocks are recomputed.
    keys = students(responses).select(key.alias("key")).persist()
    bounds = keys_at_ranks(
        keys, lambda n: [rank for ratios in split_ratios for rank in ratios.cuts(n)]
    )
    keys.unpersist()

    def is_before(bound: str | None) -> Column:
        return col("student_id").isNotNull() if bound is None else key < bound

    return [
        when(is_before(val_start), "train")
        .when(is_before(test_start), "val")
        .when(is_before(None), "test")
        for val_start, test_start in zip(bounds[::2], bounds[1::2])
    ]


def split_by_student(
    responses: DataFrame, ratios: Shares, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split` with exact proportions of students, dropping rows with a null `student_id`."""
    (split,) = exact_splits(responses, [ratios], seed)
    return responses.filter(col("student_id").isNotNull()).withColumn("split", split)


def split_by_hash(
    responses: DataFrame, ratios: Shares, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split` based only on a seeded hash of `student_id`.

    Proportions are approximate, but assignments stay stable as the survey grows and no pass over
    the other rows is needed.
    """
    unit_hash = (
        conv(substring(shuffle_key(seed), 1, 12), 16, 10).cast("double") / 16**12
    )
    split = when(unit_hash < ratios.train, "train").when(
        unit_hash < ratios.train + ratios.val, "val"
    )
    valid_responses = responses.filter(col("student_id").isNotNull())
    return valid_responses.withColumn("split", split.otherwise("test"))


def ordered_holdout(
    df: DataFrame, sort_keys: SortKeys, train_ratio: float = 0.7
) -> DataFrame:
    """Add `row_no` and `split`, assigning leading rows to train and the rest to test in sort order."""
    numbered = with_row_number(df, sort_keys, "row_no")
    n_train = int(numbered.count() * train_ratio)
    split = when(col("row_no") <= n_train, "train").otherwise("test")
    return numbered.withColumn("split", split)


def with_folds(
    df: DataFrame, population: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `fold` to `df`, assigning the students of `population` round-robin in seeded order."""
    student_keys = students(population).withColumn("key", shuffle_key(seed))
    fold = ((col("place") - 1) % n_folds).cast("int")
    folds = with_row_number(student_keys, ["key"], "place").select(
        "student_id", fold.alias("fold")
    )
    return salted_join(df, folds, ["student_id"], spread_by="row_id", how="left")
