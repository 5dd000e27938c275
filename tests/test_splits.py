import hashlib
import math
from collections import Counter

import pytest

from formlearn.operators import splits
from formlearn.operators.splits import FOREST_SPLIT_RATIOS, KNN_SPLIT_RATIOS, Shares
from formlearn.plans.splits import approx_respondent_split
from tests.support import run_duckdb_query, get_physical_plan, to_sorted_rows


def _students(spark, n_students: int):
    return spark.range(3 * n_students).selectExpr(
        "id AS row_id", "id div 3 - 5 AS student_id"
    )


def _collect_split_assignments(split_df) -> dict[int, str]:
    pairs = to_sorted_rows(split_df.select("student_id", "split").distinct())
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


@pytest.mark.parametrize("n", [0, 1, 7, 90, 30_000])
@pytest.mark.parametrize("shares", [KNN_SPLIT_RATIOS, Shares(1.0, 0.0)])
def test_split_by_student_assigns_exact_sizes_in_seeded_hash_order(spark, n, shares):
    ordered_ids = sorted(
        range(-5, n - 5), key=lambda id: hashlib.md5(f"9:{id}".encode()).hexdigest()
    )
    split_names = (
        ["train"] * int(n * shares.train) + ["val"] * int(n * shares.val) + ["test"] * n
    )
    split_df = splits.split_by_student(_students(spark, n), shares, seed=9)
    assert _collect_split_assignments(split_df) == dict(zip(ordered_ids, split_names))


def test_split_assignment_does_not_shuffle(spark):
    split_df = splits.split_by_student(_students(spark, 50), KNN_SPLIT_RATIOS)
    assert "Exchange" not in get_physical_plan(split_df)


def test_rejects_invalid_split_ratios():
    with pytest.raises(ValueError):
        Shares(0.9, 0.2)


def test_holdout_size_is_computed_in_double_precision(spark):
    split_df = splits.ordered_holdout(_students(spark, 30), ["row_id"])
    assert split_df.filter("split = 'train'").count() == 62


def test_hash_split_approximates_ratios_and_is_stable_as_data_grows(spark):
    before, after = (
        _collect_split_assignments(
            splits.split_by_hash(_students(spark, n), FOREST_SPLIT_RATIOS)
        )
        for n in (5000, 10_000)
    )
    assert before.items() <= after.items()
    for assignment in (before, after):
        n, sizes = len(assignment), Counter(assignment.values())
        for split, p in {"train": 0.8, "val": 0.1, "test": 0.1}.items():
            assert abs(sizes[split] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_hash_split_keeps_all_responses_with_non_null_student_id(spark, awkward):
    split_df = approx_respondent_split(spark, awkward)
    expected = run_duckdb_query(
        awkward, "SELECT row_id FROM responses WHERE student_id IS NOT NULL"
    )
    assert to_sorted_rows(split_df.select("row_id")) == to_sorted_rows(expected)
    assert set(_collect_split_assignments(split_df).values()) == {
        "train",
        "val",
        "test",
    }
