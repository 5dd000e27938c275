"""Size-limited stratified sampling of labelled rows for classifier training.

Rows are selected by their hashed `key`, so samples are deterministic across partitionings and
retries. Every label gets an equal share of the row and byte budgets, so rare labels are learned too.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    create_map,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    transform,
    xxhash64,
)

from formlearn.llm.columns import with_non_inlined_columns, words
from formlearn.runtime import collect_bounded, materialize, create_local_df

_SHINGLE_WORDS = 5
_SKETCH_SIZE = 16


def count_labels(df: DataFrame, max_labels: int) -> dict:
    """Return the row count for each `label`, sorted by label."""
    return dict(
        sorted(collect_bounded(df.groupBy("label").count(), max_labels, "labels"))
    )


def stratified_sample(df: DataFrame, label_counts: Mapping, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows in a single scan. `label_counts` must not be empty."""
    count_by_label = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )
    return df.filter(
        pmod("key", count_by_label[col("label")])
        < max(1, max_rows // len(label_counts))
    )


def trim_sample(
    sample: DataFrame, n_labels: int, max_rows: int, max_bytes: int
) -> DataFrame:
    """Deduplicate the sample and enforce the row and byte budgets without truncating any `text`."""
    distinct_sample = materialize(sample.distinct())
    budget_by_label: dict = {}
    selected_keys = []
    for key, label, text_bytes in sorted(
        distinct_sample.select("key", "label", octet_length("text")).collect()
    ):
        rows_left, bytes_left = budget_by_label.get(
            label, (max(1, max_rows // n_labels), max_bytes // n_labels)
        )
        if rows_left > 0 and text_bytes <= bytes_left:
            budget_by_label[label] = (rows_left - 1, bytes_left - text_bytes)
            selected_keys.append((key,))
    keys_df = create_local_df(sample.sparkSession, selected_keys, "key long")
    return distinct_sample.join(broadcast(keys_df), "key", "left_semi")


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop texts from a trimmed sample that are near duplicates of lower-key, same-label texts."""
    tokenized = with_non_inlined_columns(sample, words=words(col("text")))
    shingles = tokenized.select(
        "key", "label", explode(_sketch(col("words"))).alias("phrase")
    )
    is_duplicate = col("key") > F.min("key").over(Window.partitionBy("label", "phrase"))
    flagged_shingles = shingles.withColumn("is_echo", is_duplicate.cast("int"))
    duplicate_fractions = flagged_shingles.groupBy("key").agg(
        avg("is_echo").alias("share")
    )
    duplicate_keys = materialize(
        duplicate_fractions.filter("share > 0.5").select("key")
    )
    return sample.join(broadcast(duplicate_keys), "key", "left_anti")


def _sketch(word_array: Column) -> Column:
    """Return a bottom-k MinHash sketch of a text's shingles; near duplicates share most hashes."""
    hashes = transform(
        word_array,
        lambda _, index: xxhash64(F.slice(word_array, index + 1, _SHINGLE_WORDS)),
    )
    return F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_SIZE)
