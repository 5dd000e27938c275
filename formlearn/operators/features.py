"""Feature tables for training: clean the responses, fit on train, encode every split."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, raise_error

from formlearn.codebook import Codebook
from formlearn.operators.cleaning import drop_incomplete, require_columns
from formlearn.operators.encoder import Encoder
from formlearn.operators.ranking import SortKeys
from formlearn.operators.recipes import BASIC, Recipe
from formlearn.operators.splits import ordered_holdout
from formlearn.runtime import materialize, scratch_path
from formlearn.schema import ANSWERS, TEXTS

ROW_COLUMNS = ("row_id", "split", "label")


@dataclass
class FeatureSet:
    """Parsed responses with their split assignments, and the encoder that vectorizes them."""

    parsed: DataFrame
    encoder: Encoder
    vectors: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """`(row_id, split, label, features)` for every response."""
        return self.vectors or self.encoder.vectorize(self.parsed, ROW_COLUMNS)

    def stored(self) -> "FeatureSet":
        """Return a copy with vectors materialized in shared scratch storage for repeated reads.

        The vectors are partitioned by split, so `part` benefits from partition pruning.
        """
        spark = self.parsed.sparkSession
        path = scratch_path(spark, "features")
        self.rows.write.partitionBy("split").parquet(path)
        vectors = spark.read.schema(self.rows.schema).parquet(path)
        return replace(self, vectors=vectors.select(*self.rows.columns))

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(col("split").isin(*splits))


def prepare_training_responses(
    responses: DataFrame, recipe: Recipe, codebook: Codebook, keep_cols: Sequence[str]
) -> DataFrame:
    """Clean the responses for training and return `keep_cols` with the recipe's parsed answers."""
    require_columns(responses, [*keep_cols, *recipe.questions])
    answers = recipe.parse(codebook)
    complete = drop_incomplete(responses, codebook.missing_tokens)
    parsed = complete.withColumns(answers).select(*keep_cols, *answers)
    if recipe.on_unparsable == "error":
        errors = {
            q: raise_error(f"{q} has an unparsable answer.") for q in recipe.ratings
        }
        return parsed.withColumns(
            {name: coalesce(name, error) for name, error in errors.items()}
        )
    if recipe.on_unparsable == "drop" and recipe.ratings:
        return parsed.dropna(subset=list(recipe.ratings))
    return parsed


def build_features(
    responses: DataFrame, recipe: Recipe, codebook: Codebook
) -> FeatureSet:
    """Build features from raw responses with a `split` column, skipping missing text columns.

    The encoder is fitted on the training split only, so features are consistent across splits.
    """
    require_columns(responses, [*recipe.ratings, *recipe.multiselects])
    recipe = recipe.only(responses.columns)
    parsed = materialize(
        prepare_training_responses(responses, recipe, codebook, ROW_COLUMNS)
    )
    return FeatureSet(
        parsed, Encoder.fit(parsed.filter("split = 'train'"), recipe, codebook)
    )


def build_holdout_features(
    responses: DataFrame,
    codebook: Codebook,
    sort_keys: SortKeys,
    id_col: str = "row_id",
) -> FeatureSet:
    """Build the baseline features: clean the responses, then split 70/30 in `sort_keys` order.

    `id_col` becomes `row_id`; pass "row_no" if the input has no ID column.
    """
    keep_cols = [name for name in responses.columns if name not in ANSWERS]
    parsed = materialize(
        prepare_training_responses(responses, BASIC, codebook, keep_cols)
    )
    split_df = ordered_holdout(parsed, sort_keys).withColumn("row_id", col(id_col))
    return FeatureSet(split_df, Encoder.fit(parsed, BASIC, codebook))


def build_text_features(
    responses: DataFrame,
    codebook: Codebook,
    keep_cols: Sequence[str],
    tfidf: bool = False,
) -> tuple[DataFrame, Encoder]:
    """Return text-only vectors and their encoder, fitted on all responses, even incomplete ones."""
    recipe = Recipe(tfidf=tfidf).only(TEXTS)
    parsed = responses.withColumns(recipe.parse(codebook))
    encoder = Encoder.fit(parsed, recipe, codebook)
    return encoder.vectorize(parsed, keep_cols), encoder
