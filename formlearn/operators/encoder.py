"""Fit a recipe on training responses and use it to encode responses as feature vectors."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    transform,
)

from formlearn.codebook import Codebook
from formlearn.functions.answers import scale_rating
from formlearn.functions.literals import int_array, sql_in, string_array
from formlearn.operators.cleaning import require_columns, with_optional_columns
from formlearn.operators.ranking import medians_from_counts
from formlearn.operators.recipes import Recipe
from formlearn.operators.text_vectors import with_term_vector
from formlearn.operators.vocabulary import MIN_DOC_FREQ, top_terms, idf, term_counts
from formlearn.runtime import materialize, create_local_df
from formlearn.sources import files

_STATE_SCHEMA = (
    "feature_index int, feature string, question string, item string, feature_kind string, "
    "n_train_rows bigint, term_rank int, median_rating double, idf double"
)

# Dummy question with a constant answer, so `compute_feature_counts` also yields the row count.
_ALL_FORMS_KEY = "_every_form"


class Feature(NamedTuple):
    """Metadata for one vector element: a rating, or an option or term (`item`) of a question."""

    question: str
    item: str | None
    feature_kind: str
    n_train_rows: int = 0
    term_rank: int | None = None
    median_rating: float | None = None
    idf: float | None = None

    @property
    def name(self) -> str:
        return self.question if self.item is None else f"{self.question}:{self.item}"


@dataclass(frozen=True)
class Encoder:
    """The fitted state of a recipe. Its size depends on the recipe, not on the data volume."""

    recipe: Recipe
    features: tuple[Feature, ...]
    missing_tokens: tuple[str, ...]

    @classmethod
    def fit(cls, parsed: DataFrame, recipe: Recipe, codebook: Codebook) -> "Encoder":
        """Fit medians, observed options, vocabularies and IDF in one scan of parsed answers."""
        return cls.from_tally(compute_feature_counts(parsed, recipe), recipe, codebook)

    @classmethod
    def from_tally(
        cls, counts: DataFrame, recipe: Recipe, codebook: Codebook
    ) -> "Encoder":
        """Fit an encoder from training counts produced by `compute_feature_counts`."""
        options = codebook.basic_options if recipe.basic_options_only else None
        features = [
            Feature(**row.asDict())
            for row in _fit_features(counts, recipe, options).collect()
        ]
        unseen_ratings = set(recipe.ratings) - {
            feature.question for feature in features
        }
        features += [Feature(question, None, "rating") for question in unseen_ratings]
        features.sort(
            key=lambda feature: (recipe.questions.index(feature.question), feature.item)
        )
        return cls(recipe, tuple(features), tuple(codebook.missing_tokens))

    @property
    def width(self) -> int:
        return len(self.features)

    def features_of(self, question: str) -> list[Feature]:
        return [feature for feature in self.features if feature.question == question]

    def items(self, question: str) -> list[str]:
        """Return a question's options or terms in feature order."""
        return [feature.item for feature in self.features_of(question)]

    def positions(
        self, questions: Collection[str], options: Collection[str] | None = None
    ) -> tuple[int, ...]:
        """Return feature indexes for `questions`, limiting option flags to `options` if given."""
        return tuple(
            index
            for index, feature in enumerate(self.features)
            if feature.question in questions
            and (
                options is None
                or feature.feature_kind != "option"
                or feature.item in options
            )
        )

    def name_of(self, index_col: Column | str) -> Column:
        """The name of the feature at a zero-based position, such as 'use_text:code'."""
        return get(string_array(feature.name for feature in self.features), index_col)

    def with_text_settings(self, max_terms: int, tfidf: bool) -> "Encoder":
        """Return a copy with a smaller vocabulary or different weighting, without refitting."""
        if max_terms > self.recipe.max_terms:
            raise ValueError(
                f"Only {self.recipe.max_terms} terms per question were fitted."
            )
        selected = tuple(
            f for f in self.features if f.term_rank is None or f.term_rank <= max_terms
        )
        recipe = replace(self.recipe, max_terms=max_terms, tfidf=tfidf)
        return replace(self, recipe=recipe, features=selected)

    def encode(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and `features` for every raw response, imputing missing answers."""
        recipe = self.recipe
        require_columns(responses, [*recipe.ratings, *recipe.multiselects])
        options = sorted(
            {item for name in recipe.multiselects for item in self.items(name)}
        )
        answers = recipe.parse(
            Codebook(self.missing_tokens, stop_words=(), options=options)
        )
        return self.vectorize(
            with_optional_columns(responses, recipe.texts).withColumns(answers),
            keep_cols,
        )

    def vectorize(self, parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Like `encode`, but for responses that are already parsed."""
        recipe = self.recipe
        for question in recipe.texts:
            idfs = (
                [feature.idf for feature in self.features_of(question)]
                if recipe.tfidf
                else None
            )
            parsed = with_term_vector(parsed, question, self.items(question), idfs)
        ratings = array(*map(self._rating, recipe.ratings)).cast("array<double>")
        features = concat(
            ratings, *map(self._flags, recipe.multiselects), *recipe.texts
        )
        return parsed.select(*keep_cols, features.alias("features"))

    def _rating(self, question: str) -> Column:
        (feature,) = self.features_of(question)
        imputed = coalesce(col(question).cast("double"), lit(feature.median_rating))
        return scale_rating(imputed) if self.recipe.scale_ratings else imputed

    def _flags(self, question: str) -> Column:
        options = string_array(self.items(question))
        flags = transform(options, lambda option: array_contains(question, option))
        return flags.cast("array<double>")

    def long_form(self, vectors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return a `(feature_index, feature, feature_value)` row per rating or non-zero feature."""
        exploded = posexplode_outer("features").alias("feature_index", "feature_value")
        is_rating = col("feature_index") < len(self.recipe.ratings)
        return (
            vectors.select(*keep_cols, exploded)
            .filter(is_rating | (col("feature_value") != 0))
            .withColumn("feature", self.name_of("feature_index"))
        )

    def term_form(self, vectors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Explode text-only vectors to one row per non-zero term, with `term_count` or `weight`."""
        value = col("feature_value")
        count = value.cast("int").alias("term_count")
        value = value.alias("weight") if self.recipe.tfidf else count
        term_cols = [column.alias(name) for name, column in self.term_columns().items()]
        return self.long_form(vectors, keep_cols).select(*keep_cols, *term_cols, value)

    def term_columns(self) -> dict[str, Column]:
        """Build expressions that look up `question`, `term` and `term_index` by `feature_index`."""
        questions = [feature.question for feature in self.features]
        lookups = {
            "question": string_array(questions),
            "term": string_array(feature.item or "" for feature in self.features),
            "term_index": int_array(
                i - questions.index(name) for i, name in enumerate(questions)
            ),
        }
        return {name: get(values, "feature_index") for name, values in lookups.items()}

    def state(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state as a DataFrame with one row per feature."""
        rows = [(index, f.name, *f) for index, f in enumerate(self.features)]
        return create_local_df(spark, rows, _STATE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as Parquet and the settings as JSON, so any scorer can read them."""
        self.state(spark).coalesce(1).write.parquet(f"{path}/state")
        settings = {
            "recipe": asdict(self.recipe),
            "missing_tokens": self.missing_tokens,
        }
        files.write_text(spark, f"{path}/settings.json", json.dumps(settings, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        settings = json.loads(files.read_text(spark, f"{path}/settings.json"))
        recipe_kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings["recipe"].items()
        }
        rows = sorted(
            read_encoder_state(spark, path)
            .select("feature_index", *Feature._fields)
            .collect()
        )
        features = tuple(Feature(*row[1:]) for row in rows)
        return cls(Recipe(**recipe_kwargs), features, tuple(settings["missing_tokens"]))


def read_encoder_state(spark: SparkSession, path: str) -> DataFrame:
    """Read the state table of a saved encoder."""
    return spark.read.schema(_STATE_SCHEMA).parquet(f"{path}/state")


def compute_feature_counts(
    parsed: DataFrame, recipe: Recipe, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `term_counts` needed for fitting, treating ratings and options as terms.

    Counts are additive across responses, so overlapping training sets can share one scan.
    """
    rating_terms = {name: array(col(name).cast("string")) for name in recipe.ratings}
    tokenized = parsed.withColumns({**rating_terms, _ALL_FORMS_KEY: string_array([""])})
    return term_counts(tokenized, [*recipe.questions, _ALL_FORMS_KEY], by)


def _fit_features(
    counts: DataFrame, recipe: Recipe, options: Sequence[str] | None
) -> DataFrame:
    """Return one row per fitted feature, with columns matching the fields of `Feature`."""
    is_rare_term = f"n_rows < {MIN_DOC_FREQ} AND {sql_in('question', recipe.texts)}"
    filtered_counts = materialize(counts.filter(f"NOT ({is_rare_term})"))

    def get_counts(questions: Sequence[str]) -> DataFrame:
        return filtered_counts.filter(sql_in("question", questions))

    ratings = medians_from_counts(
        get_counts(recipe.ratings), ["question"], "term"
    ).selectExpr(
        "question",
        "'rating' AS feature_kind",
        "n_values AS n_train_rows",
        "median AS median_rating",
    )
    item_exprs = ["question", "term AS item", "n_rows AS n_train_rows"]
    option_counts = get_counts(recipe.multiselects).filter(
        "true" if options is None else sql_in("term", options)
    )
    flags = option_counts.selectExpr(*item_exprs, "'option' AS feature_kind")
    n_responses = get_counts([_ALL_FORMS_KEY]).select("n_rows").scalar()
    terms = (
        top_terms(get_counts(recipe.texts), recipe.max_terms)
        .withColumn("idf", idf(n_responses, col("n_rows")))
        .selectExpr(*item_exprs, "'term' AS feature_kind", "term_rank", "idf")
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [ratings, flags, terms],
    )
