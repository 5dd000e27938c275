"""Models that predict labels from raw survey responses.

Each implements `predict(responses, keep_cols)`, which returns exactly one prediction per response
regardless of missing answers and requires no label. Trained models are saved with their encoder.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    get,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from formlearn.codebook import Codebook
from formlearn.functions.answers import answer, is_missing, rating, terms
from formlearn.functions.literals import string_array
from formlearn.operators.cleaning import (
    labelled,
    require_columns,
    with_optional_columns,
)
from formlearn.operators.encoder import Encoder
from formlearn.operators.forest.explaining import explain
from formlearn.operators.forest.model import Forest
from formlearn.operators.forest.node_tables import (
    MAX_STORED_NAMES,
    import_forest,
    stored_names,
)
from formlearn.operators.forest.scoring import Scorer
from formlearn.operators.forest.settings import MAX_LABELS
from formlearn.operators.neighbours.index import NeighbourIndex
from formlearn.operators.neighbours.voting import majority_vote
from formlearn.operators.text_vectors import with_term_vector
from formlearn.runtime import collect_bounded
from formlearn.schema import ANSWERS, MULTISELECTS, RATINGS, TABLE_SCHEMAS, TEXTS
from formlearn.sources import files


class Model(Protocol):
    def predict(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols`, the `prediction` and a confidence measure for each response."""


@dataclass
class KnnModel:
    """k-NN majority vote over the encoded `train` rows. Set `recall` for approximate search."""

    encoder: Encoder
    train: DataFrame
    k: int
    recall: float | None = None

    @cached_property
    def _index(self) -> NeighbourIndex:
        return NeighbourIndex(self.train, self.k, self.encoder.width, self.recall)

    def predict(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        neighbours = self._index.search(self.encoder.encode(responses, keep_cols))
        return majority_vote(neighbours, self.k).select(
            *keep_cols, "prediction", "votes"
        )

    def save(self, path: str) -> None:
        self.train.select("row_id", "label", "features").write.parquet(f"{path}/train")
        metadata = {"kind": "knn", "k": self.k, "recall": self.recall}
        _save_encoder_and_metadata(
            self.train.sparkSession, path, self.encoder, metadata
        )


@dataclass
class ForestModel:
    """A random forest over the encoder's features."""

    encoder: Encoder
    forest: Forest

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer(self.forest, [self.forest.settings])

    def predict(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        scored = self._scorer.predict(self.encoder.encode(responses, keep_cols))
        return scored.select(*keep_cols, "prediction", "probability")

    def save(self, path: str) -> None:
        self.forest.save(f"{path}/forest")
        _save_encoder_and_metadata(
            self.forest.nodes.sparkSession, path, self.encoder, {"kind": "forest"}
        )


def _save_encoder_and_metadata(
    spark: SparkSession, path: str, encoder: Encoder, metadata: dict
) -> None:
    """Save the encoder, then write `model.json` last so a partially saved model can't be loaded."""
    encoder.save(spark, f"{path}/encoder")
    files.write_text(spark, f"{path}/model.json", json.dumps(metadata))


def load_model(spark: SparkSession, path: str) -> KnnModel | ForestModel:
    """Load a self-contained model written by `KnnModel.save` or `ForestModel.save`."""
    metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
    encoder = Encoder.load(spark, f"{path}/encoder")
    if metadata["kind"] == "forest":
        return ForestModel(encoder, Forest.load(spark, f"{path}/forest"))
    reader = spark.read.schema("row_id bigint, label string, features array<double>")
    return KnnModel(
        encoder, reader.parquet(f"{path}/train"), metadata["k"], metadata.get("recall")
    )


def open_model(spark: SparkSession, path: str, codebook: Codebook) -> Model:
    """Load a saved model, or a `NodeTableModel` if the path ends in ".parquet"."""
    if not path.endswith(".parquet"):
        return load_model(spark, path)
    return NodeTableModel(
        spark.read.schema(TABLE_SCHEMAS["forest_nodes"]).parquet(path), codebook
    )


class NodeTableModel:
    """An externally trained forest in the `forest_nodes` schema that references features by name.

    A feature is a rating column, `column:option` for a multi-select flag, or `column:term` for a
    term count. Missing features are imputed with each node's own fill value. Tree, feature and
    label names are collected to the driver, so exceeding `max_names` raises an error.
    """

    def __init__(
        self, nodes: DataFrame, codebook: Codebook, max_names: int = MAX_STORED_NAMES
    ):
        names = stored_names(nodes, max_names)
        name_parts = [name.partition(":") for name in names.features]
        self._codebook = codebook
        self._items = {
            question: [
                item for column, sep, item in name_parts if column == question and sep
            ]
            for question in (*MULTISELECTS, *TEXTS)
        }
        item_features = [
            f"{name}:{item}" for name, items in self._items.items() for item in items
        ]
        self.forest = import_forest(nodes, names, [*RATINGS, *item_features])

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer(self.forest, [self.forest.settings])

    def encode(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and the forest's `features` vector, with nulls for missing answers."""
        require_columns(responses, [*RATINGS, *MULTISELECTS])
        responses = with_optional_columns(responses, TEXTS)
        tokens = self._codebook.missing_tokens
        blocks = [
            array(*[rating(name, tokens) for name in RATINGS]).cast("array<double>")
        ]
        for question in MULTISELECTS:
            options = string_array(self._items[question])
            flags = transform(options, answer(question, tokens).contains)
            blocks.append(flags.cast("array<double>"))
        for question in TEXTS:
            vocab = self._items[question]
            counts_col = f"_{question}_counts"
            stop_words = sorted(set(vocab) & set(self._codebook.stop_words))
            responses = responses.withColumn(
                counts_col, terms(question, tokens, stop_words)
            )
            responses = with_term_vector(responses, counts_col, vocab)
            nulls = array_repeat(lit(None), len(vocab))
            blocks.append(
                when(is_missing(question, tokens), nulls).otherwise(col(counts_col))
            )
        return responses.select(
            *keep_cols, concat(*blocks, array(lit(None))).alias("features")
        )

    def predict(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        scored = self._scorer.predict(self.encode(responses, keep_cols))
        return scored.select(*keep_cols, "prediction", "probability")

    def explain(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the contribution to the predicted probability for each response and question."""
        return explain(self.forest, self.encode(responses, keep_cols), ANSWERS)


@dataclass(frozen=True)
class RandomGuess:
    """A random baseline that picks a label uniformly by hashing `keep_cols`."""

    labels: tuple[str, ...]
    seed: int = 42

    @classmethod
    def fit(
        cls,
        responses: DataFrame,
        missing_tokens: Sequence[str],
        max_labels: int = MAX_LABELS,
    ) -> "RandomGuess":
        """Collect the distinct labels. Raise if there are none or more than `max_labels`."""
        labels_df = labelled(responses, missing_tokens).select("label").distinct()
        labels = sorted(
            row.label for row in collect_bounded(labels_df, max_labels, "labels")
        )
        if not labels:
            raise ValueError("No response has a label.")
        return cls(tuple(labels))

    def predict(self, responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        index = pmod(xxhash64(lit(self.seed), *keep_cols), lit(len(self.labels))).cast(
            "int"
        )
        return responses.select(
            *keep_cols, get(string_array(self.labels), index).alias("prediction")
        )
