"""Save and load a fitted classifier as one JSON file, so later jobs score without retraining."""

import json
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from formlearn.llm.language import LanguageModel
from formlearn.llm.toxicity import ToxicityModel
from formlearn.sources import files

Classifier = TypeVar("Classifier", LanguageModel, ToxicityModel)


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Write `model` to a new JSON file on any file system that Spark can access."""

    def serialize_array(array: np.ndarray) -> dict:
        return {
            "dtype": array.dtype.name,
            "shape": array.shape,
            "values": array.ravel().tolist(),
        }

    files.write_text(spark, path, json.dumps(asdict(model), default=serialize_array))


def load_classifier(
    spark: SparkSession, model_class: type[Classifier], path: str
) -> Classifier:
    """Load a `model_class` instance written by `save_classifier`; its scores are unchanged."""

    def deserialize_field(value):
        if isinstance(value, dict):
            return np.array(value["values"], value["dtype"]).reshape(value["shape"])
        return tuple(value) if isinstance(value, list) else value

    fields = json.loads(files.read_text(spark, path))
    return model_class(
        **{name: deserialize_field(value) for name, value in fields.items()}
    )
