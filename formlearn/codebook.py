"""Survey metadata for parsing raw answers: headers, options, stop words, missing-value tokens."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover

# The missing-value tokens that pandas recognises in CSV by default.
COMMON_MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class _EnglishStopWords(Sequence[str]):
    """Spark's English stop words, loaded lazily because loading requires a SparkSession."""

    @cached_property
    def _words(self) -> list[str]:
        return StopWordsRemover.loadDefaultStopWords("english")

    def __getitem__(self, place):
        return self._words[place]

    def __len__(self) -> int:
        return len(self._words)


ENGLISH_STOP_WORDS = _EnglishStopWords()


class Question(NamedTuple):
    """A survey column, its CSV header, and whether it is required in training files."""

    column: str
    header: str
    required: bool = True


@dataclass
class Codebook:
    """Small lookup lists that configure the cleaning and encoding steps.

    `options` lists the multi-select choices in form order. `basic_options` is the subset used by
    the smaller feature recipes.
    """

    missing_tokens: Sequence[str] = COMMON_MISSING_TOKENS
    stop_words: Sequence[str] = ENGLISH_STOP_WORDS
    options: Sequence[str] = ()
    basic_options: Sequence[str] = ()
    questions: Sequence[Question] = ()
