"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Spark counts document frequencies over all labelled documents and vectorizes a bounded sample. The
weights are trained on 80% of that sample, and the temperature is calibrated on the rest. Prediction
is a single scan over full texts, without a shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    pmod,
    posexplode,
    size,
    transform,
    xxhash64,
)

from formlearn.llm import sampling
from formlearn.llm.batches import (
    bounded_slices,
    to_code_points,
    is_letter,
    cache_per_worker,
    with_kernel_columns,
)
from formlearn.llm.columns import restore_columns, stash_columns, text_or_empty, words
from formlearn.llm.softmax import Example, Ftrl, fit_temperature, softmax
from formlearn.operators.matrices import mark_run_starts, to_lists

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
_BUCKET_BITS = 18
_N_BUCKETS = 1 << _BUCKET_BITS
_WINDOW_CHARS = 1 << 18
_MIXER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` has a row per n-gram in `buckets`, a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language as `lang_pred` and its calibrated probability as `score`.

        Texts that are null or contain no letters get "und" and 0, as do all texts if the model has
        no languages. Ties are broken by language name. Duplicate rows are preserved, empty input
        returns no rows, and existing columns with the same names are overwritten. Long texts are
        not truncated and need about 20 times their size in memory.
        """
        return restore_columns(
            self._predicted(docs, text), docs, ["lang_pred", "score"]
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows predicted to be in `languages` with a score of at least `min_score`.

        Rows are returned unchanged, and `languages` defaults to all of the model's languages. A
        model with no languages cannot classify, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return docs.filter(text_or_empty(text).rlike(r"\p{L}"))
        is_target_lang = col("lang_pred").isin(
            *(self.languages if languages is None else languages)
        )
        is_confident = col("score") >= min_score
        return restore_columns(
            self._predicted(docs, text).filter(is_target_lang & is_confident), docs
        )

    def _predicted(self, docs: DataFrame, text: str) -> DataFrame:
        get_model = cache_per_worker(docs.sparkSession, LanguageModel, *astuple(self))
        return with_kernel_columns(
            stash_columns(docs, text=text_or_empty(text)),
            "text",
            lambda texts: get_model().classify(texts),
            "lang_pred string, score double",
            _WINDOW_CHARS,
        )

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its probability for each non-null text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        sizes, buckets, values = tfidf(texts, self.idf)
        probs = softmax(self.logits(sizes, buckets, values) / self.temperature)
        labels = np.array(self.languages)[probs.argmax(axis=1)]
        return np.where(sizes > 0, labels, UNDETERMINED), np.where(
            sizes > 0, probs.max(axis=1), 0
        )

    def logits(
        self, sizes: Sequence[int], buckets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return uncalibrated scores for a batch of concatenated sparse vectors."""
        weight_rows = self._row_of_bucket[buckets]
        known_indices = np.flatnonzero(weight_rows >= 0)
        vector_ids = np.repeat(np.arange(len(sizes)), sizes)[known_indices]
        contributions = (
            self.weights[weight_rows[known_indices]] * values[known_indices, None]
        )
        return np.column_stack(
            [np.bincount(vector_ids, column, len(sizes)) for column in contributions.T]
        )

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        rows = np.full(_N_BUCKETS, -1, np.int32)
        rows[self.buckets] = np.arange(len(self.buckets))
        return rows


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    max_languages: int = 256,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on rows with a label and at least one letter, ignoring all others.

    The sample is deduplicated and limited to `max_documents` full texts and `max_bytes`, split
    equally across languages. A short excerpt of each text is added as an extra example, so that
    training and calibration also cover short texts. More than `max_languages` labels raises an
    error, because model size grows with the number of labels.
    """
    labelled = docs.select(
        col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    ).filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = sampling.count_labels(labelled, max_languages)
    idf = (
        np.log((1 + sum(label_counts.values())) / (1 + _document_frequencies(labelled)))
        + 1
    )
    model = LanguageModel(
        (), idf.astype(np.float32), np.empty(0, np.int32), np.empty((0, 0))
    )
    if not label_counts:
        return model

    raw_sample = sampling.stratified_sample(
        labelled.withColumn("key", xxhash64("*")), label_counts, max_documents
    )
    sample = sampling.trim_sample(
        raw_sample, len(label_counts), max_documents, max_bytes
    )
    languages, train_set, holdout_set = _build_examples(sample, model.idf)
    if not languages:
        return model
    model = LanguageModel(languages, model.idf, *learner.fit(train_set, len(languages)))
    if not holdout_set:
        return model
    features, values, labels = zip(*holdout_set)
    logits = model.logits(
        list(map(len, values)), np.concatenate(features), np.concatenate(values)
    )
    return replace(model, temperature=fit_temperature(logits, labels))


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and count of each distinct hashed n-gram, sorted by row and bucket.

    Texts are lowercased, and each run of non-letters is collapsed to one space. The n-grams are
    one to three characters long. A text without letters produces none.
    """
    code_points, text_offsets = to_code_points(texts)
    letter_mask = is_letter(code_points)
    char_indices = np.flatnonzero(letter_mask | np.append(False, letter_mask[:-1]))
    # Every word is followed by a space, so all texts get the same leading padding.
    chars = np.append(
        np.uint32(0), (code_points * letter_mask)[char_indices]
    ) + np.uint32(1)
    sizes = np.diff(np.searchsorted(char_indices, text_offsets))
    key_type = np.uint32 if len(texts) < 1 << (32 - _BUCKET_BITS) else np.uint64
    row_keys = np.repeat(np.arange(len(texts), dtype=key_type) << _BUCKET_BITS, sizes)

    keys = np.empty(0, key_type)
    counts = np.empty(0, np.int64)
    for start in range(0, len(row_keys), _WINDOW_CHARS):
        stop = start + _WINDOW_CHARS
        window_keys = np.sort(
            _ngram_keys(chars[start : stop + _LONGEST_NGRAM], row_keys[start:])
        )
        run_starts = np.flatnonzero(mark_run_starts(window_keys))
        keys = np.append(keys, window_keys[run_starts])
        counts = np.append(counts, np.diff(run_starts, append=len(window_keys)))
        if start:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
    return (
        (keys >> _BUCKET_BITS).astype(np.intp),
        (keys % _N_BUCKETS).astype(np.int32),
        counts,
    )


def tfidf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors with sublinear TF, as (sizes, buckets, values)."""
    rows, buckets, counts = ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    return np.bincount(rows, minlength=len(texts)), buckets, values


def _ngram_keys(chars: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    """Return packed (row, bucket) keys for the n-grams that start in one window.

    `chars` lags `row_keys` by one position because of the leading padding.
    """
    n_starts = min(len(row_keys), _WINDOW_CHARS)
    hashes = chars[:n_starts] * _MIXER
    keys = [row_keys[:n_starts] | hashes >> 32 - _BUCKET_BITS]
    for offset in range(1, _LONGEST_NGRAM):
        n_starts = min(n_starts, len(chars) - offset)
        hashes = (
            hashes[:n_starts] ^ hashes[:n_starts] >> 15 ^ chars[offset:][:n_starts]
        ) * _MIXER
        is_same_row = row_keys[:n_starts] == row_keys[offset - 1 :][:n_starts]
        keys.append((row_keys[:n_starts] | hashes >> 32 - _BUCKET_BITS)[is_same_row])
    return np.concatenate(keys)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the documents containing each bucket, pre-aggregating per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], _WINDOW_CHARS):
                np.add.at(totals, ngram_counts(batch["text"][row_slice])[1], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    doc_freqs = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        doc_freqs["bucket"].to_numpy(), doc_freqs["n"].to_numpy(), _N_BUCKETS
    )


def _build_examples(
    sample: DataFrame, idf: np.ndarray
) -> tuple[tuple[str, ...], list[Example], list[Example]]:
    """Return the languages, training set and holdout set (every fifth text of each language)."""
    broadcast_idf = sample.sparkSession.sparkContext.broadcast(idf)

    def vectorize(texts: pa.Array) -> list:
        sizes, buckets, values = tfidf(texts, broadcast_idf.value)
        return [to_lists(buckets, sizes), to_lists(values, sizes)]

    variants = posexplode(array("text", _sample_excerpt())).alias("is_excerpt", "text")
    schema = "buckets array<int>, values array<float>"
    vectors = with_kernel_columns(
        sample.select("label", "key", variants), "text", vectorize, schema
    )
    sort_keys = [(name, "ascending") for name in ("label", "key", "is_excerpt")]
    table = vectors.drop("text").toArrow().sort_by(sort_keys)

    languages, train_set, holdout_set = [], [], []
    for label, _, is_excerpt, buckets, values in zip(*table.columns):
        if languages[-1:] != [label.as_py()]:
            languages.append(label.as_py())
            n_texts = 0
        n_texts += not is_excerpt.as_py()
        example = Example(
            buckets.values.to_numpy(), values.values.to_numpy(), len(languages) - 1
        )
        if len(buckets):
            (train_set if n_texts % 5 else holdout_set).append(example)
    return tuple(languages), train_set, holdout_set


def _sample_excerpt() -> Column:
    """Sample one to eight consecutive words of `text`, determined by a hash of `key`."""

    def extract_excerpt(tokens: Column) -> Column:
        start = 1 + pmod(F.hash("key"), size(tokens))
        return array_join(
            F.slice(tokens, start, 1 + pmod(F.hash("key", "key"), 8)), " "
        )

    return transform(array(words(col("text"))), extract_excerpt)[0]
