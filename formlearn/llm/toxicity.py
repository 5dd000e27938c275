"""Toxicity scoring with sentence-level attribution, trained on document-level labels.

Each sentence is represented by its words and their stems, so weights generalize to inflected forms.
Spark selects the terms associated with toxic documents in a bounded sample, and reduces each
sampled document to the sentences containing those terms. `noisy_or` fits the term weights. Scoring
is a single scan over the full texts, with no shuffle.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, log, xxhash64

from formlearn.llm import sampling
from formlearn.llm.batches import (
    bounded_slices,
    to_binary_array,
    to_code_points,
    is_letter,
    sizes_to_offsets,
    cache_per_worker,
    with_kernel_columns,
)
from formlearn.llm.columns import restore_columns, stash_columns, text_or_empty
from formlearn.llm.noisy_or import SentenceBags, NoisyOr, probability, sentence_hazards
from formlearn.operators.matrices import mark_run_starts, to_lists
from formlearn.runtime import materialize

THRESHOLD = 0.3

_SCORES_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, score: double>>"
)
_TERM_ENCODING = "utf-32-le"
_STEM_LENGTHS = (4, 6)
_MIN_LOG_LIKELIHOOD_RATIO = 3
# Newlines and CJK terminators always end a sentence; ambiguous ones only do so before a space.
_SENTENCE_TERMINATORS = [ord(mark) for mark in "\n。！？"]
_AMBIGUOUS_TERMINATORS = [ord(mark) for mark in ".!?…"]


class Sentences:
    """Texts split into sentences and tokenized into lowercase alphabetic words.

    `terms` holds the distinct words, followed by their stems for each stem length, suffixed by "*".
    """

    def __init__(self, texts: pa.Array):
        codes, text_starts = to_code_points(texts)
        letter_mask = is_letter(codes)
        word_starts, word_ends = (
            np.flatnonzero(np.diff(letter_mask, prepend=False)).reshape(-1, 2).T
        )
        words = to_binary_array(
            codes[letter_mask], sizes_to_offsets(word_ends - word_starts)
        ).dictionary_encode()
        wildcard = "*".encode(_TERM_ENCODING)
        stems = [
            pc.binary_replace_slice(
                words.dictionary, size * len(wildcard), sys.maxsize, wildcard
            )
            for size in _STEM_LENGTHS
        ]
        self.terms = pa.concat_arrays([words.dictionary, *stems])
        self._words = words.indices.to_numpy()

        separators = np.flatnonzero(~letter_mask)
        is_end = np.isin(codes[separators], _SENTENCE_TERMINATORS)
        is_end |= (codes[separators] == ord(" ")) & np.isin(
            codes[separators - 1], _AMBIGUOUS_TERMINATORS
        )
        ends = separators[is_end]
        self._sentence_of_word = np.searchsorted(ends, word_starts)
        self.rows = np.searchsorted(text_starts, ends, "right") - 1
        self.starts = np.append(0, ends[:-1] + 1) - text_starts[self.rows]
        self.ends = ends + (codes[ends] > ord(" ")) - text_starts[self.rows]

    def holding(
        self, terms: pa.Array, by_row: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence, term) indices of matches, or (row, term) if `by_row`."""
        term_ids = pc.index_in(self.terms, value_set=terms).fill_null(-1).to_numpy()
        term_ids = term_ids.reshape(1 + len(_STEM_LENGTHS), -1)
        positions = np.flatnonzero((term_ids >= 0).any(axis=0)[self._words])
        matched_ids = term_ids[:, self._words[positions]]
        group_ids = self._sentence_of_word[positions]
        group_ids = self.rows[group_ids] if by_row else group_ids
        pairs = np.sort((group_ids * (len(terms) + 1) + matched_ids)[matched_ids >= 0])
        return np.divmod(pairs[mark_run_starts(pairs)], len(terms) + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: toxic terms, their weights, and the per-document base hazard (`leak`)."""

    terms: tuple[str, ...]
    weights: np.ndarray
    leak: float

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Add `score`, `predicted` (1 if `score` >= `threshold`) and the toxic `spans`.

        A span holds a sentence's `start` and exclusive `end` as zero-based character offsets, plus
        its `score`. A flagged document lists the sentences that reach the threshold, or its
        highest-scoring ones if none do. Null or empty text gets the base rate and no spans.
        Duplicate rows are preserved, empty input gives empty output, and existing columns with the
        same names are overwritten. Long texts are not truncated and need about 20 times their size
        in memory; length alone does not raise the score.
        """
        predicted = (col("score") >= threshold).cast("int")
        scored = self._scored(docs, threshold, text_col).withColumn(
            "predicted", predicted
        )
        return restore_columns(scored, docs, ["score", "predicted", "spans"])

    def keep(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return restore_columns(
            self._scored(docs, threshold, text_col).filter(col("score") < threshold),
            docs,
        )

    def _scored(self, docs: DataFrame, threshold: float, text_col: str) -> DataFrame:
        get_model = cache_per_worker(docs.sparkSession, ToxicityModel, *astuple(self))
        stashed = stash_columns(docs, text=text_or_empty(text_col))
        return with_kernel_columns(
            stashed,
            "text",
            lambda texts: get_model().judge(texts, threshold),
            _SCORES_SCHEMA,
        )

    def judge(self, texts: pa.Array, threshold: float) -> tuple[np.ndarray, pa.Array]:
        """Return the score and toxic spans of each text. Texts must be non-null."""
        sentences = Sentences(texts)
        sentence_ids, term_ids = sentences.holding(self._spelled)
        hazards = sentence_hazards(
            np.bincount(sentence_ids, self.weights[term_ids], len(sentences.rows))
        )
        scores = probability(
            self.leak + np.bincount(sentences.rows, hazards, len(texts))
        )

        sentence_scores = probability(hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.rows, sentence_scores)
        span_cutoffs = np.where(
            scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(
            (sentence_scores >= span_cutoffs[sentences.rows]) & (sentence_scores > 0)
        )
        fields = [
            sentences.starts[flagged].astype(np.int32),
            sentences.ends[flagged].astype(np.int32),
        ]
        spans = pa.StructArray.from_arrays(
            [*fields, sentence_scores[flagged]], ["start", "end", "score"]
        )
        return scores, to_lists(
            spans, np.bincount(sentences.rows[flagged], minlength=len(texts))
        )

    @cached_property
    def _spelled(self) -> pa.Array:
        return pa.array(
            [term.encode(_TERM_ENCODING) for term in self.terms], pa.large_binary()
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 64 << 20,
    learner: NoisyOr = NoisyOr(),
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    The sample is capped at `max_documents` full texts and `max_bytes`, with both budgets split
    evenly between the classes, and is reweighted to the true class proportions. Exact and near
    duplicates are removed so that a heavily duplicated toxic page does not inflate the weights of
    its harmless words. Every sampled term associated with toxic texts is fitted, so the two caps
    also bound the model size. Null labels and labels with no matching document are ignored, and
    conflicting labels resolve to toxic. If either class is missing, every score is 0.
    """
    valid_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("label"))
        .filter(col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    label_counts = sampling.count_labels(valid_labels, 2)
    empty_model = ToxicityModel((), np.empty(0), 0.0)
    if len(label_counts) < 2:
        return empty_model
    sampled_labels = sampling.stratified_sample(
        valid_labels.withColumn("key", xxhash64("doc_id")), label_counts, max_documents
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    sample = sampling.trim_sample(
        texts.join(broadcast(sampled_labels), "doc_id"), 2, max_documents, max_bytes
    )
    sample = sampling.deduplicate_sample(sample)

    candidates, penalties = _select_candidate_terms(sample)
    if not candidates:
        return empty_model
    weights, leak = learner.fit(
        _build_sentence_bags(sample, candidates, label_counts), penalties
    )
    terms = tuple(
        term.decode(_TERM_ENCODING)
        for term, weight in zip(candidates, weights)
        if weight > 0
    )
    return ToxicityModel(terms, weights[weights > 0], leak)


def _select_candidate_terms(sample: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Return terms at least three times as frequent in toxic documents, with a penalty for each.

    The penalty is the maximum log-likelihood ratio expected by chance across this many terms,
    divided by the term's own ratio.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"], 2 << 20):
                sentences = Sentences(batch["text"][chunk])
                unique_terms = sentences.terms.unique()
                row_ids, term_ids = sentences.holding(unique_terms, by_row=True)
                is_toxic = batch["label"][chunk].to_numpy(zero_copy_only=False)[row_ids]
                yield pa.record_batch(
                    {
                        "term": unique_terms.cast(pa.binary()),
                        "toxic": np.bincount(
                            term_ids[is_toxic], minlength=len(unique_terms)
                        ),
                        "clean": np.bincount(
                            term_ids[~is_toxic], minlength=len(unique_terms)
                        ),
                    }
                )

    partial_counts = sample.mapInArrow(
        count_terms, "term binary, toxic long, clean long"
    )
    sums = [F.sum(class_name).alias(class_name) for class_name in ("toxic", "clean")]
    frequencies = materialize(partial_counts.groupBy("term").agg(*sums))
    totals = frequencies.agg(count("*"), *sums).first()
    n_terms, total_toxic, total_clean = ((total or 0) + 1 for total in totals)
    toxic, clean = col("toxic"), col("clean")

    def llr_component(observed: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return observed * log(greatest(observed, lit(1)) / expected)

    llr = llr_component(toxic, total_toxic) + llr_component(clean, total_clean)
    is_overrepresented = (toxic >= 2) & (toxic / total_toxic >= 3 * clean / total_clean)
    candidates = frequencies.filter(
        is_overrepresented & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    penalties = candidates.select("term", (math.log(n_terms) / llr).alias("doubt"))
    ranked = penalties.orderBy("doubt", "term").collect()
    return [row.term for row in ranked], np.array([row.doubt for row in ranked])


def _build_sentence_bags(
    sample: DataFrame, candidates: list[bytes], label_counts: dict[bool, int]
) -> SentenceBags:
    def extract_terms(texts: pa.Array) -> list:
        sentences = Sentences(texts)
        sentence_ids, term_ids = sentences.holding(
            pa.array(candidates, pa.large_binary())
        )
        sizes = np.bincount(sentences.rows[sentence_ids], minlength=len(texts))
        return [
            to_lists(mark_run_starts(sentence_ids), sizes),
            to_lists(term_ids.astype(np.int32), sizes),
        ]

    schema = "opens_sentence array<boolean>, terms array<int>"
    features = with_kernel_columns(sample, "text", extract_terms, schema)
    table = (
        features.select("key", "label", "opens_sentence", "terms")
        .toArrow()
        .sort_by("key")
    )
    is_sentence_start = pc.list_flatten(table["opens_sentence"]).to_numpy()
    is_toxic = table["label"].to_numpy()
    true_priors = np.array([label_counts[False], label_counts[True]]) / sum(
        label_counts.values()
    )
    sample_priors = np.bincount(is_toxic, minlength=2) / len(is_toxic)
    return SentenceBags(
        sentences=np.cumsum(is_sentence_start) - 1,
        terms=pc.list_flatten(table["terms"]).to_numpy(),
        document_of_sentence=pc.list_parent_indices(table["terms"]).to_numpy()[
            is_sentence_start
        ],
        is_positive=is_toxic,
        importance=true_priors[is_toxic.astype(int)]
        / sample_priors[is_toxic.astype(int)],
    )
