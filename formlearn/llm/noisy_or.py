"""Multiple-instance logistic regression: learn sentence scores from document-level labels.

A sentence is positive with probability `sigmoid(BIAS + sum of its term weights)`, and a document
is positive if any of its sentences is. Expressed as hazards, `-log(1 - probability)`, this is a
sum over sentences. A sentence with no terms has zero hazard, so length alone never makes a
document positive. The leak, a baseline hazard per document, covers positives that no term explains.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

BIAS = -5.0


class SentenceBags(NamedTuple):
    """Training documents in sparse form: sentence `sentences[i]` contains term `terms[i]`."""

    sentences: np.ndarray
    terms: np.ndarray
    document_of_sentence: np.ndarray
    is_positive: np.ndarray
    importance: np.ndarray

    def with_lone_sentences(
        self, is_selected_term: np.ndarray, weight_factor: float
    ) -> Self:
        """Append each sentence that contains a selected term as a single-sentence document.

        Its sample weight is `weight_factor` times that of its source document.
        """
        doc_idx = self.document_of_sentence
        is_selected = (
            np.bincount(self.sentences, is_selected_term[self.terms], len(doc_idx)) > 0
        )
        entry_mask = is_selected[self.sentences]
        source_docs = doc_idx[is_selected]
        new_idx = np.cumsum(is_selected) - 1
        return SentenceBags(
            np.append(
                self.sentences, len(doc_idx) + new_idx[self.sentences[entry_mask]]
            ),
            np.append(self.terms, self.terms[entry_mask]),
            np.append(doc_idx, len(self.is_positive) + new_idx[is_selected]),
            np.append(self.is_positive, self.is_positive[source_docs]),
            np.append(self.importance, weight_factor * self.importance[source_docs]),
        )


def sentence_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard from the sum of its term weights."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


@dataclass(frozen=True)
class NoisyOr:
    """Minimises log loss plus an elastic-net penalty over non-negative weights.

    Once one term explains a document's label, its other terms get no gradient from it and the L1
    penalty drives them to zero, which isolates the offending sentences. However, insults tend to
    co-occur, so a term that is always explained away by others would be missed on its own. To
    counter this, each sentence with a trusted term is also a separate training example, with its
    document's label and `lone_share` of its sample weight.
    """

    l1: float = 0.04
    l2: float = 0.1
    lone_share: float = 0.04
    n_steps: int = 150

    def fit(
        self, bags: SentenceBags, uncertainties: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit the term weights and the leak with full-batch resilient propagation (Rprop).

        A term's L1 penalty scales with its squared uncertainty. Terms with an uncertainty of at
        most 1 are trusted.
        """
        bags = bags.with_lone_sentences(uncertainties <= 1, self.lone_share)
        # The last weight is for the leak, which acts as an extra sentence in every document.
        l1 = self.l1 * np.append(uncertainties, 1) ** 2
        weights = np.ones_like(l1)
        step_sizes = np.full_like(weights, 0.1)
        prev_sign = np.zeros_like(weights)
        for _ in range(self.n_steps):
            gradient = self._gradient(bags, weights) + l1 + self.l2 * weights
            sign = np.sign(gradient)
            step_sizes *= np.choose((sign * prev_sign).astype(int) + 1, [0.5, 1.0, 1.2])
            np.minimum(step_sizes, 0.5, out=step_sizes)
            prev_sign = np.where(sign * prev_sign < 0, 0, sign)
            weights = np.maximum(weights - prev_sign * step_sizes, 0)
        return weights[:-1], float(sentence_hazards(weights[-1]))

    def _gradient(self, bags: SentenceBags, weights: np.ndarray) -> np.ndarray:
        doc_idx = bags.document_of_sentence
        weight_sums = np.bincount(bags.sentences, weights[bags.terms], len(doc_idx))
        hazards = np.bincount(
            doc_idx, sentence_hazards(weight_sums), len(bags.is_positive)
        )
        doc_probs = np.maximum(
            probability(hazards + sentence_hazards(weights[-1])), 1e-9
        )
        hazard_grad = bags.importance * (1 - bags.is_positive / doc_probs)
        sentence_grad = hazard_grad[doc_idx] / (1 + np.exp(-BIAS - weight_sums))
        leak_grad = hazard_grad.sum() / (1 + np.exp(-BIAS - weights[-1]))
        term_grad = np.bincount(
            bags.terms, sentence_grad[bags.sentences], len(weights) - 1
        )
        return np.append(term_grad, leak_grad)
