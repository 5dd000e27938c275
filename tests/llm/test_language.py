"""Tests for language identification. All sentences are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from formlearn.llm import language, sampling
from formlearn.llm.language import LanguageModel, fit_language_model, ngram_counts
from formlearn.llm.model_files import load_classifier, save_classifier
from formlearn.llm.queries import is_held_out, language_predictions
from formlearn.llm.softmax import Example, Ftrl, fit_temperature, softmax
from formlearn.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
)

SENTENCES = {
    "de": [
        "Der Hund und die Katze sind mehr als Wörter.",
        "Ich gehe heute nicht zur Schule.",
    ],
    "en": [
        "The dog and the cat are in the house.",
        "I think that this is the way to school.",
    ],
    "ja": ["これは日本語の文です。"],
}


@pytest.mark.parametrize("window", [5, 1 << 18])
def test_ngrams_are_counted_across_window_boundaries(monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW_CHARS", window)
    texts = [
        "",
        "Abab, ab!",
        " 12 ",
        "É",
        "  the theme\nthen 日本",
        "aaaaaaaaaaaaaaaaaaaaaaa",
    ]
    row_indices, buckets, counts = ngram_counts(pa.array(texts))
    for i, text in enumerate(texts):
        padded = (
            "".join(f" {word}" for word in regex.findall(r"\p{L}+", text.lower())) + " "
        )
        ngrams = [*padded[:-1], *regex.findall("(?=(..))", padded)]
        ngrams += regex.findall("(?=(...))", padded)
        assert sorted(counts[row_indices == i]) == sorted(Counter(ngrams).values())
        assert np.array_equal(
            buckets[row_indices == i], ngram_counts(pa.array([text]))[1]
        )


def test_l1_penalty_keeps_only_informative_features():
    rng = np.random.default_rng(0)
    examples = [
        Example(
            np.append(label, 3 + rng.choice(2000, 5, False)), np.full(6, 0.4), label
        )
        for label in rng.integers(0, 3, 900)
    ]
    features, weights = Ftrl(l1=1.0).fit(examples, 3)
    assert features.tolist() == weights.argmax(axis=1).tolist() == [0, 1, 2]
    assert len(Ftrl(l1=0.0).fit(examples, 3)[0]) > 1000


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.06)


def test_stratified_sample_respects_limits_and_keeps_rare_labels(spark):
    rows = [
        (key * 7919, "rare" if key < 3 else "common", "x" * 10) for key in range(2000)
    ]
    df = create_local_df(spark, rows, "key long, label string, text string")
    sampled_df = sampling.stratified_sample(df, sampling.count_labels(df, 2), 400)
    row_limited_df = sampling.trim_sample(sampled_df, 2, 100, 10**6)
    assert sampling.count_labels(row_limited_df, 2) == {"common": 50, "rare": 3}
    byte_limited_df = sampling.trim_sample(sampled_df, 2, 400, 400)
    assert sampling.count_labels(byte_limited_df, 2) == {"common": 20, "rare": 3}
    assert collect_sorted_by_id(
        sampling.trim_sample(sampled_df.repartition(5), 2, 400, 400)
    ) == collect_sorted_by_id(byte_limited_df)


def test_handles_edge_case_rows(spark):
    labelled_rows = [
        (text, lang) for lang, texts in SENTENCES.items() for text in texts
    ]
    ignored_rows = [(None, "xx"), ("1", "yy"), ("a", None)]
    model = fit_language_model(documents(spark, *zip(*labelled_rows, *ignored_rows)))
    assert model.languages == ("de", "en", "ja")

    expected = {
        None: "und",
        "": "und",
        "12 345 !? 😀": "und",
        "this is the house": "en",
        "日本語です": "ja",
        "The dog and the cat. " * 200 + LONG_TEXT: "de",
    }
    docs_df = with_clashing_columns(documents(spark, list(expected)))
    predictions_df = model.predict(docs_df.union(docs_df))
    assert_keeps_other_columns(predictions_df, docs_df, ["lang_pred", "score"])
    rows = collect_sorted_by_id(predictions_df)
    assert rows[::2] == rows[1::2]
    assert [row.lang_pred for row in rows[::2]] == list(expected.values())
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert (
        collect_sorted_by_id(model.keep(docs_df)) == collect_sorted_by_id(docs_df)[3:]
    )
    assert (
        collect_sorted_by_id(model.keep(docs_df, ["ja"]))
        == collect_sorted_by_id(docs_df)[4:5]
    )


def test_save_and_load_preserves_predictions(spark, tmp_path):
    docs_df = documents(
        spark, [texts[0] for texts in SENTENCES.values()], list(SENTENCES)
    )
    model = fit_language_model(docs_df)
    path = str(tmp_path / "model.json")
    save_classifier(spark, model, path)
    loaded_model = load_classifier(spark, LanguageModel, path)
    assert collect_sorted_by_id(loaded_model.predict(docs_df)) == collect_sorted_by_id(
        model.predict(docs_df)
    )


def test_model_fit_on_empty_input_predicts_undetermined_and_keeps_rows(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, ["words"])
    assert model.predict(docs_df).first()[-2:] == ("und", 0.0)
    assert model.keep(docs_df).count() == 1
    assert model.predict(documents(spark, [])).collect() == []


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample, tmp_path
):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    predictions = collect_sorted_by_id(language_predictions(spark, sample))
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(predictions, collect_sorted_by_id(docs_df))
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.98

    mislabelled_df = (
        docs_df.filter(is_held_out())
        .replace("en", "xx", "lang")
        .union(docs_df.filter(~is_held_out()))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_by_id(language_predictions(spark, str(tmp_path))) == predictions
    )


def test_training_uses_all_examples_in_large_dataset():
    examples = [Example(np.array([i]), np.ones(1), i % 2) for i in range(40_000)]
    features, weights = Ftrl().fit(examples, 2)
    assert len(features) == 40_000 and np.array_equal(
        weights.argmax(axis=1), features % 2
    )


def test_online_training_matches_published_ftrl_update():
    rng = np.random.default_rng(1)
    inputs = rng.random((30, 4))
    labels = rng.integers(0, 3, 30)
    optimizer = Ftrl(l1=0.1, batch_size=1, min_steps=60)
    z = Counter()
    grad_sq_sums = Counter()

    def compute_weight(key: tuple[int, int]) -> float:
        denominator = (
            optimizer.beta + math.sqrt(grad_sq_sums[key])
        ) / optimizer.alpha + optimizer.l2
        return -math.copysign(max(abs(z[key]) - optimizer.l1, 0), z[key]) / denominator

    for row in [*np.random.default_rng(0).permutation(30)] * 2:
        exp_logits = [
            math.exp(sum(inputs[row, f] * compute_weight((f, c)) for f in range(4)))
            for c in range(3)
        ]
        for key in np.ndindex(4, 3):
            gradient = inputs[row, key[0]] * (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == labels[row])
            )
            norm_delta = math.sqrt(grad_sq_sums[key] + gradient**2) - math.sqrt(
                grad_sq_sums[key]
            )
            z[key] += gradient - norm_delta / optimizer.alpha * compute_weight(key)
            grad_sq_sums[key] += gradient**2
    _, weights = optimizer.fit(
        [Example(np.arange(4), *pair) for pair in zip(inputs, labels)], 3
    )
    assert weights.ravel() == pytest.approx(
        list(map(compute_weight, np.ndindex(4, 3))), abs=1e-4
    )


def test_scores_match_reference_tfidf_softmax_and_ties_resolve_to_first_language():
    rng, n_buckets = np.random.default_rng(2), 1 << 18
    idf = 1 + rng.random(n_buckets)
    weights = rng.normal(size=(n_buckets, 3))
    texts = pa.array([text for sentences in SENTENCES.values() for text in sentences])
    model = LanguageModel(
        tuple(SENTENCES), idf, np.arange(n_buckets), weights, temperature=0.7
    )
    for text, predicted_lang, score in zip(texts, *model.classify(texts)):
        _, buckets, counts = ngram_counts(pa.array([text]))
        tfidf = [
            (1 + math.log(count)) * idf[bucket]
            for bucket, count in zip(buckets, counts)
        ]
        exp_logits = np.exp(tfidf @ weights[buckets] / math.hypot(*tfidf) / 0.7)
        assert predicted_lang == model.languages[exp_logits.argmax()]
        assert score == pytest.approx(exp_logits.max() / exp_logits.sum())
    tied_model = LanguageModel(
        ("de", "en"), idf, np.arange(n_buckets), np.ones((n_buckets, 2))
    )
    assert set(zip(*tied_model.classify(texts))) == {("de", 0.5)}
