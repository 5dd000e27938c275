"""Tests for quality filtering. The page and the low-quality lines are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import col

from formlearn.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from formlearn.llm.queries import quality_verdicts
from formlearn.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    documents,
    read_sample_texts,
    with_clashing_columns,
    words_of,
)
from tests.support import get_physical_plan

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
PROSE = " ".join(f"word{n:02}" for n in range(100)) + "."


def plain_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices("ab# \n\r", k=rng.randrange(300))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a a a a", "a.\n" * 50_000, *repetitive_texts]
    metrics_df = evaluate_quality(documents(spark, texts)).select("doc_id", *MEASURES)
    assert [row[1:] for row in collect_sorted_by_id(metrics_df)] == list(
        map(plain_measures, texts)
    )


def test_classifies_lines_by_violated_rule(spark):
    expected = {
        "A plain sentence.": None,
        "She asked: “Why not?”": None,
        "No!": None,
        "これは文です。": None,
        "It costs $5 & more, i.e. about 10% of the whole sum.": None,
        "A long first sentence that ends properly. A loose end": None,
        "The privacy policy was discussed at length. " * 6: None,
        "Home | News | About us | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "Read more...": "navigation",
        "© 2020 Nobody. All Rights Reserved.": "boilerplate",
        "We use cookies to improve this site.": "boilerplate",
        "This website uses cookies.": "boilerplate",
        "Bakers often use cookies as a pie crust.": None,
        "Alle Rechte vorbehalten.": "boilerplate",
        "TOUS DROITS RÉSERVÉS.": "boilerplate",
        "Lea nuestra política de privacidad.": "boilerplate",
        "Weiterlesen…": "navigation",
        "Lire la suite !": "navigation",
        "Leer más...": "navigation",
        "Ok. a heading without any full stop": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "one### two$$$ three%%% four.": "punctuation",
    }
    lines = create_local_df(spark, zip(expected), "line string")
    assert (
        dict(lines.select("line", QualityRules().fault_of(col("line"))).collect())
        == expected
    )


def test_cleans_documents_and_drops_those_exceeding_removal_threshold(spark):
    assert len(PROSE) == 700
    page = f"Menu\n  {PROSE}\r\n\nThe end.\nThe end.\nAll rights reserved.\nno stop"
    texts = [page, f"{PROSE}\n{'x' * 300}", f"{PROSE}\n{'x' * 301}", "Too short.", None]
    docs = with_clashing_columns(documents(spark, texts))
    rows = collect_sorted_by_id(evaluate_quality(docs))
    assert [row.kept for row in rows] == [True, True, False, False, False]
    assert rows[0][-4:] == (1, 1, 1, f"{PROSE}\nThe end.")

    cleaned_df = filter_by_quality(docs)
    assert_keeps_other_columns(cleaned_df, docs, [])
    assert [row.text for row in collect_sorted_by_id(cleaned_df)] == [
        f"{PROSE}\nThe end.",
        PROSE,
    ]
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample):
    plan = get_physical_plan(
        filter_by_quality(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1


def test_quality_verdicts_agree_with_sample_labels(spark, sample):
    verdicts = collect_sorted_by_id(quality_verdicts(spark, sample))
    expected = list(map(plain_measures, read_sample_texts(sample)))
    assert [tuple(row[name] for name in MEASURES) for row in verdicts] == expected
    labels = spark.read.parquet(f"{sample}/labels.parquet").collect()
    eligible_labels = [
        label for label in labels if not verdicts[label.doc_id].base_failed
    ]
    n_correct = sum(
        verdicts[label.doc_id].kept == label.quality for label in eligible_labels
    )
    assert n_correct > 0.98 * len(eligible_labels)
