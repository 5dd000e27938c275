"""All hosts and URLs in these tests are synthetic."""

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import pytest

from formlearn.llm.queries import URL_RULES, url_verdicts
from formlearn.llm.url_filter import classify_urls
from formlearn.llm.url_model import fit_url_model
from formlearn.llm.url_rules import ALLOW, BLOCK, Rule, apply_rule_table, apply_rules
from formlearn.runtime import create_local_df
from tests.llm.support import (
    assert_keeps_other_columns,
    collect_sorted_by_id,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def make_rules_df(spark, rules):
    return create_local_df(spark, rules, "verdict string, host string, path string")


def extract_char_ngrams(text: str, order: int):
    padded = "^" * order + text + "$"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_log_likelihood(train_urls: list[str], text: str, order: int) -> float:
    transition_counts = defaultdict(Counter)
    for context, symbol in (
        ngram for url in train_urls for ngram in extract_char_ngrams(url, order)
    ):
        for size in range(order + 1):
            transition_counts[context[order - size :]][symbol] += 1
    log_probs = []
    for context, symbol in extract_char_ngrams(text, order):
        prob = 1 / 61
        for counts in filter(
            None, (transition_counts[context[order - n :]] for n in range(order + 1))
        ):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return sum(log_probs) / len(log_probs)


@pytest.mark.parametrize("max_broadcast_rows", [0, 100_000])
def test_log_ratios_match_reference_markov_models(spark, max_broadcast_rows):
    blocked = ["bet00.biz/win", "bets.biz/0"]
    allowed = ["news.org/a", "wiki.org/bet", "new.org"]
    rows = [
        *((f"HTTP://{url}", True) for url in blocked),
        *((url, False) for url in 2 * allowed),
    ]
    labelled_df = create_local_df(
        spark, [*rows, ("x.com", None)], "url string, is_rejected boolean"
    )
    model = fit_url_model(
        labelled_df, order=3, max_broadcast_rows=max_broadcast_rows, n_folds=1
    )

    normalized_by_url = {
        "https://BET77.org/é": "bet00.org/ ",
        "wiki.biz": "wiki.biz",
        None: "",
    }
    expected = [
        reference_log_likelihood(blocked, text, 3)
        - reference_log_likelihood(allowed, text, 3)
        for text in normalized_by_url.values()
    ]
    scored_rows = collect_sorted_by_id(
        model.score(make_pages_df(spark, normalized_by_url))
    )
    assert [row.log_ratio for row in scored_rows] == pytest.approx(expected, abs=1e-8)


def test_calibration_matches_reference_with_folds_grouped_by_host(spark):
    rng = random.Random(1)
    stems = {True: ["bet", "win", "top", "go"], False: ["news", "wiki", "top", "go"]}
    hosts = {
        "".join(rng.choices(stems[label], k=2)): label for label in [True, False] * 15
    }
    examples = {
        f"{host}/{page}": label for host, label in hosts.items() for page in "ab"
    }

    def get_fold(text: str) -> int:
        return zlib.crc32(text.partition("/")[0].encode()) % 5

    def compute_log_ratio(text: str) -> float:
        train_urls = [url for url in examples if get_fold(url) != get_fold(text)]
        blocked, allowed = (
            [url for url in train_urls if examples[url] == label] for label in stems
        )
        return reference_log_likelihood(blocked, text, 4) - reference_log_likelihood(
            allowed, text, 4
        )

    pos_scores, neg_scores = (
        [compute_log_ratio(url) for url in examples if examples[url] == label]
        for label in stems
    )
    midpoint = (statistics.mean(pos_scores) + statistics.mean(neg_scores)) / 2
    variance = (statistics.pvariance(pos_scores) + statistics.pvariance(neg_scores)) / 2
    slope = (statistics.mean(pos_scores) - statistics.mean(neg_scores)) / variance
    cutoff = max(
        midpoint,
        statistics.mean(neg_scores) + 1.6448536 * statistics.pstdev(neg_scores),
    )

    unmatched = [
        "".join(rng.choices(stems[True] + stems[False], k=3)) + "/a" for _ in range(40)
    ]
    urls = [f"http://{text.replace('/', '.com/de/')}" for text in unmatched]
    for text, label in examples.items():
        urls.append(f"http://{text.replace('/', '.biz/' if label else '.org/')}")
    rows = collect_sorted_by_id(
        classify_urls(
            make_pages_df(spark, urls), [Rule(BLOCK, "biz"), Rule(ALLOW, "org")]
        )
    )
    for row, expected in zip(rows, map(compute_log_ratio, unmatched)):
        assert row.p_reject == pytest.approx(
            1 / (1 + math.exp(slope * (midpoint - expected)))
        )
        assert row.verdict == (BLOCK if expected > cutoff else ALLOW)
    assert {row.verdict for row in rows[:40]} == {BLOCK, ALLOW}


def test_block_rule_takes_precedence_at_equal_length(spark):
    url_df = create_local_df(spark, [("a.net", "/xy")], "host string, path string")
    rules = [Rule(ALLOW, "a.net", "/"), Rule(BLOCK, "net", "/xy")]
    assert apply_rules(url_df, rules).first()[2:] == ("net/xy", BLOCK)


@pytest.mark.parametrize("max_broadcast_rows", [0, 100_000])
def test_rule_table_and_rule_list_give_same_results(spark, max_broadcast_rows):
    rng = random.Random(0)

    def make_address(max_parts: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_parts))
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(max_parts))
        )

    rules = [Rule(rng.choice([ALLOW, BLOCK]), *make_address(3)) for _ in range(25)]
    rules += [
        Rule(ALLOW, "b.a"),
        Rule(BLOCK, "b.a"),
        Rule(BLOCK, "b.a"),
        Rule(BLOCK, "c", ""),
    ]
    addresses = [
        *(make_address(5) for _ in range(400)),
        *[("a.b.a", "/")] * 200,
        ("", ""),
        ("c", ""),
    ]
    urls_df = create_local_df(spark, addresses, "host string, path string").repartition(
        3
    )
    rules_df = make_rules_df(spark, [*rules, (BLOCK, None, "/"), (ALLOW, "b.a", None)])
    expected = apply_rules(urls_df, rules).collect()
    assert {row.ruling for row in expected} == {ALLOW, BLOCK, None}
    assert Counter(
        apply_rule_table(urls_df, rules_df, max_broadcast_rows).collect()
    ) == Counter(expected)


def test_rule_table_may_be_empty_but_invalid_verdict_raises(spark):
    pages_df = make_pages_df(spark, ["http://a.net/", None])
    rows = classify_urls(pages_df, make_rules_df(spark, [])).collect()
    assert [(row.rule, row.verdict) for row in rows] == [(None, ALLOW)] * 2
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, make_rules_df(spark, [("deny", "net", "/")]))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "://example.com/de/\nb": ("example.com", "/de/\nb", "example.com/de/", BLOCK),
        "http://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", ALLOW),
        "http://a.net?x=/": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://internet/"
        + "long/" * 20_000: ("internet", "/" + "long/" * 20_000, None),
        "a.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_clashing_columns(make_pages_df(spark, expected))
    classified_df = classify_urls(pages_df.union(pages_df), URL_RULES)
    output_cols = ["host", "path", "rule", "verdict", "log_ratio", "p_reject"]
    assert_keeps_other_columns(classified_df, pages_df, output_cols)
    rows = collect_sorted_by_id(classified_df.select("page_id", *output_cols))
    assert rows[::2] == rows[1::2]
    for row, expected_values in zip(rows[::2], expected.values(), strict=True):
        assert row[1 : 1 + len(expected_values)] == expected_values and row.verdict in (
            ALLOW,
            BLOCK,
        )


def test_unmatched_urls_get_verdict_of_similar_matched_urls(spark):
    rng = random.Random(0)
    topics = {
        BLOCK: ["casino", "jackpot", "bets", "xwin"],
        ALLOW: ["library", "news", "recipes"],
    }

    def make_url(verdict: str, tld: str) -> str:
        a, b, c, d = rng.choices(topics[verdict], k=4)
        return f"http://{a}-{b}.{tld}/{c}/{d}"

    matched_urls = [
        make_url(*args)
        for args in [(BLOCK, "biz"), (ALLOW, "org"), (ALLOW, "org")] * 100
    ]
    verdicts = [BLOCK, ALLOW] * 30
    urls = [*(make_url(verdict, "com") for verdict in verdicts), *matched_urls]
    rows = collect_sorted_by_id(
        classify_urls(
            make_pages_df(spark, urls), [Rule(BLOCK, "biz"), Rule(ALLOW, "org")]
        )
    )
    assert [(row.rule, row.verdict) for row in rows[:60]] == [
        (None, v) for v in verdicts
    ]


def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(spark):
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.net/", "http://a.nets/"]), URL_RULES
    )
    assert [
        (row.verdict, row.p_reject) for row in collect_sorted_by_id(classified_df)
    ] == [(BLOCK, 0.5), (ALLOW, 0.5)]
    assert classify_urls(make_pages_df(spark, []), []).collect() == []


def test_url_verdicts_classifies_every_page_without_python_udfs(spark, sample):
    verdicts_df = url_verdicts(spark, sample)
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "html")
    )
    rows = verdicts_df.collect()
    assert len(rows) == spark.read.parquet(f"{sample}/pages.parquet").count()
    # The rules block a path prefix on every .com host; this should not penalize its other pages.
    unmatched_verdicts = [
        row.verdict for row in rows if not row.rule and row.host.endswith(".com")
    ]
    assert unmatched_verdicts.count(ALLOW) > 0.8 * len(unmatched_verdicts)
