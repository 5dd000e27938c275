"""Rule-based URL filtering, with a model trained on rule-matched URLs as the fallback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, regexp_extract, regexp_replace, when

from formlearn.llm.columns import (
    ascii_lower,
    with_non_inlined_columns,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from formlearn.llm.url_model import FALSE_BLOCK_RATE, UrlModel, fit_url_model
from formlearn.llm.url_rules import ALLOW, BLOCK, Rule, apply_rule_table, apply_rules

# Matches the top-level domain and an optional two-letter language path segment right after it.
_TLD_AND_LANGUAGE_PATTERN = r"\A([^/]*://[^/?#]*)\.[^./?#]*+(?:/[A-Za-z]{2}(?=/))?"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    model: UrlModel | None = None,
    false_block_rate: float = FALSE_BLOCK_RATE,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the model's `log_ratio` and `p_reject`.

    The host runs from the first "://" to the next "/", "?" or "#" and is lowercased; the path
    follows, up to a "?" or "#". The longest matching rule takes precedence, and block rules win
    ties. Pass large rule sets as a DataFrame with the columns `verdict`, `host` and `path`.

    An unmatched URL is blocked if its log ratio exceeds the cutoff of `model`. If no model is given,
    one is fitted on the rule-matched URLs using `false_block_rate`. Top-level domains and language
    path segments are stripped from its input, since with broad rules it would learn only those. If
    blocked and allowed URLs are indistinguishable without them, unmatched URLs are allowed.

    A URL that is null or lacks "://" has an empty host and path, and falls back to the model.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the same
    names are overwritten.
    """
    parsed = with_non_inlined_columns(
        stash_columns(pages, url=text_or_empty(url_col)),
        host=ascii_lower(regexp_extract("url", "://([^/?#]*)", 1)),
        path=regexp_extract("url", "://[^/?#]*([^?#]*)", 1),
    )
    match_rules = apply_rule_table if isinstance(rules, DataFrame) else apply_rules
    with_rules = match_rules(parsed, rules)
    if model is None:
        with_rules = with_rules.withColumn(
            "url", regexp_replace("url", _TLD_AND_LANGUAGE_PATTERN, "$1")
        )
        examples = with_rules.withColumn("is_rejected", col("ruling") == BLOCK)
        model = fit_url_model(examples, false_block_rate=false_block_rate)
    model_verdict = when(col("log_ratio") > model.cutoff, BLOCK).otherwise(ALLOW)
    classified = model.score(with_rules).withColumn(
        "verdict", coalesce("ruling", model_verdict)
    )
    return restore_columns(
        classified, pages, ["host", "path", "rule", "verdict", "log_ratio", "p_reject"]
    )
