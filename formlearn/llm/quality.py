"""Rule-based quality filtering: line-level cleaning followed by document-level checks.

All rules are built-in row-level expressions, so they need no shuffle and no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    ceil,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    zip_with,
)

from formlearn.llm.columns import (
    NON_SPACE,
    stashed_column_name,
    with_non_inlined_columns,
    restore_columns,
    stash_columns,
    text_or_empty,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

# Link and button labels that are matched against a whole line, in English, German, French and
# Spanish.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "continue reading",
    "home",
    "load more",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "anmelden",
    "hier klicken",
    "mehr laden",
    "menü",
    "nach oben",
    "startseite",
    "weiterlesen",
    "accueil",
    "cliquez ici",
    "en savoir plus",
    "haut de page",
    "lire la suite",
    "se connecter",
    "haz clic aquí",
    "iniciar sesión",
    "inicio",
    "leer más",
    "menú",
    "volver arriba",
)
# Phrases that identify website boilerplate notices, in the same languages.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "our newsletter",
    "privacy policy",
    "site uses cookies",
    "spdx-license-identifier",
    "terms of service",
    "terms of use",
    "we use cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "wir verwenden cookies",
    "mentions légales",
    "nous utilisons des cookies",
    "politique de confidentialité",
    "site utilise des cookies",
    "tous droits réservés",
    "aviso legal",
    "política de privacidad",
    "todos los derechos reservados",
    "utiliza cookies",
    "utilizamos cookies",
)

_SEPARATOR_PATTERN = r"[|•·]|\s[>»›/]\s"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|\z)|[。！？]|[:;]\z"""
_NOISE_CHAR_PATTERN = r"[#*$%&|<>!?=_~^]"
_INLINE_WHITESPACE = " \t\v\f\r"
_RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "lost_share",
    *(f"n_{reason}_lines" for reason in LINE_REJECT_REASONS),
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line is navigation if it is a label or a menu (two or more separators, averaging at most
    `max_menu_item_chars` per item). It is boilerplate if it contains a boilerplate phrase and is
    no longer than `max_notice_chars`. It fails the punctuation check if no sentence ends in its
    second half, or if it has three or more noise characters (symbols, exclamation or question
    marks) that make up more than `max_clutter_share` of its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200
    max_clutter_share: float = 0.1
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES

    def fault_of(self, line: Column) -> Column:
        """Return the first of `LINE_REJECT_REASONS` that applies to a trimmed line, or null."""
        length = F.length(line)
        n_separators = regexp_count(line, lit(_SEPARATOR_PATTERN))
        is_menu = (n_separators >= 2) & (
            length <= self.max_menu_item_chars * (n_separators + 1)
        )
        is_label = btrim(lower(line), lit(" .…!:<>«»")).isin(*self.navigation_labels)
        # Use a lambda so that the line is lowercased once instead of once per phrase.
        is_boilerplate = exists(
            array(lower(line)), lambda lowercase_line: self._has_phrase(lowercase_line)
        )
        is_short = length <= self.max_notice_chars
        max_noise_chars = greatest(length * self.max_clutter_share, lit(2))
        # Fast path: nearly every line ends with a full stop, which skips the regex search.
        is_prose = line.endswith(".") | F.right(line, ceil(length / 2)).rlike(
            _SENTENCE_END_PATTERN
        )
        return (
            when(is_menu | (is_short & is_label), "navigation")
            .when(is_short & is_boilerplate, "boilerplate")
            .when(~is_prose, "punctuation")
            .when(
                regexp_count(line, lit(_NOISE_CHAR_PATTERN)) > max_noise_chars,
                "punctuation",
            )
        )

    def _has_phrase(self, lowercase_line: Column) -> Column:
        return reduce(
            or_, map(lowercase_line.contains, self.boilerplate_phrases), lit(False)
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics for each original text, its `clean_text`, and the `kept` flag.

    - `n_words`, `word_chars`, `n_symbols`: counts of words (split on ASCII whitespace), of their
      characters, and of characters matching `SYMBOL_PATTERN`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    - `base_failed`: the text has too few words or too many repeated words.
    - `clean_text`: the trimmed lines that pass the rules, deduplicated and in their original order.
      `n_<reason>_lines` counts rejected lines, and `lost_share` is the fraction of line characters
      removed.
    - `kept`: `base_failed` is false and `lost_share` is at most `max_lost_share`.

    Null is treated as empty text, which has all metrics 0 and isn't kept. Duplicate rows are
    preserved, empty input gives empty output, and result columns overwrite columns of the same
    name. Even a long text is evaluated in a single task, which sorts its trigrams in memory.
    """
    return restore_columns(
        _with_quality_metrics(docs, rules, text_col), docs, _RESULT_COLUMNS
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with cleaned text in place of the original."""
    passed_docs = _with_quality_metrics(docs, rules, text_col).filter("kept")
    return restore_columns(
        passed_docs.withColumn(stashed_column_name(docs, text_col), col("clean_text")),
        docs,
    )


def _with_quality_metrics(
    docs: DataFrame, rules: QualityRules, text_col: str
) -> DataFrame:
    df = with_non_inlined_columns(
        stash_columns(docs, text=text_or_empty(text_col)),
        words=words(col("text")),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(NON_SPACE)),
        n_symbols=regexp_count("text", lit(SYMBOL_PATTERN)).cast("long"),
    )
    df = with_non_inlined_columns(
        df,
        n_words=size("words").cast("long"),
        word_chars=_count_chars("words"),
        windows=_sorted_trigrams(col("words")),
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("long"),
        trimmed=transform("lines", lambda line: btrim(line, lit(_INLINE_WHITESPACE))),
    )
    df = with_non_inlined_columns(
        df,
        n_repeat_words=_count_repeated_words(col("windows")),
        faults=transform("trimmed", lambda line: rules.fault_of(line)),
    )
    valid_lines = F.filter("trimmed", lambda _, index: col("faults")[index].isNull())
    df = with_non_inlined_columns(df, clean_lines=array_distinct(valid_lines))

    removed_fraction = try_divide(
        _count_chars("trimmed") - _count_chars("clean_lines"), _count_chars("trimmed")
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = df.withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
            "lost_share": coalesce(removed_fraction, lit(0.0)),
            "clean_text": array_join("clean_lines", "\n"),
            **{
                f"n_{reason}_lines": _count_rejected_lines(reason)
                for reason in LINE_REJECT_REASONS
            },
        }
    )
    is_within_loss_limit = col("lost_share") <= rules.max_lost_share
    return metrics.withColumn("kept", ~col("base_failed") & is_within_loss_limit)


def _count_chars(array_col: str) -> Column:
    return F.length(concat_ws("", array_col)).cast("long")


def _count_rejected_lines(reason: str) -> Column:
    return size(F.filter("faults", lambda line_reason: line_reason == reason)).cast(
        "long"
    )


def _sorted_trigrams(word_array: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(word_array) - 2
    shifted = [
        F.slice(word_array, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    trigrams = arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("at"))
    return when(n_trigrams >= 2, sort_array(trigrams))


def _count_repeated_words(trigrams: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        is_equal = (left.c == right.c) & (left.b == right.b) & (left.a == right.a)
        positions = (
            trigram.at + offset for trigram in (left, right) for offset in range(3)
        )
        return when(is_equal, array(*positions))

    repeated_positions = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), get_repeated_positions
    )
    n_repeated = size(array_distinct(flatten(array_compact(repeated_positions))))
    return when(trigrams.isNull(), 0).otherwise(n_repeated).cast("long")
