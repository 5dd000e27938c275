"""Match URLs against allow and block rules, scaling from a few rules to millions.

The longest matching rule takes precedence. Ties go to block rules, then to the first rule by name.
Only built-in DataFrame operations are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from formlearn.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from formlearn.operators.ranking import first_per_group
from formlearn.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_UNKNOWN_VERDICT_MESSAGE = f"A rule's verdict is {ALLOW!r} or {BLOCK!r}."


class Rule(NamedTuple):
    """A rule matching URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Match on `host` and `path` without a shuffle, adding `rule` and `ruling` (null if unmatched)."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(_UNKNOWN_VERDICT_MESSAGE)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    host, path = col("host"), col("path")

    def get_first_match(field: str) -> Column:
        values = (
            when(rule.fits(host, path), getattr(rule, field)) for rule in sorted_rules
        )
        return coalesce(*values, lit(None).cast("string"))

    return urls.withColumns(
        {"rule": get_first_match("name"), "ruling": get_first_match("verdict")}
    )


def apply_rule_table(
    urls: DataFrame, rules: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Like `apply_rules`, but for a DataFrame of any size with the fields of `Rule` as columns.

    Each URL is expanded into the domain suffixes and path prefix lengths used by its domains' rules,
    and these candidates are looked up with an equi-join. This avoids comparing a URL with every rule
    of a host that has many. A rule with a null host matches nothing, a null path defaults to "/",
    and duplicate rules count once.
    """

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return lookup_join(
            df, lookup_df, join_keys, "address", "inner", max_broadcast_rows
        )

    prefix = coalesce("path", lit("/"))
    rule_table = materialize(
        rules.select("verdict", "host", prefix).toDF("ruling", "domain", "prefix")
    )
    if not rule_table.filter(
        col("ruling").isNull() | ~col("ruling").isin(ALLOW, BLOCK)
    ).isEmpty():
        raise ValueError(_UNKNOWN_VERDICT_MESSAGE)
    max_depth = rule_table.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    prefix_lengths = materialize(
        rule_table.select("domain", length("prefix").alias("length")).distinct()
    )

    keyed = urls.withColumn("address", unhex(sha2(concat("host", "path"), 256)))
    depths = sequence(lit(1), least(_count_host_labels("host"), lit(max_depth)))
    domains = (
        materialize(keyed.select("address", "host", "path").distinct())
        .withColumn("depth", explode(depths))
        .selectExpr("address", "path", "substring_index(host, '.', -depth) AS domain")
    )
    candidates = join_lookup(domains, prefix_lengths, ["domain"]).withColumn(
        "prefix", left("path", "length")
    )
    matches = join_lookup(candidates, rule_table, ["domain", "prefix"]).select(
        "address", concat("domain", "prefix").alias("rule"), "ruling"
    )
    precedence = [-length("rule"), col("ruling") != BLOCK, "rule"]
    best_matches = materialize(first_per_group(matches, ["address"], precedence))
    salted = keyed.withColumn("spread", spark_partition_id())
    with_rules = lookup_join(
        salted, best_matches, ["address"], "spread", "left", max_broadcast_rows
    )
    return with_rules.select(*urls.columns, "rule", "ruling")


def _count_host_labels(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1
