"""Mix sources according to target weights, measured in words.

Each source's documents are concatenated in a seeded random order, and that stream is repeated until
it reaches the source's target. The stream is split into blocks, `quota_tree` assigns the blocks to
shards, and rows are randomly ordered within each shard. Planning uses only ids and sizes; texts
are shuffled only when the mixed documents are requested.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from formlearn.llm.columns import (
    NON_SPACE,
    SPACE,
    stashed_column_name,
    restore_columns,
    stash_columns,
    text_or_empty,
    words,
)
from formlearn.llm.quota_tree import MAX_BLOCKS, assign_blocks_to_shards
from formlearn.operators.ranking import first_per_group, with_exclusive_cumsum
from formlearn.runtime import collect_bounded, materialize, create_local_df

Source = str | None
Weights = Mapping[Source, float]

_DOC_KEY_COLUMNS = ["key", "second_key"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for `docs`.

    `sized` has one row per distinct document, and `placements` one per sampled occurrence.
    """

    docs: DataFrame
    sized: DataFrame
    placements: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` words and `shards` per doc."""
        doc_usage = self.placements.groupBy(*_DOC_KEY_COLUMNS).agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.sized.join(doc_usage, _DOC_KEY_COLUMNS, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            coalesce("shards", array()).alias("shards"),
        )

    def documents(self, whole: bool = False, with_places: bool = True) -> DataFrame:
        """Return the sampled rows, with one randomly ordered shard per partition.

        `with_places` adds the `shard` and `epoch` columns. At most one sampled row per source
        crosses the target, and its text is truncated there. With `whole`, it is instead kept in
        full if at least half of it falls within the target, and dropped otherwise.
        """
        placements = (
            self.placements.filter("2 * taken >= size") if whole else self.placements
        )
        sampled = stash_columns(self.docs, **_build_doc_keys()).join(
            placements, _DOC_KEY_COLUMNS
        )
        partitioned = sampled.selectExpr("*", "int(shard) AS part").repartitionById(
            self.n_shards, "part"
        )
        deduped = first_per_group(
            partitioned, ["part", "slot", *_DOC_KEY_COLUMNS, "epoch"], ["taken"]
        )
        if not whole:
            text_col = stashed_column_name(self.docs, "text")
            tokens = split(text_col, f"(?<={NON_SPACE})(?={SPACE})")
            prefix = array_join(F.slice(tokens, 1, col("taken").cast("int")), "")
            is_truncated = col("taken") < col("size")
            deduped = deduped.withColumn(
                text_col, when(is_truncated, prefix).otherwise(col(text_col))
            )
        placement_cols = ["shard", "epoch"] if with_places else []
        return restore_columns(
            deduped.sortWithinPartitions("part", "slot"), self.docs, placement_cols
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    share: float = 1.0,
    max_repeats: int = 3,
    shard_words: int = 1 << 24,
    block_words: int = 1 << 12,
    seed: int = 0,
    max_sources: int = 100_000,
    min_shards: int = 1,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, `text`) with `share` of their total word count.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sorted
    sources. Sources without a weight are not sampled. Each source contributes its target from
    `allocate_capped_targets`, rounded to the nearest word, and the repeat counts of its documents
    differ by at most one. The mix is deterministic for the same rows and seed. Shards hold about
    `shard_words` words, or fewer if needed to reach `min_shards`. Shard assignment is limited to
    about half a billion blocks, so larger mixes use blocks longer than `block_words`. This affects
    which shard a document goes to, but not which documents are sampled.

    Null is treated as a regular source and sorts last. A text that is null or has no words has size
    0 and is never sampled. A long text is not split across shards; it goes to the shard of the block
    it starts in. Rows are deduplicated by id, source and text. Other columns are passed through, and
    empty input gives an empty mix. More than `max_sources` sources raises an error, because the
    per-source totals are collected and broadcast.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        docs.select(
            *(value.alias(name) for name, value in _build_doc_keys().items()),
            "doc_id",
            col("source").cast("string"),
            size(words(text_or_empty("text"))).cast("long").alias("size"),
        ).distinct()
    )
    totals = collect_bounded(
        doc_sizes.groupBy("source").sum("size"), max_sources, "sources"
    )
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    source_weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_capped_targets(
        sizes, source_weights, Fraction(share) * sum(sizes.values()), max_repeats
    )
    rounded_targets = [round(target) for target in targets.values()]
    sources = create_local_df(
        spark,
        zip(
            sizes, itertools.count(), sizes.values(), targets.values(), rounded_targets
        ),
        "name string, source_no int, source_size long, target double, wanted long",
    )
    doc_stats = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )

    block_words = max(block_words, 2 * sum(rounded_targets) // MAX_BLOCKS + 1)
    quotas = [-(-n_words // block_words) for n_words in rounded_targets]
    n_shards = max(min_shards, -(-sum(rounded_targets) // shard_words))
    block_shards = assign_blocks_to_shards(spark, quotas, n_shards, seed)
    # Force a sort-merge join: Spark would estimate only one row per shard and broadcast the blocks.
    placements = _sample_documents(doc_stats, block_words, seed).join(
        block_shards.hint("merge"), ["source_no", "block"]
    )
    return MixPlan(docs, doc_stats, placements.drop("source_no", "block"), n_shards)


def cyclic_weights(cycle: Sequence[float]) -> Callable[[list[Source]], Weights]:
    """Return a function that assigns the weights in `cycle` to the sorted sources round-robin."""
    return lambda sources: dict(zip(sources, itertools.cycle(cycle)))


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Weights,
    budget: Fraction | int,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate `budget` by weight, capping each source at `max_repeats` times its size.

    Any excess is redistributed by weight among the sources that are still below their cap.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A source's weight can't be negative.")
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_weight = sum(positive_weights.values())
    # Sources with the lowest size-to-weight ratio reach the cap first.
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        target = min(
            budget * positive_weights[name] / remaining_weight,
            max_repeats * sizes[name],
        )
        targets[name] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - positive_weights[name]
    return targets


def _build_doc_keys() -> dict[str, Column]:
    """Build a 128-bit hash key that distinguishes documents even with duplicate or null ids."""
    columns = [col(name) for name in ("doc_id", "source", "text")]
    hash_inputs = [*(column.isNull() for column in columns), *columns]
    return {name: xxhash64(lit(name), *hash_inputs) for name in _DOC_KEY_COLUMNS}


def _sample_documents(doc_stats: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per (document, epoch) whose start offset is below its source's target."""
    with_offsets = with_exclusive_cumsum(
        doc_stats.filter("size > 0").select(
            *_DOC_KEY_COLUMNS, "source_no", "size", "source_size", "wanted"
        ),
        ["source_no"],
        [xxhash64(lit(seed), "key"), *_DOC_KEY_COLUMNS],
        "size",
        "offset",
    )
    last_epoch = expr("int((wanted - 1 - offset) div source_size)")
    doc_epochs = (
        with_offsets.filter("offset < wanted")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("start", expr("epoch * source_size + offset"))
    )
    return doc_epochs.select(
        *_DOC_KEY_COLUMNS,
        "source_no",
        "size",
        "epoch",
        expr(f"start div {block_words}").alias("block"),
        expr("least(size, wanted - start)").alias("taken"),
        xxhash64(lit(seed), "epoch", *_DOC_KEY_COLUMNS).alias("slot"),
    )
