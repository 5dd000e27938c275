"""Fitted random forest, stored as one row per node. It can be as large as the training data."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from formlearn.operators.forest.settings import ForestSettings
from formlearn.sources import files

# Trees are partitioned into branches (subtrees) of this many levels. A branch always fits one task.
BRANCH_HEIGHT = 16

# Class probabilities are quantized to multiples of this, so their sums are exact in any order.
SHARE_UNIT = 2.0**-42

# Sentinel row count that satisfies any minimum split size, e.g. for a root's `parent_rows`.
UNBOUNDED_ROW_COUNT = 2**62

NODE_SCHEMA = (
    "tree_id bigint, node_no bigint, branch_no bigint, depth int, n_rows bigint, "
    "parent_rows bigint, feature_index int, threshold double, missing_goes_left boolean, "
    "gini_fall double, class_weights array<bigint>, share_change array<double>"
)

# These columns are null if and only if the node is a leaf.
_SPLIT_COLUMNS = ("feature_index", "threshold", "gini_fall")


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. Tree IDs start at 1, and per-class arrays follow the sorted `labels`.

    A node's `share_change` is its class probabilities minus its parent's. The cumulative sum along
    a decision path gives the probabilities at any node, so one traversal can score many cuts
    (truncated versions of the forest). `branch_no` is the node number of the branch's root.
    `is_exact` means the forest was trained without binning, on bootstrap samples of exactly the
    training set's size.
    """

    nodes: DataFrame
    labels: tuple[str, ...]
    width: int
    settings: ForestSettings
    is_exact: bool = False

    def cut(self, settings: ForestSettings) -> "Forest":
        """Return the forest truncated to fewer trees, less depth or a larger minimum split size."""
        if not self.settings.covers(settings):
            raise ValueError(
                f"{settings} can't be cut from a forest with {self.settings}."
            )
        depth = settings.depth_limit
        min_rows = settings.min_samples_split
        pruned_df = self.nodes.filter(
            f"tree_id <= {settings.n_estimators} AND depth <= {depth} AND parent_rows >= {min_rows}"
        )
        is_internal = expr(f"depth < {depth} AND n_rows >= {min_rows}")
        split_columns = {name: when(is_internal, col(name)) for name in _SPLIT_COLUMNS}
        return replace(
            self, nodes=pruned_df.withColumns(split_columns), settings=settings
        )

    def save(self, path: str) -> None:
        self.nodes.write.parquet(f"{path}/nodes")
        metadata = {
            "labels": self.labels,
            "width": self.width,
            "is_exact": self.is_exact,
        }
        metadata["settings"] = asdict(self.settings)
        spark = self.nodes.sparkSession
        files.write_text(spark, f"{path}/forest.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        metadata = json.loads(files.read_text(spark, f"{path}/forest.json"))
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
        settings = ForestSettings(**metadata["settings"])
        is_exact = metadata.get("is_exact", False)
        return cls(
            nodes_df, tuple(metadata["labels"]), metadata["width"], settings, is_exact
        )
