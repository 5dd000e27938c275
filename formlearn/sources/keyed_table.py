"""A merge-on-read Parquet table that supports batch upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from formlearn.operators.ranking import first_per_group
from formlearn.sources.commits import CommitLog, read_parquet_folders


class KeyedTable:
    """A table with one row per key: the first by `precedence` among all rows ever merged.

    A merge writes only the changed rows, so its cost doesn't grow with the table. Readers apply
    pending batches to the latest snapshot; after `max_pending` batches the table is compacted.
    Conflicts are resolved by `precedence`, so batches may hold duplicates and arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[Column],
        max_pending: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.precedence = precedence
        self.max_pending = max_pending
        self._changes = CommitLog(spark, f"{path}/changes")
        # A snapshot's commit number is that of the last change batch it includes.
        self._snapshots = CommitLog(spark, f"{path}/snapshots")

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot if none exists. Keys in `df` must be unique."""
        if not self._snapshots.finished():
            with self._snapshots.commit(0) as path:
                df.write.parquet(path)

    def merge(self, changes_df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert one batch. Batches are numbered from 1, and merges are idempotent per number."""
        with self._changes.commit(batch_no) as path:
            changes_df.write.parquet(path)
        if len(self._state()[1]) >= self.max_pending:
            self.compact()

    def has_merged(self, batch_no: int) -> bool:
        """Return whether the given batch has already been merged."""
        return batch_no in self._changes.finished()

    def compact(self) -> None:
        """Compact the pending batches into a new snapshot that readers can scan directly."""
        pending_batches = self._state()[1]
        if pending_batches:
            with self._snapshots.commit(max(pending_batches)) as path:
                # Sort by key so that key filters can skip most Parquet pages.
                self.read().sortWithinPartitions(*self.key).write.parquet(path)

    def read(self) -> DataFrame:
        """Return the current rows, deduplicating only the keys that have pending changes."""
        snapshot_paths, pending_batches = self._state()
        snapshot_df = read_parquet_folders(self.spark, snapshot_paths, self.schema)
        if not pending_batches:
            return snapshot_df
        changes_df = read_parquet_folders(
            self.spark, pending_batches.values(), self.schema
        )
        changed_keys = changes_df.select(*self.key)
        candidates_df = snapshot_df.join(
            changed_keys, self.key, "left_semi"
        ).unionByName(changes_df)
        deduplicated_df = first_per_group(candidates_df, self.key, self.precedence)
        unchanged_df = snapshot_df.join(changed_keys, self.key, "left_anti")
        return unchanged_df.unionByName(deduplicated_df).select(*snapshot_df.columns)

    def _state(self) -> tuple[list[str], dict[int, str]]:
        """Return the latest snapshot's path, if any, and the pending batches that follow it."""
        snapshots = self._snapshots.finished()
        snapshot_no = max(snapshots, default=0)
        pending_batches = {
            no: path
            for no, path in self._changes.finished().items()
            if no > snapshot_no
        }
        return [snapshots[snapshot_no]] if snapshots else [], pending_batches
