"""Shared streaming components: checkpoints stored with the output, and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from formlearn.runtime import batched_listing
from formlearn.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """Base job that commits micro-batches by number, making replays after a crash idempotent."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of `transform`'s output. Batches are numbered from 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start, or resume from the checkpoint, with a trigger like `processingTime="1 minute"`."""
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(lambda batch_df, batch_id: self.store(batch_df, batch_id + 1))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with batched_listing(self.spark):
            self.start(stream, availableNow=True).awaitTermination()


class StreamingAggregateTable:
    """A sink table for a streaming aggregation that keeps the latest row for each key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        latest_first = [desc("batch_no")]
        self._table = KeyedTable(
            spark, path, f"{schema}, batch_no bigint", key, latest_first
        )

    def update(self, df: DataFrame, batch_no: int) -> None:
        self._table.merge(
            df.withColumn("batch_no", lit(batch_no).cast("bigint")), batch_no
        )

    def includes(self, batch_no: int) -> bool:
        return self._table.has_merged(batch_no)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")
