"""SparkSession factory with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when an aggregation on the join key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM holds two off-heap copies of each Arrow batch.
    ARROW_BATCH_BYTES: "8m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams have no watermark, so their state must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site per column expression dominates planning time for wide encoders.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "formlearn", settings: Mapping[str, str] = {}
) -> SparkSession:
    """Get or create a SparkSession; `settings` override the recommended configuration.

    The library gives the same results on any session, so using this one is optional.
    """
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**RECOMMENDED_SETTINGS, **settings}).getOrCreate()
