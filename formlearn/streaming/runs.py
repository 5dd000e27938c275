"""Streaming jobs for predictions logged by running experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from formlearn.codebook import Codebook
from formlearn.operators import leakage, metrics
from formlearn.operators.joins import build_key_range_filter
from formlearn.operators.trials import graded, deduplicate_predictions
from formlearn.runtime import materialize
from formlearn.sources.commits import CommitLog
from formlearn.streaming.base import StreamingAggregateTable, StreamJob

_RUN_SPLIT = ["run_id", "split"]
_CLASS_KEY = [*_RUN_SPLIT, "label"]
_CLASS_COUNTS = ("support", "n_predicted", "n_correct")
_CLASS_COUNT_SCHEMA = (
    "run_id bigint, split string, label string, support bigint, n_predicted bigint, "
    "n_correct bigint"
)
_SCORE_SCHEMA = (
    "run_id bigint, split string, n_rows bigint, n_correct bigint, accuracy double, "
    "weighted_precision double, weighted_recall double, f1_score double"
)
_ALERT_SCHEMA = "run_id bigint, student_id bigint, split_pair string"
_RUN_STUDENT = ["run_id", "student_id"]
_STUDENT_SPLIT_COUNT_SCHEMA = "run_id bigint, student_id bigint, n_train_rows bigint, n_val_rows bigint, n_test_rows bigint"


class RunMetrics(StreamJob):
    """Maintains metrics per run and split, ignoring duplicate predictions however late they arrive.

    Streaming state is used only for deduplication. Labels are joined per micro-batch so that the
    batch's id ranges can be pushed down to Parquet; a stream-static join would scan all responses.
    """

    def __init__(
        self, spark: SparkSession, path: str, responses: DataFrame, codebook: Codebook
    ):
        super().__init__(spark, path)
        self._responses = responses
        self._codebook = codebook
        self._counts = StreamingAggregateTable(
            spark, f"{path}/counts", _CLASS_COUNT_SCHEMA, _CLASS_KEY
        )
        self._scores = StreamingAggregateTable(
            spark, f"{path}/metrics", _SCORE_SCHEMA, _RUN_SPLIT
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_predictions(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, or Spark's state store would not advance.
        predictions_df = materialize(batch_df)
        if self._counts.includes(batch_id):
            return
        responses_df = self._responses.filter(
            build_key_range_filter(predictions_df, "row_id")
        )
        graded_df = graded(predictions_df, responses_df, self._codebook.missing_tokens)
        batch_counts_df = materialize(metrics.class_counts(graded_df, _RUN_SPLIT))
        in_range_df = self._counts.read().filter(
            build_key_range_filter(batch_counts_df, "run_id")
        )
        existing_df = in_range_df.join(
            batch_counts_df.select(*_RUN_SPLIT), _RUN_SPLIT, "left_semi"
        )
        sum_exprs = (F.sum(name).alias(name) for name in _CLASS_COUNTS)
        totals_df = materialize(
            existing_df.unionByName(batch_counts_df)
            .groupBy(*_CLASS_KEY)
            .agg(*sum_exprs)
        )
        # Write the counts last, because they mark the batch as committed.
        self._scores.update(metrics.scores_from_counts(totals_df, _RUN_SPLIT), batch_id)
        self._counts.update(totals_df, batch_id)

    def read(self) -> DataFrame:
        return self._scores.read()


class LeakAlerts(StreamJob):
    """Appends one leakage alert per run, student and split pair, in the first batch to detect it.

    A stored table tracks the splits each student has appeared in, so detecting new leaks needs no
    watermark. Each batch reads only its `run_id` ranges from that table and its `row_id` ranges
    from the responses.
    """

    def __init__(self, spark: SparkSession, path: str, responses: DataFrame):
        super().__init__(spark, path)
        self._students = responses.select("row_id", "student_id").dropna()
        self._batches = CommitLog(spark, f"{path}/batches")
        self._sightings = StreamingAggregateTable(
            spark, f"{path}/sightings", _STUDENT_SPLIT_COUNT_SCHEMA, _RUN_STUDENT
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sightings.includes(batch_id):
            return
        joined_df = batch_df.join(
            self._students.filter(build_key_range_filter(batch_df, "row_id")), "row_id"
        )
        batch_counts_df = materialize(leakage.rows_per_split(joined_df, ["run_id"]))
        existing_df = self._sightings.read().filter(
            build_key_range_filter(batch_counts_df, "run_id")
        )
        totals_df = materialize(
            leakage.new_leaks(existing_df, batch_counts_df, ["run_id"])
        )
        with self._batches.commit(batch_id) as path:
            alerts_df = totals_df.select(
                *_RUN_STUDENT, explode("split_pairs").alias("split_pair")
            )
            alerts_df.write.parquet(f"{path}/alerts")
        # Write the per-student split counts last, because they mark the batch as committed.
        self._sightings.update(totals_df.drop("split_pairs"), batch_id)

    def read(self) -> DataFrame:
        return self._batches.read("alerts", _ALERT_SCHEMA)
