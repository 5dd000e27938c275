"""Streaming jobs for incoming exports, edits and submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formlearn.codebook import Codebook
from formlearn.jobs.edits import ResponseTable
from formlearn.jobs.ingest import store_records
from formlearn.models import ForestModel, NodeTableModel
from formlearn.operators.cleaning import build_answer_columns
from formlearn.operators.profiles import daily_completeness
from formlearn.operators.ranking import first_per_group
from formlearn.operators.vocabulary import term_counts
from formlearn.schema import TEXTS
from formlearn.sources import exports, listing
from formlearn.sources.commits import CommitLog, read_parquet_folders
from formlearn.sources.keyed_table import KeyedTable
from formlearn.streaming.base import StreamingAggregateTable, StreamJob


class ExportIngest(StreamJob):
    """Appends records from incoming exports to a table and quarantines rejected records."""

    def __init__(self, spark: SparkSession, path: str, codebook: Codebook):
        super().__init__(spark, path)
        self._codebook = codebook
        self._batches = CommitLog(spark, f"{path}/batches")
        self._unseen = CommitLog(spark, f"{path}/unseen")

    def load_new(self, folder: str) -> None:
        """Ingest new files from a folder and quarantine those that the file stream skips.

        Hidden files aren't loaded, because in-progress uploads use such names. Once renamed,
        they are loaded and removed from the quarantine.
        """
        self.catch_up(exports.stream_exports(self.spark, folder))
        skipped_df = listing.list_files(self.spark, folder).filter("is_unseen")
        if self._unseen.finished() or not skipped_df.isEmpty():
            reason_expr = "if(n_bytes = 0, 'file is empty', 'file name starts with _ or .') AS reason"
            rejected_df = skipped_df.withColumn(
                "file_id", listing.file_id_of(col("file_name"))
            )
            rejected_df = rejected_df.selectExpr(
                "file_id",
                "file_name",
                "0L AS record_no",
                reason_expr,
                "string(NULL) AS raw",
            )
            with self._unseen.commit() as path:
                rejected_df.write.parquet(path)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._batches.commit(batch_id) as path:
            store_records(batch_df, self._codebook, path)

    def read(self) -> DataFrame:
        return self._batches.read("records", exports.RECORD_SCHEMA)

    def quarantine(self) -> DataFrame:
        latest_paths = list(self._unseen.finished().values())[-1:]
        skipped_df = read_parquet_folders(
            self.spark, latest_paths, exports.QUARANTINE_SCHEMA
        )
        return self._batches.read("quarantine", exports.QUARANTINE_SCHEMA).union(
            skipped_df
        )


class ResponseUpserts(StreamJob):
    """Merges a stream of edits into a stored copy of `responses`."""

    def __init__(self, spark: SparkSession, path: str, responses: DataFrame):
        super().__init__(spark, path)
        self._table = ResponseTable(spark, f"{path}/responses")
        self._table.create(responses)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class SubmissionScoring(StreamJob):
    """Stores one prediction per `submission_id`, using the row with the lowest `arrival_no`.

    The target table deduplicates resent submissions, so the stream is stateless and tolerates
    out-of-order data.
    """

    def __init__(
        self, spark: SparkSession, path: str, model: ForestModel | NodeTableModel
    ):
        super().__init__(spark, path)
        self._model = model
        schema = "submission_id bigint, arrival_no bigint, prediction string, probability double"
        order_by = [col("arrival_no")]
        self._table = KeyedTable(
            spark, f"{path}/predictions", schema, ["submission_id"], order_by
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = first_per_group(batch_df, ["submission_id"], ["arrival_no"])
        self._table.merge(
            self._model.predict(deduped_df, ["submission_id", "arrival_no"]), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()


class TermCounts(StreamJob):
    """Maintains `vocabulary.term_counts` over all forms received so far."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, codebook: Codebook):
        super().__init__(spark, path)
        self._codebook = codebook
        schema = "question string, term string, total_count bigint, n_rows bigint"
        self._counts = StreamingAggregateTable(
            spark, f"{path}/counts", schema, ["question", "term"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return term_counts(
            stream_df.withColumns(build_answer_columns(self._codebook, texts=TEXTS)),
            TEXTS,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.update(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


class DailyCompleteness(StreamJob):
    """Maintains `profiles.daily_completeness`; late forms update their submission date's counts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, codebook: Codebook):
        super().__init__(spark, path)
        self._codebook = codebook
        count_fields = (
            "n_rows bigint, n_complete bigint, n_empty bigint, n_imputed bigint"
        )
        schema = f"submitted_on date, {count_fields}"
        self._days = StreamingAggregateTable(
            spark, f"{path}/days", schema, ["submitted_on"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_completeness(stream_df, self._codebook.missing_tokens)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.update(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._days.read()
