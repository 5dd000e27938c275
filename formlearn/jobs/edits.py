"""Versioned tables that apply inserts, updates and deletes of responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from formlearn.codebook import Codebook
from formlearn.operators.encoder import Encoder
from formlearn.operators.features import build_text_features
from formlearn.operators.ranking import first_per_group
from formlearn.runtime import materialize, scratch_path
from formlearn.schema import SURVEY_COLUMNS, SURVEY_FIELDS
from formlearn.sources.commits import CommitLog
from formlearn.sources.keyed_table import KeyedTable

_VERSION_COLUMNS = ["row_id", "edit_id", "edited_at", "is_deleted"]
_VERSION_FIELDS = (
    "row_id bigint, edit_id bigint, edited_at timestamp, is_deleted boolean"
)


class _VersionedTable:
    """A table with one row per response, versioned by the edit that produced it.

    Deleted responses are kept as tombstones so that a late-arriving older edit can't restore
    them. `transform` maps versioned responses to the version columns and `fields`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._newest_first = [desc_nulls_last("edited_at"), desc_nulls_last("edit_id")]
        schema = f"{_VERSION_FIELDS}, {fields}"
        self._table = KeyedTable(spark, path, schema, ["row_id"], self._newest_first)
        self._derive = transform

    def create(self, responses: DataFrame) -> None:
        """Create the table from the unedited responses if it doesn't exist yet."""
        initial_df = responses.selectExpr(
            "*",
            "bigint(NULL) AS edit_id",
            "timestamp(NULL) AS edited_at",
            "false AS is_deleted",
        )
        self._table.create(self._derive(initial_df))

    def apply(self, edits: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the latest edit per response. Idempotent and independent of arrival order."""
        latest_edits = first_per_group(edits, ["row_id"], self._newest_first)
        versioned_df = latest_edits.withColumn(
            "is_deleted", col("edit_kind") == "delete"
        )
        self._table.merge(self._derive(versioned_df), batch_id)

    def compact(self) -> None:
        """Rewrite the table with all edits applied, so reads need only a scan."""
        self._table.compact()

    def current(self) -> DataFrame:
        """Return the non-deleted rows, including their version columns."""
        return self._table.read().filter("NOT is_deleted")


class ResponseTable(_VersionedTable):
    """Training responses with edits applied."""

    def __init__(self, spark: SparkSession, path: str):
        columns = [*_VERSION_COLUMNS, *SURVEY_COLUMNS]
        super().__init__(spark, path, SURVEY_FIELDS, lambda df: df.select(*columns))

    def read(self) -> DataFrame:
        """Return the non-deleted responses with the applied `edit_id` (null if unedited)."""
        return self.current().select("row_id", *SURVEY_COLUMNS, "edit_id")


def apply_response_edits(responses: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all edits and materialize `row_id` and the input's survey columns in shared storage."""
    spark = responses.sparkSession
    columns = [name for name in SURVEY_COLUMNS if name in responses.columns]
    fields = responses.select(*columns).schema.toNullable().toDDL()
    cast_cols = [col(name).cast(responses.schema[name].dataType) for name in columns]
    path = scratch_path(spark, "responses")
    table = _VersionedTable(
        spark, path, fields, lambda df: df.select(*_VERSION_COLUMNS, *cast_cols)
    )
    table.create(responses)
    table.apply(edits)
    return materialize(table.current().select("row_id", *columns))


class CountVectorTable(_VersionedTable):
    """Term count vectors for responses, using the vocabulary fitted at table creation.

    Updates are incremental: only edited responses are re-encoded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._encoder = Encoder.load(
            spark, CommitLog(spark, f"{path}/vocabulary").latest()
        )
        super().__init__(
            spark,
            f"{path}/vectors",
            "features array<double>",
            lambda df: self._encoder.encode(df, _VERSION_COLUMNS),
        )

    @classmethod
    def build(
        cls, responses: DataFrame, codebook: Codebook, path: str
    ) -> "CountVectorTable":
        """Fit the vocabulary and save it with the vectors, or load them if they already exist."""
        spark = responses.sparkSession
        vocabulary_log = CommitLog(spark, f"{path}/vocabulary")
        if not vocabulary_log.finished():
            with vocabulary_log.commit() as commit_path:
                build_text_features(responses, codebook, ["row_id"])[1].save(
                    spark, commit_path
                )
        table = cls(spark, path)
        table.create(responses)
        return table

    def read(self) -> DataFrame:
        """Return one row per non-deleted response, question and matching vocabulary term."""
        return self._encoder.term_form(self.current(), ["row_id"])
