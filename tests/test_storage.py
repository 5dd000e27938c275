import pytest
from pyspark.sql.functions import desc

from formlearn import runtime
from formlearn.runtime import collect_bounded, create_local_df
from formlearn.sources.commits import CommitLog
from formlearn.sources.keyed_table import KeyedTable
from tests.support import get_physical_plan, to_sorted_rows


def test_commit_log_reads_only_completed_commits(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "new" / "folder"))
    assert to_sorted_rows(commit_log.read("ids", "id bigint")) == []
    with pytest.raises(FileNotFoundError):
        commit_log.latest()

    with commit_log.commit() as first_path:
        spark.range(2).write.parquet(f"{first_path}/ids")
    with pytest.raises(InterruptedError), commit_log.commit() as aborted_path:
        spark.range(5).write.parquet(f"{aborted_path}/ids")
        raise InterruptedError
    assert commit_log.latest() == first_path

    for _ in range(2):
        with commit_log.commit(2) as replayed_path:
            spark.range(7, 8).write.parquet(f"{replayed_path}/ids")
    assert to_sorted_rows(commit_log.read("ids", "id bigint")) == [(0,), (1,), (7,)]


def test_keyed_table_keeps_latest_version_across_compactions(spark, tmp_path):
    schema = "id int, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], [desc("version")], max_pending=2
    )
    table.create(create_local_df(spark, [(1, 5), (2, 5)], schema))
    table.create(create_local_df(spark, [(9, 9)], schema))

    table.merge(create_local_df(spark, [(1, 4), (3, 1), (3, 2)], schema))
    assert to_sorted_rows(table.read()) == [(1, 5), (2, 5), (3, 2)]
    table.merge(create_local_df(spark, [(2, 6), (2, 6)], schema))
    assert "Join" not in get_physical_plan(table.read())
    table.merge(create_local_df(spark, [(2, 1), (3, 3)], schema))
    assert to_sorted_rows(table.read()) == [(1, 5), (2, 6), (3, 3)]


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.scratch_path(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_get_temp_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime._get_temp_dir("yarn")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
