import json

import pytest

from formlearn import cli
from formlearn.models import load_model
from formlearn.plans.inputs import stage_exports, stage_export_pieces
from tests.support import get_sample_folder


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args, tables: bool = True) -> list[str]:
        cli.main(
            [*map(str, args), *["--tables", get_sample_folder("sf0.001")] * tables]
        )
        return capsys.readouterr().out.splitlines()

    return run_command


def test_split_tune_and_score_end_to_end(run, tmp_path):
    responses_path = f"{get_sample_folder('sf0.001')}/responses.parquet"
    train_path, val_path, test_path = run("split", responses_path, tmp_path / "splits")
    *report, forest_path = run(
        "search-forests", train_path, val_path, tmp_path / "search"
    )
    assert report[0] == "# Forest search"
    assert "best_k" in run("tune-knn", train_path, tmp_path / "knn")[1]
    for model_path in (forest_path, tmp_path / "knn"):
        assert (
            "prediction" in run("score", model_path, test_path, tmp_path / "scored")[1]
        )


def test_ingests_and_scores_export_folder(spark, run, tmp_path):
    tables_dir = get_sample_folder("sf0.001")
    exports_dir = stage_exports(spark, tables_dir)
    (batch_dir,) = run("ingest", exports_dir, tmp_path / "all")
    run("ingest-new", exports_dir, tmp_path / "new")
    streamed_df = spark.read.parquet(f"{tmp_path}/new/batches/*/records")
    assert spark.read.parquet(f"{batch_dir}/records").count() == streamed_df.count() > 0
    assert "accuracy" in run("baseline", exports_dir)[1]
    output_lines = run(
        "score-folder",
        f"{tables_dir}/forest_nodes.parquet",
        exports_dir,
        tmp_path / "scored",
    )
    assert output_lines == ["Scored 4 files."]


def test_query_prints_or_writes_results(spark, run, tmp_path):
    assert "n_only_missing" in run("query", "missing_answer_profile")[1]
    run("query", "missing_answer_profile", "--output", tmp_path / "profile")
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 11


def test_search_commands_use_custom_parameter_grid(spark, run, tmp_path):
    input_dir = stage_export_pieces(spark, get_sample_folder("sf0.001"))
    output_dir = tmp_path / "out"
    grid = ["--n-estimators", 3, 1, "--max-depth", "none", 2, "--min-samples-leaf", 5]
    *report, model_path = run(
        "forest", input_dir, output_dir, *grid, "--n-bins", "none", "--seed", 7
    )
    assert report[2].startswith(f"{2 * 2 * 4} trials") and "## Test" in report
    assert (
        model_path == f"{output_dir}/model"
        and load_model(spark, model_path).forest.is_exact
    )

    splits = output_dir / "train", output_dir / "val"
    report = run(
        "search-forests", *splits, tmp_path / "again", *grid, "--min-samples-split", 9
    )
    assert report[2].startswith("4 trials")
    with pytest.raises(ValueError, match="at most 2 labels"):
        run("search-forests", *splits, tmp_path / "again", "--max-labels", 2)
    with pytest.raises(ValueError, match="none twice"):
        run("search-forests", *splits, tmp_path / "again", "--max-depth", 3, 3)


def test_fits_and_retrains_forest(spark, run, tmp_path):
    tables_dir = get_sample_folder("sf0.001")
    model_path = tmp_path / "first"
    responses_path = f"{tables_dir}/responses.parquet"
    edits_path = f"{tables_dir}/response_edits.parquet"
    output_lines = run(
        "fit-forest", responses_path, model_path, "--n-estimators", 1, "--max-depth", 1
    )
    assert "f1_score" in output_lines[1]
    assert load_model(spark, str(model_path)).forest.settings.parameters == (1, 1, 2, 2)
    options = ["--edits", edits_path, "--max-depth", "none", "--min-samples-leaf", 1]
    *_, retrained_path = run(
        "retrain", responses_path, model_path, tmp_path / "runs", *options
    )
    assert load_model(spark, retrained_path).forest.settings.parameters == (
        64,
        None,
        2,
        1,
    )
