"""Command-line interface. Run with `python -m formlearn <command>` or via `spark-submit`."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formlearn.codebook import Codebook
from formlearn.jobs import export, forest_search, ingest, knn, retrain, scoring
from formlearn.jobs.edits import apply_response_edits
from formlearn.models import open_model
from formlearn.operators.forest.settings import (
    FOREST_PARAMETERS,
    ForestGrid,
    ForestSettings,
    TrainingDataConfig,
)
from formlearn.operators.neighbours.tuning import K_CANDIDATES
from formlearn.operators.recipes import COUNTS, FEATURE_GROUPS, get_group_questions
from formlearn.operators.splits import (
    DEFAULT_SEED,
    FOREST_SPLIT_RATIOS,
    KNN_SPLIT_RATIOS,
    Shares,
)
from formlearn.plans.catalog import all_queries
from formlearn.questionnaire import STANDARD_CODEBOOK
from formlearn.runtime import spread
from formlearn.session import build_session
from formlearn.sources import files
from formlearn.sources.csv_tables import read_survey_csv
from formlearn.sources.tables import StoredCodebook
from formlearn.streaming.forms import ExportIngest

_PATHS = {
    "source": "a raw CSV export of any size, or a folder of them",
    "folder": "folder of raw CSV exports",
    "responses": "labelled responses, as Parquet if the path ends in .parquet and else as CSV",
    "forms": "CSV of forms under their question headers; no label is needed",
    "train": "CSV of the train split",
    "val": "CSV of the validation split",
    "model": "a saved model, or a node table if the path ends in .parquet",
    "output": "where to write",
}


def _ingest(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Load exports into a response table and a quarantine."""
    settings = args.text_ids, args.max_record_bytes
    print(ingest.ingest_exports(spark, args.source, codebook, args.output, *settings))


def _ingest_new(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Append the exports that have arrived since the last run."""
    ExportIngest(spark, args.output, codebook).load_new(args.folder)


def _split(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Split responses by student into three CSV outputs."""
    responses = _responses(spark, codebook, args)
    settings = _get_split_ratios(args), args.seed, args.fixed_paths
    paths = export.export_splits(responses, codebook, args.output, *settings)
    print(*paths.values(), sep="\n")


def _baseline(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Report the accuracy of the baseline model on raw exports."""
    knn.run_baseline(spark, args.source, codebook, args.text_ids).accuracies.show()


def _knn(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Tune a k-NN model on raw exports, and report its accuracies and the dropped record count."""
    run = knn.tune_on_exports(
        spark, args.source, codebook, args.output, _get_knn_settings(args)
    )
    run.accuracies.show()
    print(run.losses, run.path, sep="\n")


def _tune_knn(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Choose k on held-out students, report the accuracies, and save the model and the trials."""
    result = knn.tune_knn(
        _responses(spark, codebook, args), codebook, _get_knn_settings(args)
    )
    result.accuracies().show()
    result.save_trials(f"{args.output}/trials")
    result.model().save(args.output)


def _fit_forest(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Fit and save one forest, and report its metrics on each split."""
    responses = _responses(spark, codebook, args)
    retrain.train_forest(
        responses, codebook, args.output, *_get_training_settings(args)
    )
    spark.read.parquet(f"{args.output}/metrics").show()


def _retrain(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Fit one forest, and make it the current model if it validates better."""
    responses = _responses(spark, codebook, args)
    if args.edits:
        responses = apply_response_edits(responses, spark.read.parquet(args.edits))
    settings = _get_training_settings(args)
    run = retrain.retrain(responses, codebook, args.model, args.output, *settings)
    spark.read.parquet(f"{run.path}/metrics").show()
    print(retrain.current_model(spark, args.output))


def _search_forests(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Run or resume the forest grid search, and save the best model."""
    paths = args.train, args.val
    result = forest_search.search_forests(
        spark, *paths, codebook, args.output, *_search(args)
    )
    print(
        files.read_text(spark, f"{result.path}/report.md"),
        f"{result.path}/model",
        sep="\n",
    )


def _forest(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Split raw exports, run the grid search, test the best model, and write to fixed paths."""
    settings = *_search(args), _get_split_ratios(args)
    result = forest_search.search_on_exports(
        spark, args.source, codebook, args.output, *settings
    )
    print(
        files.read_text(spark, f"{result.path}/report.md"),
        f"{result.path}/model",
        sep="\n",
    )


def _score(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Write one prediction per form, in input order."""
    model = open_model(spark, args.model, codebook)
    scoring.score_csv(spark, model, args.forms, codebook, args.output).show()


def _score_folder(spark: SparkSession, codebook: Codebook, args: Namespace) -> None:
    """Score the exports in a folder that have no finished output yet."""
    model = open_model(spark, args.model, codebook)
    job = scoring.FolderScoring(spark, args.folder, model, codebook, args.output)
    print(f"Scored {job.run()} files.")


def _query(spark: SparkSession, _: Codebook, args: Namespace) -> None:
    """Run a predefined query."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50)


def _responses(spark: SparkSession, codebook: Codebook, args: Namespace) -> DataFrame:
    if args.responses.endswith(".parquet"):
        return spread(spark.read.parquet(args.responses), "row_id")
    return spread(read_survey_csv(spark, args.responses, codebook), "row_id")


def _add_id_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--text-ids", action="store_true", help="keep student ids as text"
    )


def _add_record_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--max-record-bytes", type=int, help="quarantine longer records"
    )


def _add_path_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--fixed-paths", action="store_true", help="write OUTPUT/train and so on"
    )


def _add_edit_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--edits", help="Parquet of corrections to apply to the responses first"
    )


def _add_query_options(command: ArgumentParser) -> None:
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )


def _add_split_options(
    command: ArgumentParser, shares: Shares = FOREST_SPLIT_RATIOS
) -> None:
    add_arg = command.add_argument
    add_arg(
        "--train-share",
        type=float,
        default=shares.train,
        help="share of students that train",
    )
    add_arg(
        "--val-share",
        type=float,
        default=shares.val,
        help="share that validate; the rest test",
    )
    _add_seed_option(command)


def _add_seed_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of everything random"
    )


def _get_split_ratios(args: Namespace) -> Shares:
    return Shares(args.train_share, args.val_share)


def _add_knn_options(command: ArgumentParser) -> None:
    _add_split_options(command, KNN_SPLIT_RATIOS)
    add_arg = command.add_argument
    groups = list(FEATURE_GROUPS)
    add_arg(
        "--groups",
        nargs="+",
        choices=groups,
        default=groups,
        help="feature groups to use",
    )
    add_arg(
        "--max-features",
        type=int,
        default=COUNTS.max_terms,
        help="terms per text question",
    )
    add_arg(
        "--tfidf",
        action="store_true",
        help="weigh terms by TF-IDF instead of counting them",
    )
    add_arg(
        "--k",
        type=int,
        nargs="+",
        default=K_CANDIDATES,
        help="the first listed wins a tie",
    )
    add_arg(
        "--recall",
        type=float,
        help="search approximately, finding this share of neighbours",
    )


def _get_knn_settings(args: Namespace) -> knn.KnnSettings:
    recipe = replace(COUNTS, max_terms=args.max_features, tfidf=args.tfidf)
    filtered_recipe = recipe.only(get_group_questions(args.groups))
    return knn.KnnSettings(
        filtered_recipe, tuple(args.k), _get_split_ratios(args), args.seed, args.recall
    )


def _parse_optional_int(text: str) -> int | None:
    return None if text == "none" else int(text)


def _add_forest_hyperparameters(
    command: ArgumentParser, defaults: ForestSettings | ForestGrid
) -> None:
    nargs = "+" if isinstance(defaults, ForestGrid) else None
    add_arg = partial(command.add_argument, type=int, nargs=nargs)
    add_arg("--n-estimators", default=defaults.n_estimators, help="number of trees")
    add_arg(
        "--max-depth",
        type=_parse_optional_int,
        default=defaults.max_depth,
        help="'none' is unlimited",
    )
    add_arg(
        "--min-samples-split",
        default=defaults.min_samples_split,
        help="rows needed to split",
    )
    add_arg(
        "--min-samples-leaf",
        default=defaults.min_samples_leaf,
        help="rows needed in a leaf",
    )
    add_arg = command.add_argument
    data_config = TrainingDataConfig()
    add_arg(
        "--n-bins",
        type=_parse_optional_int,
        default=data_config.n_bins,
        help="'none' splits exactly",
    )
    add_arg(
        "--max-labels",
        type=int,
        default=data_config.max_labels,
        help="more labels are an error",
    )


def _add_forest_options(command: ArgumentParser) -> None:
    _add_split_options(command)
    _add_forest_hyperparameters(command, ForestSettings())


def _add_grid_options(command: ArgumentParser) -> None:
    _add_forest_hyperparameters(command, ForestGrid())


def _get_training_settings(
    args: Namespace,
) -> tuple[ForestSettings, Shares, int, TrainingDataConfig]:
    settings = ForestSettings(
        *(getattr(args, name) for name in FOREST_PARAMETERS), args.seed
    )
    return (
        settings,
        _get_split_ratios(args),
        args.seed,
        TrainingDataConfig(args.n_bins, args.max_labels),
    )


def _search(args: Namespace) -> tuple[ForestGrid, TrainingDataConfig]:
    grid = ForestGrid(
        *(tuple(getattr(args, name)) for name in FOREST_PARAMETERS), args.seed
    )
    return grid, TrainingDataConfig(args.n_bins, args.max_labels)


# Maps each command to its handler, its path arguments and the functions that add its options.
_COMMANDS: dict[str, tuple[Callable, Sequence[str], Sequence[Callable]]] = {
    "ingest": (_ingest, ["source", "output"], [_add_id_options, _add_record_options]),
    "ingest-new": (_ingest_new, ["folder", "output"], []),
    "split": (_split, ["responses", "output"], [_add_split_options, _add_path_options]),
    "baseline": (_baseline, ["source"], [_add_id_options]),
    "knn": (_knn, ["source", "output"], [_add_knn_options]),
    "tune-knn": (_tune_knn, ["responses", "output"], [_add_knn_options]),
    "fit-forest": (_fit_forest, ["responses", "output"], [_add_forest_options]),
    "retrain": (
        _retrain,
        ["responses", "model", "output"],
        [_add_forest_options, _add_edit_options],
    ),
    "search-forests": (
        _search_forests,
        ["train", "val", "output"],
        [_add_grid_options, _add_seed_option],
    ),
    "forest": (_forest, ["source", "output"], [_add_grid_options, _add_split_options]),
    "score": (_score, ["model", "forms", "output"], []),
    "score-folder": (_score_folder, ["model", "folder", "output"], []),
    "query": (_query, [], [_add_query_options]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="formlearn", description="Classify survey responses.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, paths, option_groups) in _COMMANDS.items():
        command = subparsers.add_parser(
            name,
            help=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--tables",
            required=job is _query,
            help="folder of the survey's tables; without it, the standard questionnaire applies",
        )
        for path in paths:
            command.add_argument(path, help=_PATHS[path])
        for add_options in option_groups:
            add_options(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("formlearn").setLevel(logging.INFO)
    spark = build_session(f"formlearn {args.command}")
    codebook = StoredCodebook(spark, args.tables) if args.tables else STANDARD_CODEBOOK
    args.job(spark, codebook, args)


if __name__ == "__main__":
    main()
