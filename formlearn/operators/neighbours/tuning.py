"""Model selection for nearest neighbours. One search is reused for every candidate `k`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode, lit, row_number, when

from formlearn.codebook import Codebook
from formlearn.functions.literals import int_array
from formlearn.operators import metrics
from formlearn.operators.encoder import Encoder, compute_feature_counts
from formlearn.operators.features import FeatureSet
from formlearn.operators.neighbours.index import NeighbourIndex
from formlearn.operators.neighbours.voting import majority_vote, majority_vote_per_k
from formlearn.operators.ranking import first_per_group
from formlearn.operators.recipes import FEATURE_GROUPS, Recipe, get_group_questions
from formlearn.runtime import run_in_parallel, materialize, create_local_df

K_CANDIDATES = (1, 3, 5, 7, 9, 11, 13, 15)


def train_index(
    features: FeatureSet, k: int, recall: float | None = None
) -> NeighbourIndex:
    """Build a neighbour index over the train split."""
    return NeighbourIndex(features.part("train"), k, features.encoder.width, recall)


def classify(features: FeatureSet, k: int) -> DataFrame:
    """Predict each response's label from its `k` nearest train rows, including self-matches."""
    return majority_vote(
        train_index(features, k).search(features.rows, col("split") == "train"), k
    )


@dataclass
class KSearchResult:
    """Validation scores for each `k`, the best `k`, and the index to reuse for prediction.

    `validation` holds the materialized neighbours of the validation rows.
    """

    trials: DataFrame
    best_k: int
    index: NeighbourIndex
    validation: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        return majority_vote(self.index.search(rows), self.best_k)

    def predict_splits(self, features: FeatureSet) -> DataFrame:
        """Predict all splits of the features used for tuning, reusing the validation neighbours."""
        train_test_df = self.index.search(
            features.part("train", "test"), col("split") == "train"
        )
        return majority_vote(train_test_df.unionByName(self.validation), self.best_k)


def search_k(
    features: FeatureSet, ks: Sequence[int] = K_CANDIDATES, recall: float | None = None
) -> KSearchResult:
    """Select the `k` with the most correct validation predictions; ties go to the first listed."""
    ks = list(dict.fromkeys(ks))
    if min(ks, default=0) < 1:
        raise ValueError("There must be a k to try, and each must be at least 1.")
    index = train_index(features, max(ks), recall)
    validation = materialize(index.search(features.part("val")))
    predictions = majority_vote_per_k(validation, ks)
    candidates = create_local_df(
        features.parsed.sparkSession, [(k,) for k in ks], "k int"
    )
    trials = materialize(metrics.with_trial_scores(candidates, predictions, ["k"]))
    best_k = max(ks, key=dict(trials.select("k", "n_correct").collect()).get)
    return KSearchResult(
        trials.withColumn("is_best", col("k") == best_k), best_k, index, validation
    )


def _with_best_k(
    trials: DataFrame, neighbours_df: DataFrame, key: str, ks: Sequence[int]
) -> DataFrame:
    """Add `best_k`, `n_correct` and `accuracy` to each trial, computed from its neighbours."""
    scores = metrics.accuracy(majority_vote_per_k(neighbours_df, ks), [key, "k"])
    scored = trials.withColumn("k", explode(int_array(ks))).join(
        scores, [key, "k"], "left"
    )
    sort_keys = [desc("n_correct"), "k"]
    best = first_per_group(scored.fillna(0, ["n_correct"]), trials.columns, sort_keys)
    return best.selectExpr(
        *trials.drop(key).columns, "k AS best_k", "n_correct", "accuracy"
    )


def search_feature_groups(
    features: FeatureSet,
    option_lists: Mapping[str, Sequence[str]],
    ks: Sequence[int] = K_CANDIDATES,
) -> DataFrame:
    """Rank every combination of feature groups under each option list, tuning `k` for each."""
    sizes = range(1, len(FEATURE_GROUPS) + 1)
    subsets = [
        groups for size in sizes for groups in combinations(FEATURE_GROUPS, size)
    ]
    view_by_trial = {
        ("+".join(groups), name): features.encoder.positions(
            get_group_questions(groups), options
        )
        for groups, (name, options) in product(subsets, option_lists.items())
    }
    views = sorted(set(view_by_trial.values()))
    trials = create_local_df(
        features.parsed.sparkSession,
        [
            (*trial, len(view), views.index(view))
            for trial, view in view_by_trial.items()
        ],
        "feature_groups string, option_list string, n_features int, view_no int",
    )
    neighbours_df = train_index(features, max(ks)).search_views(
        features.part("val"), views
    )
    rank_window = Window.orderBy(desc("n_correct"), "feature_groups", "option_list")
    scored = _with_best_k(trials, neighbours_df, "view_no", ks)
    return scored.withColumn("trial_rank", row_number().over(rank_window))


def search_text_settings(
    features: FeatureSet,
    vocabulary_sizes: Sequence[int],
    ks: Sequence[int] = K_CANDIDATES,
) -> DataFrame:
    """Evaluate term counts and TF-IDF at each vocabulary size, tuning `k` for each.

    `features` must be fitted with the largest size; its vocabulary is truncated for the others.
    """
    spark = features.parsed.sparkSession
    settings = list(product(vocabulary_sizes, (False, True)))
    encoders = [features.encoder.with_text_settings(*setting) for setting in settings]

    def find_neighbours(trial_no: int) -> DataFrame:
        variant = FeatureSet(features.parsed, encoders[trial_no])
        neighbours_df = train_index(variant, max(ks)).search(variant.part("val"))
        return materialize(neighbours_df.withColumn("trial_no", lit(trial_no)))

    neighbours_df = reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, find_neighbours, range(len(settings))),
    )
    trials = create_local_df(
        spark,
        [(*settings[i], encoder.width, i) for i, encoder in enumerate(encoders)],
        "max_features int, use_tfidf boolean, n_features int, trial_no int",
    )
    return _with_best_k(trials, neighbours_df, "trial_no", ks)


def cross_validate(
    parsed: DataFrame,
    recipe: Recipe,
    codebook: Codebook,
    ks: Sequence[int] = K_CANDIDATES,
) -> DataFrame:
    """Compute accuracy per `k` and `fold`, fitting each encoder on the other folds only."""
    parsed = materialize(parsed)
    fold_counts = materialize(compute_feature_counts(parsed, recipe, by=["fold"]))
    folds = [row.fold for row in fold_counts.select("fold").distinct().collect()]
    if not folds:
        raise ValueError("Cross-validation needs usable responses.")

    def find_neighbours(fold: int) -> DataFrame:
        grouped = fold_counts.filter(col("fold") != fold).groupBy("question", "term")
        train_counts = grouped.agg(
            *[F.sum(name).alias(name) for name in ("total_count", "n_rows")]
        )
        encoder = Encoder.from_tally(train_counts, recipe, codebook)
        split = when(col("fold") == fold, "val").otherwise("train")
        features = FeatureSet(parsed.withColumn("split", split), encoder)
        neighbours_df = train_index(features, max(ks)).search(features.part("val"))
        return materialize(neighbours_df.withColumn("fold", lit(fold)))

    neighbours_df = reduce(
        DataFrame.unionByName,
        run_in_parallel(parsed.sparkSession, find_neighbours, folds),
    )
    scores = metrics.accuracy(majority_vote_per_k(neighbours_df, ks), ["fold", "k"])
    return scores.withColumn(
        "mean_accuracy", avg("accuracy").over(Window.partitionBy("k"))
    )


def compare_encoder_fits(features: FeatureSet, codebook: Codebook, k: int) -> DataFrame:
    """Compare held-out accuracy between the train encoder and one refitted on each held-out split.

    After refitting, a column may represent different terms in train and held-out rows. If the
    number of columns also changes, prediction is impossible and the scores are null.
    """
    spark = features.parsed.sparkSession
    index = train_index(features, k)
    trials = [
        (split, fitted_on)
        for split in ("val", "test")
        for fitted_on in ("train", split)
    ]

    def encode_trial(trial_no: int) -> tuple[int, DataFrame]:
        split, fitted_on = trials[trial_no]
        rows = features.parsed.filter(col("split") == split)
        encoder = features.encoder
        if fitted_on == split:
            encoder = Encoder.fit(rows, encoder.recipe, codebook)
        vectors = encoder.vectorize(rows, ["label"])
        return encoder.width, vectors.withColumn("trial_no", lit(trial_no))

    # Run one search for all trials so that identical vectors are deduplicated across encoders.
    encoded = run_in_parallel(spark, encode_trial, range(len(trials)))
    queries = reduce(
        DataFrame.unionByName, (df for width, df in encoded if width == index.width)
    )
    predictions = materialize(
        majority_vote(index.search(queries), k).drop("neighbours")
    )

    def score_trial(trial_no: int) -> tuple:
        width, rows = encoded[trial_no]
        if width != index.width:
            return *trials[trial_no], width, rows.count(), None, None
        trial_predictions = predictions.filter(col("trial_no") == trial_no)
        return (
            *trials[trial_no],
            width,
            *metrics.accuracy(trial_predictions, []).first(),
        )

    return create_local_df(
        spark,
        run_in_parallel(spark, score_trial, range(len(trials))),
        "split string, fitted_on string, n_features int, n_rows bigint, n_correct bigint, "
        "accuracy double",
    )


def select_questions(features: FeatureSet, k: int = 3) -> DataFrame:
    """Run greedy forward selection over questions until validation accuracy stops improving."""
    encoder = features.encoder
    index = train_index(features, k)
    val_df = materialize(features.part("val"))
    selected, steps, best_score = [], [], 0
    while candidates := sorted(set(encoder.recipe.questions) - set(selected)):
        views = [encoder.positions([*selected, question]) for question in candidates]
        scores = metrics.accuracy(
            majority_vote(index.search_views(val_df, views), k), ["view_no"]
        )
        best = scores.orderBy(desc("n_correct"), "view_no").first()
        if best is None or best.n_correct <= best_score:
            break
        selected.append(candidates[best.view_no])
        best_score = best.n_correct
        steps.append(
            (
                len(selected),
                selected[-1],
                len(views[best.view_no]),
                best_score,
                best.accuracy,
            )
        )
    schema = "round_no int, question string, n_features int, n_correct bigint, accuracy double"
    return create_local_df(val_df.sparkSession, steps, schema)
