import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from formlearn.operators import metrics
from formlearn.runtime import create_local_df
from tests.support import to_sorted_rows


def test_scores_match_known_values(spark):
    predictions_df = create_local_df(
        spark, zip("000112", "001101"), "label string, prediction string"
    )
    (scores,) = to_sorted_rows(metrics.scores(predictions_df, []))
    assert scores == pytest.approx((6, 3, 0.5, 0.444444, 0.5, 0.466667), abs=1e-6)


def test_scores_match_mllib(spark):
    predictions_df = spark.range(500).selectExpr(
        "double(id % 7 % 4) AS label",
        "double(if(id % 3 = 0, pmod(hash(id), 5), id % 7 % 3)) AS prediction",
    )
    scores = metrics.scores(predictions_df, []).first()
    mllib_metrics = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    for metric, mllib_metric in zip(metrics.METRICS, mllib_metrics):
        expected = MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
            predictions_df
        )
        assert scores[metric] == pytest.approx(expected)


def test_trial_without_predictions_has_null_metrics(spark):
    trials_df = create_local_df(spark, [(1,), (3,)], "k int")
    predictions_df = create_local_df(
        spark, [(1, "a", None)], "k int, label string, prediction string"
    )
    assert to_sorted_rows(
        metrics.with_trial_scores(trials_df, predictions_df, ["k"])
    ) == [
        (1, 1, 0, 0.0, 0.0, 0.0, 0.0),
        (3, 0, 0, None, None, None, None),
    ]
