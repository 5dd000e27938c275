"""Encode closed-ended questions in long format, with one row per response and question."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode_outer,
    posexplode,
    sort_array,
)

from formlearn.functions.answers import scale_rating
from formlearn.operators.ranking import exact_medians


def impute_ratings(ratings: DataFrame) -> DataFrame:
    """Impute each null `rating` with its question's exact median and add a 0-1 `scaled` column."""
    # The broadcast side has one row per question.
    medians = broadcast(exact_medians(ratings, ["question"], "rating"))
    imputed_rating = coalesce(col("rating").cast("double"), "median")
    return ratings.join(medians, "question").select(
        "row_id",
        "question",
        col("rating").isNull().alias("imputed"),
        imputed_rating.alias("rating"),
        scale_rating(imputed_rating).alias("scaled"),
    )


def option_flags(selections: DataFrame) -> DataFrame:
    """Multi-hot encode each `selected` list as one 0/1 `flag` per option seen for its question."""
    options = selections.select("question", explode_outer("selected").alias("option"))
    # The broadcast side has one row per question, with array size bounded by the number of options.
    classes = options.groupBy("question").agg(
        sort_array(collect_set("option")).alias("classes")
    )
    exploded = selections.join(broadcast(classes), "question").select(
        "*", posexplode("classes").alias("class_index", "option_text")
    )
    flag = array_contains("selected", col("option_text")).cast("int")
    return exploded.select(
        "row_id", "question", "option_text", "class_index", flag.alias("flag")
    )
