"""Predict the probability that an owner responds to a review."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit

from starloom.functions.reviews import has_response, has_text, valid_rating
from starloom.operators.joins import lookup_join
from starloom.plans.models.holdout import split_reviews
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

# Pseudo-count of reviews that smooths each owner's response rate toward the overall rate.
_PRIOR_REVIEWS = 2


def predict_responses(training: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``probability`` by logistic regression on owner response rate, rating and text presence.

    Training reviews are aggregated into at most 24 weighted rows per business. The owner's response
    rate is computed leave-one-out during training to avoid target leakage.
    """
    feature_cols = {
        "stars": coalesce(floor(valid_rating()), lit(0)),
        "has_text": has_text(),
    }
    labelled = training.withColumns(
        {**feature_cols, "label": has_response().cast("int")}
    )
    counts = materialize(labelled.groupBy("gmap_id", *feature_cols, "label").count())
    total_aggs = [F.sum("count").alias("seen"), expr("sum(count * label) AS answered")]
    review_count, response_count = counts.agg(*total_aggs).first()
    overall_rate = ((response_count or 0) + 1) / ((review_count or 0) + 2)
    if not response_count or response_count == review_count:
        return reviews.withColumn("probability", lit(overall_rate))

    def build_features(owner_reviews: str, owner_responses: str) -> Column:
        positives = f"{owner_responses} + {_PRIOR_REVIEWS * overall_rate}D"
        log_odds = (
            f"ln(({positives}) / ({owner_reviews} + {_PRIOR_REVIEWS} - ({positives})))"
        )
        one_hot_rating = ", ".join(
            f"double(stars = {rating})" for rating in range(1, 6)
        )
        return array_to_vector(
            expr(f"array({log_odds}, {one_hot_rating}, double(has_text))")
        )

    owner_stats = counts.groupBy("gmap_id").agg(*total_aggs)
    examples = counts.join(owner_stats, "gmap_id")
    examples = examples.withColumn(
        "features", build_features("seen - 1", "answered - label")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(examples)
    enriched = lookup_join(
        reviews.withColumns(feature_cols), owner_stats, ["gmap_id"]
    ).fillna(0, ["seen", "answered"])
    scored = model.transform(
        enriched.withColumn("features", build_features("seen", "answered"))
    )
    return scored.select(
        *reviews.columns, vector_to_array("probability")[1].alias("probability")
    )


def owner_response_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted response probability and actual outcome for each held-out review."""
    reviews = read_table(spark, tables_dir, "review_records").filter(
        "gmap_id IS NOT NULL"
    )
    return predict_responses(*split_reviews(reviews)).select(
        "gmap_id",
        "user_id",
        "review_time",
        has_response().alias("has_response"),
        "probability",
    )
