"""Predict ratings from review text."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, coalesce, col, lit

from starloom.functions import text
from starloom.functions.reviews import NEUTRAL_RATING, clamp_rating, has_text, is_rated
from starloom.operators.sizing import ensure_parallelism
from starloom.plans.models.holdout import split_reviews
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

_RIDGE_PENALTY = 0.002
_ITERATIONS = 20


def predict_from_text(
    training: DataFrame, reviews: DataFrame, n_features: int = 1 << 16
) -> DataFrame:
    """Add ``predicted_rating`` to ``reviews`` using ridge regression on bag-of-words features.

    Hashing into ``n_features`` buckets uses every word without having to build a vocabulary.
    """
    words = array_distinct(text.words(coalesce("text", lit(""))))
    examples = ensure_parallelism(training.select("rating", "text"))
    examples = materialize(examples.select("rating", words.alias("words")))
    if examples.isEmpty():
        return reviews.withColumn("predicted_rating", lit(float(NEUTRAL_RATING)))

    encoder = HashingTF(numFeatures=n_features, inputCol="words", outputCol="features")
    regression = LinearRegression(
        labelCol="rating",
        regParam=_RIDGE_PENALTY,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model = regression.fit(encoder.transform(examples))
    scored = model.transform(encoder.transform(reviews.withColumn("words", words)))
    predicted = clamp_rating(col("prediction")).alias("predicted_rating")
    return scored.select(*reviews.columns, predicted)


def rating_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each held-out review's actual rating and the rating predicted from its text."""
    reviews = read_table(spark, tables_dir, "review_records").filter(
        has_text() & is_rated()
    )
    reviews = reviews.select("gmap_id", "user_id", "review_time", "rating", "text")
    return predict_from_text(*split_reviews(reviews)).drop("text")
