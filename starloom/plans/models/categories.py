"""Predict a business's main category from its name, description and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    log,
    right,
)

from starloom.functions import text
from starloom.functions.reviews import main_category
from starloom.operators.joins import lookup_join
from starloom.operators.ranking import top_n_per_group
from starloom.operators.sizing import ensure_parallelism
from starloom.plans.warehouse.records import current_businesses
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_tables

# A business is held out if its id ends in one of these characters.
_HOLDOUT_SUFFIXES = ("0", "1", "2")
# Pseudo-count of businesses added per word, distributed according to the category prior.
_SMOOTHING = 3


def count_business_words(businesses: DataFrame, review_records: DataFrame) -> DataFrame:
    """Count the texts containing each word per business. Name words are counted separately."""
    reviews = ensure_parallelism(review_records.select("gmap_id", "text").dropna())
    business_texts = businesses.selectExpr(
        "gmap_id", "stack(2, name, true, description, false) AS (text, in_name)"
    )
    texts = reviews.withColumn("in_name", lit(False)).unionByName(business_texts)
    word = explode(array_distinct(text.words("text"))).alias("word")
    return (
        texts.select("gmap_id", "in_name", word)
        .groupBy("gmap_id", "in_name", "word")
        .count()
    )


def predict_categories(
    labelled: DataFrame, unlabelled: DataFrame, words: DataFrame
) -> DataFrame:
    """Add ``predicted_category`` to ``unlabelled``, training on (gmap_id, main_category) rows.

    Each word votes for its most frequent category, weighted by the information it carries about
    that category. The model has one row per word regardless of the number of categories.
    """
    term_keys = ["in_name", "word"]
    class_sizes = labelled.groupBy("main_category").agg(count("*").alias("size"))
    total, majority_class = class_sizes.selectExpr(
        "sum(size)", "min(struct(-size, main_category)).main_category"
    ).first()
    top_classes = (
        lookup_join(words, labelled, ["gmap_id"], "inner")
        .groupBy(*term_keys, "main_category")
        .agg(count("*").alias("hits"))
        .groupBy(*term_keys)
        .agg(
            expr("max(struct(hits, main_category)) AS top"), F.sum("hits").alias("uses")
        )
        .selectExpr(*term_keys, "top.main_category", "top.hits", "uses")
    )
    prior = col("size") / (total or 1)
    posterior = (col("hits") + _SMOOTHING * prior) / (col("uses") + _SMOOTHING)
    strength = (posterior * log(posterior / prior)).alias("strength")
    model = lookup_join(top_classes, class_sizes, ["main_category"]).select(
        *term_keys, "main_category", strength
    )
    model = materialize(model.filter("strength > 0"))

    unlabelled_words = lookup_join(
        words, unlabelled.select("gmap_id"), ["gmap_id"], "left_semi"
    )
    votes = (
        lookup_join(unlabelled_words, model, term_keys, "inner")
        .groupBy("gmap_id", col("main_category").alias("choice"))
        .agg(expr("round(sum(strength * log1p(count)), 9) AS votes"))
    )
    predictions = top_n_per_group(votes, ["gmap_id"], [desc("votes"), "choice"], 1)
    predicted = coalesce("choice", lit(majority_class)).alias("predicted_category")
    return unlabelled.join(predictions, "gmap_id", "left").select(
        *unlabelled.columns, predicted
    )


def business_category_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the main category of each unlabelled or held-out business."""
    records, reviews = read_tables(
        spark, tables_dir, "business_records", "review_records"
    )
    businesses = materialize(
        current_businesses(
            records, "name", "description", main_category().alias("main_category")
        )
    )
    needs_prediction = isnull("main_category") | right("gmap_id", lit(1)).isin(
        *_HOLDOUT_SUFFIXES
    )
    labels = businesses.select("gmap_id", "main_category")
    words = materialize(count_business_words(businesses, reviews))
    return predict_categories(
        labels.filter(~needs_prediction), labels.filter(needs_prediction), words
    )
