"""Topic modelling of each business's reviews with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    struct,
)

from starloom.functions import text
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import task_count, ensure_parallelism
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

_TOP_WORDS = 8
# Feature hashing bounds the model size without truncating the vocabulary.
_FEATURES_PER_WORD = 8
_MAX_FEATURES = 1 << 18


def count_words(review_records: DataFrame) -> DataFrame:
    """Return the ``count`` of reviews containing each word, per business."""
    reviews = ensure_parallelism(review_records.select("gmap_id", "text").dropna())
    word = explode(array_distinct(text.words("text"))).alias("word")
    return reviews.select("gmap_id", word).groupBy("gmap_id", "word").count()


def select_informative_words(counts: DataFrame) -> DataFrame:
    """Return (word, uses) for the words that are concentrated in particular businesses.

    A word is informative if, given that it occurs in one review of a business, its rate in that
    business's other reviews is at least twice the corpus rate. This filters out stop words and
    generic praise in any language. If no word qualifies, all words are returned.
    """
    doc_lengths = counts.groupBy("gmap_id").agg(F.sum("count").alias("length"))
    word_stats = materialize(
        lookup_join(counts, doc_lengths, ["gmap_id"])
        .groupBy("word")
        .agg(
            F.sum("count").alias("uses"),
            expr("sum(count * ((count - 1) / length)) / sum(count) AS local_rate"),
        )
        .withColumn("all_uses", counts.agg(F.sum("count")).scalar())
        .withColumn("belongs", expr("local_rate >= 2 * uses / all_uses AND uses >= 5"))
    )
    informative = word_stats.filter("belongs")
    return (word_stats if informative.isEmpty() else informative).select("word", "uses")


def compute_topic_distributions(
    review_records: DataFrame, topics: int = 12, iterations: int = 12, seed: int = 1
) -> DataFrame:
    """Return one row per reviewed business and topic, with its ``share`` and ``top_words``.

    A business's shares sum to 1. They are uniform if its ``word_count`` (occurrences of informative
    words in its reviews) is 0. Each business is one document, and each iteration uses the full corpus.
    """
    counts = materialize(count_words(review_records))
    businesses = review_records.select("gmap_id").dropna().distinct()
    vocabulary = select_informative_words(counts)
    if n_features := min(_FEATURES_PER_WORD * vocabulary.count(), _MAX_FEATURES):
        documents = materialize(_vectorize_documents(counts, vocabulary, n_features))
        lda = LDA(
            k=topics,
            maxIter=iterations,
            learningOffset=1.0,
            subsamplingRate=1.0,
            seed=seed,
        )
        model = lda.fit(documents)
        labels = _top_words(model.topicsMatrix().toArray().T, vocabulary)
        scored = model.transform(documents).withColumn(
            "mix", vector_to_array("topicDistribution")
        )
        business_topics = businesses.join(scored, "gmap_id", "left")
    else:
        labels = [""] * topics
        business_topics = businesses.withColumns(
            {"mix": lit(None), "word_count": lit(None)}
        )
    distribution = coalesce("mix", array_repeat(lit(1 / topics), topics))
    return business_topics.select(
        "*", posexplode(distribution).alias("topic", "share")
    ).select(
        "gmap_id",
        "topic",
        "share",
        get(lit(labels), "topic").alias("top_words"),
        expr("coalesce(word_count, 0L) AS word_count"),
    )


def _top_words(weights: np.ndarray, vocabulary: DataFrame) -> list[str]:
    """Label each topic with the most frequent word in each of its top-weighted hash buckets."""
    top_indices = (-weights).argsort(kind="stable")[:, :_TOP_WORDS]
    # HashingTF hashes an integer term the same way as the SQL hash function.
    hashed = vocabulary.withColumn(
        "feature", pmod(F.hash(F.hash("word")), weights.shape[1])
    )
    buckets = hashed.filter(col("feature").isin(top_indices.ravel().tolist())).groupBy(
        "feature"
    )
    word_by_index = dict(buckets.agg(F.max(struct("uses", "word"))["word"]).collect())
    return [
        ", ".join(word_by_index[i] for i in row if i in word_by_index)
        for row in top_indices
    ]


def _vectorize_documents(
    counts: DataFrame, vocabulary: DataFrame, n_features: int
) -> DataFrame:
    spark = counts.sparkSession
    vocab_counts = lookup_join(counts, vocabulary.select("word"), ["word"], "left_semi")
    # Log-scale the counts so that a heavily reviewed business does not get topics of its own.
    scaled_terms = expr("array_repeat(hash(word), int(round(log2(1 + count))))")
    documents = (
        vocab_counts.repartition(task_count(spark), "gmap_id")
        .groupBy("gmap_id")
        .agg(
            F.sum("count").alias("word_count"),
            flatten(collect_list(scaled_terms)).alias("bag"),
        )
    )
    encoder = HashingTF(numFeatures=n_features, inputCol="bag", outputCol="features")
    return encoder.transform(documents).drop("bag")


def review_topics(spark: SparkSession, tables_dir: str, topics: int = 12) -> DataFrame:
    """Return each business's topic distribution, with the top words for each topic."""
    return compute_topic_distributions(
        read_table(spark, tables_dir, "review_records"), topics
    )
