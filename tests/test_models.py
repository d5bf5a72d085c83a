"""Evaluate the models on held-out rows, whose labels must not leak into training."""

import itertools
import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from starloom.plans.models.categories import business_category_prediction
from starloom.plans.models.demand import product_demand_forecast
from starloom.plans.models.ratings import bias_adjusted_ratings, rating_prediction
from starloom.plans.models.recommendations import business_recommendations
from starloom.plans.models.responses import owner_response_propensity
from starloom.plans.models.segments import reviewer_segments
from starloom.plans.models.sentiment import predict_from_text, rating_from_text
from starloom.plans.models.topics import review_topics, compute_topic_distributions
from tests.support import assert_same_rows, make_df, sql_rows, to_tuples, write_tables

RATED = "rating BETWEEN 1 AND 5"
RATED_WITH_TEXT = f"{RATED} AND text <> ''"
HAS_USER_AND_BUSINESS = "user_id IS NOT NULL AND gmap_id IS NOT NULL"
MODELS = [
    bias_adjusted_ratings,
    business_category_prediction,
    business_recommendations,
    owner_response_propensity,
    product_demand_forecast,
    rating_from_text,
    rating_prediction,
    review_topics,
    reviewer_segments,
]


def reviews(tables_dir, columns, condition, held_out):
    split_op = "=" if held_out else "<>"
    query = f"SELECT {columns} FROM review_records WHERE {condition} AND review_time % 5 {split_op} 0"
    return sql_rows(tables_dir, query)


def relative_rmse(predictions_df, tables_dir, condition):
    """Return the RMSE relative to a baseline that always predicts the training mean."""
    [(train_mean,)] = reviews(tables_dir, "avg(rating)", condition, held_out=False)
    actual, predicted = np.array(
        to_tuples(predictions_df.select("rating", "predicted_rating"))
    ).T
    return math.sqrt(
        ((actual - predicted) ** 2).sum() / ((actual - train_mean) ** 2).sum()
    )


def hit_lift_over_popularity(recommendations_df, tables_dir):
    train_pairs = set(
        reviews(tables_dir, "user_id, gmap_id", HAS_USER_AND_BUSINESS, held_out=False)
    )
    held_out_pairs = set(
        reviews(tables_dir, "user_id, gmap_id", HAS_USER_AND_BUSINESS, held_out=True)
    )
    popularity = Counter(business for _, business in train_pairs)
    ranked_businesses = sorted(
        popularity, key=lambda business: (-popularity[business], business)
    )
    baseline_hits = 0
    for user, seen_count in Counter(user for user, _ in train_pairs).items():
        unseen_pairs = [
            (user, b)
            for b in ranked_businesses[: seen_count + 10]
            if (user, b) not in train_pairs
        ]
        baseline_hits += len(held_out_pairs.intersection(unseen_pairs[:10]))
    return (
        len(
            held_out_pairs.intersection(
                to_tuples(recommendations_df.select("user_id", "gmap_id"))
            )
        )
        / baseline_hits
    )


def area_under_curve(scored_pdf):
    positives = scored_pdf.has_response.sum()
    negatives = (~scored_pdf.has_response).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.has_response].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def segment_quality(users_pdf):
    """Return the fraction of users nearest their own centroid and the unexplained variance ratio."""
    features = users_pdf[
        ["review_count", "avg_rating", "text_rate", "picture_rate"]
    ].to_numpy(float)
    features[:, 0] = np.log(features[:, 0])
    features = (features - features.mean(0)) / features.std(0)
    segments = users_pdf.segment.to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    return (nearest == segments).mean(), (
        (features - centroids[segments]) ** 2
    ).sum() / (features**2).sum()


def relative_mae(forecast_pdf):
    errors_pdf = forecast_pdf[["forecast_orders", "baseline_orders"]].sub(
        forecast_pdf.actual_orders, axis=0
    )
    return (
        errors_pdf.forecast_orders.abs().sum() / errors_pdf.baseline_orders.abs().sum()
    )


def topic_purity(topics_pdf, tables_dir):
    """Return the category purity of businesses by dominant topic and the majority-class baseline."""
    query = "SELECT gmap_id, arg_max(category[1], record_no) FROM business_records GROUP BY 1"
    dominant_pdf = (
        topics_pdf[topics_pdf.word_count >= 10]
        .sort_values("share")
        .groupby("gmap_id")
        .last()
    )
    dominant_pdf["category"] = dominant_pdf.index.map(dict(sql_rows(tables_dir, query)))
    counts = dominant_pdf.groupby(["topic", "category"]).size()
    by_topic = counts.groupby("topic").max().sum()
    overall = counts.groupby("category").sum().max()
    return by_topic / counts.sum(), overall / counts.sum()


def test_rating_from_text_beats_mean_baseline(spark, sample_tables):
    predictions_df = rating_from_text(spark, sample_tables)
    assert relative_rmse(predictions_df, sample_tables, RATED_WITH_TEXT) <= 0.8


def test_rating_prediction_beats_mean_baseline(spark, sample_tables):
    predictions_df = rating_prediction(spark, sample_tables)
    assert (
        relative_rmse(
            predictions_df, sample_tables, f"{RATED} AND {HAS_USER_AND_BUSINESS}"
        )
        <= 0.93
    )


def test_recommendations_beat_popularity_baseline(spark, sample_tables):
    recommendations_df = business_recommendations(spark, sample_tables)
    assert hit_lift_over_popularity(recommendations_df, sample_tables) >= 1.2


def test_response_propensity_has_high_auc_and_is_calibrated(spark, sample_tables):
    scored_pdf = owner_response_propensity(spark, sample_tables).toPandas()
    assert area_under_curve(scored_pdf) >= 0.8
    assert abs(scored_pdf.probability.mean() - scored_pdf.has_response.mean()) <= 0.04


def test_category_prediction_meets_accuracy_threshold(spark, sample_tables):
    held_out = business_category_prediction(spark, sample_tables).dropna().toPandas()
    assert (held_out.main_category == held_out.predicted_category).mean() >= 0.55


def test_segments_are_compact(spark, sample_tables):
    users_pdf = reviewer_segments(spark, sample_tables).toPandas()
    assert set(users_pdf.segment) == set(range(5))
    nearest_centroid_rate, unexplained_variance = segment_quality(users_pdf)
    assert nearest_centroid_rate >= 0.9 and unexplained_variance <= 0.56


def test_forecast_beats_yearly_average_baseline(spark, sample_tables):
    forecast_pdf = product_demand_forecast(spark, sample_tables).toPandas()
    assert relative_mae(forecast_pdf) <= 0.9


def test_topics_recover_categories_without_labels(spark, sample_tables):
    purity, baseline_purity = topic_purity(
        review_topics(spark, sample_tables).toPandas(), sample_tables
    )
    assert purity >= 2.5 * baseline_purity


def test_segment_features_match_sql(spark, awkward_tables):
    expected = sql_rows(
        awkward_tables,
        f"""SELECT user_id, count(*), avg(rating), count(*) FILTER (text <> '') / count(*),
                   count(*) FILTER (len(pics) > 0) / count(*)
            FROM review_records WHERE user_id IS NOT NULL AND {RATED} GROUP BY 1""",
    )
    assert_same_rows(reviewer_segments(spark, awkward_tables).drop("segment"), expected)


def test_topic_shares_sum_to_one_per_business(spark, awkward_tables):
    totals_df = (
        review_topics(spark, awkward_tables, topics=3).groupBy("gmap_id").sum("share")
    )
    query = "SELECT DISTINCT gmap_id, 1::DOUBLE FROM review_records WHERE gmap_id IS NOT NULL"
    assert_same_rows(totals_df, sql_rows(awkward_tables, query))


def test_rare_predictive_word_is_retained_in_large_vocabulary(spark):
    words = [
        "".join(letters) for letters in itertools.product("abcdefghijklmn", repeat=3)
    ]
    rows = [(f"b{n}", " ".join(words[n::4]), 4.0) for n in range(4) for _ in range(30)]
    rows += [("rare", "mouldy", 1.0)] * 10 + [("silent", "", 4.0)] * 10
    reviews_df = make_df(spark, rows, "gmap_id string, text string, rating double")
    predicted = dict(
        to_tuples(predict_from_text(reviews_df, reviews_df).drop("text", "rating"))
    )
    assert predicted["rare"] < 2 and predicted["silent"] > 3
    word_counts = dict(
        to_tuples(
            compute_topic_distributions(reviews_df, 5, iterations=2).select(
                "gmap_id", "word_count"
            )
        )
    )
    assert word_counts["rare"] == 10 and word_counts["b0"] == 30 * len(words) // 4


def test_forecast_uses_orders_before_baseline_window(spark, tmp_path):
    orders = [(n, None, 1, 1, datetime(2022, 12, 30)) for n in range(20)]
    orders += [(20 + n, None, 1 + n % 2, 1, datetime(2023, 11, 1)) for n in range(100)]
    tables_dir = write_tables(
        tmp_path, shop_products=[{"id": 1}, {"id": 2}], shop_orders=orders
    )
    old_product, new_product = sorted(
        product_demand_forecast(spark, tables_dir).collect()
    )
    assert old_product.baseline_orders == new_product.baseline_orders
    assert old_product.forecast_orders != pytest.approx(new_product.forecast_orders)


def test_forecast_windows_are_start_inclusive_and_end_exclusive(spark, tmp_path):
    history_times = [
        datetime(2023, 1, 1, 23, 59, 59, 999_999),
        datetime(2023, 1, 2),
        None,
    ]
    history_times += [datetime(2023, 12, 3, 23, 59, 59, 999_999)]
    held_out_times = [
        datetime(2023, 12, 4),
        datetime(2023, 12, 31, 23, 59, 59, 999_999),
    ]
    held_out_times += [datetime(2024, 1, 1)]
    orders = [(1, time) for time in history_times + held_out_times] + [
        (2, time) for time in history_times
    ]
    tables_dir = write_tables(
        tmp_path,
        shop_products=[{"id": n} for n in (1, 2, 3)],
        shop_orders=[
            (n, None, product, -1, time) for n, (product, time) in enumerate(orders)
        ],
    )
    first, second, never_ordered = sorted(
        to_tuples(product_demand_forecast(spark, tables_dir))
    )
    assert first[:3] == (1, 2, 2 / 12) and second[:3] == (2, 0, 2 / 12)
    assert first[3] == second[3]
    assert never_ordered == (3, 0, 0, 0)


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_tables, model):
    assert model(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "model",
    [rating_from_text, rating_prediction, owner_response_propensity, reviewer_segments],
)
def test_single_held_out_review_gets_prediction(spark, tmp_path, model):
    review = {
        "gmap_id": "b",
        "user_id": "u",
        "review_time": 5,
        "rating": 4.0,
        "text": "!",
    }
    [row] = model(spark, write_tables(tmp_path, review_records=[review])).collect()
    assert row[-1] is not None
