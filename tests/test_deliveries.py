"""Tests comparing incoming files with stored reviews, using hand-computed expected values."""

import json
from datetime import datetime

from starloom.plans.warehouse.deliveries import measure_drift, measure_novelty
from tests.support import assert_same_rows, make_df


def make_delivery_df(spark, **reviews_by_state):
    lines = [
        (f"review-{state}.json.gz", line_no, datetime(2024, 4, 1), json.dumps(review))
        for state, reviews in reviews_by_state.items()
        for line_no, review in enumerate(reviews, 1)
    ]
    return make_df(spark, lines, "raw_lines")


def test_drift_is_measured_in_standard_errors(spark):
    # Each state's history has a mean of 4 and a standard deviation of 1.
    history = [
        {"state": state, "rating": rating}
        for state in ("Ohio", "Iowa")
        for rating in (3, 5)
    ]
    one_star = {"rating": 1}
    delivery_df = make_delivery_df(
        spark, Ohio=[one_star] * 4, Iowa=[{"rating": 5}] * 16, Utah=[one_star]
    )
    drift_df = measure_drift(make_df(spark, history, "review_records"), delivery_df)
    assert_same_rows(
        drift_df.filter("measure = 'rating'").drop("file_name", "measure"),
        [
            ("Ohio", 4, 1.0, 4.0, -6.0, True),
            ("Iowa", 16, 5.0, 4.0, 4.0, False),
            ("Utah", 1, 1.0, None, None, False),
        ],
    )


def test_novelty_counts_null_key_duplicate_existing_and_new_records(spark):
    def make_review(review_time, user_id="u"):
        return {"gmap_id": "b", "user_id": user_id, "time": review_time}

    existing_df = make_df(spark, [("b", "u", None, 1)] * 2, "review_records")
    reviews = [
        *[make_review(1)] * 3,
        *[make_review(2)] * 2,
        make_review(3),
        *[make_review(1, None)] * 4,
        "no object",
    ]
    novelty_df = measure_novelty(existing_df, make_delivery_df(spark, Ohio=reviews))
    assert_same_rows(novelty_df, [("review-Ohio.json.gz", 10, 4, 3, 1, 2)])
