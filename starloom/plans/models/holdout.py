"""Train/holdout split for reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

_HOLDOUT_CONDITION = "review_time % 5 = 0"


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews about 80/20 into training and holdout sets, dropping null timestamps.

    Splitting on ``review_time`` keeps duplicates and edits of a review from leaking across sets.
    """
    return reviews.filter(f"NOT ({_HOLDOUT_CONDITION})"), reviews.filter(
        _HOLDOUT_CONDITION
    )
