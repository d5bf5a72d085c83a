"""Incremental sessionization in which late reviews can extend or merge existing sessions.

Spark's ``session_window`` emits a session only after the watermark passes it, and drops late data.
Instead, each micro-batch here rebuilds the sessions that its reviews may affect, using a stored
table of *visits*: review counts per user, business and 30-minute time slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from starloom.functions import epoch
from starloom.operators.joins import find_hot_keys, is_hot_key, lookup_join
from starloom.sources.batch_tables import BATCH_NO, SortedTable
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_table
from starloom.streaming.runner import replay_as_stream, run_stream

SESSION_GAP_MS = 30 * epoch.MINUTE_MS
_REVIEW_COLUMNS = ["user_id", "gmap_id", "review_time"]
_VISIT_SCHEMA = """
    user_id string, slot bigint, gmap_id string, first_time bigint, last_time bigint,
    reviews bigint"""
_SESSION_SCHEMA = """
    user_id string, start_time bigint, end_time bigint, review_count bigint,
    business_count bigint"""


def count_visits(reviews: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count reviews per user, business and time slot. A slot is too short to span two sessions."""
    return (
        reviews.filter(isnotnull("user_id") & epoch.is_valid_epoch_ms("review_time"))
        .groupBy(
            "user_id",
            epoch.period_index("review_time", gap_ms).alias("slot"),
            "gmap_id",
        )
        .agg(
            F.min("review_time").alias("first_time"),
            F.max("review_time").alias("last_time"),
            count("*").alias("reviews"),
        )
    )


def find_periods_to_rebuild(
    new_visits: DataFrame,
    sessions: DataFrame,
    gap_ms: int,
    skew_proxy: DataFrame | None = None,
) -> DataFrame:
    """Return each user's (since, until) range covering new visits and sessions they may extend.

    ``skew_proxy`` is a DataFrame with the same hot keys as ``sessions`` that is cheaper to scan.
    """

    def get_time_bounds(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy("user_id").agg(
            expr("min(since) since"), expr("max(until) until")
        )

    # Filter explicitly: Spark would infer this on the join branch only, preventing scan reuse.
    valid_visits = new_visits.filter("user_id IS NOT NULL")
    new_bounds = get_time_bounds(
        valid_visits.selectExpr("user_id", "first_time AS since", "last_time AS until")
    )
    is_within_gap = f"end_time >= since - {gap_ms} AND start_time <= until + {gap_ms}"
    affected = lookup_join(
        sessions, new_bounds, ["user_id"], "inner", like=skew_proxy
    ).filter(is_within_gap)
    return get_time_bounds(
        new_bounds.union(affected.select("user_id", "start_time", "end_time"))
    )


def sessionize_visits(
    visits: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    hot_users: Sequence[int] | None = None,
) -> DataFrame:
    """Group visits into sessions, each tagged with the latest batch number among its visits.

    To avoid skew, a hot user's visits are never shuffled to a single task: the window runs over one
    row per slot, and the session start times are joined back to the visits. ``hot_users`` defaults
    to the result of :func:`find_hot_keys`.
    """
    if hot_users is None:
        hot_users = find_hot_keys(visits, ["user_id"])
    is_hot = is_hot_key(["user_id"], hot_users)
    non_hot_visits = _with_start_time(visits.filter(~is_hot), gap_ms)
    sessions = _aggregate_sessions(
        _nullify_duplicate_businesses(non_hot_visits), count("gmap_id")
    )
    if not hot_users:
        return sessions
    hot_visits = visits.filter(is_hot)
    slot_keys = ["user_id", "slot"]
    slot_ranges = hot_visits.groupBy(*slot_keys).agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    session_starts = _with_start_time(slot_ranges, gap_ms).select(
        *slot_keys, "start_time"
    )
    sessionized = lookup_join(hot_visits, session_starts, slot_keys, "inner")
    return sessions.unionByName(
        _aggregate_sessions(sessionized, count_distinct("gmap_id"))
    )


def _with_start_time(ranges: DataFrame, gap_ms: int) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("first_time") - prev_max_end > gap_ms, lit(True))
    flagged = ranges.withColumn("opening", when(is_session_start, col("first_time")))
    return flagged.withColumn("start_time", F.max("opening").over(window))


def _nullify_duplicate_businesses(visits: DataFrame) -> DataFrame:
    """Null out duplicate ``gmap_id`` values per session; uses less memory than a distinct count."""
    window = Window.partitionBy("user_id", "start_time", "gmap_id").orderBy(
        "first_time"
    )
    return visits.withColumn(
        "gmap_id", when(row_number().over(window) == 1, col("gmap_id"))
    )


def _aggregate_sessions(visits: DataFrame, business_count: Column) -> DataFrame:
    return visits.groupBy("user_id", "start_time").agg(
        F.max("last_time").alias("end_time"),
        F.sum("reviews").alias("review_count"),
        business_count.alias("business_count"),
        F.max(BATCH_NO).alias(BATCH_NO),
    )


def drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions whose time range is contained in another session of the same user.

    Sessions only grow, so a stored session is stale if and only if another one covers it.
    """
    sort_order = ["start_time", desc("end_time"), desc("review_count")]
    window = Window.partitionBy("user_id").orderBy(*sort_order)
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn("is_covered", col("end_time") <= prev_max_end)
    return flagged.filter("is_covered IS NOT TRUE").drop("is_covered")


def maintain_sessions(
    reviews: DataFrame,
    output_dir: str,
    gap_ms: int = SESSION_GAP_MS,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain a table of user sessions, including those that are still open."""
    visits = SortedTable(
        reviews.sparkSession, f"{output_dir}/visits", _VISIT_SCHEMA, "user_id"
    )
    sessions = SortedTable(
        reviews.sparkSession, f"{output_dir}/sessions", _SESSION_SCHEMA, "user_id"
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_visits = visits.add(count_visits(batch_df, gap_ms), batch_no)
        user_keys = visits.keys_to_seek(new_visits)
        stored_visits = visits.read_around(user_keys, batch_no + 1)
        prev_sessions = sessions.read_around(user_keys, batch_no)
        hot_users = find_hot_keys(stored_visits, ["user_id"])
        # A user never has more sessions than visits, so without hot users neither join is skewed.
        skew_proxy = None if hot_users else stored_visits.limit(0)
        periods = materialize(
            find_periods_to_rebuild(new_visits, prev_sessions, gap_ms, skew_proxy)
        )
        candidates = lookup_join(
            stored_visits, periods, ["user_id"], "inner", like=skew_proxy
        )
        affected = candidates.filter("first_time BETWEEN since AND until")
        # These visits are read more than once only when there are hot users.
        rebuilt = sessionize_visits(
            materialize(affected) if hot_users else affected, gap_ms, hot_users
        )
        updated = rebuilt.filter(col(BATCH_NO) == batch_no).drop(BATCH_NO)
        sessions.add(
            updated,
            batch_no,
            lambda old, new: drop_superseded_sessions(old.unionByName(new)),
        )

    run_stream(
        reviews.select(*_REVIEW_COLUMNS), write_batch, output_dir, interval=interval
    )
    return drop_superseded_sessions(sessions.read())


def stream_reviewer_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay reviews as a stream and sessionize them per user with a 30-minute inactivity gap."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    reviews = read_table(spark, tables_dir, "review_records").select(*_REVIEW_COLUMNS)
    return maintain_sessions(replay_as_stream(reviews, f"{job_dir}/arrivals"), job_dir)
