"""Streaming jobs that maintain tables from the shop's orders and sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import lookup_join
from starloom.plans.shop import sales
from starloom.session import run_concurrently
from starloom.sources.batch_tables import BATCH_NO, BatchTable, KeyedTable, SortedTable
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_table
from starloom.streaming.runner import replay_as_stream, run_stream

_SIGN_UP_SCHEMA = "user_id bigint, signed_up_at timestamp_ntz"
_ORDER_COLUMNS = "order_id bigint, user_id bigint, product_id bigint, quantity int"
_ORDER_SCHEMA = f"{_ORDER_COLUMNS}, ordered_at timestamp_ntz"
_MATCH_SCHEMA = (
    f"{_ORDER_COLUMNS}, signed_up_at timestamp_ntz, ordered_at timestamp_ntz"
)
_FIRST_DAY_CONDITION = (
    "ordered_at - signed_up_at BETWEEN INTERVAL 0 HOURS AND INTERVAL 24 HOURS"
)


def upsert_daily_sales(
    orders: DataFrame, products: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert daily sales per product, pricing and writing only the totals each batch changes."""
    path = f"{output_dir}/daily_sales"
    table = KeyedTable(
        orders.sparkSession, path, sales.DAILY_REPORT_SCHEMA, sales.REPORT_KEYS
    )

    def write_batch(updated_totals: DataFrame, batch_no: int) -> None:
        # The join may evaluate its input twice, so materialize it to update state once per batch.
        table.upsert(
            sales.price_quantities(materialize(updated_totals), products), batch_no
        )

    quantities = sales.sum_quantities(orders, sales.order_day())
    run_stream(quantities, write_batch, output_dir, "update", interval)
    return table.read()


def append_first_day_orders(
    users: DataFrame, orders: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append orders placed within 24 hours of the user's sign-up, regardless of arrival order.

    Either side can be arbitrarily late, so a stream-stream join would keep every order in state
    indefinitely, with all of a hot user's orders in one partition. Since a user signs up only once,
    an order is instead buffered until its sign-up arrives, then matched or discarded. Each batch
    looks up only its own users and appends only new rows; resolved orders are evicted from the
    buffer at the next snapshot.
    """
    spark = orders.sparkSession
    sign_ups, pending = _open_join_state_tables(spark, output_dir)
    matches = BatchTable(spark, f"{output_dir}/first_day_orders", _MATCH_SCHEMA)

    def write_batch(events: DataFrame, batch_no: int) -> None:
        def compact_pending(old: DataFrame, new: DataFrame) -> DataFrame:
            return _get_unmatched_orders(old, sign_ups.read(batch_no + 1)).unionByName(
                new
            )

        new_users = sign_ups.add(events.filter("order_id IS NULL"), batch_no)
        new_orders = events.filter("order_id IS NOT NULL").drop("signed_up_at")
        known_users = sign_ups.read_around(new_orders, before=batch_no + 1)
        enriched = materialize(lookup_join(new_orders, known_users, ["user_id"]))
        resolved = lookup_join(
            pending.read_around(new_users, batch_no), new_users, ["user_id"], "inner"
        )
        run_concurrently(
            events.sparkSession,
            lambda: matches.write(
                enriched.unionByName(resolved).filter(_FIRST_DAY_CONDITION), batch_no
            ),
            lambda: pending.add(
                enriched.filter(f"{BATCH_NO} IS NULL"), batch_no, compact_pending
            ),
        )

    order_events = orders.filter(
        "user_id IS NOT NULL AND created_at IS NOT NULL"
    ).selectExpr(
        "id AS order_id",
        "user_id",
        "product_id",
        "quantity",
        "created_at AS ordered_at",
    )
    sign_up_events = users.selectExpr("id AS user_id", "created_at AS signed_up_at")
    all_events = order_events.unionByName(sign_up_events, allowMissingColumns=True)
    run_stream(all_events, write_batch, output_dir, interval=interval)
    return matches.read()


def waiting_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return orders buffered by :func:`append_first_day_orders` that still have no sign-up."""
    sign_ups, pending = _open_join_state_tables(spark, output_dir)
    return _get_unmatched_orders(pending.read(), sign_ups.read())


def _open_join_state_tables(
    spark: SparkSession, output_dir: str
) -> tuple[SortedTable, SortedTable]:
    sign_ups = SortedTable(spark, f"{output_dir}/sign_ups", _SIGN_UP_SCHEMA, "user_id")
    return sign_ups, SortedTable(
        spark, f"{output_dir}/waiting_orders", _ORDER_SCHEMA, "user_id"
    )


def _get_unmatched_orders(orders: DataFrame, sign_ups: DataFrame) -> DataFrame:
    return lookup_join(orders, sign_ups, ["user_id"], "left_anti")


def stream_sales_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay orders as a stream and return the per-product daily sales report."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    orders = replay_as_stream(
        read_table(spark, tables_dir, "shop_orders"), f"{job_dir}/arrivals"
    )
    return upsert_daily_sales(
        orders, read_table(spark, tables_dir, "shop_products"), job_dir
    )


def stream_signup_orders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay users and orders as streams and return orders placed within 24 hours of sign-up."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    users = replay_as_stream(
        read_table(spark, tables_dir, "shop_users"), f"{job_dir}/user_arrivals"
    )
    orders = replay_as_stream(
        read_table(spark, tables_dir, "shop_orders"), f"{job_dir}/order_arrivals"
    )
    return append_first_day_orders(users, orders, job_dir)
