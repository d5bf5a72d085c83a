"""Order summaries per shop user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.operators.joins import lookup_join
from starloom.plans.shop.sales import MONEY
from starloom.sources.tables import read_tables


def summarize_customers(
    users: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one summary row per user, excluding orders with no matching product."""
    prices = products.selectExpr("id AS product_id", "price")
    priced = lookup_join(
        orders.filter("user_id IS NOT NULL"), prices, ["product_id"], "inner"
    )
    # Aggregate by (user, product) and (user, checkout) in one pass; checkouts have a null product_id.
    subtotals = priced.groupingSets(
        [["user_id", "product_id", "price"], ["user_id", "created_at"]],
        *("user_id", "product_id", "price", "created_at"),
    ).agg(count("*").alias("orders"), F.sum("quantity").alias("quantity"))
    per_user = subtotals.groupBy("user_id").agg(
        expr("sum(orders) FILTER (WHERE product_id IS NOT NULL) AS order_count"),
        expr("count(created_at) AS checkout_count"),
        expr("sum(quantity * price) AS total_spent"),
        expr("min(created_at) AS first_order_at"),
        expr("max(created_at) AS last_order_at"),
        expr(
            "min(struct(-quantity, product_id)) FILTER (WHERE product_id IS NOT NULL) AS best"
        ),
    )
    all_users = users.selectExpr("id AS user_id", "email").join(
        per_user, "user_id", "left"
    )
    return all_users.selectExpr(
        "user_id",
        "email",
        "coalesce(order_count, 0) AS order_count",
        "coalesce(checkout_count, 0) AS checkout_count",
        f"CAST(coalesce(total_spent, 0) AS {MONEY}) AS total_spent",
        "first_order_at",
        "last_order_at",
        "best.product_id AS favourite_product_id",
    )


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each user's orders, checkouts, spend, first and last order and favourite product."""
    tables = read_tables(
        spark, tables_dir, "shop_users", "shop_orders", "shop_products"
    )
    return summarize_customers(*tables)
