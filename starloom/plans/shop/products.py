"""Product stock balances, revenue ranking and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lit, struct, when

from starloom.operators.joins import lookup_join, lookup_join_all
from starloom.operators.overlap import count_shared_groups
from starloom.operators.running import OrderedSlices
from starloom.plans.shop.sales import MONEY
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table, read_tables


def compute_stock_balances(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each product's stock balance after applying orders by ``created_at``, nulls last."""
    stocks = products.selectExpr("id AS product_id", "stock")
    movements = orders.filter("product_id IS NOT NULL").selectExpr(
        "product_id", "created_at IS NULL AS is_undated", "created_at", "id", "quantity"
    )
    sort_cols = ["is_undated", "created_at", "id"]
    slices = OrderedSlices(movements, ["product_id"], sort_cols)
    running_totals = slices.running_sums(movements, taken=col("quantity"))
    exceeds_stock = col("taken") > col("stock")
    order_stats = (
        lookup_join(running_totals, stocks, ["product_id"], "inner", like=movements)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("ordered_quantity"),
            count_if(exceeds_stock).alias("short_orders"),
            F.min(when(exceeds_stock, struct(*sort_cols))).alias("first_short"),
        )
    )
    return (
        stocks.join(order_stats, "product_id", "left")
        .fillna(0, ["ordered_quantity", "short_orders"])
        .selectExpr(
            "product_id",
            "stock",
            "ordered_quantity",
            "stock - ordered_quantity AS final_balance",
            "short_orders",
            "first_short.id AS first_short_order_id",
            "first_short.created_at AS first_short_at",
        )
    )


def rank_by_revenue(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue, with their individual and cumulative revenue shares."""
    sold = orders.groupBy(col("product_id").alias("id")).agg(
        F.sum("quantity").alias("quantity")
    )
    revenue = products.join(sold, "id").selectExpr(
        "id AS product_id",
        "name AS product_name",
        f"CAST(quantity * price AS {MONEY}) AS revenue",
    )
    positive_revenue = materialize(revenue.filter("revenue > 0")).withColumn(
        "descending", -col("revenue")
    )
    slices = OrderedSlices(positive_revenue, [], ["descending", "product_id"])
    ranked = slices.running_sums(positive_revenue, place=lit(1), so_far=col("revenue"))
    total = positive_revenue.agg(F.sum("revenue").cast("double")).scalar()
    return ranked.withColumn("total", total).selectExpr(
        "product_id",
        "product_name",
        "revenue",
        "place",
        "double(revenue) / total AS revenue_share",
        "double(so_far) / total AS cumulative_share",
    )


def find_product_pairs(orders: DataFrame, min_checkouts: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_checkouts`` checkouts, with their lift.

    A checkout is the set of positive-quantity orders with the same user and timestamp.
    """
    checkout_keys = ["user_id", "created_at"]
    purchases = (
        orders.filter("quantity > 0").select(*checkout_keys, "product_id").dropna()
    )
    checkout_items = materialize(purchases.distinct())
    product_counts = checkout_items.groupBy("product_id").count()
    pairs = count_shared_groups(
        checkout_items, "product_id", checkout_keys, min_checkouts
    )
    pairs = lookup_join_all(
        materialize(pairs.toDF("product_a", "product_b", "pair_checkouts")),
        product_a=product_counts.toDF("product_a", "checkouts_a"),
        product_b=product_counts.toDF("product_b", "checkouts_b"),
    )
    total_checkouts = checkout_items.agg(
        count_distinct(*checkout_keys).cast("double")
    ).scalar()
    lift = (
        total_checkouts
        * col("pair_checkouts")
        / expr("double(checkouts_a) * checkouts_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_checkouts",
        "checkouts_a",
        "checkouts_b",
        lift.alias("lift"),
    )


def product_stock_depletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the first order that exceeds each product's remaining stock."""
    tables = read_tables(spark, tables_dir, "shop_products", "shop_orders")
    return compute_stock_balances(*tables)


def product_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank products by revenue, with the cumulative share for Pareto analysis."""
    return rank_by_revenue(
        *read_tables(spark, tables_dir, "shop_products", "shop_orders")
    )


def products_bought_together(
    spark: SparkSession, tables_dir: str, min_checkouts: int = 3
) -> DataFrame:
    """Return pairs of products ordered in the same checkout, with their lift."""
    return find_product_pairs(
        read_table(spark, tables_dir, "shop_orders"), min_checkouts
    )
