"""Cascading deletes of users, products and the orders that reference them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import lookup_join_all
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_tables, replace_table


def cascade_delete(
    requests: DataFrame,
    users: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the three tables without the deleted rows, and return one row per deletion.

    ``output_dir`` uses the same layout as the input directory and must be a different path.
    """
    deleted_users, deleted_products = run_concurrently(
        orders.sparkSession,
        lambda: materialize(_match_delete_requests(requests, "user_id", users)),
        lambda: materialize(_match_delete_requests(requests, "product_id", products)),
    )
    flagged_orders = lookup_join_all(
        orders,
        user_id=deleted_users.toDF("user_id", "user_request"),
        product_id=deleted_products.toDF("product_id", "product_request"),
    )
    is_retained = "user_request IS NULL AND product_request IS NULL"

    deletions = flagged_orders.filter(f"NOT ({is_retained})").selectExpr(
        "'shop_orders' AS table_name",
        "id",
        """CASE WHEN product_request IS NULL THEN 'user'
                WHEN user_request IS NULL THEN 'product' ELSE 'both' END AS cause""",
        "least(user_request, product_request) AS request_id",
    )
    for name, deleted in (
        ("shop_users", deleted_users),
        ("shop_products", deleted_products),
    ):
        requested = deleted.selectExpr(
            "*", f"'{name}' AS table_name", "'requested' AS cause"
        )
        deletions = deletions.unionByName(requested)

    outputs = {
        "shop_users": users.join(deleted_users, "id", "left_anti"),
        "shop_products": products.join(deleted_products, "id", "left_anti"),
        "shop_orders": flagged_orders.filter(is_retained).select(*orders.columns),
        "deletions": deletions,
    }
    writes = [
        partial(replace_table, df, f"{output_dir}/{name}.parquet")
        for name, df in outputs.items()
    ]
    *_, stored_orders, stored_deletions = run_concurrently(orders.sparkSession, *writes)
    if not find_dangling_references(stored_orders, stored_deletions).isEmpty():
        raise RuntimeError("A remaining order refers to a deleted user or product.")
    return stored_deletions


def find_dangling_references(orders: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the deleted users and products that are still referenced by an order."""
    references = orders.selectExpr(
        "stack(2, 'shop_users', user_id, 'shop_products', product_id) AS (table_name, id)"
    )
    return deletions.join(references.distinct(), ["table_name", "id"], "left_semi")


def _match_delete_requests(
    requests: DataFrame, key_col: str, table: DataFrame
) -> DataFrame:
    """Return the ids in ``table`` requested for deletion, each with its lowest ``request_id``."""
    first_requests = (
        requests.groupBy(key_col).min("request_id").toDF("id", "request_id")
    )
    return first_requests.join(table.select("id"), "id")


def shop_cascade_delete(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested users and products and all their orders, and return the deletion log."""
    table_names = ("delete_requests", "shop_users", "shop_products", "shop_orders")
    tables = read_tables(spark, tables_dir, *table_names)
    return cascade_delete(*tables, output_dir or new_temp_path(spark, "shop"))
