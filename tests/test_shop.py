"""Tests for the shop jobs' persisted output, idempotency and failure recovery."""

import pytest
from starloom.plans.shop import deletes
from starloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_rows,
    write_tables,
)


def test_cascade_delete_preserves_other_rows_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    requests = read_rows(awkward_tables, "delete_requests")
    output_dir = tmp_path / "remaining"
    deleted_df = deletes.shop_cascade_delete(spark, awkward_tables, str(output_dir))
    remaining_rows = {}
    for name in ("shop_users", "shop_products", "shop_orders"):
        deleted_ids = {
            row.id for row in deleted_df.filter(deleted_df.table_name == name).collect()
        }
        remaining_rows[name] = [
            row
            for row in read_rows(awkward_tables, name)
            if row["id"] not in deleted_ids
        ]
        assert deleted_ids
        assert_same_rows(
            read_table(spark, output_dir, name),
            [row.values() for row in remaining_rows[name]],
        )

    original_orders_df = read_table(spark, awkward_tables, "shop_orders")
    assert not deletes.find_dangling_references(
        original_orders_df, deleted_df
    ).isEmpty()
    rerun_tables_dir = write_tables(
        tmp_path / "second", delete_requests=requests, **remaining_rows
    )
    assert deletes.shop_cascade_delete(spark, rerun_tables_dir).isEmpty()
