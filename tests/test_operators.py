"""Tests for operator correctness against plain Spark or Python, and for handling of data skew."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from starloom.operators import overlap
from starloom.operators.ranking import top_n_per_group
from tests.support import to_tuples


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 101 END AS key"
    value_expr = "nullif(id % 9 - 3, 2) AS v"
    return spark.range(0, 6000, numPartitions=32).selectExpr("id", key_expr, value_expr)


def largest_partition_share(df):
    sizes = Counter(
        row[-1] for row in to_tuples(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_top_n_limit_is_applied_before_shuffle(hot_rows, capsys):
    top_n_per_group(hot_rows, ["key"], [desc("id")], 3).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_group_containing_all_items_is_not_expanded_into_pairs(spark):
    """Enumerating the group's twenty billion item pairs is infeasible."""
    items_df = spark.range(200_000)
    memberships_df = items_df.selectExpr("id", "explode(array(-1, id DIV 2)) AS g")
    overlap_df = overlap.count_shared_groups(memberships_df, "id", ["g"], 2)
    assert to_tuples(overlap_df.groupBy(expr("item_b - item_a"), "shared").count()) == [
        (1, 2, 100_000)
    ]
