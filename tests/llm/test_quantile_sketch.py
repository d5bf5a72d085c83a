import numpy as np
import pytest

from starloom.llm.quantile_sketch import merge, quantiles, sketch
from tests.support import assert_same_rows, make_df, to_tuples

SCHEMA = "kind string, part int, value double"
QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
ERROR_TOLERANCE = 0.01
VALUES = {
    "wide": np.random.default_rng(0).lognormal(0, 4, 5000).tolist(),
    "mostly zero": [0.0] * 70 + [0.3] * 30,
    "single": [7.0],
    None: [1e-300, 1.0, 1.0, 1e300],
}


@pytest.fixture
def rows(spark):
    records = [
        (kind, n % 3, value) for kind in VALUES for n, value in enumerate(VALUES[kind])
    ]
    return make_df(spark, [*records, ("single", 0, None), ("unknown", 0, None)], SCHEMA)


def test_quantiles_are_input_values_within_relative_error(rows):
    actual = to_tuples(
        quantiles(sketch(rows, ["kind"], "value", ERROR_TOLERANCE), ["kind"], QUANTILES)
    )
    assert {kind: count for kind, count, _ in actual} == {
        k: len(v) for k, v in VALUES.items()
    }
    for kind, _, estimates in actual:
        exact = np.quantile(VALUES[kind], QUANTILES, method="inverted_cdf")
        assert set(estimates) <= set(VALUES[kind])
        assert all(
            low <= value <= low * (1 + ERROR_TOLERANCE)
            for low, value in zip(estimates, exact)
        )


def test_merged_partial_sketches_match_full_sketch(rows):
    partial_sketches = sketch(
        rows.repartition(7), ["kind", "part"], "value", ERROR_TOLERANCE
    )
    assert_same_rows(
        merge(partial_sketches, ["kind"]),
        sketch(rows, ["kind"], "value", ERROR_TOLERANCE),
    )


def test_sketch_size_depends_on_value_range_not_row_count(spark):
    narrow_range_df = spark.range(200_000).selectExpr(
        "'hot' AS kind", "1 + id / 2e5 AS value"
    )
    assert sketch(narrow_range_df, ["kind"], "value", ERROR_TOLERANCE).count() == 70


def test_empty_table_returns_no_quantiles(spark):
    sketches = sketch(make_df(spark, [], SCHEMA), ["kind"], "value", ERROR_TOLERANCE)
    assert quantiles(sketches, ["kind"], QUANTILES).isEmpty()
