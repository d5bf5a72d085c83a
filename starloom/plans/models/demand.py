"""Forecast orders per product from its recent order rate and the growth of that rate.

Each product's orders are modelled as a Poisson process whose rate grows or decays exponentially.
The history then reduces to two sufficient statistics: the recency-weighted order count and sum of
order ages. The forecast is averaged over a grid of growth rates, with a prior that shrinks growth
toward zero for products with few orders.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starloom.sources.tables import read_tables

DEFAULT_CUT_OFF = "2023-12-04 00:00:00"
HORIZON_DAYS = 28
BASELINE_PERIODS = 12

# Times and rates below are measured in periods of HORIZON_DAYS.
_DECAY_RATE = 0.2
_GROWTH_PRIOR_STDDEV = 0.12
_GROWTH_GRID = [step / 40 for step in range(-16, 17)]


def forecast_demand(
    products: DataFrame, orders: DataFrame, cut_off: str = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return forecast, baseline and actual orders per product for the horizon after ``cut_off``."""
    time_to_cut_off = lit(cut_off).cast("timestamp_ntz") - col("created_at")
    age = time_to_cut_off.cast("decimal(20,6)").cast("double") / (HORIZON_DAYS * 86_400)
    history_periods = max(orders.agg(F.max(age)).first()[0] or 0, 1)
    in_baseline = f"age > 0 AND age <= {BASELINE_PERIODS}"
    weight = f"if(age > 0, exp(-{_DECAY_RATE}D * age), 0D)"
    order_stats = (
        orders.select("product_id", age.alias("age"))
        .groupBy("product_id")
        .agg(
            expr("count_if(age <= 0 AND age > -1) AS actual_orders"),
            expr(f"count_if({in_baseline}) / {BASELINE_PERIODS} AS baseline_orders"),
            expr(f"sum({weight}) AS orders"),
            expr(f"sum({weight} * age) AS ages"),
        )
    )
    per_product = (
        products.selectExpr("id AS product_id")
        .join(order_stats, "product_id", "left")
        .fillna(0)
    )
    # Forecast the approximate Poisson median, since the median minimises absolute error.
    median = expr("if(expected < ln(2), 0D, greatest(expected - 1 / 6, 1D))")
    return per_product.withColumn("expected", _expected_orders(history_periods)).select(
        "product_id",
        "actual_orders",
        "baseline_orders",
        median.alias("forecast_orders"),
    )


def _expected_orders(history_periods: float) -> Column:
    """Return next-period expected orders as a posterior-weighted average over the growth grid."""

    def log_integral(rate: float, length: float) -> float:
        """Return the log of the integral of exp(rate * t) over [0, length], avoiding overflow."""
        if abs(rate) < 1e-9:
            return math.log(length)
        return max(rate, 0) * length + math.log(
            -math.expm1(-abs(rate) * length) / abs(rate)
        )

    scenarios = []
    for growth in _GROWTH_GRID:
        log_exposure = log_integral(-growth - _DECAY_RATE, history_periods)
        prior_penalty = (growth / _GROWTH_PRIOR_STDDEV) ** 2 / 2
        log_posterior = (
            f"-({growth}D * ages + {log_exposure}D * orders + {prior_penalty}D)"
        )
        multiplier = math.exp(log_integral(growth, 1) - log_exposure)
        scenarios.append(
            f"struct({log_posterior} AS fit, orders * {multiplier}D AS next)"
        )
    # Sort the highest log posterior first and subtract it before exponentiating to avoid overflow.
    return expr(
        f"""
        transform(array(sort_array(array({", ".join(scenarios)}), false)), grid ->
            aggregate(grid, 0D, (total, s) -> total + exp(s.fit - grid[0].fit) * s.next)
            / aggregate(grid, 0D, (total, s) -> total + exp(s.fit - grid[0].fit)))[0]"""
    )


def product_demand_forecast(
    spark: SparkSession, tables_dir: str, cut_off: str = DEFAULT_CUT_OFF
) -> DataFrame:
    """Forecast each product's order count for the four weeks after the cut-off."""
    return forecast_demand(
        *read_tables(spark, tables_dir, "shop_products", "shop_orders"), cut_off
    )
