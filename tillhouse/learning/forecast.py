"""Forecast daily order counts per store using a linear trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_diff, explode, expr, lit, sequence

from tillhouse.analytics.sales import filter_dated_orders
from tillhouse.functions.sql import Sql, comma_separated
from tillhouse.storage.scratch import materialize

_WEEKDAYS = range(7)
# A store's own weekly seasonality outweighs the chain-wide prior once it has this many orders.
_PATTERN_PRIOR_ORDERS = 1000
# Exponential decay factor applied to an observation's weight per week of age.
_WEEKLY_DECAY = 0.8
# Typical relative change in a store's orders per week. Sets the ridge penalty that avoids fitting noise:
# the fewer orders a store has, the more its trend shrinks toward zero.
_TYPICAL_WEEKLY_TREND = 0.01

# Weighted regression sums over a store's days: 1, age, age squared, orders and orders * age, with age in weeks.
_REGRESSION_SUMS = [
    *(
        f"aggregate(sequence(0, max(age)), 0D, (total, day) -> total + pow({_WEEKLY_DECAY}, day div 7) "
        f"* pow(day div 7, {power})) AS ages_{power}"
        for power in range(3)
    ),
    f"sum(orders * pow({_WEEKLY_DECAY}, age div 7)) AS orders_0",
    f"sum(orders * pow({_WEEKLY_DECAY}, age div 7) * (age div 7)) AS orders_1",
]


def store_order_forecast(
    orders: DataFrame, stores: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return predicted and actual daily orders for each known store for ``horizon_days`` days from ``start``.

    The forecast extrapolates the store's level along its trend and multiplies by a day-of-week factor. Only
    orders before ``start`` are used for training.
    """
    counts_df = (
        filter_dated_orders(orders)
        .groupBy("store_id", "order_date")
        .agg(F.count("*").alias("orders"))
    )
    daily_df = materialize(counts_df.join(stores, "store_id", "left_semi"))
    history_df = daily_df.filter(col("order_date") < start).withColumn(
        "age", date_diff(lit(start), "order_date") - 1
    )

    global_counts = [
        count + 1
        for count in history_df.selectExpr(
            *map(_scaled_weekday_orders, _WEEKDAYS)
        ).first()
    ]
    prior = [
        _PATTERN_PRIOR_ORDERS * count / sum(global_counts) for count in global_counts
    ]
    seasonality = comma_separated(
        f"{_scaled_weekday_orders(day)} + {prior[day]}D" for day in _WEEKDAYS
    )
    models_df = _fit_linear_trend(
        history_df.groupBy("store_id").agg(
            *map(expr, [*_REGRESSION_SUMS, f"array({seasonality}) AS pattern"])
        )
    )

    weekday = f"pmod(datediff(DATE '{start}', order_date) - 1, 7)"
    weekday_share = (
        f"pattern[{weekday}] / ({' + '.join(f'pattern[{day}]' for day in _WEEKDAYS)})"
    )
    daily_level = (
        f"greatest(level + trend * (datediff(order_date, DATE '{start}') div 7 + 1), 0)"
    )
    return (
        models_df.withColumn(
            "order_date",
            explode(sequence(lit(start), date_add(lit(start), horizon_days - 1))),
        )
        .join(
            daily_df.filter(col("order_date") >= start),
            ["store_id", "order_date"],
            "left",
        )
        .selectExpr(
            "store_id",
            "order_date",
            "zeroifnull(orders) AS actual_orders",
            f"round({daily_level} * 7 * {weekday_share}, 6) AS predicted_orders",
        )
    )


def _fit_linear_trend(sums_df: DataFrame) -> DataFrame:
    """Estimate the last week's daily ``level`` and the weekly ``trend`` by weighted ridge regression.

    Days without orders count as 0, starting from the store's first order.
    """
    return sums_df.selectExpr(
        "store_id",
        "pattern",
        "orders_0 / ages_0 AS mean_orders",
        "ages_1 / ages_0 AS mean_age",
        "ages_2 - ages_1 * mean_age AS spread",
        "orders_0 * mean_age - orders_1 AS covariation",
        f"covariation * mean_orders / (spread * mean_orders + pow({_TYPICAL_WEEKLY_TREND}, -2)) AS trend",
        "mean_orders + trend * mean_age AS level",
    )


def _scaled_weekday_orders(weekday: int) -> Sql:
    """Sum the orders on ``weekday`` (an offset back from the last training day), scaled to correct for partial weeks."""
    weeks = "(max(age) div 7 + 1)"
    occurrences = f"((max(age) - {weekday}) div 7 + 1)"
    return f"zeroifnull(sum(orders) FILTER (WHERE age % 7 = {weekday}) * {weeks} / {occurrences})"
