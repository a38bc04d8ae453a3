"""Restatements of previously reported daily store metrics caused by later loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, zeroifnull

from tillhouse.analytics.sales import filter_dated_orders
from tillhouse.functions import money
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.newest import get_latest_per_key
from tillhouse.operators.skew import materialize_if_large


def sales_restatements(order_records: DataFrame) -> DataFrame:
    """Return each load's changes to order count or sales by store and date, for dates that already had orders.

    To avoid rebuilding the table for every load, each order version emits a positive delta for its store and date
    in the load that delivers it, and a retraction in the load that supersedes it. Running sums of these deltas give
    the old and new values. Each window partition has at most one row per load.
    """
    versions = get_latest_per_key(order_records, ["order_id", "load_no"], ["line_no"])
    next_version_load_no = lead("load_no").over(
        Window.partitionBy("order_id").orderBy("load_no")
    )
    changelog = filter_dated_orders(
        versions.withColumn("replaced_in", next_version_load_no)
    ).selectExpr(
        "store_id",
        "order_date",
        "order_total",
        "stack(2, load_no, 1, replaced_in, -1) AS (load_no, sign)",
    )
    store_deltas = materialize_if_large(
        changelog.filter("load_no IS NOT NULL")
        .groupBy("load_no", "store_id", "order_date")
        .agg(
            F.sum("sign").alias("orders"),
            money.sum_or_zero(expr("sign * order_total")).alias("sales"),
        )
        .filter("orders <> 0 OR sales <> 0")
    )

    def sum_prior_loads(metric: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("load_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(metric).over(window))

    daily_deltas = store_deltas.groupBy("load_no", "order_date").agg(
        F.sum("orders").alias("orders")
    )
    reported_dates = daily_deltas.withColumn(
        "orders", sum_prior_loads("orders", "order_date")
    ).filter("orders > 0")
    old_order_count, old_sales = (
        sum_prior_loads(metric, "store_id", "order_date")
        for metric in ("orders", "sales")
    )
    metric_changes = store_deltas.select(
        "load_no",
        "store_id",
        "order_date",
        old_order_count.alias("old_order_count"),
        (old_order_count + col("orders")).alias("new_order_count"),
        money.zero_if_null(old_sales).alias("old_sales_amount"),
        money.zero_if_null(old_sales + col("sales")).alias("new_sales_amount"),
    )
    return adaptive_join(
        metric_changes, reported_dates, ["load_no", "order_date"], "left_semi"
    )
