"""Reports on customer purchasing behavior over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, months_between, struct, when

from tillhouse.entities import ITEMS
from tillhouse.functions import epoch, money, times
from tillhouse.operators import windows
from tillhouse.operators.skew import materialize_if_large
from tillhouse.operators.windows import with_window
from tillhouse.plans.gold import type_label
from tillhouse.plans.parents import with_order, with_product
from tillhouse.plans.silver import HIGH_VALUE_THRESHOLD, customer_segment


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention for known customers, grouped into cohorts by first order month."""
    customer_months = (
        orders.dropna(subset="ordered_at")
        .groupBy("customer_id", times.month_start("ordered_at").alias("month"))
        .agg(F.sum("order_total").alias("sales"))
        .join(customers, "customer_id", "left_semi")
    )
    # Both windows have one row per month in each partition, regardless of order or customer volume.
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            money.sum_or_zero("sales").alias("sales_amount"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "sales_amount",
    )


def reorder_gaps(orders: DataFrame) -> DataFrame:
    """Compute the exact mean, median and maximum time between each customer's consecutive orders, in seconds.

    The median is selected by row number over the sorted gaps to avoid holding a customer's gaps in memory.
    """
    order_times = orders.selectExpr(
        "customer_id", "order_id", f"{epoch.micros('ordered_at')} AS micros"
    ).dropna()
    sequenced_orders = with_window(
        materialize_if_large(order_times),
        {"order_no": windows.position(), "before": windows.lag("micros")},
        group=["customer_id"],
        order=["micros"],
        key=["order_id"],
    )
    gaps = sequenced_orders.selectExpr(
        "customer_id", "order_no", "micros - before AS gap"
    ).dropna()
    ranked_gaps = with_window(
        materialize_if_large(gaps),
        {"place": windows.position(), "gaps": windows.group_count()},
        group=["customer_id"],
        order=["gap"],
        key=["customer_id", "order_no"],
    )
    is_median_row = F.abs(2 * col("place") - col("gaps") - 1) <= 1
    stats_micros = {
        "mean_gap_seconds": F.sum("gap") / count("*"),
        "median_gap_seconds": avg(when(is_median_row, col("gap"))),
        "max_gap_seconds": F.max("gap"),
    }
    stats_seconds = (
        (expr / epoch.MICROS_PER_SECOND).alias(name)
        for name, expr in stats_micros.items()
    )
    return ranked_gaps.groupBy("customer_id").agg(
        count("*").alias("gap_count"), *stats_seconds
    )


def high_value_crossing(
    sequenced_orders: DataFrame,
    customers: DataFrame,
    threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Return the first order at which each known customer's cumulative spend reached the threshold.

    ``sequenced_orders`` is ``fact_orders`` or ``silver_orders``. Later refunds can revoke high-value status.
    """
    order_struct = struct(
        "order_id",
        "ordered_at",
        "customer_order_number",
        "customer_running_purchase_amount",
    )
    qualifying_order_no = when(
        col("customer_running_purchase_amount") >= threshold,
        col("customer_order_number"),
    )
    return (
        sequenced_orders.groupBy("customer_id")
        .agg(
            min_by(order_struct, qualifying_order_no).alias("first"),
            (F.sum("order_total") >= threshold).alias("still_high_value"),
        )
        .filter(col("first").isNotNull())
        .join(customers, "customer_id", "left_semi")
        .select("customer_id", "first.*", "still_high_value")
    )


def segment_product_mix(
    customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate buyers, items sold and revenue by customer segment and product type."""
    segments = (
        orders.groupBy("customer_id")
        .agg(customer_segment(F.sum("order_total")).alias("customer_segment"))
        .join(customers, "customer_id", "left_semi")
    )
    customer_items = with_order(
        items.select(*ITEMS.columns), orders.select("order_id", "customer_id")
    )
    product_mix = (
        with_product(
            customer_items,
            products.select("product_sku", "product_type", "price"),
            source=items,
        )
        .groupBy("customer_id", type_label().alias("product_type"))
        .agg(count("*").alias("items"), F.sum("price").alias("spent"))
        .join(segments, "customer_id")
        .groupBy("customer_segment", "product_type")
        .agg(
            count("*").alias("buyers"),
            F.sum("items").alias("items_sold"),
            money.sum_or_zero("spent").alias("revenue"),
        )
    )
    # Each window partition has only one row per product type.
    segment_revenue = F.sum("revenue").over(Window.partitionBy("customer_segment"))
    return product_mix.withColumn(
        "revenue_share", money.share(col("revenue"), segment_revenue)
    )
