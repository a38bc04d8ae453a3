"""Reconstruct a table's historical states from its typed change log (see ``decode.decode_change_log``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions import epoch
from tillhouse.functions.rows import union_all
from tillhouse.functions.sql import literal
from tillhouse.operators import windows
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.newest import get_latest_per_key
from tillhouse.operators.skew import materialize_if_large
from tillhouse.operators.windows import WindowMeasure, with_window
from tillhouse.storage.scratch import materialize


def live_rows(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, excluding keys whose latest change is a delete."""
    return get_latest_per_key(changes, key_columns, ["lsn", "record_offset"]).filter(
        "op <> 'd'"
    )


def rows_as_of(changes: DataFrame, key_columns: Sequence[str], as_of: str) -> DataFrame:
    """Return the rows that were live at a UTC timestamp, based on commit time rather than arrival time."""
    return live_rows(
        changes.filter(
            f"committed_ms <= {epoch.millis(f'TIMESTAMP_NTZ {literal(as_of)}')}"
        ),
        key_columns,
    )


def price_history(product_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per product and price interval. Open intervals have a null end."""

    def with_product_window(
        df: DataFrame, column_name: str, measure: WindowMeasure
    ) -> DataFrame:
        return with_window(
            materialize_if_large(df),
            {column_name: measure},
            group=["product_sku"],
            key=version_key,
        )

    version_key = ["product_sku", "lsn"]
    deduplicated = get_latest_per_key(product_changes, version_key, ["record_offset"])
    states = deduplicated.selectExpr(
        *version_key, "committed_ms", "struct(op = 'd' AS deleted, price) AS state"
    )
    transitions = (
        with_product_window(states, "before", windows.lag("state"))
        .filter("NOT state <=> before")
        .drop("before")
    )
    intervals = with_product_window(
        transitions, "ending", windows.lead("struct(lsn, committed_ms)")
    )
    return intervals.filter("NOT state.deleted").selectExpr(
        "product_sku",
        "lsn AS from_lsn",
        "ending.lsn AS to_lsn",
        f"{epoch.from_millis('committed_ms')} AS valid_from",
        f"{epoch.from_millis('ending.committed_ms')} AS valid_to",
        "state.price",
    )


def items_at_sale_price(
    items: DataFrame, orders: DataFrame, product_changes: DataFrame
) -> DataFrame:
    """Return each item with its product's price at order time and its current price.

    A join on the product key would pair every item of a popular product with every one of its price changes.
    Instead, this as-of join unions sales with price changes and forward-fills the latest change per product.
    """
    prices = materialize(
        product_changes.select(
            "product_sku", "lsn", "record_offset", "op", "committed_ms", "price"
        )
    )
    price_changes = (
        prices.filter("committed_ms IS NOT NULL")
        .groupBy("product_sku", col("committed_ms").alias("at_ms"))
        .agg(expr("max(struct(lsn, record_offset, price)) AS change"))
    )
    sales = adaptive_join(
        items, orders.select("order_id", "ordered_at"), "order_id"
    ).selectExpr(
        "item_id", "product_sku", "ordered_at", f"{epoch.millis('ordered_at')} AS at_ms"
    )
    # Nulls sort first: a change precedes sales in the same millisecond, and an undated sale precedes all changes.
    forward_filled = with_window(
        materialize_if_large(union_all([sales, price_changes])),
        {"newest": windows.running_max("change")},
        group=["product_sku"],
        key=["product_sku", "at_ms", "item_id"],
    )
    priced_items = forward_filled.filter("item_id IS NOT NULL").selectExpr(
        *sales.columns[:3], "newest.price AS sale_price"
    )
    current_prices = live_rows(prices, ["product_sku"]).selectExpr(
        "product_sku", "price AS current_price"
    )
    return adaptive_join(priced_items, current_prices, "product_sku")
