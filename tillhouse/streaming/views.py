"""Materialized views maintained incrementally from a stream.

Spark's built-in streaming aggregations and joins cannot retract results after an update or delete, and
they drop data that arrives after the watermark. These views instead read the before and after images of
each change from their source tables and rewrite only the affected result rows. For a small batch, the
large tables are filtered by the batch's keys but are neither shuffled nor rewritten.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.entities import ITEMS, ORDERS, PRODUCTS
from tillhouse.functions import money, times
from tillhouse.functions.rows import union_all
from tillhouse.operators.joins import adaptive_join
from tillhouse.plans.silver import customer_segment, item_details
from tillhouse.storage.keyed import DELETED_COLUMN, KeyedTable, LastWriteTable
from tillhouse.storage.scratch import Materialize, scratch_space
from tillhouse.streaming.consume import consume
from tillhouse.streaming.decode import plain_rows
from tillhouse.streaming.insert_only import (
    REVERSE_OFFSET_ORDER,
    NEW_ORDERS,
    message_schema,
)
from tillhouse.streaming.replicator import Replicator


class MaterializedView(ABC):
    """A keyed result table that is stored together with the last processed write of each source.

    Each change is therefore applied exactly once, even if a refresh is interrupted or retried. A view that
    is new, or has fallen behind its sources' retained history, is fully recomputed. The sources must not be
    written during a refresh, so the job that writes them refreshes the view between batches.
    """

    def __init__(self, path: str, key: str, sources: Sequence[KeyedTable]):
        self._sources = sources
        self._table = LastWriteTable(sources[0].spark, path, [key], ["_refresh_no"])

    @abstractmethod
    def _compute(self) -> DataFrame:
        """Compute the full result from the sources."""

    @abstractmethod
    def _update(self, materialize: Materialize, *change_dfs: DataFrame) -> DataFrame:
        """Return the result rows affected by the source changes, with ``_deleted`` true for removed rows."""

    def refresh(self) -> None:
        """Bring the view up to date with its sources. Does nothing if they have not changed."""
        processed_writes = self._table.position
        latest_writes = [source.last_write for source in self._sources]
        if latest_writes == processed_writes or not any(latest_writes):
            return
        if processed_writes and all(
            source.remembers(write_id)
            for source, write_id in zip(self._sources, processed_writes)
        ):
            with scratch_space() as materialize:
                change_dfs = [
                    _read_changes(source, write_id, materialize)
                    for source, write_id in zip(self._sources, processed_writes)
                ]
                self._table.upsert(
                    self._numbered(self._update(materialize, *change_dfs)),
                    latest_writes,
                )
            self._table.compact()
        else:
            self._table.replace(
                self._numbered(self._compute().withColumn(DELETED_COLUMN, lit(False))),
                latest_writes,
            )

    def read(self) -> DataFrame:
        """Return the result as of the last refresh."""
        return (
            self._table.read().drop("_refresh_no")
            if self._table.exists()
            else self._compute().limit(0)
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_refresh_no", lit(self._table.last_write + 1).cast("bigint")
        )


class HourlyStoreSales(MaterializedView):
    """Order counts and sales per store and hour, maintained from the new orders topic.

    Orders are deduplicated by keeping the first valid message, and grouped by event time however late they arrive.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._orders = KeyedTable(
            spark,
            f"{root}/orders",
            NEW_ORDERS.key,
            [REVERSE_OFFSET_ORDER],
            message_schema(NEW_ORDERS),
        )
        super().__init__(
            f"{root}/views/hourly_store_sales", "store_hour", [self._orders]
        )

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Process the stream from the checkpoint; see ``consume``."""
        consume(stream_df, self.apply, self._root, trigger_interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one batch of orders and refresh the hourly totals."""
        self._orders.upsert(
            plain_rows(batch_df, NEW_ORDERS).filter("usable").drop("usable")
        )
        self.refresh()
        self._orders.compact()

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .selectExpr("store_hour.*", "order_count", "sales_amount", "tax_amount")
        )

    def _compute(self) -> DataFrame:
        return self._totals(self._shares(_with_positive_sign(self._orders.read())))

    def _update(
        self, materialize: Materialize, order_changes_df: DataFrame
    ) -> DataFrame:
        deltas_df = materialize(
            self._totals(self._shares(_to_signed_rows(order_changes_df)))
        )
        totals_df = self._totals(union_all([self._table.read(deltas_df), deltas_df]))
        return totals_df.withColumn(DELETED_COLUMN, col("order_count") == 0)

    @staticmethod
    def _shares(signed_orders_df: DataFrame) -> DataFrame:
        with_hour_df = signed_orders_df.filter("ordered_at IS NOT NULL").withColumn(
            "hour_start", times.hour_start("ordered_at")
        )
        return with_hour_df.selectExpr(
            "struct(store_id, hour_start) AS store_hour",
            "_sign AS order_count",
            "_sign * order_total AS sales_amount",
            "_sign * tax_paid AS tax_amount",
        )

    @staticmethod
    def _totals(contributions_df: DataFrame) -> DataFrame:
        amount_sums = (
            money.sum_or_zero(name).alias(name)
            for name in ("sales_amount", "tax_amount")
        )
        return contributions_df.groupBy("store_hour").agg(
            F.sum("order_count").alias("order_count"), *amount_sums
        )


class CustomerTotals(MaterializedView):
    """Order count, purchase total, last order time and segment per customer, maintained from the orders replica.

    Counts and sums are updated with per-batch deltas, so the cost does not grow with a customer's order
    history. A customer's totals are recomputed only when their latest order is retracted.
    """

    def __init__(self, replicator: Replicator):
        self._orders = replicator.replica(ORDERS.bronze_table)
        super().__init__(
            f"{replicator.root}/views/customer_totals", "customer_id", [self._orders]
        )

    def _compute(self) -> DataFrame:
        return self._counted(self._orders.read())

    def _update(
        self, materialize: Materialize, order_changes_df: DataFrame
    ) -> DataFrame:
        deltas_df = materialize(
            self._totals(self._shares(_to_signed_rows(order_changes_df)))
        )
        # Ignore a retracted order timestamp if the same batch adds an equal or later one.
        deltas_df = deltas_df.withColumn(
            "undone_at", expr("IF(last_order_at >= undone_at, NULL, undone_at)")
        )
        totals_df = materialize(
            self._totals(union_all([self._table.read(deltas_df), deltas_df]))
        )
        is_latest_retracted = (
            "total_orders > 0 AND (undone_at >= last_order_at) IS TRUE"
        )
        updated_df = totals_df.filter(f"NOT ({is_latest_retracted})")
        recompute_keys_df = totals_df.filter(is_latest_retracted).select("customer_id")
        if not recompute_keys_df.isEmpty():
            updated_df = union_all(
                [
                    updated_df,
                    self._counted(
                        self._orders.matching(recompute_keys_df, materialize)
                    ),
                ]
            )
        return updated_df.drop("undone_at").withColumn(
            DELETED_COLUMN, col("total_orders") == 0
        )

    def _counted(self, orders_df: DataFrame) -> DataFrame:
        return self._totals(self._shares(_with_positive_sign(orders_df))).drop(
            "undone_at"
        )

    @staticmethod
    def _shares(signed_orders_df: DataFrame) -> DataFrame:
        return signed_orders_df.filter("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            "_sign AS total_orders",
            "_sign * order_total AS total_purchase_amount",
            "IF(_sign > 0, ordered_at, NULL) AS last_order_at",
            "IF(_sign < 0, ordered_at, NULL) AS undone_at",
        )

    @staticmethod
    def _totals(contributions_df: DataFrame) -> DataFrame:
        purchase_total = money.sum_or_zero("total_purchase_amount")
        return contributions_df.groupBy("customer_id").agg(
            F.sum("total_orders").alias("total_orders"),
            purchase_total.alias("total_purchase_amount"),
            F.max("last_order_at").alias("last_order_at"),
            customer_segment(purchase_total).alias("customer_segment"),
            F.max("undone_at").alias("undone_at"),
        )


class OrderItems(MaterializedView):
    """Live items enriched with the product price and the order's customer, timestamp and item count.

    Maintained from the items, orders and products replicas, whichever arrives or changes first.
    """

    def __init__(self, replicator: Replicator):
        sources = [
            replicator.replica(entity.bronze_table)
            for entity in (ITEMS, ORDERS, PRODUCTS)
        ]
        self._items, self._orders, self._products = sources
        super().__init__(f"{replicator.root}/views/order_items", "item_id", sources)

    def _compute(self) -> DataFrame:
        return self._enriched(
            self._items.read(), self._orders.read(), self._products.read()
        )

    def _update(
        self,
        materialize: Materialize,
        item_changes_df: DataFrame,
        order_changes_df: DataFrame,
        product_changes_df: DataFrame,
    ) -> DataFrame:
        """Rebuild the rows of orders that changed or had item changes; apply only price updates to other rows.

        A single scan of the view finds both sets of rows. The source tables are read only by key lookup.
        """
        changed_orders_df = _filter_changed_rows(
            order_changes_df, "customer_id", "ordered_at"
        )
        order_ids_df = materialize(
            union_all(
                df.select("order_id")
                for df in (_to_signed_rows(item_changes_df), changed_orders_df)
            ).distinct()
        )
        new_prices_df = _filter_changed_rows(product_changes_df, "price").selectExpr(
            "product_sku", "struct(after.price) AS new"
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            flagged_df = adaptive_join(
                df,
                order_ids_df.selectExpr("*", "true AS rebuild"),
                "order_id",
                nulls_match=True,
            )
            return adaptive_join(flagged_df, new_prices_df, "product_sku").filter(
                "rebuild OR new IS NOT NULL"
            )

        affected_df = materialize(self._table.filtered(filter_affected_rows))
        unchanged_items_df = affected_df.filter("rebuild").join(
            item_changes_df, "item_id", "left_anti"
        )
        upserted_items_df = item_changes_df.filter("after IS NOT NULL").select(
            "after.*"
        )
        items_df = materialize(
            union_all(
                df.select(*ITEMS.columns)
                for df in (unchanged_items_df, upserted_items_df)
            )
        )
        products_df = self._products.read(items_df.select("product_sku").distinct())
        rebuilt_df = self._enriched(
            items_df, self._orders.read(order_ids_df), products_df
        )
        repriced_df = (
            affected_df.filter("rebuild IS NULL")
            .withColumn("item_price", col("new.price"))
            .drop("rebuild", "new")
        )
        deleted_df = item_changes_df.filter("after IS NULL").selectExpr(
            "item_id", f"true AS {DELETED_COLUMN}"
        )
        return union_all([rebuilt_df, repriced_df, deleted_df]).fillna(
            False, [DELETED_COLUMN]
        )

    @staticmethod
    def _enriched(
        items_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
    ) -> DataFrame:
        """Join items to orders and products. ``items_df`` must contain all live items of each order it references."""
        details_df = item_details(
            items_df.select(*ITEMS.columns),
            orders_df.select(*ORDERS.columns),
            products_df.select(*PRODUCTS.columns),
        )
        return details_df.select(
            *ITEMS.columns, "customer_id", "ordered_at", "item_price", "items_in_order"
        )


def _read_changes(
    source: KeyedTable, write_id: int, materialize: Materialize
) -> DataFrame:
    """Return the changes since ``write_id``. For an unchanged source, ``limit(0)`` lets Spark skip the scan."""
    changes_df = source.changes_since(write_id)
    return (
        changes_df.limit(0)
        if write_id == source.last_write
        else materialize(changes_df)
    )


def _to_signed_rows(changes_df: DataFrame) -> DataFrame:
    """Unpivot changes into after images with a ``_sign`` of 1 and before images (retractions) with -1."""
    images_df = changes_df.selectExpr("stack(2, 1, after, -1, before) AS (_sign, row)")
    return images_df.filter("row IS NOT NULL").selectExpr("row.*", "_sign")


def _filter_changed_rows(changes_df: DataFrame, *columns: str) -> DataFrame:
    return changes_df.filter(
        " OR ".join(
            f"before.{column} IS DISTINCT FROM after.{column}" for column in columns
        )
    )


def _with_positive_sign(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "1 AS _sign")
