"""Slowly changing dimension (SCD Type 2) history, which retains the row versions that reloads and merges discard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tillhouse.entities import Entity
from tillhouse.operators.newest import get_latest_per_key
from tillhouse.sources.deliveries import (
    LINE_ORDER,
    standardize_lines,
    list_load_numbers,
)
from tillhouse.storage.keyed import KeyedTable


class HistoryTable:
    """An SCD Type 2 table with one row per key and version, valid from ``from_load_no`` to ``to_load_no`` (exclusive).

    A version opens when a key first appears or its values change. If a load omits a key, its version stays open.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        schema = entity.schema.add("from_load_no", "integer").add(
            "to_load_no", "integer"
        )
        # A version is first written with a null ``to_load_no``; the closing row sorts higher and supersedes it.
        self._table = KeyedTable(
            spark, path, [*entity.key, "from_load_no"], ["to_load_no"], schema
        )
        self._entity = entity

    def read(self) -> DataFrame:
        """Return all versions, with exactly one per key flagged ``is_current``."""
        versions_df = self._table.read().select(
            *self._entity.key, "from_load_no", "to_load_no", *self._entity.values
        )
        return versions_df.withColumn("is_current", col("to_load_no").isNull())

    def extend(self, raw_df: DataFrame) -> None:
        """Apply the pending loads in ``raw_df`` to the history, oldest first."""
        for load_no in list_load_numbers(raw_df):
            if not self._table.has_reached(load_no):
                self._table.compact()
                self._table.upsert(self._opened_and_closed(raw_df, load_no), load_no)

    def _opened_and_closed(self, raw_df: DataFrame, load_no: int) -> DataFrame:
        """Return the versions that a load opens or closes; unchanged keys are not rewritten."""
        key = list(self._entity.key)
        values = struct(*self._entity.values)
        load_df = standardize_lines(
            raw_df.filter(col("load_no") == load_no), self._entity
        )
        incoming_df = get_latest_per_key(load_df, key, LINE_ORDER).select(
            *key, values.alias("new")
        )
        current_df = get_latest_per_key(
            self._table.stored_rows(), key, ["from_load_no"]
        )
        joined_df = incoming_df.join(
            current_df.select(*key, "from_load_no", values.alias("old")), key, "left"
        )

        def build_version(
            valid_from: Column, valid_to: Column, content: Column
        ) -> Column:
            return struct(
                valid_from.alias("from_load_no"),
                valid_to.alias("to_load_no"),
                content.alias("content"),
            )

        new_version = build_version(lit(load_no), lit(None).cast("int"), col("new"))
        closed_version = build_version(col("from_load_no"), lit(load_no), col("old"))
        return (
            joined_df.filter(~col("new").eqNullSafe(col("old")))
            .select(*key, inline(array(new_version, closed_version)))
            .filter(col("from_load_no").isNotNull())
            .select(*key, "content.*", "from_load_no", "to_load_no")
        )
