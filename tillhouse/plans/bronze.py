"""Bronze layer: one typed table per entity, with raw loads upserted by key."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.entities import LOADED_AT_COLUMN, TIMESTAMP_TYPE, Entity
from tillhouse.functions import epoch, times
from tillhouse.operators.newest import get_latest_with_prefilter, get_latest_per_key
from tillhouse.sources.deliveries import (
    LINE_FIELDS,
    LINE_ORDER,
    standardize_lines,
    list_load_numbers,
)
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import Materialize, scratch_space

DEFAULT_WATERMARK = "1900-01-01"

MERGE_NO = "_merge_no"
"""Merge sequence number: greater than the table's ``last_write`` before the merge, and at most its value after."""

_IS_REWRITE = "_is_rewrite"


class MergeMode(Enum):
    """Controls which records of an incremental load are merged. The initial load is always merged in full."""

    ALL = "all"
    """Merge every record; matched rows get new audit column values even if nothing else changes."""

    CHANGED = "changed"
    """Merge only new and changed records; unchanged rows keep their audit column values."""

    WATERMARK = "watermark"
    """Merge only records modified after the table's high watermark."""


class BronzeTable(KeyedTable):
    """An entity's records, each with its source line metadata and merge timestamp.

    An incoming record overwrites all columns of the row with the same key, or is inserted if there is none.
    Records with a null key are rejected, and a merge never deletes. The table checkpoints its last load so
    that an interrupted run can be retried; a load must therefore be complete when it is first merged.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        source_fields = (
            StructField(field.name, field.type) for field in entity.raw_fields
        )
        audit_fields = (
            StructField(LOADED_AT_COLUMN, TIMESTAMP_TYPE),
            StructField(MERGE_NO, LongType()),
        )
        schema = StructType([*source_fields, *LINE_FIELDS, *audit_fields])
        super().__init__(spark, path, entity.key, [MERGE_NO, *LINE_ORDER], schema)
        self.entity = entity

    def rows(self) -> DataFrame:
        """Read the entity's columns, excluding internal metadata."""
        return self.read().selectExpr(*self.entity.columns)

    def merge(
        self,
        raw_df: DataFrame,
        mode: MergeMode = MergeMode.ALL,
        last_load: int | None = None,
    ) -> None:
        """Upsert the latest raw record for each key. Incoming records take precedence over stored rows.

        ``raw_df`` may be evaluated more than once.
        """
        if mode is MergeMode.WATERMARK:
            self._require_watermark(raw_df)
        self.compact()
        incoming_df = self._stamped(raw_df)
        if mode is MergeMode.WATERMARK and self.exists():
            self.upsert(self._after_watermark(incoming_df), last_load)
        elif mode is MergeMode.CHANGED and self.exists():
            with scratch_space() as materialize:
                self._append_unique(
                    self._new_or_changed(incoming_df, materialize), last_load
                )
        else:
            self.upsert(incoming_df, last_load)

    def merge_load(
        self, raw_df: DataFrame, load_no: int, mode: MergeMode = MergeMode.ALL
    ) -> None:
        """Merge a single load from ``raw_df``, skipping it if it has already been merged."""
        if not self.has_reached(load_no):
            self.merge(raw_df.filter(f"load_no = {load_no}"), mode, load_no)

    def merge_each_load(
        self, raw_df: DataFrame, mode: MergeMode = MergeMode.ALL
    ) -> None:
        """Merge pending loads one at a time, oldest first."""
        for load_no in list_load_numbers(self._pending(raw_df)):
            self.merge_load(raw_df, load_no, mode)

    def catch_up(self, raw_df: DataFrame, mode: MergeMode = MergeMode.ALL) -> None:
        """Merge all pending loads, in a single pass if the mode allows. The result matches ``merge_each_load``."""
        if mode is not MergeMode.ALL:
            self.merge_each_load(raw_df, mode)
        elif (last_load := _get_latest_load_no(self._pending(raw_df))) is not None:
            self.merge(self._pending(raw_df), last_load=last_load)

    def full_refresh(self, raw_df: DataFrame) -> None:
        """Rebuild the table from scratch, dropping rows that were deleted at the source.

        Full-snapshot entities are rebuilt from the latest snapshot only; all others are rebuilt from every load.
        """
        last_load = _get_latest_load_no(raw_df)
        source_df = (
            raw_df.filter(col("load_no").eqNullSafe(last_load))
            if self.entity.whole_list
            else raw_df
        )
        self.replace(self._stamped(source_df), last_load)

    def inserted_and_changed(self) -> tuple[int, int]:
        """Return the inserted and updated row counts of the last merge. Only valid after a ``CHANGED`` merge."""
        written_df = self.written_since(self.last_write - 1)
        is_update = _IS_REWRITE if _IS_REWRITE in written_df.columns else "false"
        return tuple(
            written_df.selectExpr(
                f"count_if(NOT {is_update})", f"count_if({is_update})"
            ).first()
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Incremental loads have few duplicate keys, so most of their rows skip the shuffle."""
        return (
            super()._fold(df)
            if self.entity.whole_list
            else get_latest_with_prefilter(df, self.key, self._order)
        )

    def _pending(self, raw_df: DataFrame) -> DataFrame:
        last_load = self.position
        return raw_df if last_load is None else raw_df.filter(f"load_no > {last_load}")

    def _stamped(self, raw_df: DataFrame) -> DataFrame:
        audit_exprs = (
            f"{epoch.now()} AS {LOADED_AT_COLUMN}",
            f"{self.last_write + 1}L AS {MERGE_NO}",
        )
        return standardize_lines(raw_df, self.entity).selectExpr("*", *audit_exprs)

    def _require_watermark(self, raw_df: DataFrame) -> None:
        watermark_field = self.entity.watermark
        if watermark_field is None or watermark_field.raw_name not in raw_df.columns:
            raise ValueError(
                f"{self.entity.raw_table} has no watermark column to merge by"
            )

    def _after_watermark(self, incoming_df: DataFrame) -> DataFrame:
        """Filter to rows after the high watermark, collected first so that predicate pushdown skips old files."""
        column = self.entity.watermark.name
        # Rows from the last merge are never superseded. If they include the maximum, no deduplication is needed.
        max_in_last_merge = (
            f"max({column}) <=> max(struct({MERGE_NO}, {column})).{column}"
        )
        watermark, is_current = (
            self.stored_rows()
            .selectExpr(f"string(max({column}))", max_in_last_merge)
            .first()
        )
        if not is_current:
            (watermark,) = self.read().selectExpr(f"string(max({column}))").first()
        return incoming_df.filter(
            col(column) > times.timestamp_literal(watermark or DEFAULT_WATERMARK)
        )

    def _new_or_changed(
        self, incoming_df: DataFrame, materialize: Materialize
    ) -> DataFrame:
        latest_df = get_latest_per_key(incoming_df, self.key, LINE_ORDER)
        values = struct(*self.entity.values)
        if self.entity.whole_list:
            stored_df = self.read()
        else:
            # Incremental loads touch few keys, so filter the table to avoid shuffling all of it.
            latest_df = materialize(latest_df)
            stored_df = self.read(latest_df)
        joined_df = latest_df.join(
            stored_df.select(*self.key, values.alias("_stored")), self.key, "left"
        )
        changed_df = joined_df.filter(~values.eqNullSafe(col("_stored")))
        return changed_df.selectExpr(
            *incoming_df.columns, f"_stored IS NOT NULL AS {_IS_REWRITE}"
        )


def _get_latest_load_no(raw_df: DataFrame) -> int | None:
    return raw_df.selectExpr("max(load_no)").first()[0]
