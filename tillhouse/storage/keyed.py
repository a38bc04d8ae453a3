"""Merge-on-read upserts for Parquet, which has no native ``MERGE``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.rows import union_all
from tillhouse.functions.sql import Sql, comma_separated, literal
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.key_filter import prefilter_by_keys
from tillhouse.operators.newest import get_latest_with_prefilter, get_latest_per_key
from tillhouse.operators.skew import will_be_broadcast
from tillhouse.storage.scratch import Materialize
from tillhouse.storage.table import Part, Position, Table

DELETED_COLUMN = "_deleted"

# Up to this many lookup keys are pushed down to the Parquet reader as a predicate; larger sets use a join.
_MAX_PUSHED_KEYS = 200
# The oldest part is scanned separately from the newer ones if it is at least this many times their total size.
_LARGE_BASE_FACTOR = 4


class SortedTable(Table):
    """A table whose files are sorted by ``key`` and use small pages, so that point lookups read few pages."""

    _WRITE_OPTIONS = {"parquet.page.row.count.limit": 1000}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def having(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Filter this table's ``rows`` to those whose key is in ``keys_df``."""
        if keys_df.dtypes == [(self.key[0], "string")]:
            collected_keys = keys_df.dropna().take(_MAX_PUSHED_KEYS + 1)
            if len(collected_keys) <= _MAX_PUSHED_KEYS:
                return rows.filter(
                    f"{self.key[0]} IN ({comma_separated(literal(key) for (key,) in collected_keys)})"
                    if collected_keys
                    else "false"
                )
        candidates_df = (
            rows
            if will_be_broadcast(keys_df)
            else prefilter_by_keys(rows, keys_df.select(*self.key))
        )
        return candidates_df.join(keys_df, self.key, "left_semi").select(*rows.columns)

    def _write(self, rows: DataFrame, first_write: int, last_write: int) -> Part:
        return super()._write(
            rows.sortWithinPartitions(*self.key), first_write, last_write
        )


class KeyedTable(SortedTable):
    """A table with one row per key: the latest, meaning the greatest by ``order``. Keys are never null.

    An upsert writes only the incoming rows, so its cost scales with the batch rather than the table. Reads select
    the latest row per key, and compaction drops superseded rows. A latest row whose ``_deleted`` column is true is
    a tombstone that hides its key; it is retained so that a late-arriving older row cannot restore the key.

    Methods that take ``keys_df`` filter the stored rows before any shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[Sql],
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, key, schema)
        self._order = list(order)

    def upsert(self, rows: DataFrame, position: Position = None) -> DataFrame:
        """Write and return the latest of ``rows`` per key. Upserts are idempotent."""
        return self._append_unique(self._fold(rows), position)

    append = upsert

    def replace(self, rows: DataFrame, position: Position = None) -> DataFrame:
        """Overwrite the table with the latest of ``rows`` per key."""
        return super().replace(self._fold(rows), position)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current, non-deleted rows, optionally limited to the keys in ``keys_df``."""
        return _exclude_deleted_rows(self.winners(keys_df))

    def winners(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, including tombstones."""
        return self._winners(self.version.parts, keys_df)

    def stored_rows(self) -> DataFrame:
        """Return all stored rows, including superseded rows that compaction has not yet removed."""
        return super().read()

    def matching(self, values_df: DataFrame, materialize: Materialize) -> DataFrame:
        """Return current rows that match one of the distinct rows of ``values_df`` on its columns (null-safe).

        The keys of all matching stored rows are passed to ``materialize``. Spark avoids shuffling the table
        only if their size is known in advance.
        """

        def filter_by_values(rows: DataFrame) -> DataFrame:
            return adaptive_join(
                rows, values_df, values_df.columns, "left_semi", nulls_match=True
            )

        return filter_by_values(
            self.read(
                materialize(filter_by_values(self.stored_rows()).selectExpr(*self.key))
            )
        )

    def remembers(self, version: int) -> bool:
        """Return whether rows written after ``version`` (a ``last_write``) are still separable from earlier rows."""
        return version <= self.last_write and not any(
            p.first_write <= version < p.last_write for p in self._version.parts
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the latest row per key among those written after ``version``. Requires ``remembers(version)``."""
        if not self.remembers(version):
            raise ValueError(
                f"{self.path} has been compacted or replaced since version {version}"
            )
        return self._winners(
            [part for part in self._version.parts if part.last_write > version]
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the keys whose latest row changed after ``version``. Requires ``remembers(version)``.

        ``before`` and ``after`` hold the full row at that version and now, or null if it was absent or deleted.
        """
        updates_df = self.written_since(version)
        previous_df = self._winners(
            [part for part in self._version.parts if part.last_write <= version],
            updates_df,
        )
        row_expr = (
            f"IF({DELETED_COLUMN}, NULL, struct(*))"
            if DELETED_COLUMN in updates_df.columns
            else "struct(*)"
        )
        before_df = previous_df.selectExpr(
            *self.key,
            f"{row_expr} AS before",
            f"struct({comma_separated(self._order)}) AS old_rank",
        )
        after_df = updates_df.selectExpr(
            *self.key,
            f"{row_expr} AS after",
            f"struct({comma_separated(self._order)}) AS new_rank",
        )
        changes_df = after_df.join(before_df, self.key, "left").filter(
            "old_rank IS NULL OR new_rank > old_rank"
        )
        return changes_df.selectExpr(*self.key, "before", "after")

    def _append_unique(self, rows: DataFrame, position: Position = None) -> DataFrame:
        """Upsert rows that are already deduplicated by key."""
        return super().append(rows, position)

    def _winners(
        self, parts: Sequence[Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if keys_df is None:
            return self._combined(parts)
        matched_df = self.having(self._scan(parts), keys_df.selectExpr(*self.key))
        return (
            get_latest_per_key(matched_df, self.key, self._order)
            if len(parts) > 1
            else matched_df
        )

    def _combined(self, parts: Sequence[Part]) -> DataFrame:
        """Merge parts by key. Keys are unique per part, so after a small upsert only its keys need a shuffle."""
        if len(parts) < 2:
            return self._scan(parts)
        if parts[0].bytes >= _LARGE_BASE_FACTOR * sum(part.bytes for part in parts[1:]):
            base_df = self._scan(parts[:1])
            updates_df = self._scan(parts[1:])
            if will_be_broadcast(updated_keys_df := updates_df.selectExpr(*self.key)):
                candidates_df = updates_df.unionByName(
                    base_df.join(updated_keys_df, self.key, "left_semi")
                )
                unchanged_df = base_df.join(updated_keys_df, self.key, "left_anti")
                return get_latest_per_key(
                    candidates_df, self.key, self._order
                ).unionByName(unchanged_df)
        return get_latest_with_prefilter(self._scan(parts), self.key, self._order)

    def _fold(self, rows: DataFrame) -> DataFrame:
        """Deduplicate incoming rows before writing, keeping the latest per key."""
        return get_latest_per_key(rows, self.key, self._order)


class LastWriteTable(KeyedTable):
    """A last-write-wins keyed table: ``order`` increases with every write, so later parts take precedence."""

    def filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Filter the current rows in a single pass. ``filter_fn`` must evaluate each row independently."""
        parts = self.version.parts

        def filter_part(index: int) -> DataFrame:
            later_keys_df = self._scan(parts[index + 1 :]).selectExpr(*self.key)
            return filter_fn(_exclude_deleted_rows(self._scan([parts[index]]))).join(
                later_keys_df, self.key, "left_anti"
            )

        return union_all(map(filter_part, range(len(parts))))


def _exclude_deleted_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        if DELETED_COLUMN in rows.columns
        else rows
    )
