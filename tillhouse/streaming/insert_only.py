"""A sink that writes a plain topic to an insert-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.entities import LOADED_AT_COLUMN, ORDERS
from tillhouse.functions.rows import union_all
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.newest import get_latest_per_key
from tillhouse.storage.keyed import SortedTable
from tillhouse.storage.scratch import scratch_space
from tillhouse.storage.table import Table
from tillhouse.streaming.consume import consume
from tillhouse.streaming.decode import plain_rows
from tillhouse.streaming.wire import TopicTable

NEW_ORDERS = TopicTable(
    name="orders",
    topic="orders",
    key=ORDERS.key,
    columns=tuple(
        column
        for column in TopicTable.of(ORDERS).columns
        if column.field != LOADED_AT_COLUMN
    ),
)

REVERSE_OFFSET_ORDER = "~record_offset"
"""Ordering expression that ranks the message with the lowest offset highest."""

_REJECTION_REASON_EXPR = """CASE WHEN NOT usable THEN 'unreadable' WHEN record_offset > stored_offset THEN 'duplicate_key'
    WHEN record_offset < stored_offset THEN 'out_of_order' END"""


def message_schema(table: TopicTable) -> StructType:
    """Return the schema of a valid, decoded message from a plain topic."""
    return StructType(table.fields).add("record_offset", "long")


class InsertOnlySink:
    """Stores the first valid message for each key under ``root`` and records all others as rejected.

    Only new keys are appended, so replaying a batch is idempotent. Files are not read in offset order and
    stored rows are immutable, so a backlog is decoded into a staging table one batch at a time and inserted
    only once it is fully staged.
    """

    def __init__(self, spark: SparkSession, root: str, table: TopicTable = NEW_ORDERS):
        self._root = root
        self._topic_table = table
        self._key = list(table.key)
        schema = message_schema(table)
        rejected_schema = StructType(
            [schema[name] for name in ["record_offset", *self._key]]
        ).add("reason", "string")
        self._table = SortedTable(spark, f"{root}/{table.name}", self._key, schema)
        self._refused = Table(spark, f"{root}/refused_{table.name}", rejected_schema)
        self._waiting = Table(spark, f"{root}/waiting_{table.name}")

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Process the stream from the last checkpoint; see ``consume``."""
        consume(stream, self._set_aside, self._root)
        self._insert_waiting()
        if every:
            consume(stream, self.apply, self._root, every)

    def apply(self, messages: DataFrame) -> None:
        """Insert the rows with new keys from one batch and record the rejected messages."""
        self._set_aside(messages)
        self._insert_waiting()

    def read(self) -> DataFrame:
        """Return the stored rows with their message offsets."""
        return self._table.read()

    def refused(self) -> DataFrame:
        """Return the rejected messages with a reason: ``unreadable``, ``duplicate_key`` or ``out_of_order``.

        An ``out_of_order`` message has a lower offset than its key's stored row but arrived after that row was written.
        """
        return self._refused.read().distinct()

    def _set_aside(self, messages: DataFrame) -> None:
        self._waiting.append(plain_rows(messages, self._topic_table))

    def _insert_waiting(self) -> None:
        if not self._waiting.version.parts:
            return
        key_columns = self._key
        staged = self._waiting.read()
        existing = self._table.read()
        valid = staged.filter("usable").drop("usable")
        with scratch_space() as materialize:
            if self._table.exists():
                existing = materialize(
                    self._table.having(
                        existing, valid.select(*key_columns).distinct()
                    ).select(*key_columns, "record_offset")
                )
            inserted = self._table.append(
                get_latest_per_key(valid, key_columns, [REVERSE_OFFSET_ORDER]).join(
                    existing, key_columns, "left_anti"
                )
            )
            stored_offsets = union_all([existing, inserted]).selectExpr(
                *key_columns, "record_offset AS stored_offset"
            )
            classified = adaptive_join(staged, stored_offsets, key_columns).selectExpr(
                "record_offset", *key_columns, f"{_REJECTION_REASON_EXPR} AS reason"
            )
            self._refused.append(classified.filter("reason IS NOT NULL"))
        self._waiting.truncate()
        self._table.compact()
        self._refused.compact()
