"""Replicate tables from their change data capture (CDC) topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright
from pyspark.sql.types import StructType

from tillhouse.functions.rows import create_literal_df, union_all
from tillhouse.functions.sql import alias_expressions
from tillhouse.operators.key_filter import reduce_duplicates
from tillhouse.session import run_in_parallel
from tillhouse.storage.keyed import DELETED_COLUMN, KeyedTable
from tillhouse.storage.table import Table
from tillhouse.streaming import evolution
from tillhouse.streaming.consume import consume
from tillhouse.streaming.decode import (
    IS_CHANGE,
    IS_REJECTED,
    IS_TOMBSTONE,
    parse_envelopes,
    to_typed_rows,
)
from tillhouse.streaming.wire import SHOP_TABLES, TopicTable, WireColumn

_JOURNAL_SCHEMA = (
    "table_name string, record_offset bigint, appended_at timestamp_ntz, outcome string, key array<string>, "
    "op string, lsn bigint, after string, rejected struct<record_key: string, record_value: string>"
)


class Replica(KeyedTable):
    """A replica of one source table that keeps the latest change per key, ordered by LSN and then offset.

    The ordering columns are stored with each row, so the result is independent of batch boundaries,
    arrival order and replays.
    """

    def __init__(self, spark: SparkSession, path: str, table: TopicTable):
        schema = (
            StructType(table.fields)
            .add("_lsn", "long")
            .add("_offset", "long")
            .add(DELETED_COLUMN, "boolean")
        )
        super().__init__(spark, path, table.key, ["_lsn", "_offset"], schema)
        self.table = table

    def columns(self) -> list[WireColumn]:
        """Return the non-key columns: stored columns first, then configured columns that are not stored yet."""
        stored_columns = {
            column.field: column
            for column in map(WireColumn.stored_in, self.version.schema)
            if column
        }
        return [
            *stored_columns.values(),
            *(
                column
                for column in self.table.columns
                if column.field not in stored_columns
            ),
        ]

    def rows(self) -> DataFrame:
        """Return the live rows without the CDC metadata columns."""
        return self.read().drop("_lsn", "_offset")

    def apply(
        self, changes_df: DataFrame, new_columns: Sequence[WireColumn] = ()
    ) -> None:
        """Upsert the latest parsed change for each key."""
        metadata_exprs = (
            "lsn AS _lsn",
            "record_offset AS _offset",
            f"op = 'd' AS {DELETED_COLUMN}",
        )
        columns = [*self.columns(), *new_columns]
        extra_field_exprs = evolution.other_fields_exprs(
            [*self.key, *(column.field for column in columns)]
        )

        def decode_rows(df: DataFrame) -> DataFrame:
            return to_typed_rows(
                df, self.table, columns, *metadata_exprs, *extra_field_exprs
            )

        self._append_unique(
            reduce_duplicates(changes_df, ["key"], self._fold, decode_rows)
        )


class Replicator:
    """Replicates the configured tables into ``root`` from a single stream containing all their topics.

    Each batch is parsed once into a journal, which stores every record without its bulky embedded schema,
    plus the raw key and value of rejected records. The replicas are updated from the journal. Every step
    is safe to retry, so an interrupted run resumes from its checkpoint.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Sequence[TopicTable] = SHOP_TABLES
    ):
        if (
            not len(tables)
            == len({table.name for table in tables})
            == len({table.topic for table in tables})
            > 0
        ):
            raise ValueError(
                "list at least one table, each with a name and a topic of its own"
            )
        self.spark = spark
        self.root = root
        self.tables = list(tables)
        self.replicas = {
            table.name: Replica(spark, f"{root}/replicas/{table.name}", table)
            for table in tables
        }
        self.journal = Table(
            spark, f"{root}/journal", StructType.fromDDL(_JOURNAL_SCHEMA)
        )
        self._after_batch: list[Callable[[], None]] = []

    def after_each_batch(self, callback: Callable[[], None]) -> None:
        """Register a callback to run after each batch, to keep a view or mirror in sync with the replicas."""
        self._after_batch.append(callback)

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Process the available records from the checkpoint, or keep running if ``trigger_interval`` is set."""
        self._refresh_followers()
        consume(stream_df, self.apply, self.root, trigger_interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Apply one batch of records."""
        parsed_df = parse_envelopes(batch_df, self.tables).withColumn(
            "rejected",
            expr(f"IF({IS_REJECTED}, struct(record_key, record_value), NULL)"),
        )
        changes_df = self.journal.append(
            parsed_df.selectExpr(*self.journal.version.schema.names)
        ).filter(IS_CHANGE)
        field_offsets = evolution.find_first_field_offsets(changes_df)
        changed_replicas = [self.replicas[name] for name in field_offsets]

        def update_replica(replica: Replica) -> None:
            table = replica.table
            known_fields = {
                *replica.key,
                *(column.field for column in replica.columns()),
            }
            new_columns = evolution.discover_new_columns(
                batch_df, table, known_fields, field_offsets[table.name]
            )
            replica.apply(
                changes_df.filter(f"table_name = '{table.name}'"), new_columns
            )

        run_in_parallel(self.spark, update_replica, changed_replicas)
        # Compact last: downstream views and mirrors need the row versions that this batch superseded.
        self._refresh_followers()
        run_in_parallel(self.spark, Table.compact, [self.journal, *changed_replicas])

    def replica(self, name: str) -> Replica:
        """Return the replica of the named table."""
        if name not in self.replicas:
            raise ValueError(
                f"{name} is not among the replicated tables {', '.join(self.replicas)}"
            )
        return self.replicas[name]

    def read(self, name: str) -> DataFrame:
        """Return the live rows of a replicated table."""
        return self.replica(name).rows()

    def compact(self) -> None:
        """Compact each replica into a single part, so that subsequent reads are plain scans."""
        run_in_parallel(
            self.spark,
            lambda replica: replica.compact(fully=True),
            self.replicas.values(),
        )

    def status(self) -> DataFrame:
        """Return consumption metrics and replica row counts per table. Replayed records are counted once."""
        outcome_conditions = {
            "changes": IS_CHANGE,
            "tombstones": IS_TOMBSTONE,
            "rejected": IS_REJECTED,
        }
        metrics = {
            **{
                name: f"sum(IF({condition}, records, 0))"
                for name, condition in outcome_conditions.items()
            },
            "live_rows": f"count_if(NOT {DELETED_COLUMN})",
            "deleted_keys": f"count_if({DELETED_COLUMN})",
            "max_lsn": f"max(lsn) FILTER (WHERE {IS_CHANGE})",
        }
        table_names_df = create_literal_df(
            self.spark, [[name] for name in self.replicas], "table_name string"
        )
        combined_df = union_all([table_names_df, self._consumed(), self._winners()])
        return combined_df.groupBy("table_name").agg(
            *map(expr, alias_expressions(metrics))
        )

    def column_report(self) -> DataFrame:
        """Return each field seen in a change, with its first LSN and its non-null count among live rows."""
        fields_expr = "map_entries(transform_values(from_json(after, 'map<string,string>'), (_, text) -> text IS NOT NULL))"
        return (
            self.journal.read()
            .filter(IS_CHANGE)
            .selectExpr(
                "table_name",
                "record_offset AS _offset",
                "lsn",
                f"{fields_expr} AS fields",
            )
            .distinct()
            .join(self._winners(), ["table_name", "_offset"], "left")
            .selectExpr(
                "table_name",
                "lsn",
                DELETED_COLUMN,
                "inline_outer(fields) AS (column_name, is_filled)",
            )
            .filter("column_name IS NOT NULL")
            .groupBy("table_name", "column_name")
            .agg(
                F.min("lsn").alias("first_lsn"),
                expr(f"count_if(is_filled AND NOT {DELETED_COLUMN}) AS filled_rows"),
            )
        )

    def _refresh_followers(self) -> None:
        for callback in self._after_batch:
            callback()

    def _consumed(self) -> DataFrame:
        """Return the distinct record count and maximum LSN per table, outcome and bucket of 64 offsets.

        Each record sets one bit in its bucket's bitmap, which deduplicates the records without shuffling them.
        """
        buckets = self.journal.read().groupBy(
            "table_name", "outcome", shiftright("record_offset", 6).alias("run")
        )
        offset_bitmap = bit_or(expr("shiftleft(1L, int(record_offset & 63))"))
        return buckets.agg(
            bit_count(offset_bitmap).alias("records"), F.max("lsn").alias("lsn")
        )

    def _winners(self) -> DataFrame:
        return union_all(
            replica.winners().selectExpr(
                f"'{name}' AS table_name", "_offset", DELETED_COLUMN
            )
            for name, replica in self.replicas.items()
        )
