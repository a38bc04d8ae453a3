"""Publish a bronze table's changes as CDC records that a ``Replicator`` can apply."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.functions.rows import union_all
from tillhouse.functions.sql import all_not_null
from tillhouse.operators.key_filter import find_duplicate_candidates
from tillhouse.plans.bronze import MERGE_NO, BronzeTable
from tillhouse.sources.topics import RECORD_SCHEMA
from tillhouse.storage.table import Table
from tillhouse.streaming.encode import change_records
from tillhouse.streaming.routing import SHOP_SOURCE, Source
from tillhouse.streaming.wire import TopicTable


class ChangePublisher:
    """Appends a bronze table's changes to its topic, which is stored as a table of records under ``root``.

    The first call publishes a snapshot of every row. Later calls publish an insert for each new key and an
    update for each row that was merged again. If the table was compacted in between, inserts and updates are
    indistinguishable and are published as snapshot rows. After a full refresh, each removed row produces a delete.

    A change's LSN is the bronze table's ``last_write`` at publish time. The topic's checkpoint stores that LSN
    and the next available offset, and published keys are tracked in a separate table, so old records are never
    reread. ``source_config`` determines the topic name.
    """

    def __init__(
        self, source: BronzeTable, root: str, source_config: Source = SHOP_SOURCE
    ):
        self._source = source
        self.table = replace(
            TopicTable.of(source.entity),
            topic=source_config.topic_of(source.entity.bronze_table),
        )
        self.topic = Table(
            source.spark,
            f"{root}/{self.table.topic}",
            StructType.fromDDL(RECORD_SCHEMA),
        )
        self._keys = Table(source.spark, f"{self.topic.path}/keys")

    def publish(self) -> DataFrame:
        """Publish the changes since the last call and return the new records."""
        source, key_columns, (published_lsn, _) = (
            self._source,
            self._source.key,
            self.topic.position or (0, 0),
        )
        if source.last_write == published_lsn:
            return self.topic.read().limit(0)
        if published_lsn and source.remembers(published_lsn):
            self._register(source.written_since(published_lsn))
            changes = source.changes_since(published_lsn)
            return self._send(
                changes.selectExpr("after.*", "nvl2(before.line_no, 'u', 'c') AS op")
            )

        current_rows = source.read()
        snapshot_rows = current_rows.filter(f"{MERGE_NO} > {published_lsn}").selectExpr(
            "*", "'r' AS op"
        )
        self._register(snapshot_rows)
        # Only a full refresh deletes rows, and it rewrites every remaining row, so an untouched row rules out deletes.
        if (
            not published_lsn
            or not current_rows.filter(f"{MERGE_NO} <= {published_lsn}").isEmpty()
        ):
            return self._send(snapshot_rows)
        deleted_keys = (
            self._keys.read().distinct().join(current_rows, key_columns, "left_anti")
        )
        records = self._send(
            union_all(
                [snapshot_rows, deleted_keys.selectExpr(*key_columns, "'d' AS op")]
            )
        )
        self._keys.replace(current_rows.select(*key_columns))
        return records

    def _register(self, df: DataFrame) -> None:
        """Validate and track the keys that are about to be published.

        Keys are added before publishing and removed only afterwards, so an interruption at worst repeats a delete.
        """
        validate_primary_key(df, self._source.key)
        self._keys.append(df.select(*self._source.key))

    def _send(self, changes: DataFrame) -> DataFrame:
        lsn, (_, first_offset) = self._source.last_write, self.topic.position or (0, 0)

        def compute_checkpoint(records: DataFrame) -> list[int]:
            return [
                lsn,
                records.selectExpr(
                    f"coalesce(max(record_offset) + 1, {first_offset})"
                ).first()[0],
            ]

        return self.topic.append(
            change_records(changes, self.table, lsn, first_offset), compute_checkpoint
        )


def topic_files_glob(root: str) -> str:
    """Return a glob for ``stream_records`` that matches the records of all topics published under ``root``.

    It also matches the output of an interrupted ``publish``. Those changes are republished; the duplicates are harmless.
    """
    return f"{root}/*/parts/*"


def validate_primary_key(df: DataFrame, key_columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any key is null or duplicated, since replicas identify rows by key."""
    key_not_null = all_not_null(key_columns)
    candidates = find_duplicate_candidates(df.filter(key_not_null), key_columns).union(
        df.filter(f"NOT ({key_not_null})")
    )
    violation = (
        candidates.groupBy(*key_columns)
        .count()
        .filter(f"count > 1 OR NOT ({key_not_null})")
        .first()
    )
    if violation:
        raise ValueError(
            f"cannot publish rows whose key is null or repeated, such as {violation.asDict()}"
        )
