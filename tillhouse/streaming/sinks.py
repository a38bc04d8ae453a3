"""Run one sink per table, so that a write failure in one table does not block the others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.rows import create_literal_df, union_all
from tillhouse.session import run_in_parallel
from tillhouse.storage.table import Table
from tillhouse.streaming.replicator import Replicator
from tillhouse.streaming.wire import SHOP_TABLES, TopicTable

log = logging.getLogger(__name__)

_FAILURE_SCHEMA = "table_name string, error string"


class IsolatedSinks:
    """Runs one ``Replicator`` per table, each with its own stream, checkpoint and subdirectory of ``root``.

    This suits a broker source, where each sink reads only its topic. Files that mix topics are scanned by every
    sink; a single ``Replicator`` reads them once, but any failure then stops all tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Sequence[TopicTable] = SHOP_TABLES
    ):
        self._spark = spark
        self.sinks = {
            table.name: Replicator(spark, f"{root}/{table.name}", [table])
            for table in tables
        }
        schema = StructType.fromDDL(_FAILURE_SCHEMA)
        self._failures = {
            name: Table(spark, f"{root}/{name}/failure", schema) for name in self.sinks
        }

    def run(
        self,
        stream_factory: Callable[[TopicTable], DataFrame],
        names: Collection[str] = (),
        trigger_interval: str | None = None,
    ) -> list[str]:
        """Run the named sinks (all by default) from their checkpoints and return the names of those that failed.

        A failed sink keeps its data and checkpoint, and its error is stored until it is restarted.
        """
        if unknown_names := set(names) - set(self.sinks):
            raise ValueError(
                f"there is no sink named {', '.join(sorted(unknown_names))}"
            )

        def run_sink(name: str) -> bool:
            sink = self.sinks[name]
            failure_table = self._failures[name]
            failure_table.truncate()
            try:
                sink.run(stream_factory(sink.tables[0]), trigger_interval)
            except Exception as error:
                log.error(
                    "sink %s failed with %s; its status has the details",
                    name,
                    type(error).__name__,
                )
                failure_table.replace(
                    create_literal_df(
                        self._spark, [(name, str(error))], _FAILURE_SCHEMA
                    )
                )
                return True
            return False

        selected_names = list(names or self.sinks)
        failure_flags = run_in_parallel(
            self._spark, run_sink, selected_names, at_once=len(selected_names)
        )
        return [name for name, failed in zip(selected_names, failure_flags) if failed]

    def status(self) -> DataFrame:
        """Return each sink's ``Replicator.status`` with its ``state`` (``ok`` or ``failed``) and any ``error``."""
        progress_df = union_all(sink.status() for sink in self.sinks.values())
        failures_df = union_all(
            failure_table.read() for failure_table in self._failures.values()
        )
        return progress_df.join(failures_df, "table_name", "left").selectExpr(
            *progress_df.columns, "nvl2(error, 'failed', 'ok') AS state", "error"
        )
