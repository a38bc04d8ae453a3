"""Parquet tables with atomic writes.

Overwriting a Parquet folder in place loses the table if the job fails midway. Instead, Spark writes each
batch of rows to a new folder, a *part*, and a small versioned manifest then lists the committed parts::

    <table>/parts/<random name>/*.parquet
    <table>/version-0000000007.json

A part that no manifest lists is invisible to readers, so a failed job can simply be rerun. A table supports
one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.rows import create_literal_df
from tillhouse.storage.files import (
    PARQUET_OPTIONS,
    Folder,
    is_from_current_run,
    generate_unique_name,
)

# A part is compacted once the parts after it total this many times its size. Each row is then rewritten
# a logarithmic number of times, and the number of parts stays logarithmic too.
_COMPACTION_FACTOR = 3

Position = int | list[int] | None
"""The writer's checkpoint position, such as a load number. It is committed together with the rows it describes."""


class Part(NamedTuple):
    """A folder containing the rows added by versions ``first_write`` through ``last_write``."""

    name: str
    bytes: int
    first_write: int
    last_write: int


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after one commit. Version 0 is the table before its first write."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    schema: StructType = field(default_factory=StructType)
    position: Position = None


class Table:
    """A table that supports overwrite and append. With a ``schema``, it reads as empty until first written."""

    _WRITE_OPTIONS: Mapping[str, object] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._version = Version(schema=schema or StructType())

    @property
    def version(self) -> Version:
        """The latest version, even if another process committed it."""
        number, step = self._version.number, 1
        while step:
            if self._folder.exists(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._version.number:
            manifest = json.loads(self._folder.read_text(_version_file_name(number)))
            parts = tuple(Part(*part) for part in manifest["parts"])
            self._version = Version(
                number,
                parts,
                StructType.fromJson(manifest["schema"]),
                manifest["position"],
            )
        return self._version

    @property
    def position(self) -> Position:
        """The last committed checkpoint position."""
        return self.version.position

    @property
    def last_write(self) -> int:
        """The last version that added or replaced rows, or 0 if there is none. Compaction does not change it."""
        return max((part.last_write for part in self.version.parts), default=0)

    def exists(self) -> bool:
        return self.version.number > 0

    def has_reached(self, position: int) -> bool:
        """Return whether a write at or after ``position`` has been committed."""
        committed_position = self.position
        return committed_position is not None and committed_position >= position

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame stays readable until the table has been rewritten twice."""
        return self._scan(self.version.parts)

    def replace(self, rows: DataFrame, position: Position = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return a scan of the written data."""
        base = self.version
        self._commit(
            base, [self._write(rows, 0, base.number + 1)], rows.schema, position
        )
        return self._scan(self._version.parts)

    def truncate(self) -> None:
        """Remove all rows from the table."""
        if (base := self.version).parts:
            self._commit(base, [], base.schema, None)

    def append(
        self,
        rows: DataFrame,
        position: Position | Callable[[DataFrame], Position] = None,
    ) -> DataFrame:
        """Append ``rows`` and return a scan of them. New columns extend the schema and are null in older rows.

        ``position`` may be a function of the written rows.
        """
        base = self.version
        schema = _merge_schemas(base.schema, rows.schema)
        new_part = self._write(rows, base.number + 1, base.number + 1)
        written_df = self._scan([new_part], schema)
        self._commit(
            base,
            [*base.parts, new_part],
            schema,
            position(written_df) if callable(position) else position,
        )
        return written_df

    def compact(self, fully: bool = False) -> None:
        """Merge the newest parts into one once they reach the compaction threshold, or all parts if ``fully``."""
        base = self.version
        for index, part in enumerate(base.parts[:-1]):
            later_parts = base.parts[index + 1 :]
            if (
                fully
                or sum(later_part.bytes for later_part in later_parts)
                >= _COMPACTION_FACTOR * part.bytes
            ):
                compacted_part = self._write(
                    self._combined([part, *later_parts]),
                    part.first_write,
                    later_parts[-1].last_write,
                )
                self._commit(
                    base, [*base.parts[:index], compacted_part], base.schema, None
                )
                return

    def unused_parts(self) -> list[str]:
        """List the paths of parts not in the current version, for a retention job to remove between runs."""
        active_names = {part.name for part in self.version.parts}
        part_names = (f"parts/{name}" for name in self._folder.names_in("parts"))
        return sorted(
            self._folder.path_of(name)
            for name in part_names
            if name not in active_names
        )

    def _combined(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts).hint("rebalance")

    def _scan(
        self, parts: Sequence[Part], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._version.schema
        if not schema:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if not parts:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self._folder.path_of(part.name) for part in parts)
        )

    def _write(self, rows: DataFrame, first_write: int, last_write: int) -> Part:
        name = f"parts/{generate_unique_name()}"
        rows.write.options(**PARQUET_OPTIONS, **self._WRITE_OPTIONS).parquet(
            self._folder.path_of(name)
        )
        return Part(name, self._folder.bytes_in(name), first_write, last_write)

    def _commit(
        self,
        base: Version,
        parts: Sequence[Part],
        schema: StructType,
        position: Position,
    ) -> None:
        version = Version(
            base.number + 1,
            tuple(parts),
            schema,
            base.position if position is None else position,
        )
        manifest = {
            "parts": version.parts,
            "schema": schema.jsonValue(),
            "position": version.position,
        }
        self._folder.create_text(
            _version_file_name(version.number), json.dumps(manifest)
        )
        self._version = version
        if set(base.parts).difference(parts):
            # Delete obsolete parts written by this run, but retain the previous version's parts for its readers.
            retained_names = {part.name for part in (*base.parts, *parts)}
            for name in self._folder.names_in("parts"):
                if is_from_current_run(name) and f"parts/{name}" not in retained_names:
                    self._folder.remove(f"parts/{name}")


def _version_file_name(number: int) -> str:
    return f"version-{number:010d}.json"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if an existing column changes type."""
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if existing_types.get(column.name, incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name} is stored as {existing_types[column.name]}, not {incoming_type}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing_types),
        ]
    )
