"""Tables published at a stable path that any Parquet reader can open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage.files import (
    PARQUET_OPTIONS,
    Folder,
    is_from_current_run,
    generate_unique_name,
)


class PublishedTable:
    """A Parquet folder that contains only the current rows and is always overwritten in full.

    New rows are written to a sibling staging folder, and two renames then swap the folders. Readers never see a mix
    of old and new rows. A job that fails while writing leaves the old rows in place; one that fails between the
    renames leaves no table until it is rerun.

    A superseded copy is deleted immediately if this run wrote it. A copy from an earlier run is only renamed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        parent, _, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent or ".")
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return self._parent.exists(self._name)

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame stays readable until the table is replaced."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(self.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a scan of the written data."""
        staging_name, backup_name = (
            f"_{self._name}-{generate_unique_name()}" for _ in range(2)
        )
        rows.write.options(**PARQUET_OPTIONS).parquet(
            self._parent.path_of(staging_name)
        )
        # This marker file records which run wrote the folder. Readers skip names that begin with an underscore.
        self._parent.create_text(f"{staging_name}/_{generate_unique_name()}", "")
        if self.exists():
            self._parent.rename(self._name, backup_name)
        self._parent.rename(staging_name, self._name)
        if any(
            is_from_current_run(name.removeprefix("_"))
            for name in self._parent.names_like(f"{backup_name}/_*")
        ):
            self._parent.remove(backup_name)
        self._schema = rows.schema
        return self.read()

    def unused_parts(self) -> list[str]:
        """List the paths of incomplete and superseded copies, for a retention job to remove between runs."""
        return sorted(
            map(self._parent.path_of, self._parent.names_like(f"_{self._name}-*"))
        )
