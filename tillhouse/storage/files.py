"""File operations built on the Hadoop FileSystem API, so they support any location Spark can write to."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Identifies the current run (one process using this library). A run deletes only files that it wrote.
RUN_ID = uuid.uuid4().hex[:16]

# Spark's default codec only compresses repeated sequences, so it stores random text, such as IDs, at full size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def generate_unique_name() -> str:
    """Generate a unique file or folder name, prefixed with the run ID to mark ownership."""
    return f"{RUN_ID}-{uuid.uuid4().hex[:16]}"


def is_from_current_run(name: str) -> bool:
    """Return whether the name came from ``generate_unique_name`` in this process."""
    return name.startswith(f"{RUN_ID}-")


def count_parquet_rows(spark: SparkSession, file: str) -> int:
    """Read the row count from the footer of the Parquet file at the given URI."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(file))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
    ) as reader:
        return reader.getRecordCount()


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return the names of a subfolder's entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        ]

    def names_like(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        return [status.getPath().getName() for status in statuses or []]

    def bytes_in(self, name: str) -> int:
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._locate(temp_name), self._locate(name)
        ):
            self.remove(temp_name)
            raise FileExistsError(self.path_of(name))

    def rename(self, name: str, target_name: str) -> None:
        """Rename a file or subfolder. The target must not exist."""
        if self.exists(target_name) or not self._fs.rename(
            self._locate(name), self._locate(target_name)
        ):
            raise OSError(f"cannot rename {self.path_of(name)} to {target_name}")

    def remove(self, name: str) -> None:
        """Delete a file or subfolder. Callers pass only random names that they generated and wrote to."""
        self._fs.delete(self._locate(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._locate(name))

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
