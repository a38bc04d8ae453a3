"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results written there survive executor loss, support column pruning, and have a known
size when Spark chooses a join strategy.
"""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local_mode
from tillhouse.storage.files import Folder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materialize = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder if none is set."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def new_workspace(spark: SparkSession) -> str:
    """Generate a unique root path for the tables of one run."""
    path = f"{get_shared_folder(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
    log.info("writing tables under %s", path)
    return path


def materialize(rows: DataFrame, **write_options: object) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result, which is kept until the application exits."""
    folder, name, materialized_df = _write(rows, **write_options)
    folder.remove_at_exit(name)
    return materialized_df


@contextmanager
def scratch_space(**write_options: object) -> Iterator[Materialize]:
    """Yield a ``materialize`` function whose files are deleted when the block exits, for long-running streams."""
    with ExitStack() as cleanup:

        def materialize_scoped(rows: DataFrame) -> DataFrame:
            folder, name, materialized_df = _write(rows, **write_options)
            cleanup.callback(folder.remove, name)
            return materialized_df

        yield materialize_scoped


def _write(rows: DataFrame, **options: object) -> tuple[Folder, str, DataFrame]:
    spark = rows.sparkSession
    folder = Folder(spark, get_shared_folder(spark))
    name = f"scratch-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(folder.path_of(name))
    return folder, name, spark.read.schema(rows.schema).parquet(folder.path_of(name))


@cache
def _get_local_temp_folder() -> str:
    path = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path
