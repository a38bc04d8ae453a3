"""Process a stream in micro-batches with checkpointing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def consume(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    root: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint under ``root``.

    Returns once the records available at the start are processed, or keeps running if given a
    ``trigger_interval`` such as ``30 seconds``. After a failure the last batch is replayed, so
    ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{root}/position")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
