"""Pack document pieces into fixed-size training sequences using sum-of-squares bin packing.

Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006): if ``N(g)`` open sequences have room for
exactly ``g`` more tokens, each piece is placed to minimize the sum of ``N(g) ** 2``. This keeps a range of gap
sizes available, so later pieces can find an exact fit. Since all pieces are known in advance, they are placed
in descending order of length, and a new sequence is opened only when no open sequence has room.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tillhouse.llm.batches import Batches, limit_arrow_batch_bytes
from tillhouse.llm.tokens import SEQUENCE_TOKENS
from tillhouse.storage.scratch import materialize

# Each shard wastes about one sequence, so at this size the sharding overhead is well under 0.1% of sequences.
SHARD_PIECES = 20_000
_SEQUENCE_BITS = 32


def pack_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, each streamed through its own packer.
    Other columns are passed through; drop the token ids first if only the layout is needed. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are packed separately. Both new columns are
    null for a piece whose length is null, below 1 or above ``capacity``.
    """
    input_df = pieces.drop("sequence_id", "offset")
    materialized = materialize(input_df.select(struct("*").alias("row")))
    num_shards = max(1, math.ceil(materialized.count() / shard_pieces))
    sharded = materialized.withColumn(
        "shard",
        pmod(xxhash64("row.doc_id", "row.piece", "row.length"), lit(num_shards)),
    )

    def pack_partition(batches: Batches) -> Batches:
        packer = None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if packer is None or packer.shard != shard:
                    packer = SumOfSquaresPacker(capacity, shard)
                placements.append(
                    packer.place(length)
                    if 0 < (length or 0) <= capacity
                    else (None, None)
                )
            columns = (pa.array(column, pa.int64()) for column in zip(*placements))
            yield pa.record_batch(
                [batch["row"], *columns], ["row", "sequence_id", "offset"]
            )

    limit_arrow_batch_bytes(pieces.sparkSession)
    sort_keys = "shard", desc("row.length"), "row.doc_id", "row.piece"
    schema = (
        StructType([materialized.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed = (
        sharded.repartition(2 * num_shards, "shard")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Bin packer that tracks one shard's open sequences by remaining capacity."""

    def __init__(self, capacity: int, shard: int = 0):
        self.shard = shard
        self._capacity = capacity
        self._next_id = shard << _SEQUENCE_BITS
        self._counts = np.zeros(capacity, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset. Ties are broken by the smallest gap."""
        gaps = np.flatnonzero(self._counts[length:]) + length
        if len(gaps):
            # Change in the sum of squares: the old gap's count drops by one and the new gap's, if any, rises by one.
            cost_delta = (
                1
                - 2 * self._counts[gaps]
                + (gaps > length) * (2 * self._counts[gaps - length] + 1)
            )
            gap = int(gaps[cost_delta.argmin()])
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self._next_id
            self._next_id += 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap
