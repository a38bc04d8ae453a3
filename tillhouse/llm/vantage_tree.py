"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node splits its fingerprints at the median distance ``t`` from one of them, the vantage point. By the triangle
inequality, a fingerprint at distance ``d`` can have matches within ``radius`` in the inner branch only if
``d <= t + radius``, and in the outer branch only if ``d > t - radius``.

Spark builds the upper levels until every node is a shard that fits in one task. Each fingerprint is a *resident* of
one shard and is replicated as a *query* to the other shards that its search radius overlaps. Each task then builds
the remaining levels in memory.

At radius 4 in 64 bits, each level multiplies the number of queries by about 1.7, so a single tree of ``n``
fingerprints would cost ``n ** 1.75``. Fingerprints are therefore first partitioned into a forest of smaller trees,
such that every matching pair shares at least one tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    floor,
    format_string,
    least,
    lit,
    median,
    min_by,
    pmod,
    posexplode,
    xxhash64,
)

from tillhouse.functions.rows import union_all
from tillhouse.llm.batches import Batches, runs
from tillhouse.llm.tables import get_shuffle_partitions, materialize_join_side
from tillhouse.storage.scratch import Materialize, materialize, scratch_space

SHARD_SIZE = 8_000
TREE_SIZE = 14_000
# Exceeding the target tree size by up to this factor is cheaper than replicating each fingerprint to more trees.
_SHARD_OVERFLOW_TOLERANCE = 8
_LEAF_COMPARISONS = 1 << 16
_PAIRS_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def find_pairs_within_radius(
    fingerprints_df: DataFrame,
    radius: int,
    spanning: bool = False,
    shard_size: int = SHARD_SIZE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return the pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    With ``spanning``, each task reduces its pairs to star edges with the same connected components, so a dense
    cluster produces a linear number of edges. ``shard_size`` and ``tree_size`` only control how work is partitioned.
    """
    if not 0 <= radius < 64 or min(shard_size, tree_size) < 1:
        raise ValueError(
            "radius must lie between 0 and 63, and the sizes must be positive"
        )

    def search_partition(batches: Batches) -> Batches:
        node_batches = (
            batch[run] for batch in batches for run in runs(np.asarray(batch["node"]))
        )
        for _, shard in groupby(node_batches, lambda batch: batch["node"][0].as_py()):
            for a, b in _batch_pairs(
                _find_shard_pairs(shard, radius), _PAIRS_PER_BATCH
            ):
                a, b = _reduce_to_star_edges(a, b) if spanning else (a, b)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    with scratch_space() as materialize_temp:
        distinct_df = materialize_temp(
            fingerprints_df.select("fingerprint").dropna().distinct()
        )
        shards_df = _split_oversized_nodes(
            _assign_root_nodes(distinct_df, radius, tree_size),
            radius,
            shard_size,
            materialize_temp,
        )
        # An explicit partition count stops Spark from coalescing shards, which are small in bytes but costly to search.
        partitioned_df = shards_df.repartition(
            get_shuffle_partitions(shards_df), "node"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "node", desc("resident"), "fingerprint"
        )
        pairs_df = sorted_df.mapInArrow(search_partition, "a long, b long")
        return materialize(
            pairs_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )


def _assign_root_nodes(
    distinct_df: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Assign each fingerprint as a resident of one tree per mask, chosen by hashing its masked bits."""
    num_trees = math.ceil(distinct_df.count() / tree_size)
    masks = _build_partition_masks(radius, num_trees) if num_trees > 1 else [0]
    tree_id = pmod(
        xxhash64(col("fingerprint").bitwiseAND(col("mask"))), lit(max(num_trees, 1))
    )
    exploded_df = distinct_df.select(
        "*",
        posexplode(lit(np.array(masks, np.uint64).view(np.int64))).alias(
            "index", "mask"
        ),
    )
    node_id = format_string("%d.%d.", "index", tree_id)
    return exploded_df.select(
        "fingerprint", node_id.alias("node"), lit(True).alias("resident")
    )


def _build_partition_masks(radius: int, num_trees: int) -> list[int]:
    """Build masks wide enough to address ``num_trees`` trees, such that every matching pair agrees under some mask.

    By the pigeonhole principle, at least ``k`` of ``radius + k`` disjoint bit fields contain no differing bits.
    """
    for fields_per_mask in (1, 2, 3):
        num_fields = radius + fields_per_mask
        if num_trees <= _SHARD_OVERFLOW_TOLERANCE * 2 ** (
            64 // num_fields * fields_per_mask
        ):
            break
    fields = [
        sum(1 << bit for bit in range(offset, 64, num_fields))
        for offset in range(num_fields)
    ]
    return [sum(subset) for subset in combinations(fields, fields_per_mask)]


def _split_oversized_nodes(
    members_df: DataFrame, radius: int, shard_size: int, materialize_temp: Materialize
) -> DataFrame:
    """Split nodes level by level until none has more than ``shard_size`` residents."""
    distance = bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
    shard_dfs = []
    for level in count():
        residents_df = members_df.filter("resident")
        sizes_df = residents_df.groupBy("node").agg(
            F.count("*").alias("size"),
            min_by("fingerprint", xxhash64("fingerprint", lit(level))).alias("vantage"),
        )
        oversized_df = materialize_join_side(
            sizes_df.filter(col("size") > shard_size).drop("size")
        )
        if oversized_df.isEmpty():
            return union_all([*shard_dfs, members_df])
        shard_dfs.append(members_df.join(oversized_df, "node", "left_anti"))
        # A threshold below the maximum distance leaves a resident in both branches, which guarantees termination.
        threshold = least(floor(median(distance)), F.max(distance) - 1).alias(
            "threshold"
        )
        splits_df = materialize_join_side(
            residents_df.join(oversized_df, "node")
            .groupBy("node", "vantage")
            .agg(threshold)
        )
        offsets_df = members_df.join(splits_df, "node").withColumn(
            "excess", distance - col("threshold")
        )
        # Outer residents query the inner branch but not vice versa, so each pair is compared only once.
        branches_expr = f"""inline(array(
            named_struct('turn', 'i', 'stays', resident AND excess <= 0, 'reached', excess <= {radius}),
            named_struct('turn', 'o', 'stays', resident, 'reached', excess > IF(resident, 0, -{radius}))))"""
        routed_df = offsets_df.selectExpr("fingerprint", "node", branches_expr).filter(
            "reached"
        )
        members_df = materialize_temp(
            routed_df.selectExpr(
                "fingerprint", "node || turn AS node", "stays AS resident"
            )
        )


def _find_shard_pairs(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[Pairs]:
    """Yield a shard's matching pairs. Residents must come first and are buffered; queries are streamed by batch."""
    residents = np.empty(0, np.uint64)
    for batch in batches:
        points = np.asarray(batch["fingerprint"]).view(np.uint64)
        is_resident = np.asarray(batch["resident"])
        residents = np.concatenate([residents, points[is_resident]])
        yield from _find_pairs_between(residents, points[~is_resident], radius)
    yield from _find_pairs_within(residents, radius)


def _find_pairs_within(points: np.ndarray, radius: int) -> Iterator[Pairs]:
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points) ** 2 <= _LEAF_COMPARISONS:
            a, b = _brute_force_pairs(points, points, radius)
            yield a[a < b], b[a < b]
            continue
        offsets, _ = _compute_median_offsets(points, points[:0])
        stack += [points[offsets <= 0], points[offsets > 0]]
        inner_boundary = points[(-radius < offsets) & (offsets <= 0)]
        outer_boundary = points[(0 < offsets) & (offsets <= radius)]
        yield from _find_pairs_between(inner_boundary, outer_boundary, radius)


def _find_pairs_between(
    points: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[Pairs]:
    stack = [(points, queries)]
    while stack:
        queries, points = sorted(stack.pop(), key=len)
        if len(points) * len(queries) <= _LEAF_COMPARISONS:
            yield _brute_force_pairs(queries, points, radius)
            continue
        offsets, query_offsets = _compute_median_offsets(points, queries)
        stack += [
            (points[offsets <= 0], queries[query_offsets <= radius]),
            (points[offsets > 0], queries[query_offsets > -radius]),
        ]


def _compute_median_offsets(
    points: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pick a vantage point and return each point's and query's distance to it, minus the points' median distance."""
    vantage = points[len(points) // 2]
    distances, query_distances = (
        np.bitwise_count(side ^ vantage).view(np.int8) for side in (points, queries)
    )
    cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
    threshold = int(np.abs(2 * cumulative_counts - len(points)).argmin())
    return distances - threshold, query_distances - threshold


def _brute_force_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Pairs:
    rows, columns = np.divmod(
        np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius),
        max(len(right), 1),
    )
    return left[rows], right[columns]


def _batch_pairs(pairs: Iterable[Pairs], batch_size: int) -> Iterator[np.ndarray]:
    """Concatenate small arrays of pairs into batches of about ``batch_size`` pairs."""
    buffer, num_pairs = [], 0
    for a, b in pairs:
        if len(a):
            buffer.append((a, b))
            num_pairs += len(a)
        if num_pairs >= batch_size:
            yield np.concatenate(buffer, axis=1)
            buffer, num_pairs = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _reduce_to_star_edges(a: np.ndarray, b: np.ndarray) -> Pairs:
    """Link each fingerprint directly to the smallest fingerprint in its connected component."""
    points, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoint_indices, 2)
    roots = np.arange(len(points))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root_mask = roots != np.arange(len(points))
    return points[non_root_mask], points[roots[non_root_mask]]
