"""Frequent itemset mining with exact support counts.

Baskets are never truncated or dropped. Three optimizations limit the cost instead:

* Items below the minimum support are pruned first.
* A frequent pair occurs in at least ``min_count`` baskets, so it is still found after each item defers its
  ``min_count - 1`` largest baskets. Very large baskets are therefore not exploded into pairs; they are only
  probed for candidate pairs found elsewhere. This is the prefix filter used in set-similarity joins.
* The remaining items of a large basket are split into blocks, and each pair of blocks is processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.rows import union_all
from tillhouse.operators.joins import adaptive_join
from tillhouse.operators.newest import get_top_n_per_key
from tillhouse.storage.scratch import materialize

BLOCK_ITEMS = 512


class _FrequentPairs(NamedTuple):
    """The ``frequent`` pairs with their counts, and all their basket ``occurrences`` (plus some of infrequent pairs)."""

    frequent: DataFrame
    occurrences: DataFrame


class Baskets:
    """Mines distinct (``basket``, ``item``) rows for itemsets that occur in at least ``min_count`` baskets.

    ``count`` is the number of baskets. ``frequent_items`` lists each frequent item with its support in ``baskets``.
    """

    def __init__(self, items_df: DataFrame, min_count: int, block: int = BLOCK_ITEMS):
        self._min_count, self._block = min_count, block
        items_df = materialize(items_df)
        sizes_df = items_df.groupBy("basket").count()
        self.count, self._any_is_large = sizes_df.selectExpr(
            "count(*)", f"some(count > {block})"
        ).first()
        self.frequent_items = materialize(
            _count_with_min_support(items_df, ["item"], min_count)
        )
        self._members = adaptive_join(
            items_df, self.frequent_items, "item", "left_semi"
        )

    def frequent_pairs(self) -> DataFrame:
        """Return the frequent pairs ``a < b`` with their support count in ``baskets``."""
        if self._any_is_large:
            return _mine_skewed_basket_pairs(
                self._members, [], self._min_count, self._block
            ).frequent
        return _mine_small_basket_pairs(
            _collect_item_lists(self._members, ["basket"]), [], self._min_count
        ).frequent

    def frequent_sets(self) -> DataFrame:
        """Return all frequent itemsets as sorted ``items`` arrays, with their support count in ``baskets``.

        Itemsets grow by one item per level. Within a basket, the last items of the frequent itemsets that share a
        prefix form a smaller conditional basket, whose frequent pairs give the next level.
        """
        level_dfs = [self.frequent_items.selectExpr("array(item) AS items", "baskets")]
        items_df = self._members.selectExpr("*", "slice(array(item), 1, 0) AS prefix")
        group_cols = ["prefix", "basket"]
        has_large_baskets = self._any_is_large
        while True:
            if has_large_baskets:
                pairs = _mine_skewed_basket_pairs(
                    items_df, ["prefix"], self._min_count, self._block
                )
            else:
                item_lists_df = materialize(
                    _collect_item_lists(items_df, group_cols).filter("size(items) > 1")
                )
                pairs = _mine_small_basket_pairs(
                    item_lists_df, ["prefix"], self._min_count
                )
            itemsets_df = materialize(pairs.frequent)
            if itemsets_df.isEmpty():
                return union_all(level_dfs)
            level_dfs.append(
                itemsets_df.selectExpr("prefix || array(a, b) AS items", "baskets")
            )
            frequent_df = adaptive_join(
                pairs.occurrences, itemsets_df, ["prefix", "a", "b"], "left_semi"
            )
            items_df = frequent_df.selectExpr(
                "basket", "b AS item", "prefix || array(a) AS prefix"
            )
            # Baskets only shrink between levels, so skip the check once none are oversized.
            has_large_baskets = (
                has_large_baskets
                and not _find_oversized_groups(
                    items_df, group_cols, self._block
                ).isEmpty()
            )


def _count_with_min_support(
    df: DataFrame, key: Sequence[str], min_count: int
) -> DataFrame:
    return (
        df.groupBy(*key)
        .agg(count("*").alias("baskets"))
        .filter(f"baskets >= {min_count}")
    )


def _mine_small_basket_pairs(
    item_lists_df: DataFrame, prefix_cols: Sequence[str], min_count: int
) -> _FrequentPairs:
    occurrences_df = _explode_pairs(item_lists_df, [*prefix_cols, "basket"])
    return _FrequentPairs(
        _count_with_min_support(occurrences_df, [*prefix_cols, "a", "b"], min_count),
        occurrences_df,
    )


def _mine_skewed_basket_pairs(
    items_df: DataFrame, prefix_cols: Sequence[str], min_count: int, block: int
) -> _FrequentPairs:
    """Count pairs by exploding the baskets once, materializing only the counts that can still reach ``min_count``."""
    items_df = materialize(items_df)
    group_cols = [*prefix_cols, "basket"]
    pair_cols = [*prefix_cols, "a", "b"]
    large_baskets_df = adaptive_join(
        items_df,
        materialize(_find_oversized_groups(items_df, group_cols, block)),
        group_cols,
        "inner",
    )
    top_baskets_df = get_top_n_per_key(
        large_baskets_df, [*prefix_cols, "item"], ["size", "basket"], min_count - 1
    )
    deferred_df = materialize(top_baskets_df.select(*group_cols, "item"))
    pairs_df = _explode_pairs_by_block(
        materialize(items_df.join(deferred_df, [*group_cols, "item"], "left_anti")),
        group_cols,
        block,
    )
    candidates_df = materialize(
        _find_candidate_pairs(pairs_df, deferred_df, prefix_cols, min_count)
    )
    deferred_pairs_df = materialize(
        _find_deferred_occurrences(candidates_df, large_baskets_df, prefix_cols)
    )
    counts_df = candidates_df.select(*pair_cols, "baskets").union(
        deferred_pairs_df.select(*pair_cols, lit(1))
    )
    totals_df = counts_df.groupBy(*pair_cols).agg(F.sum("baskets").alias("baskets"))
    return _FrequentPairs(
        totals_df.filter(col("baskets") >= min_count),
        pairs_df.unionByName(deferred_pairs_df),
    )


def _find_oversized_groups(
    items_df: DataFrame, group_cols: Sequence[str], block: int
) -> DataFrame:
    return (
        items_df.groupBy(*group_cols)
        .agg(count("*").alias("size"))
        .filter(col("size") > block)
    )


def _collect_item_lists(items_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect a sorted item list per key. Callers must ensure each key has at most about one block of items."""
    # Repartition first, because map-side partial lists would not reduce the shuffle size.
    return (
        items_df.repartition(*key)
        .groupBy(*key)
        .agg(sort_array(collect_list("item")).alias("items"))
    )


def _explode_pairs(item_lists_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    exploded_df = item_lists_df.select(
        *group_cols, "items", posexplode("items").alias("index", "a")
    )
    return exploded_df.select(
        *group_cols,
        "a",
        explode(F.slice("items", col("index") + 2, size("items"))).alias("b"),
    )


def _explode_pairs_by_block(
    items_df: DataFrame, group_cols: Sequence[str], block: int
) -> DataFrame:
    sized_df = adaptive_join(
        items_df,
        materialize(_find_oversized_groups(items_df, group_cols, block)),
        group_cols,
    )
    block_no = zeroifnull(pmod(xxhash64("item"), ceil(col("size") / block)))
    blocks_df = materialize(
        _collect_item_lists(
            sized_df.withColumn("block_no", block_no), [*group_cols, "block_no"]
        )
    )
    left_df = blocks_df.filter(col("block_no") > 0).withColumn(
        "other_no", explode(sequence(lit(0), col("block_no") - 1))
    )
    right_df = blocks_df.select(
        *group_cols, col("block_no").alias("other_no"), col("items").alias("others")
    )
    num_partitions = int(items_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cross_block_pairs_df = (
        left_df.join(right_df, [*group_cols, "other_no"])
        # These rows are small but explode into many pairs, so their partitions must not be coalesced by size.
        .repartition(num_partitions, *group_cols, "block_no", "other_no")
        .select(*group_cols, "others", explode("items").alias("x"))
        .select(*group_cols, "x", explode("others").alias("y"))
        .select(*group_cols, least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )
    return _explode_pairs(blocks_df, group_cols).unionByName(cross_block_pairs_df)


def _find_candidate_pairs(
    pairs_df: DataFrame,
    deferred_df: DataFrame,
    prefix_cols: Sequence[str],
    min_count: int,
) -> DataFrame:
    """Return the pairs that can still reach ``min_count``, with their partial counts and each item's deferred baskets."""
    counts_df = _count_with_min_support(pairs_df, [*prefix_cols, "a", "b"], 1)
    # Each item defers fewer than min_count baskets, which bounds the size of these lists.
    basket_lists_df = deferred_df.groupBy(*prefix_cols, "item").agg(
        collect_list("basket").alias("hidden")
    )
    for side in "ab":
        counts_df = adaptive_join(
            counts_df,
            basket_lists_df.withColumnsRenamed(
                {"item": side, "hidden": f"hidden_{side}"}
            ),
            [*prefix_cols, side],
        )
        counts_df = counts_df.withColumn(
            f"hidden_{side}", coalesce(f"hidden_{side}", array())
        )
    return counts_df.filter(
        col("baskets") + greatest(size("hidden_a"), size("hidden_b")) >= min_count
    )


def _find_deferred_occurrences(
    candidates_df: DataFrame, large_baskets_df: DataFrame, prefix_cols: Sequence[str]
) -> DataFrame:
    """Find the baskets deferred by one item of a candidate pair that also contain the other item."""
    probes_df = candidates_df.withColumn(
        "basket", explode(array_union("hidden_a", "hidden_b"))
    )
    other_item = when(array_contains("hidden_a", col("basket")), col("b")).otherwise(
        col("a")
    )
    matched_df = adaptive_join(
        probes_df.withColumn("item", other_item),
        large_baskets_df,
        [*prefix_cols, "basket", "item"],
        "left_semi",
    )
    return matched_df.select(*prefix_cols, "basket", "a", "b")
