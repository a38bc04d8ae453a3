"""Joins that handle skewed join keys.

Both joins assume that ``df`` may be skewed and ``other_df`` has few rows per join key. Neither forces a broadcast:
Spark broadcasts ``other_df`` when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.sql import comma_separated
from tillhouse.operators.skew import estimate_skew, is_small, will_be_broadcast


def salted_join(
    df: DataFrame,
    other_df: DataFrame,
    on: str,
    how: str,
    *,
    key: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Join two DataFrames, salting the hot join keys found by sampling. ``key`` must uniquely identify rows of ``df``.

    Each hot key's rows are spread over as many salt buckets as needed, and the matching rows of ``other_df`` are
    replicated to every bucket. Without hot keys this is a plain join, which reuses the partitioning of
    its inputs. ``how`` is ``left``, ``right``, ``inner``, ``left_semi`` or ``left_anti``.

    If ``df`` is the result of other transformations, pass its ``source`` table, which is cheaper to sample. For a
    right join, ``df`` must still contain every row of ``source``.
    """
    source = df if source is None else source
    skip_sampling = is_small(source) or (how != "right" and will_be_broadcast(other_df))
    hot_groups = [] if skip_sampling else estimate_skew(source, key, [on]).hot_groups
    hot_key_buckets = {group.values[0]: group.tasks for group in hot_groups}
    if not hot_key_buckets:
        return df.join(other_df, on, how)
    num_buckets = _salt_bucket_count(col(on), hot_key_buckets)
    salted_df = df.withColumns(
        {"_salt": pmod(F.hash(*key), num_buckets), "_matched": lit(True)}
    )
    replicated_df = other_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    joined_df = salted_df.join(replicated_df, [on, "_salt"], how)
    if how == "right":
        # Non-null hot keys are known to have matches, so drop replicas that are unmatched only because of salting.
        keep_unmatched = (num_buckets == 1) | (col(on).isNull() & (col("_salt") == 0))
        joined_df = joined_df.filter(col("_matched") | keep_unmatched)
    return joined_df.drop("_salt", "_matched")


def adaptive_join(
    df: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join an intermediate result that is costly to sample, leaving skew to adaptive query execution (AQE).

    AQE splits a skewed partition only if both inputs come directly from a shuffle and no downstream operator
    relies on the join's partitioning. That fails whenever an adjacent operator groups by the same columns.
    Adding their hash to the join key gives the join its own partitioning, so the split is always
    possible. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    join_cols = [on] if isinstance(on, str) else list(on)
    aliases = {name: f"_other_{name}" for name in ["_hash", *join_cols]}
    hash_expr = f"xxhash64({comma_separated(join_cols)})"
    left_df = df.selectExpr("*", f"{hash_expr} AS _hash")
    right_df = other_df.selectExpr(
        f"* EXCEPT ({comma_separated(join_cols)})",
        f"{hash_expr} AS {aliases['_hash']}",
        *(f"{c} AS {aliases[c]}" for c in join_cols),
    )
    equality_op = "<=>" if nulls_match else "="
    join_condition = " AND ".join(
        f"{name} {equality_op} {alias}" for name, alias in aliases.items()
    )
    return left_df.join(right_df, expr(join_condition), how).drop(
        "_hash", *aliases.values()
    )


def _salt_bucket_count(
    join_key: Column, hot_key_buckets: Mapping[object, int]
) -> Column:
    non_null_buckets = {
        hot_key: count
        for hot_key, count in hot_key_buckets.items()
        if hot_key is not None
    }
    num_buckets = when(join_key.isNull(), hot_key_buckets.get(None, 1))
    if non_null_buckets:
        # Check set membership first so that only rows with a hot key pay for the linear map lookup.
        bucket_map = map_from_arrays(
            lit(list(non_null_buckets)), lit(list(non_null_buckets.values()))
        )
        num_buckets = num_buckets.when(
            join_key.isin(*non_null_buckets), bucket_map[join_key]
        )
    return num_buckets.otherwise(1)
