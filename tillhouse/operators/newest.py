"""Deduplicate records by keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import Sql, comma_separated
from tillhouse.operators.key_filter import reduce_duplicates

RANK_COLUMN = "_place"


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Sql]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return get_top_n_per_key(df, key, order_by, 1).drop(RANK_COLUMN)


def get_latest_with_prefilter(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Sql]
) -> DataFrame:
    """Like ``get_latest_per_key``, but shuffle only a hash for unique keys. The input should be cheap to rescan."""
    return reduce_duplicates(
        df, key, lambda candidates_df: get_latest_per_key(candidates_df, key, order_by)
    )


def get_top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Sql], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``order_by``, ranked from 1 in ``RANK_COLUMN``.

    Spark plans a limit on ``row_number()`` as a partial top-n before the shuffle. Each map task emits at most
    ``n`` rows per key, so a hot key does not overload a single task.
    """
    window_spec = f"PARTITION BY {comma_separated(key)} ORDER BY {comma_separated(f'{expr} DESC' for expr in order_by)}"
    return df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS {RANK_COLUMN}"
    ).filter(f"{RANK_COLUMN} <= {n}")
