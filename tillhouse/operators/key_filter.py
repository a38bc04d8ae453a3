"""Prefilter rows by key so that only the rows that may need a shuffle go through one.

Each key of interest sets one bit in a bounded-size Bloom filter, which is broadcast. Rows whose bit is unset cannot
match; the rest are *candidates*, which the caller checks exactly. More keys mean more false positives, but the filter
never affects the final result. The input is scanned more than once, so it should be backed by files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.sql import Sql, comma_separated
from tillhouse.operators.skew import is_small

# The filter stores one row per non-zero 64-bit word, for at most 8 MB of values.
_WORDS = 1 << 19

Transform = Callable[[DataFrame], DataFrame]


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, possibly with false positives."""
    if is_small(rows) or rows.select(*keys_df.columns).dtypes != keys_df.dtypes:
        return rows
    return _probe_filter(
        rows,
        keys_df.columns,
        _build_filter(_hash_keys(keys_df, keys_df.columns)),
        "left_semi",
    )


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, possibly with false positives. Nulls compare as equal."""
    return (
        rows
        if is_small(rows)
        else _probe_filter(rows, key, _build_duplicate_filter(rows, key), "left_semi")
    )


def reduce_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    reduce_fn: Transform,
    map_fn: Transform = lambda rows: rows,
) -> DataFrame:
    """Compute ``reduce_fn(map_fn(rows))``, passing only the duplicate candidates through ``reduce_fn``.

    ``map_fn`` must process each row independently. ``reduce_fn`` must process each key independently and leave
    rows with a unique key unchanged.
    """
    if is_small(rows):
        return reduce_fn(map_fn(rows))
    filter_df = _build_duplicate_filter(rows, key)
    candidates_df, unique_df = (
        map_fn(_probe_filter(rows, key, filter_df, how))
        for how in ("left_semi", "left_anti")
    )
    return reduce_fn(candidates_df).unionByName(unique_df)


def _hash(key: Sequence[str]) -> Sql:
    return f"xxhash64({comma_separated(key)})"


def _hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{_hash(key)} AS hash")


def _word(key_hash: Sql) -> Sql:
    return f"(shiftright({key_hash}, 6) & {_WORDS - 1})"


def _bit_mask(key_hash: Sql) -> Sql:
    return f"shiftleft(1L, int({key_hash} & 63))"


def _build_filter(hashes_df: DataFrame) -> DataFrame:
    return hashes_df.groupBy(expr(f"{_word('hash')} AS _word")).agg(
        expr(f"bit_or({_bit_mask('hash')}) AS _bits")
    )


def _build_duplicate_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return _build_filter(
        _hash_keys(rows, key).groupBy("hash").count().filter("count > 1")
    )


def _probe_filter(
    rows: DataFrame, key: Sequence[str], words: DataFrame, how: str
) -> DataFrame:
    is_bit_set = (
        f"_word = {_word(_hash(key))} AND (_bits & {_bit_mask(_hash(key))}) <> 0"
    )
    return rows.join(broadcast(words), expr(is_bit_set), how)
