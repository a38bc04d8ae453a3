"""Skew-aware window functions that split large groups across multiple tasks.

A standard window sends each group to a single task, or the entire table if there is no partition key.
This module samples the data to choose range boundaries within oversized groups. Each *slice* between two
boundaries gets its own window, and the state it needs from other slices (preceding row count, sum, last
value) is computed from one summary row per slice. Sampling only affects the boundaries; results are
always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.rows import with_columns_evaluated_once
from tillhouse.functions.sql import (
    Sql,
    all_not_null,
    comma_separated,
    alias_expressions,
)
from tillhouse.operators.skew import as_tuple, estimate_skew, sample

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_SORT_KEY = "_sort_key"
_DEFAULT_SLICE_ID = 0
_BOUNDARY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class _Window(NamedTuple):
    partition: Sequence[Sql]
    order: Sequence[Sql]

    def apply(self, function: Sql, frame: str = "") -> Sql:
        partition_clause = (
            f"PARTITION BY {comma_separated(self.partition)}" if self.partition else ""
        )
        return f"{function} OVER ({partition_clause} ORDER BY {comma_separated(self.order)} {frame})"


_SLICE_WINDOW = _Window(["_group"], ["_slice"])


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps.

    ``local`` evaluates the function within a slice and ``summary`` aggregates the slice. ``carry`` derives
    each slice's carry-over state from the summaries of the group's ordered slices, and ``combine`` merges it
    with the local value. The carry is null for groups that were not split.
    """

    local: Callable[[_Window], Sql]
    summary: Sql
    carry: Callable[[Sql], Sql]
    combine: Callable[[Sql, Sql], Sql]


def position() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return WindowMeasure(
        local=lambda window: f"bigint({window.apply('row_number()')})",
        summary="count(*)",
        carry=lambda count: _SLICE_WINDOW.apply(f"sum({count})", _PRECEDING_FRAME),
        combine=_null_safe_add,
    )


def dense_rank(value: Sql) -> WindowMeasure:
    """Compute the 1-based dense rank of a non-null numeric value, which must be the first sort expression.

    A boundary may fall between tied rows, so a value that spans adjacent slices is counted only once.
    """

    def rank_offset(summary: Sql) -> Sql:
        spans_next_slice = (
            f"{_SLICE_WINDOW.apply(f'lead({summary}.lowest)')} <=> {summary}.highest"
        )
        return _SLICE_WINDOW.apply(
            f"sum({summary}.levels - int({spans_next_slice}))", _PRECEDING_FRAME
        )

    # High-precision decimals are slow to compare; the double resolves most comparisons and preserves order.
    sort_exprs = [f"double({value})", value]
    return WindowMeasure(
        local=lambda window: f"bigint({_Window(window.partition, sort_exprs).apply('dense_rank()')})",
        summary=f"struct(count(DISTINCT {value}) AS levels, min({value}) AS lowest, max({value}) AS highest)",
        carry=rank_offset,
        combine=_null_safe_add,
    )


def running_sum(value: Sql) -> WindowMeasure:
    """Sum the non-null values up to and including the current row; null until the first non-null value."""
    return _running_aggregate("sum", value, _null_safe_add)


def running_max(value: Sql) -> WindowMeasure:
    """Compute the maximum non-null value up to and including the current row."""
    return _running_aggregate(
        "max", value, lambda local, carry: f"greatest({local}, {carry})"
    )


def group_sum(value: Sql) -> WindowMeasure:
    """Sum the non-null values in the group."""
    return _group_aggregate("sum", value)


def group_count(value: Sql = "*") -> WindowMeasure:
    """Count the rows in the group, or the non-null values if ``value`` is given."""
    return _group_aggregate("count", value)


def lag(value: Sql) -> WindowMeasure:
    """Get the value from the previous row, or null for the group's first row."""
    return _offset_measure("lag", "max_by", value)


def lead(value: Sql) -> WindowMeasure:
    """Get the value from the next row, or null for the group's last row."""
    return _offset_measure("lead", "min_by", value)


def is_first_occurrence(value: Sql) -> WindowMeasure:
    """Flag a value's first occurrence in the group; in a split group, the first in each slice yields null."""
    return WindowMeasure(
        local=lambda window: f"{_Window([*window.partition, value], window.order).apply('row_number()')} = 1",
        summary="count(*)",
        carry=lambda count: count,
        combine=lambda local, carry: f"IF({local} AND {carry} IS NOT NULL, NULL, {local})",
    )


def with_window(
    df: DataFrame,
    measures: Mapping[str, WindowMeasure],
    *,
    group: Sequence[str] = (),
    order: Sequence[Sql] = (),
    key: Sequence[str],
    parents: DataFrame | None = None,
    keep_childless: bool = False,
) -> DataFrame:
    """Add one column per measure, partitioned by ``group`` and sorted by ``order``.

    ``key`` uniquely identifies a row and breaks ties. Sorting is ascending with nulls first: negate a number
    to sort it descending, and put ``x IS NULL`` before ``x`` to sort its nulls last. If any group needs
    splitting, ``df`` is evaluated twice; see ``materialize_if_large``.

    ``parents`` has at most one row per group and is left-joined to the result. The join reuses the window's
    partitioning, so both operations share a single shuffle. With ``keep_childless``, a parent with no
    matching rows produces one row with nulls in all other columns.
    """
    how = "full" if keep_childless else "left"
    order = [*order, *(name for name in key if name not in group)]
    boundaries = _sample_slice_boundaries(df, key, group, order)
    if not boundaries:
        local_df = _with_local_values(df, measures, _Window(group, order), parents, how)
        return local_df.withColumns(
            {
                name: expr(measure.combine(name, "NULL"))
                for name, measure in measures.items()
            }
        )

    sliced_df = _with_slice_id(df.selectExpr("*", _sort_key(group, order)), boundaries)
    # Both broadcasts have one row per slice, and the slice count is at most a small multiple of ``skew.MAX_SPLITS``.
    carries_df = broadcast(_compute_carries(sliced_df, measures))
    if parents is not None:
        slices_df = df.sparkSession.range(1).select(
            posexplode(_boundaries_literal(boundaries, sliced_df)["group"])
        )
        slices_df = broadcast(
            slices_df.selectExpr("pos + 1 AS _slice", "col AS _group")
        )
        join_condition = (
            f"{as_tuple(group)} = _group AND {all_not_null(group) or 'true'}"
        )
        parent_slices_df = parents.join(slices_df, expr(join_condition), "left")
        parents = parent_slices_df.fillna(_DEFAULT_SLICE_ID, ["_slice"]).drop("_group")
    local_df = _with_local_values(
        sliced_df, measures, _Window([*group, "_slice"], order), parents, how
    )
    if keep_childless:
        local_df = local_df.filter(
            f"{_SORT_KEY} IS NOT NULL OR _slice = {_DEFAULT_SLICE_ID}"
        )
    combined_cols = {
        name: expr(measure.combine(name, f"_carry_{name}"))
        for name, measure in measures.items()
    }
    return (
        local_df.join(carries_df, "_slice", "left")
        .withColumns(combined_cols)
        .drop(_SORT_KEY, *carries_df.columns)
    )


def _with_local_values(
    df: DataFrame,
    measures: Mapping[str, WindowMeasure],
    window: _Window,
    parents: DataFrame | None,
    how: str,
) -> DataFrame:
    local_df = df.selectExpr(
        "*",
        *alias_expressions(
            {name: measure.local(window) for name, measure in measures.items()}
        ),
    )
    return (
        local_df
        if parents is None
        else local_df.join(parents, list(window.partition), how)
    )


def _sample_slice_boundaries(
    df: DataFrame, key: Sequence[str], group: Sequence[str], order: Sequence[Sql]
) -> list[str]:
    """Return each slice's starting sort key as JSON, in order, or an empty list if no group needs splitting.

    A fixed number of rows is sampled per task, so neither the sample nor the boundary list grows with the table.
    """
    rows_per_task, hot_groups = estimate_skew(df, key, group)
    if not hot_groups:
        return []
    sample_df, samples_per_task = sample(df, key, rows_per_task)
    window = _Window(group, order)
    boundaries_df = (
        sample_df.selectExpr(
            _sort_key(group, order),
            f"{window.apply('row_number()')} - 1 AS before",
            f"{window.apply('count(*)', _UNBOUNDED_FRAME)} AS sampled",
        ).filter(f"sampled > {samples_per_task} AND before % {samples_per_task} = 0")
        # A group's first boundary has a null order field, so it sorts before all of the group's rows.
        .selectExpr(
            f"struct({_SORT_KEY}.group, IF(before > 0, {_SORT_KEY}.order, NULL) AS order) AS cut"
        )
    )
    return boundaries_df.agg(
        transform(
            sort_array(collect_list("cut")),
            lambda c: to_json(c, _BOUNDARY_JSON_OPTIONS),
        )
    ).first()[0]


def _with_slice_id(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add a slice ID: the 1-based index of the last boundary at or before the row, if it is in the same group.

    The binary search is unrolled into one step per tree level, so it stays within whole-stage codegen.
    """
    sort_key = col(_SORT_KEY)
    search_index = col("_passed")
    df = df.withColumn("_passed", lit(0))
    for step in (1 << power for power in reversed(range(len(boundaries).bit_length()))):
        is_at_or_after = (
            get(_boundaries_literal(boundaries[step - 1 :: 2 * step], df), search_index)
            <= sort_key
        )
        df = df.withColumn(
            "_passed", search_index * 2 + when(is_at_or_after, 1).otherwise(0)
        )
    df = df.withColumn(
        "_is_cut",
        get(_boundaries_literal(boundaries, df)["group"], search_index - 1)
        == sort_key["group"],
    )
    return with_columns_evaluated_once(
        df, _slice=f"IF(_is_cut, _passed, {_DEFAULT_SLICE_ID})"
    ).drop("_passed", "_is_cut")


def _boundaries_literal(boundaries: Sequence[str], df: DataFrame) -> Column:
    """Parse the JSON boundaries into an array whose elements match the sort key type of ``df``."""
    return from_json(
        lit(f"[{comma_separated(boundaries)}]"),
        ArrayType(df.schema[_SORT_KEY].dataType),
        _BOUNDARY_JSON_OPTIONS,
    )


def _compute_carries(
    sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    summaries_df = (
        sliced_df.filter(f"_slice <> {_DEFAULT_SLICE_ID}")
        .groupBy("_slice", expr(f"{_SORT_KEY}.group AS _group"))
        .agg(
            *map(
                expr,
                alias_expressions(
                    {name: measure.summary for name, measure in measures.items()}
                ),
            )
        )
    )
    carry_exprs = {
        f"_carry_{name}": measure.carry(name) for name, measure in measures.items()
    }
    return summaries_df.selectExpr("_group", "_slice", *alias_expressions(carry_exprs))


def _sort_key(group: Sequence[str], order: Sequence[Sql]) -> Sql:
    return (
        f"struct({as_tuple(group)} AS group, {as_tuple(order)} AS order) AS {_SORT_KEY}"
    )


def _running_aggregate(
    agg_func: str, value: Sql, combine: Callable[[Sql, Sql], Sql]
) -> WindowMeasure:
    return WindowMeasure(
        local=lambda window: window.apply(f"{agg_func}({value})", _CUMULATIVE_FRAME),
        summary=f"{agg_func}({value})",
        carry=lambda summary: _SLICE_WINDOW.apply(
            f"{agg_func}({summary})", _PRECEDING_FRAME
        ),
        combine=combine,
    )


def _group_aggregate(agg_func: str, value: Sql) -> WindowMeasure:
    return WindowMeasure(
        local=lambda window: window.apply(f"{agg_func}({value})", _UNBOUNDED_FRAME),
        summary=f"{agg_func}({value})",
        carry=lambda summary: _SLICE_WINDOW.apply(f"sum({summary})", _UNBOUNDED_FRAME),
        combine=lambda local, carry: f"coalesce({carry}, {local})",
    )


def _offset_measure(
    offset_func: str, boundary_agg_func: str, value: Sql
) -> WindowMeasure:
    # Wrap the value in an array to distinguish a null value from a missing adjacent row.
    return WindowMeasure(
        local=lambda window: window.apply(f"{offset_func}(array({value}))"),
        summary=f"{boundary_agg_func}(array({value}), {_SORT_KEY}.order)",
        carry=lambda summary: _SLICE_WINDOW.apply(f"{offset_func}({summary})"),
        combine=lambda local, carry: f"get(coalesce({local}, {carry}), 0)",
    )


def _null_safe_add(local: Sql, carry: Sql) -> Sql:
    return f"coalesce({local} + {carry}, {local}, {carry})"
