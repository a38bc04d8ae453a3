"""Volume, lag and freshness reports for CDC topics. Duplicate records are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr

from tillhouse.entities import LOADED_AT_COLUMN
from tillhouse.functions import epoch, json_values, text_forms, times
from tillhouse.functions.rows import (
    create_literal_df,
    union_all,
    with_columns_evaluated_once,
)
from tillhouse.functions.sql import literal
from tillhouse.operators import windows
from tillhouse.operators.skew import materialize_if_large
from tillhouse.operators.windows import with_window
from tillhouse.streaming.decode import (
    IS_CHANGE,
    IS_REJECTED,
    OPERATIONS,
    parse_envelopes,
    with_operation,
)
from tillhouse.streaming.past_states import live_rows
from tillhouse.streaming.wire import (
    SHOP_TABLES,
    TopicTable,
    topic_filter_expr,
    routed_topic,
    table_name,
)


def route_records(
    records: DataFrame, path: str, tables: Sequence[TopicTable] = SHOP_TABLES
) -> None:
    """Write the given tables' records to the new directory ``path`` in one pass, partitioned by table name."""
    table_records = records.filter(topic_filter_expr(tables)).withColumn(
        "table_name", expr(table_name(tables))
    )
    table_records.write.partitionBy("table_name").parquet(path)


def routing_report(
    records: DataFrame, tables: Sequence[TopicTable] = SHOP_TABLES
) -> DataFrame:
    """Return each topic's logical name, target table (if any) and record count."""
    return records.groupBy("topic").agg(
        routed_topic("topic").alias("routed_topic"),
        expr(table_name(tables)).alias("table_name"),
        count_distinct("record_offset").alias("record_count"),
    )


def topic_summary(records: DataFrame) -> DataFrame:
    """Count the snapshot rows, inserts, updates, deletes, tombstones and other records in each topic."""
    when_clauses = " ".join(
        f"WHEN op = '{op}' THEN '{name}'" for op, name in OPERATIONS.items()
    )
    kind = expr(
        f"CASE WHEN record_value IS NULL THEN 'tombstone' {when_clauses} ELSE 'other' END"
    )
    return (
        with_operation(records)
        .groupBy("topic", kind.alias("kind"))
        .agg(
            count_distinct("record_offset").alias("record_count"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.max("appended_at").alias("last_appended_at"),
        )
    )


def rejected_records(
    records: DataFrame, tables: Sequence[TopicTable] = SHOP_TABLES
) -> DataFrame:
    """Return the records in the given tables' topics that replication cannot apply, with the rejection reason."""
    rejected = parse_envelopes(records, tables).filter(IS_REJECTED)
    return rejected.selectExpr(
        "topic", "record_offset", "outcome AS reason", "appended_at", "record_key"
    ).distinct()


def replication_lag(
    records: DataFrame, tables: Sequence[TopicTable] = SHOP_TABLES
) -> DataFrame:
    """Return the commit-to-arrival lag and the number of out-of-order changes per table and arrival hour."""
    lag_expr = f"try_subtract({epoch.millis('appended_at')}, committed_ms) AS lag_ms"
    changes = parse_envelopes(records, tables).filter(IS_CHANGE)
    change_lags = changes.selectExpr(
        "table_name", "key", "record_offset", "lsn", "appended_at", lag_expr
    ).distinct()
    with_max_lsn = with_window(
        materialize_if_large(change_lags),
        {"newest_lsn": windows.running_max("lsn")},
        group=["table_name", "key"],
        key=["table_name", "record_offset"],
    )
    return with_max_lsn.groupBy(
        "table_name", times.hour_start("appended_at").alias("hour_start")
    ).agg(
        count("*").alias("changes"),
        avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        expr("count_if(newest_lsn > lsn) AS stale_changes"),
    )


def source_freshness(
    records: DataFrame,
    as_of: str,
    warn_after_seconds: int = 12 * 3600,
    error_after_seconds: int = 24 * 3600,
    tables: Sequence[TopicTable] = SHOP_TABLES,
) -> DataFrame:
    """Return the latest load timestamp of each table's live rows and its age. Tables with none get status ``error``."""
    loaded_at_expr = json_values.get_member(
        json_values.parse_json_object("after"), LOADED_AT_COLUMN
    )
    changes = with_columns_evaluated_once(
        parse_envelopes(records, tables).filter(IS_CHANGE), stamp=loaded_at_expr
    )
    cdc_columns = "op", "lsn", "record_offset"
    projected = changes.selectExpr(
        "table_name", "key", *cdc_columns, f"{json_values.string('stamp')} AS stamp"
    )
    current_rows = with_columns_evaluated_once(
        live_rows(projected, ["table_name", "key"]),
        loaded_at=text_forms.from_utc_text("stamp"),
    )
    table_names = create_literal_df(
        records.sparkSession, [[table.name] for table in tables], "table_name string"
    )
    latest_loads = (
        union_all([table_names, current_rows])
        .groupBy("table_name")
        .agg(
            expr("count(op) - count(loaded_at) AS unstamped_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    age_micros = f"{epoch.micros(f'TIMESTAMP_NTZ {literal(as_of)}')} - {epoch.micros('last_loaded_at')}"
    return latest_loads.selectExpr(
        "*",
        f"div({age_micros} - pmod({age_micros}, {epoch.MICROS_PER_SECOND}), {epoch.MICROS_PER_SECOND}) AS age_seconds",
        f"""CASE WHEN age_seconds IS NULL OR age_seconds > {error_after_seconds} THEN 'error'
            WHEN age_seconds > {warn_after_seconds} THEN 'warn' ELSE 'pass' END AS status""",
    )
