"""Strict parsing of CSV deliveries made of RFC 4180 records.

Spark's CSV reader repairs stray quotes and coerces invalid values, and it cannot report why a line is malformed.
The warehouse must account for every line, so lines are validated with SQL expressions instead.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number, zeroifnull

from tillhouse.entities import ENTITIES, STRING_TYPE, Entity
from tillhouse.functions.rows import with_columns_evaluated_once
from tillhouse.functions.sql import Sql, comma_separated, literal, alias_expressions
from tillhouse.functions.text_forms import from_text
from tillhouse.operators.key_filter import reduce_duplicates

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Matches the next record, falling back to the next line so that a stray quote invalidates only its own line.
_NEXT_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+|[^\r\n]*+)(?:\r\n?|\n|\z)"

# Splits a line into still-quoted fields, or null if it is not one valid record. Most lines need only a plain split.
_SPLIT_FIELDS_SQL = rf"""CASE
    WHEN NOT (contains(line, '"') OR contains(line, '\r') OR contains(line, '\n')) THEN split(line, ',')
    WHEN line RLIKE {literal(_RECORD_PATTERN)} THEN regexp_extract_all(line || ',', {literal(f"({_FIELD_PATTERN}),")}, 1)
END"""


class CsvFile(NamedTuple):
    """An entity's CSV file: its ``lines`` (``line_no`` and ``line``) and the column names in its ``header``."""

    entity: Entity
    header: Sequence[str]
    lines: DataFrame


def read_line_table(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> list[CsvFile]:
    """Read a delivery whose lines are already numbered and stored in ``csv_lines.parquet``."""
    lines_df = spark.read.schema(
        "file_name string, line_no bigint, line string"
    ).parquet(f"{data_dir}/csv_lines.parquet")
    return [
        CsvFile(
            entity,
            entity.raw_columns,
            lines_df.filter(f"file_name = {literal(entity.file_name)}"),
        )
        for entity in entities
    ]


def read_text_file(
    spark: SparkSession, folder: str, entity: Entity, multiline: bool = False
) -> CsvFile:
    """Read the entity's file in ``folder``. The header may be quoted, reorder the columns and omit the watermark.

    By default each line is one record, and a large file is split across tasks. With ``multiline``, quoted fields
    may contain line breaks. Each file is then read by a single task, so a large delivery must be a folder with the
    file's name, containing moderately sized files with the same header. These files are ordered by name.
    """
    path = f"{folder}/{entity.file_name}"
    text_df = spark.read.text(path)
    header_row = text_df.filter("_metadata.file_block_start = 0").first()
    header = next(csv.reader([header_row.value])) if header_row else []
    if sorted(header) not in (
        sorted(entity.raw_columns),
        sorted(field.raw_name for field in entity.fields),
    ):
        raise ValueError(
            f"{path} must start with the header {','.join(entity.raw_columns)}"
        )
    if multiline:
        return CsvFile(
            entity, header, _read_multiline_records(spark, path, header_row.value)
        )
    if len(text_df.inputFiles()) > 1:
        raise ValueError(f"{path} is a folder of several files; read it as multiline")
    return CsvFile(
        entity, header, _numbered(text_df).filter(col("line") != header_row.value)
    )


def parse_lines(csv_file: CsvFile) -> DataFrame:
    """Parse the data lines of a file, skipping empty lines and headers.

    A valid line has its typed fields in ``row`` and a null ``reason``. A malformed line keeps its text in ``line``
    and has the first ``reason`` that applies: ``quoting``, ``field_count`` or ``bad_value``, the last with the
    leftmost invalid column in ``column_name``. An empty field, quoted or not, is null; whitespace is preserved.
    """
    column_types = {
        field.raw_name: field.type
        for field in csv_file.entity.raw_fields
        if field.raw_name in csv_file.header
    }
    text_exprs = {
        name: _unquote_field(f"get(fields, {index})")
        for index, name in enumerate(csv_file.header)
    }
    value_exprs = {
        name: from_text(f"texts.{name}", data_type)
        for name, data_type in column_types.items()
    }
    invalid_column_exprs = (
        f"IF(texts.{name} IS NOT NULL AND row.{name} IS NULL, '{name}', NULL)"
        for name in csv_file.header
        if column_types[name] != STRING_TYPE
    )
    field_count_matches = f"size(fields) = {len(csv_file.header)}"

    parsed_df = with_columns_evaluated_once(
        csv_file.lines.filter(f"line NOT IN ('', '{','.join(csv_file.header)}')"),
        fields=_SPLIT_FIELDS_SQL,
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, texts=f"struct({comma_separated(alias_expressions(text_exprs))})"
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, row=f"struct({comma_separated(alias_expressions(value_exprs))})"
    )
    return parsed_df.selectExpr(
        "*",
        f"IF({field_count_matches}, coalesce({comma_separated([*invalid_column_exprs, 'string(NULL)'])}), NULL) AS column_name",
        f"""CASE WHEN fields IS NULL THEN 'quoting' WHEN NOT {field_count_matches} THEN 'field_count'
            WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason""",
    ).selectExpr(
        f"{literal(csv_file.entity.file_name)} AS file_name",
        "line_no",
        "row",
        "reason",
        "column_name",
        "IF(reason IS NULL, NULL, line) AS line",
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the deduplicated, typed rows of the valid lines."""
    valid_df = parsed_df.filter("reason IS NULL").selectExpr("line_no", "row.*")
    return reduce_duplicates(
        valid_df, ["line_no"], lambda candidates_df: candidates_df.distinct()
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the deduplicated malformed lines with their rejection reasons."""
    return parsed_df.filter("reason IS NOT NULL").drop("row").distinct()


def _unquote_field(field: Sql) -> Sql:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def _numbered(text_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers to the lines of a file.

    A large file is read in many splits. A first pass counts the lines per split, so that each split can
    number its own lines without a global sort.
    """
    lines_df = text_df.selectExpr(
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value",
    )
    preceding_window = Window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_offsets_df = (
        lines_df.groupBy("split")
        .agg(F.min("serial").alias("first_serial"), count("*").alias("line_count"))
        .withColumn(
            "lines_before", zeroifnull(F.sum("line_count").over(preceding_window))
        )
    )
    # Safe to broadcast: one row per split, which is about 8,000 rows per terabyte.
    joined_df = lines_df.join(broadcast(split_offsets_df), "split")
    return joined_df.selectExpr(
        "lines_before + serial - first_serial + 1 AS line_no", "value AS line"
    )


def _read_multiline_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read whole files and split them into records. The upper 32 bits of ``line_no`` hold the file number."""
    files_df = spark.read.format("binaryFile").load(path)
    # One row per file, computed from the file listing without reading any content.
    file_numbers_df = broadcast(
        files_df.select(
            "path", (row_number().over(Window.orderBy("path")) - 1).alias("file_no")
        )
    )
    records_df = files_df.join(file_numbers_df, "path").selectExpr(
        "path",
        "file_no",
        f"posexplode(regexp_extract_all(string(content), {literal(_NEXT_RECORD_PATTERN)}, 1)) AS (place, line)",
    )
    header_error = "raise_error(path || ' has another header than the files beside it')"
    data_df = records_df.filter(
        f"CASE WHEN place > 0 THEN true WHEN line = {literal(header)} THEN false ELSE {header_error} END"
    )
    return data_df.selectExpr(
        "shiftleft(bigint(file_no), 32) + place + 1 AS line_no", "line"
    )
