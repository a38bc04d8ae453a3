"""Tests for strict CSV parsing. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, create_session
from tillhouse.entities import CUSTOMERS, ITEMS, SUPPLIES
from tillhouse.functions.rows import create_literal_df
from tillhouse.sources.csv_export import export_csv
from tillhouse.sources.csv_files import (
    CsvFile,
    get_malformed_lines,
    parse_lines,
    get_valid_rows,
    read_text_file,
)


def validate_csv_lines(spark, entity, lines):
    lines_df = create_literal_df(spark, enumerate(lines), "line_no bigint, line string")
    return parse_lines(CsvFile(entity, entity.raw_columns, lines_df))


def test_csv_writer_output_round_trips(spark):
    rng = Random(3)
    characters = 'a ,"\\\n\r\t\u0301\U0001f950'
    rows = [
        ["".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    rows.append(['"",' * 50_000, "x" * 200_000, ""])
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    expected = [
        (line_no, *(field or None for field in row)) for line_no, row in enumerate(rows)
    ]
    assert_same_rows(get_valid_rows(validate_csv_lines(spark, ITEMS, lines)), expected)


def test_values_are_cast_without_loss(spark):
    lines = [
        "id,name,cost,perishable,sku,updated_at",
        "",
        'a, b ,"-0.5",T,"",2024-02-29T23:59:59.000001',
    ]
    expected = (
        2,
        "a",
        " b ",
        Decimal("-0.50"),
        True,
        None,
        datetime(2024, 2, 29, 23, 59, 59, 1),
    )
    assert_same_rows(
        get_valid_rows(validate_csv_lines(spark, SUPPLIES, lines)), [expected]
    )


def test_malformed_line_reports_first_matching_reason(spark):
    errors_by_line = {
        'a,b"c,1,t,s,': ("quoting", None),
        'a,"b,1,t,s,': ("quoting", None),
        'a,"b" ,oops': ("quoting", None),
        "a,b,oops": ("field_count", None),
        "a,b,1,t,s,,": ("field_count", None),
        "a,b,1e3,yes,s,": ("bad_value", "cost"),
        "a,b,1.005,t,s,": ("bad_value", "cost"),
        "a,b, 1,t,s,": ("bad_value", "cost"),
        'a,b,"1\n",t,s,': ("bad_value", "cost"),
        "a,b,12345678901234567,t,s,": ("bad_value", "cost"),
        "a,b,1,1,s,": ("bad_value", "perishable"),
        "a,b,1,t,s,2023-02-29T00:00:00": ("bad_value", "updated_at"),
        "a,b,1,t,s,2024-01-01T00:00:00Z": ("bad_value", "updated_at"),
        "a,b,1,t,s,2024-01-01": ("bad_value", "updated_at"),
    }
    rejected_df = get_malformed_lines(
        validate_csv_lines(spark, SUPPLIES, errors_by_line)
    ).select("line", "reason", "column_name")
    assert_same_rows(
        rejected_df, [(line, *error) for line, error in errors_by_line.items()]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["id,name", *(f"{n},x" for n in range(2, 3000))]
    (tmp_path / CUSTOMERS.file_name).write_text("\r\n".join(lines), "utf-8-sig")
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": 2000})
    valid_df = get_valid_rows(
        parse_lines(read_text_file(session, str(tmp_path), CUSTOMERS))
    )
    assert_same_rows(
        valid_df.select("line_no", "id"), [(n, str(n)) for n in range(2, 3000)]
    )


def test_header_can_reorder_columns_and_omit_watermark(spark, tmp_path):
    (tmp_path / SUPPLIES.file_name).write_text(
        "sku,id,name,cost,perishable\ntea,cup,Cup,7,False\n"
    )
    valid_df = get_valid_rows(
        parse_lines(read_text_file(spark, str(tmp_path), SUPPLIES))
    )
    assert_same_rows(valid_df, [(2, "cup", "Cup", Decimal(7), False, "tea")])


@pytest.mark.parametrize("content", ["", "a,Ada\n", "id,name,name\n"])
def test_missing_or_invalid_header_is_rejected(spark, tmp_path, content):
    (tmp_path / CUSTOMERS.file_name).write_text(content)
    with pytest.raises(ValueError, match="header id,name"):
        read_text_file(spark, str(tmp_path), CUSTOMERS)


@pytest.mark.parametrize("multiline", [False, True])
def test_accepts_quoted_header_and_rejects_only_line_with_unclosed_quote(
    spark, tmp_path, multiline
):
    (tmp_path / CUSTOMERS.file_name).write_text(
        '"name","id"\r\nAda,a\n"Bo,b\n\nCy,c\n"Di","d"', "utf-8-sig"
    )
    parsed_df = parse_lines(read_text_file(spark, str(tmp_path), CUSTOMERS, multiline))
    assert_same_rows(
        get_valid_rows(parsed_df), [(2, "a", "Ada"), (5, "c", "Cy"), (6, "d", "Di")]
    )
    assert_same_rows(
        get_malformed_lines(parsed_df).select("line_no", "reason"), [(3, "quoting")]
    )


def test_export_round_trips_through_stdlib_and_project_readers(spark, tmp_path):
    rng = Random(4)
    characters = 'a ,"\\\n\r\x00\ufeff\u2028\U0001f950'
    rows = [
        (str(n), "".join(rng.choices(characters, k=rng.randrange(1, 6))))
        for n in range(300)
    ]
    rows += [("id", "name"), ("null", None), rows[0]]
    output_dir = tmp_path / CUSTOMERS.file_name
    export_csv(
        create_literal_df(spark, rows, "id string, name string"),
        str(output_dir),
        file_bytes=2000,
    )
    file_contents = [path.read_bytes().decode() for path in output_dir.glob("part-*")]
    assert len(file_contents) > 1 and all(
        text.startswith('"id","name"\r\n') for text in file_contents
    )
    parsed_files = [
        list(csv.reader(io.StringIO(text, newline=""))) for text in file_contents
    ]
    assert_same_rows(
        [row for file_rows in parsed_files for row in file_rows[1:]],
        [(key, name or "") for key, name in rows],
    )
    csv_file = read_text_file(spark, str(tmp_path), CUSTOMERS, multiline=True)
    assert_same_rows(get_valid_rows(parse_lines(csv_file)).drop("line_no"), rows)


def test_mismatched_headers_within_a_load_are_rejected(spark, tmp_path):
    (input_dir := tmp_path / CUSTOMERS.file_name).mkdir()
    (input_dir / "1.csv").write_text("id,name\na,Ada\n")
    (input_dir / "2.csv").write_text("name,id\nBo,b\n")
    with pytest.raises(PySparkException, match="another header"):
        read_text_file(spark, str(tmp_path), CUSTOMERS, multiline=True).lines.collect()
