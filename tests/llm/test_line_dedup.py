"""Test line deduplication against brute-force and SQL reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.repeat_filter import (
    BLOCK_WORDS,
    find_duplicate_candidates,
    build_duplicate_filter,
)


def reference_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    first_doc_by_line = {
        normalize_line(line): doc_id
        for doc_id, text in rows_with_id
        for line in (text or "").split("\n")
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize_line(line)) < 10
            or first_doc_by_line[normalize_line(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_removes_only_long_lines_seen_in_earlier_documents(spark):
    rows = [
        (5, "Subscribe now\nSubscribe now\nnine char\nÄpfel und Öl"),
        (
            7,
            " \tSUBSCRIBE NOW\r\nnine char\näpfel und öl\nÄPFEL UND ÖL\n Subscribe now\n",
        ),
        (9, "subscribe now"),
    ]
    assert_same_rows(
        remove_repeated_lines(create_df(spark, rows)).select("doc_id", "lines.*"),
        [
            (5, rows[0][1], 4, 0),
            (7, "nine char\näpfel und öl\n Subscribe now\n", 6, 2),
            (9, "", 1, 1),
        ],
    )


def test_dedup_is_exact_with_edge_cases_and_saturated_filters(shuffling_spark):
    rng = Random(4)
    shared_lines = [generate_text(n, 3) for n in range(30)] + [
        "",
        "short",
        "\U0001f950" * 10,
        "\U0001f950" * 9,
    ]
    rows = [
        (
            n,
            "\n".join(
                [*rng.choices(shared_lines, k=4), generate_text(-n, 5), "a line of all"]
            ),
        )
        for n in range(-5, 200)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, shared_lines[0]),
        rows[9],
        (rows[20][0], rows[3][1]),
    ]
    rows += [
        (400 + step, "\n".join(f"line number {n}" for n in range(step, 40_000, step)))
        for step in (1, 3)
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(create_df(shuffling_spark, rows)),
        "row",
        bits_per_line=0.5,
    )
    assert result.columns == [
        "doc_id",
        "text",
        *(name for name in CONFLICTING_COLUMNS if name != "row"),
        "row",
    ]
    assert_same_rows(result.select("doc_id", "row.*"), reference_line_dedup(rows))


def test_filters_have_no_false_negatives_and_few_false_positives(spark):
    values = spark.range(60_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id % 59000) AS value"
    )
    hashed_df = values.selectExpr("value", "xxhash64(value) AS hash")
    counts = Counter(row.value for row in hashed_df.collect())
    candidate_counts = Counter(
        row.value for row in find_duplicate_candidates(hashed_df).collect()
    )
    assert all(
        candidate_counts[value] == count for value, count in counts.items() if count > 1
    )
    assert sum(count == 1 for count in candidate_counts.values()) < 0.02 * len(counts)


def test_duplicate_filter_size_scales_with_duplicates_not_total_hashes(spark):
    def count_filter_words(n_duplicates):
        hashes = spark.range(200_000, numPartitions=3).selectExpr(
            f"xxhash64(id % {200_000 - n_duplicates}) AS hash"
        )
        return (
            build_duplicate_filter(hashes, 40 * BLOCK_WORDS)
            .selectExpr("sum(size(bits))")
            .first()[0]
        )

    assert (
        count_filter_words(1_000)
        < BLOCK_WORDS
        < count_filter_words(10_000)
        <= 5 * BLOCK_WORDS
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    with connect(corpus_dir) as connection:
        expected = connection.execute(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert_same_rows(queries.deduplicated_lines(spark, corpus_dir), expected)
