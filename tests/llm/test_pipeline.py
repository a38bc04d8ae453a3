"""Tests for the five-stage corpus pipeline and for every query on empty input tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.session import run_in_parallel
from tillhouse.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(**tables):
        for name, schema in SCHEMAS.items():
            create_df(spark, tables.get(name, []), schema).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, folder_of):
    question = generate_text("question", 30)
    footer = generate_text("footer", 10)
    texts = {n: generate_text(n, 100) for n in range(20)}
    # Synthetic low-quality documents.
    texts |= {n: "CLICK$$$ " * n for n in range(20, 30)} | {30: None, 31: ""}
    texts |= {
        40: f"{generate_text(40, 100)}\n{footer}",
        41: f"{generate_text(41, 100)}\n{footer}",
        None: generate_text("no id", 100),
    }
    texts |= {
        50: generate_text(50, 6000),
        51: f"{generate_text(50, 6000)} more",
        60: f"{generate_text(60, 50)} {question}",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = folder_of(
        labels=[(n, int(n < 20)) for n in range(31)], benchmark=[(1, question)]
    )

    docs_df, expected_ids = with_conflicting_columns(
        create_df(spark, [*rows, rows[0]], SCHEMAS["documents"])
    ), [0, *texts]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20, 32), [], [0, 51], [60]]
    ):
        output_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert output_df.dtypes == docs_df.dtypes
        assert_same_rows(output_df.select("doc_id"), zip(expected_ids))
        docs_df = output_df
    rewritten_df = docs_df.filter("doc_id IN (40, 41)").select("text", "n_chars")
    assert_same_rows(
        rewritten_df,
        [(text, len(text)) for text in (texts[40], generate_text(41, 100))],
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    } == set(expected_ids)


def test_empty_tables_produce_empty_results(spark, folder_of):
    jobs = [
        queries.similar_embeddings,
        queries.packed_sequences,
        queries.page_articles,
        queries.deduplicated_lines,
        queries.document_languages,
        queries.near_duplicate_documents,
        queries.pseudonymised_documents,
        queries.document_quality,
        queries.benchmark_contamination,
        corpus_pipeline.run,
    ]
    data_dir = folder_of()
    assert run_in_parallel(spark, lambda job: job(spark, data_dir).collect(), jobs) == [
        []
    ] * len(jobs)
