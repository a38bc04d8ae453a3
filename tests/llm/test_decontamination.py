"""Test alignment against a reference Smith-Waterman implementation, and leak detection on injected benchmark items."""

from __future__ import annotations

import unicodedata
from random import Random

import numpy as np

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.alignment import align, align_all
from tillhouse.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tillhouse.llm.tables import read_table

ITEM_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 40)
OTHER_QUESTION = generate_text("other question", 30)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + (2 if a == b else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
    return scores.max()


def test_alignment_matches_reference():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, passage = (rng.integers(4, size=rng.integers(15)) for _ in range(2))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_batch_alignment_matches_individual_alignments():
    rng = np.random.default_rng(2)
    for _ in range(30):
        prefix, passage = rng.integers(8, size=10), rng.integers(5, size=20)
        items = [
            np.append(prefix[: rng.integers(11)], rng.integers(8, size=n % 5))
            for n in range(20)
        ]
        alignments = align_all(items, passage)
        assert alignments == [align(item, passage) for item in items]
        assert [alignment.score for alignment in alignments] == [
            reference_alignment_score(item, passage) for item in items
        ]


def test_detects_and_locates_edited_copies(spark):
    words, rng = QUESTION.split(), Random(2)
    copies = [
        QUESTION,
        "\n".join(f"{word.upper()}!!" for word in words),
        " ".join("replaced" if i % 5 == 2 else word for i, word in enumerate(words)),
        " ".join(
            f"{word} inserted" if i % 6 == 0 else word
            for i, word in enumerate(words)
            if i % 9 != 4
        ),
        " ".join(words[20:] + words[:20]),
    ]
    non_matches = [
        " ".join(words[:7]),
        " ".join(rng.sample(words, len(words))),
        *[""] * 50,
    ]
    texts = [
        f"{generate_text(n, 200)} {snippet} {generate_text(-n, 200)}"
        for n, snippet in enumerate(copies + non_matches)
    ]
    benchmark = create_df(spark, [(7, QUESTION), (8, OTHER_QUESTION)], ITEM_SCHEMA)
    leaks = sorted(find_leaks(create_df(spark, enumerate(texts)), benchmark).collect())
    assert [(leak.doc_id, leak.item_id) for leak in leaks] == [
        (n, 7) for n in range(len(copies))
    ]
    assert [leak.similarity for leak in leaks[:3]] == [1, 1, 0.7]
    assert texts[0][leaks[0].start : leaks[0].end] == QUESTION.rstrip(".,")


def test_matching_ignores_accents_width_and_invisible_characters(spark):
    # The question and its Unicode variants are synthetic test data.
    question = generate_text("accents", 30, "bá dé kí ló mú ñá rè sî tö vü").rstrip(
        ".,"
    )
    decomposed = unicodedata.normalize("NFD", question)
    ascii_text = decomposed.encode("ascii", "ignore").decode()
    full_width = ascii_text.translate(
        {codepoint: codepoint + 0xFEE0 for codepoint in range(ord("a"), ord("z") + 1)}
    )
    copies = [
        decomposed,
        ascii_text,
        full_width,
        "​".join(question),
        "­".join(question.upper()),
    ]
    texts = [
        f"﻿{generate_text(n, 100)} {copy} {generate_text(-n, 100)}"
        for n, copy in enumerate(copies)
    ]
    leaks = find_leaks(
        create_df(spark, enumerate([*texts, "​́"])),
        create_df(spark, [(1, question)], ITEM_SCHEMA),
    )
    actual = [
        (leak.similarity, texts[leak.doc_id][leak.start : leak.end])
        for leak in sorted(leaks.collect())
    ]
    assert actual == [(1, copy) for copy in copies]


def test_report_handles_edge_cases_and_widely_leaked_item(shuffling_spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E20)))
    items = [(1, QUESTION), (1, QUESTION), (2, QUESTION), (None, OTHER_QUESTION)]
    items += [(3, None), (4, ""), (5, "ba"), (6, cjk_text)]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "ba"),
        (4, "same id, clean"),
        (None, "no id, clean"),
    ]
    single_match_rows = [
        (4, OTHER_QUESTION),
        (None, OTHER_QUESTION),
        (6, f"文{cjk_text}文"),
    ]
    single_match_rows.append((7, f"{generate_text(7, 100_000)} {OTHER_QUESTION}"))
    double_match_rows = [
        (n, f"{generate_text(n, n % 3)} {QUESTION}") for n in [100, *range(100, 300)]
    ]
    docs = with_conflicting_columns(
        create_df(shuffling_spark, clean_rows + single_match_rows + double_match_rows)
    )
    report = contamination_report(docs, create_df(shuffling_spark, items, ITEM_SCHEMA))
    rows_by_match_count = enumerate([clean_rows, single_match_rows, double_match_rows])
    expected = [
        (doc_id, count > 0, count)
        for count, rows in rows_by_match_count
        for doc_id, _ in rows
    ]
    assert_same_rows(report.select("doc_id", "contaminated", "n_items"), expected)


def test_detects_excerpts_of_long_items_and_ignores_shared_instructions(spark):
    story = generate_text("story", 20_000).split()
    instruction = generate_text("instruction", 20)
    items = [
        (0, " ".join(story)),
        *((n, f"{instruction} {generate_text((n, 'task'), 20)}") for n in range(1, 30)),
    ]
    texts = [
        " ".join(story),
        " ".join(story[120:135]),
        " ".join(story[-14:]),
        instruction,
        items[7][1],
    ]
    leaks = find_leaks(
        create_df(spark, enumerate(texts)), create_df(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(0, 0), (1, 0), (2, 0), (4, 7)]
    )


def test_detects_passage_or_problem_shared_by_many_items(spark):
    # The passage, the problem and their edited copies are synthetic test data.
    passage = generate_text("passage", 100)
    problem = generate_text("problem", 40).split()
    instruction = generate_text("instruction", 20)

    def make_variant(words, prefix, step):
        return " ".join(
            f"{prefix}x{i}" if i % step == 0 else word for i, word in enumerate(words)
        )

    items = [(n, f"{passage} {generate_text((n, 'question'), 10)}") for n in range(17)]
    items += [(n, make_variant(problem, n, 6)) for n in range(100, 140)]
    items += [
        (n, f"{instruction} {generate_text((n, 'task'), 30)}") for n in range(200, 220)
    ]
    quotes = [
        passage,
        " ".join(passage.split()[30:50]),
        make_variant(problem, "edited", 6),
    ]
    quotes += [
        f"{instruction} {make_variant(generate_text((207, 'task'), 30).split(), 'edited', 2)}",
        instruction,
    ]
    texts = [
        f"{generate_text(n, 200)} {quote} {generate_text(-n, 200)}"
        for n, quote in enumerate(quotes)
    ]
    leaks = find_leaks(
        create_df(spark, enumerate(texts)), create_df(spark, items, ITEM_SCHEMA)
    )
    expected_items = enumerate([range(17), range(17), range(100, 140), [207]])
    assert_same_rows(
        leaks.select("doc_id", "item_id"),
        [(doc_id, n) for doc_id, ids in expected_items for n in ids],
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = with_conflicting_columns(create_df(spark, [(1, QUESTION), (2, None)]))
    assert_same_rows(drop_contaminated(docs, create_df(spark, [], ITEM_SCHEMA)), docs)


def test_query_flags_exactly_the_contaminated_documents(spark, corpus_dir):
    def normalize_text(text):
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )

    items = [
        normalize_text(row.text)
        for row in read_table(spark, corpus_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in read_table(spark, corpus_dir, "documents").collect()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
