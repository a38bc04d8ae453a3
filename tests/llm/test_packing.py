"""Test tokenised pieces against direct tokenizer output, and verify sequence packing invariants."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_sequences
from tillhouse.llm.tables import read_table
from tillhouse.llm.tokens import default_tokenizer_path, tokenize_documents

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(rows, max_length, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer_path())
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = sorted(range(len(ids), 0, -max_length))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_tokenizer_output(spark, vocabulary):
    rng = Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    fragments = [
        *" \n\n  \t\r'.,<|1é×ж日  \u0085\x1c\x00\U0001f950",
        "the",
        "s",
        "ll",
        "Über",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = [
        *enumerate([None, "", " ", generate_text(1, 30_000), *texts]),
        (None, "no id"),
        (2, " "),
    ]
    assert_same_rows(
        tokenize_documents(create_df(spark, rows), path, 16),
        reference_pieces(rows, 16, path),
    )


def test_all_null_texts_yield_only_eos_tokens(spark):
    assert_same_rows(
        tokenize_documents(create_df(spark, [(1, None)]), default_tokenizer_path()),
        [(1, 0, 0, 1, bytes(4))],
    )


def test_placement_minimizes_sum_of_squares():
    rng = Random(2)
    packer = SumOfSquaresPacker(20)
    remaining_capacity = {}

    def compute_placement_cost(sequence_id, length):
        gap_counts = Counter(
            gap - length * (other_id == sequence_id)
            for other_id, gap in remaining_capacity.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length in (rng.randint(1, 20) for _ in range(300)):
        costs = {
            sequence_id: compute_placement_cost(sequence_id, length)
            for sequence_id, gap in remaining_capacity.items()
            if gap >= length
        }
        sequence_id, offset = packer.place(length)
        assert (
            costs[sequence_id] == min(costs.values())
            if costs
            else sequence_id not in remaining_capacity
        )
        assert offset == 20 - remaining_capacity.get(sequence_id, 20)
        remaining_capacity[sequence_id] = 20 - offset - length


def test_packs_shards_efficiently_and_preserves_extra_columns(spark):
    rng = Random(3)
    rows = [(n % 2900, 0, rng.randint(1, 60)) for n in range(3000)] + [
        (None, None, 100)
    ] * 2
    pieces = with_conflicting_columns(create_df(spark, rows, PIECE_SCHEMA)).selectExpr(
        "*", "'old' AS offset", "'mine' AS shard"
    )
    packed_df = pack_sequences(pieces, capacity=100, shard_pieces=1000)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        *CONFLICTING_COLUMNS,
        "shard",
        "sequence_id",
        "offset",
    ]
    packed_rows = packed_df.collect()
    assert_same_rows([row[:3] for row in packed_rows], rows)
    assert (
        validate_and_count_sequences(packed_rows, 100)
        <= 1.02 * sum(length for *_, length in rows) / 100
    )


def test_pieces_with_invalid_length_get_null_offset(spark):
    packed_df = pack_sequences(
        create_df(
            spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], PIECE_SCHEMA
        ),
        capacity=10,
    )
    assert_same_rows(
        packed_df.select("doc_id", "offset"), [(1, None), (2, None), (3, None), (4, 0)]
    )


def test_assembled_sequences_decode_to_original_documents(spark):
    texts = {n: generate_text(n, n % 7 + 1) for n in range(40)}
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    decoded = {}
    pieces = tokenize_documents(
        create_df(spark, texts.items()), default_tokenizer_path(), 64
    )
    for sequence in assemble_sequences(pack_sequences(pieces, 64)).collect():
        segments = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(ids[:-1].tolist())
            for doc_id, ids in zip(sequence.doc_ids, segments)
        }
    assert decoded == texts


def test_corpus_sequence_count_is_near_lower_bound(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    packed_rows = queries.packed_sequences(spark, sf_dir).collect()
    expected = reference_pieces(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect(), 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 2
    )
