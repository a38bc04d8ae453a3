"""Tests comparing SimHash fingerprints, near-duplicate pairs and clusters with brute-force results."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries, simhash
from tillhouse.llm.tables import read_table
from tillhouse.llm.vantage_tree import _build_partition_masks, find_pairs_within_radius


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 4 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    for group in groups:
        members = [
            (doc_id, fingerprint)
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        )


def generate_fingerprint_chains(count):
    rng, fingerprints = Random(5), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints[-20:]) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(
    ("shard_size", "tree_size", "radius"),
    [(700, 5000, 4), (300, 500, 4), (5000, 5000, 6)],
    ids=["one deep tree", "forest", "one shard"],
)
def test_pairs_within_radius_match_brute_force(spark, shard_size, tree_size, radius):
    fingerprints = generate_fingerprint_chains(3000)
    signed = fingerprints.view(np.int64).tolist()
    pair_indices = zip(
        *np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)
    )
    pairs_df = find_pairs_within_radius(
        create_df(spark, zip([*signed, 0, None]), "fingerprint long"),
        radius,
        False,
        shard_size,
        tree_size,
    )
    assert_same_rows(
        pairs_df,
        [(signed[a], signed[b]) for a, b in pair_indices if signed[a] < signed[b]],
    )


@pytest.mark.parametrize(("trees", "copies"), [(2, 5), (10**6, 15), (10**8, 35)])
def test_any_four_bit_flips_leave_a_partition_key_unchanged(trees, copies):
    masks = np.array(_build_partition_masks(4, trees), np.uint64)
    flip_masks = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    assert (
        len(masks) == copies
        and np.logical_or.reduce([flip_masks & mask == 0 for mask in masks]).all()
    )


def test_spanning_mode_limits_edges_in_dense_cluster(spark):
    fingerprints = {1 << a | 1 << b for a in range(60) for b in range(60)}
    edges = find_pairs_within_radius(
        create_df(spark, zip(fingerprints), "fingerprint long"), 4, spanning=True
    ).collect()
    assert {vertex for edge in edges for vertex in edge} == fingerprints and len(
        edges
    ) < 3 * len(fingerprints)


def test_clustering_edge_case_rows_matches_brute_force(shuffling_spark):
    long_text = generate_text(1, 120_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É b",
        "é b",
        "a b c\x0bd e",
        long_text,
        long_text + " more",
        "x " * 70_000,
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "only without id"), (3, "One")]
    groups = simhash.cluster_near_duplicates(
        with_conflicting_columns(create_df(shuffling_spark, rows)), shard_size=4
    ).collect()
    hex_rows = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in groups
    ]
    assert_same_rows(hex_rows, reference_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(2, 5000)
    rows = [
        (9, text),
        (4, f"{text} appended"),
        (None, text),
        *[(7, "alone")] * 2,
        (7, "same id"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_near_duplicate_query_matches_brute_force(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicate_documents(spark, corpus_dir),
        reference_duplicate_groups(rows),
    )
