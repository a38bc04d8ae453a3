"""Tests for connected components and frequent itemsets against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.support import assert_same_rows, create_session, collect_job_metrics
from tillhouse.functions.rows import create_literal_df
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import Baskets

ITEMS = ["", "a", "A", "a ", "\uff5e", "\U0001f950", *"bcdefg"]


@pytest.fixture(scope="module")
def baskets():
    rng = Random(2)
    return [
        sorted(rng.sample(ITEMS, size))
        for size in [1, 2, 2, 3, 3, 4] * 5 + [6, 7, 9, 12]
    ]


@pytest.fixture(scope="module")
def memberships(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return create_literal_df(spark, rows, "basket string, item string")


def reference_itemset_counts(baskets, sizes, min_count):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize(("block", "min_count"), [(512, 3), (3, 3), (2, 6), (3, 1)])
def test_frequent_pairs_match_reference_across_block_sizes(
    baskets, memberships, block, min_count
):
    pairs_df = Baskets(memberships, min_count, block).frequent_pairs()
    assert_same_rows(
        pairs_df,
        [
            (*pair, count)
            for pair, count in reference_itemset_counts(baskets, [2], min_count).items()
        ],
    )


@pytest.mark.parametrize("block", [512, 4])
def test_frequent_itemsets_of_all_sizes_match_reference(baskets, memberships, block):
    expected = reference_itemset_counts(baskets, range(1, len(ITEMS) + 1), 4)
    assert max(map(len, expected)) >= 3
    itemsets_df = Baskets(memberships, 4, block).frequent_sets()
    assert_same_rows(
        itemsets_df, [(list(itemset), count) for itemset, count in expected.items()]
    )


def test_large_baskets_are_exploded_into_pairs_once(spark, memberships):
    metrics = collect_job_metrics(
        spark, lambda: Baskets(memberships, 3, block=3).frequent_pairs().collect()
    )
    assert metrics.plans.count("explode(others") == 1


def test_oversized_baskets_are_counted_without_pair_explosion(spark):
    # Exploding the two baskets that contain every item would produce ten billion pairs.
    memberships_df = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id AS item"
    )
    pairs_df = Baskets(memberships_df, 3).frequent_pairs()
    assert pairs_df.selectExpr(
        "count(*)", "every(b = a + 1 AND baskets = 3)"
    ).first() == (50_000, True)


@pytest.mark.parametrize("batches_per_chunk", [1, 100])
def test_connected_components_of_chains_stars_and_cycles(spark, batches_per_chunk):
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}
    )
    rng = Random(4)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1000 + n) for n in range(100)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)
    ]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )

    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        create_literal_df(session, edges, "a int, b int"), batches_per_chunk
    )
    for node, component_id in labels_df.collect():
        nodes_by_component[component_id].append(node)
    expected = {nodes for nodes in components.values() if len(nodes) > 1}
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
