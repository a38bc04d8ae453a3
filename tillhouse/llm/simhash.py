"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from tillhouse.llm.batches import Batches, map_texts, to_utf8_bytes
from tillhouse.llm.tables import (
    document_join_condition,
    materialize_join_side,
    text_hash,
    select_text_columns,
)
from tillhouse.llm.vantage_tree import SHARD_SIZE, find_pairs_within_radius
from tillhouse.operators.components import connected_components
from tillhouse.storage.scratch import materialize, scratch_space

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates. Text shorter than ``shingle_words`` forms a single
    shingle; null text or text without words has a fingerprint of zero.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return map_texts(
        select_text_columns(docs).select("*", text_hash()),
        fingerprint_batches,
        "doc_id long, text_hash long, fingerprint long",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicate rows.

    Fingerprints that differ in at most ``max_distance`` bits share an edge, and ``component_id`` is the smallest id
    in the connected component. Fingerprints are deduplicated before the search. Rows with a null id are clustered
    like any other; a cluster with only null ids has a null ``component_id``.
    """
    members = _members(docs, shingle_words, max_distance, shard_size)
    component_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id (nulls last) and preserving all columns."""
    members = _members(docs, shingle_words, max_distance, SHARD_SIZE)
    counts = materialize(members.groupBy("component", "doc_id", "text_hash").count())
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    clusters = counts.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("size")
    )
    ranked = counts.join(
        materialize(clusters.filter("size > 1")), "component"
    ).withColumn("wins", sort_key == col("first"))
    duplicate_keys = materialize_join_side(
        ranked.filter("NOT wins OR count > 1").select("doc_id", "text_hash", "wins")
    )
    unique_docs = docs.join(
        duplicate_keys, document_join_condition(docs, duplicate_keys), "left_anti"
    )

    # The anti join also removes canonical rows that have exact duplicates, so add back one copy of each.
    restore_keys = duplicate_keys.filter("wins")
    if restore_keys.isEmpty():
        return unique_docs
    restore_docs = docs.join(
        restore_keys, document_join_condition(docs, restore_keys), "left_semi"
    )
    keyed_docs = restore_docs.select("doc_id", text_hash(), struct("*").alias("row"))
    return unique_docs.union(
        keyed_docs.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
    )


def _members(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the fingerprint rows with ``component`` set to their cluster's representative fingerprint."""
    with scratch_space() as materialize_temp:
        fingerprints = materialize_temp(compute_fingerprints(docs, shingle_words))
        edges = find_pairs_within_radius(
            fingerprints, max_distance, spanning=True, shard_size=shard_size
        )
        components = materialize_temp(
            connected_components(edges).withColumnRenamed("node", "fingerprint")
        )
        members = fingerprints.join(components, "fingerprint", "left")
        return materialize(
            members.withColumn("component", coalesce("component", "fingerprint"))
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` handle only ASCII letters and whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        columns = (
            words[start + shift : start + shift + _SHINGLES_PER_BATCH]
            for shift in range(width)
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*columns)), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
