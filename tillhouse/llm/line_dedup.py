"""Deduplicate lines across documents, keeping each line only in the first document that contains it."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.repeat_filter import BITS_PER_HASH, find_duplicate_candidates
from tillhouse.llm.tables import (
    evaluate_once,
    document_join_condition,
    text_hash,
    select_text_columns,
)
from tillhouse.storage.scratch import materialize, scratch_space

MIN_KEY_CHARS = 10


def remove_repeated_lines(
    docs: DataFrame,
    output_col: str = "lines",
    min_key_chars: int = MIN_KEY_CHARS,
    bits_per_line: float = BITS_PER_HASH,
) -> DataFrame:
    """Add the struct ``output_col`` with the deduplicated ``text``, the original ``n_lines`` and ``n_dropped``.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key of at least
    ``min_key_chars`` occurs in multiple documents, only the one with the smallest ``doc_id`` keeps it. Bloom filters
    prune unique lines. Only duplicate candidates are shuffled, as SHA-256 digests of their keys, to confirm each
    duplicate and find its first document, so ``bits_per_line`` affects performance but not the result.

    All rows and columns are preserved, except that an existing ``output_col`` is replaced. A null or empty text
    counts as one empty line. Rows with the same id count as one document. Rows with a null id are excluded from
    deduplication and do not affect other rows.
    """
    with scratch_space() as checkpoint:
        keys = checkpoint(_build_line_keys(select_text_columns(docs), min_key_chars))
        candidates = checkpoint(
            find_duplicate_candidates(keys, bits_per_line).drop("hash")
        )
        doc_id_ranges = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        # Materialize the aggregate so that Spark's skew join handling can split the partition of a very common line.
        first_docs = checkpoint(
            doc_id_ranges.filter("first_id < last_id").drop("last_id")
        )
        duplicates = candidates.join(first_docs, "digest").filter("doc_id > first_id")
        lines_to_drop = materialize(
            duplicates.groupBy("doc_id", "text_hash").agg(
                collect_set("line_no").alias("line_nos")
            )
        )

    drop_indices = coalesce(lines_to_drop["line_nos"], array().cast("array<int>"))
    result = evaluate_once(
        _split_lines(docs["text"]), lambda lines: _drop_lines(lines, drop_indices)
    )
    passthrough_cols = [
        docs[index]
        for index, name in enumerate(docs.columns)
        if name.lower() != output_col.lower()
    ]
    return docs.join(
        lines_to_drop, document_join_condition(docs, lines_to_drop), "left"
    ).select(*passthrough_cols, result.alias(output_col))


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _build_line_keys(texts: DataFrame, min_key_chars: int) -> DataFrame:
    texts_with_id = texts.filter("doc_id IS NOT NULL").select(
        "doc_id", text_hash(), "text"
    )
    lines = texts_with_id.select(
        "doc_id",
        "text_hash",
        posexplode(_split_lines(col("text"))).alias("line_no", "line"),
    )
    trimmed = btrim("line", lit(string.whitespace))
    # ``lower`` is much faster than ``translate`` but would also lowercase non-ASCII letters.
    key = when(length(trimmed) == octet_length(trimmed), lower(trimmed)).otherwise(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
    digests = lines.filter(length(trimmed) >= min_key_chars).withColumn(
        "digest", unhex(sha2(key, 256))
    )
    return digests.drop("line").withColumn("hash", xxhash64("digest"))


def _drop_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    return struct(
        array_join(
            transform(keep_indices, lambda line_no: get(lines, line_no)), "\n"
        ).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(drop_indices).cast("long").alias("n_dropped"),
    )
