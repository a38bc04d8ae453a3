"""Pseudonymize personally identifiable information (PII) by replacing it with realistic surrogates.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    inline_outer,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
)

from tillhouse.llm.pii_entities import (
    parse_mention,
    normalize_entity,
    may_contain_pii,
    build_mention_pattern,
    extract_person_names,
)
from tillhouse.llm.surrogates import (
    hmac_sha256,
    generate_candidate,
    match_mention_format,
)
from tillhouse.llm.tables import get_shuffle_partitions, select_text_columns
from tillhouse.operators.joins import adaptive_join
from tillhouse.storage.scratch import Materialize, materialize, scratch_space

_EMPTY_ENTITIES_SQL = (
    "CAST(array() AS array<struct<kind: string, start: int, end: int>>)"
)
_ATTEMPTS_PER_PASS = 4


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and its ``entities`` (``kind``, ``start``, ``end``).

    Replaces names; street, email, IP and MAC addresses; phone, card, account and social security numbers; keys and
    passwords. All mentions of an entity across the corpus map to the same surrogate, regardless of formatting.
    This includes name parts that appear alone or in uppercase in a document that names the person. Distinct
    entities get distinct surrogates, and no surrogate collides with a real entity in the corpus. Positions are
    zero-based character offsets.

    Surrogates are derived from ``secret``; do not expose it, or query plans containing it, to readers of the output.
    Texts without PII, including null and empty ones, are returned unchanged. Ids may be null or duplicated.
    """
    texts = select_text_columns(docs)
    is_candidate = may_contain_pii(col("text"))
    # The intermediate tables contain PII, so they are deleted as soon as the texts are rewritten.
    with scratch_space() as checkpoint:
        candidates = texts.filter(is_candidate).withColumn(
            "row", monotonically_increasing_id()
        )
        with_names = candidates.withColumn("people", extract_person_names(col("text")))
        pattern = build_mention_pattern(col("people"))
        segment_cols = {
            "gaps": split("text", pattern),
            "mentions": regexp_extract_all("text", pattern, 0),
        }
        segmented = checkpoint(with_names.withColumns(segment_cols).drop("text"))
        mentions = checkpoint(_extract_mentions(segmented))
        surrogates = assign_surrogates(
            mentions.select("kind", "identity"), secret, checkpoint
        )
        rewritten = materialize(
            _replace_mentions(
                segmented,
                adaptive_join(mentions, surrogates, ["kind", "identity"], "inner"),
            )
        )
    return (
        texts.filter(~is_candidate)
        .withColumn("entities", expr(_EMPTY_ENTITIES_SQL))
        .unionByName(rewritten)
    )


def assign_surrogates(
    entities: DataFrame, secret: str, checkpoint: Materialize = materialize
) -> DataFrame:
    """Assign each distinct (``kind``, ``identity``) a unique ``surrogate`` that differs from every identity.

    Each iteration generates a few candidates per unassigned entity. An unused candidate goes to the entity that
    generated it at the lowest attempt number, and an entity with several such candidates takes the earliest.
    """
    pending = checkpoint(entities.select("kind", "identity").distinct())
    used_values = pending.selectExpr("identity AS surrogate")
    assigned = None
    seed = hmac_sha256(secret, concat_ws("\n", "kind", "identity", "attempt"))
    candidate = generate_candidate(
        *map(col, ("kind", "identity", "seed", "attempt"))
    ).alias("surrogate")
    for first_attempt in count(0, _ATTEMPTS_PER_PASS):
        # Candidate generation is CPU-heavy for its input size, so use all shuffle partitions even for few entities.
        repartitioned = pending.repartition(get_shuffle_partitions(pending), "identity")
        attempts = repartitioned.withColumn(
            "attempt",
            explode(lit([*range(first_attempt, first_attempt + _ATTEMPTS_PER_PASS)])),
        )
        candidates = attempts.withColumn("seed", seed).select(
            "attempt", "kind", "identity", candidate
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            expr("min(struct(attempt, kind, identity)) AS proposer")
        )
        available = deduplicated.join(used_values, "surrogate", "left_anti").select(
            "proposer.*", "surrogate"
        )
        newly_assigned = checkpoint(
            available.groupBy("kind", "identity").agg(
                min_by("surrogate", "attempt").alias("surrogate")
            )
        )
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        used_values = used_values.union(newly_assigned.select("surrogate"))
        pending = checkpoint(
            pending.join(newly_assigned, ["kind", "identity"], "left_anti")
        )
        if pending.isEmpty():
            return assigned


def _extract_mentions(segmented: DataFrame) -> DataFrame:
    """Return one narrow row per mention, including the length of the unmatched text directly before it."""

    def build_mention_struct(mention: Column, index: Column) -> Column:
        gap_length = length(get("gaps", index))
        parsed = parse_mention(mention, col("people"))
        return struct(
            index.alias("place"),
            gap_length.alias("gap"),
            mention.alias("mention"),
            parsed.alias("parts"),
        )

    exploded = segmented.select(
        "row", inline_outer(transform("mentions", build_mention_struct))
    ).filter("mention IS NOT NULL")
    values = exploded.selectExpr(
        "row",
        "place",
        "gap",
        "parts.*",
        "substr(mention, length(parts.prefix) + 1) AS value",
    )
    return values.withColumn("identity", normalize_entity(col("kind"), col("value")))


def _replace_mentions(segmented: DataFrame, mentions: DataFrame) -> DataFrame:
    replaced = mentions.withColumn(
        "value", match_mention_format(col("value"), col("kind"), col("surrogate"))
    )
    end_offset = F.sum(col("gap") + length("prefix") + length("value")).over(
        Window.partitionBy("row").orderBy("place")
    )
    edit = expr(
        "struct(place, prefix || value AS text, struct(kind, end - length(value) AS start, end) AS entity)"
    )
    with_offsets = replaced.withColumn("end", end_offset.cast("int"))
    edits = with_offsets.groupBy("row").agg(
        sort_array(collect_list(edit)).alias("edits")
    )
    return segmented.join(edits, "row", "left").selectExpr(
        "doc_id",
        "concat_ws('', transform(gaps, (gap, place) -> concat_ws('', gap, get(edits, place).text))) AS text",
        f"coalesce(edits.entity, {_EMPTY_ENTITIES_SQL}) AS entities",
    )
