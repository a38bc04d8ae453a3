"""Detect benchmark contamination in training documents, including edited and partial copies of items.

1. Count word frequencies across all documents.
2. At each word of an item, take the shortest n-gram that is unlikely to occur by chance as a *seed*. Rarity is
   estimated from word frequencies rather than n-gram frequencies, so frequently leaked items are still detected.
3. Scan documents for seeds, and join the surrounding passages to the items using the seed as the join key.
4. Score each distinct (passage, item) pair with Smith-Waterman alignment, however many items share the seed.
5. Filter out alignments that score too low or cover only instruction boilerplate; see ``MatchThresholds``.

Words are runs of letters and digits, compared ignoring case, accents, width and invisible characters. Each Chinese
or Japanese character counts as one word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from tillhouse.llm.alignment import MATCH, align_all
from tillhouse.llm.batches import (
    Batches,
    enumerate_groups,
    to_list_array,
    map_texts,
    is_run_start,
    runs,
)
from tillhouse.llm.characters import (
    IGNORED,
    to_code_points,
    extend_ngram_hashes,
    build_normalisation_table,
    hash_words,
)
from tillhouse.llm.tables import (
    document_join_condition,
    get_shuffle_partitions,
    materialize_join_side,
    text_hash,
    select_text_columns,
)
from tillhouse.operators.joins import adaptive_join
from tillhouse.storage.scratch import materialize, scratch_space

MAX_SEED_PROBABILITY = 1e-8
# An n-gram of this length is always a seed, regardless of word frequencies.
MAX_SEED_WORDS = 6
# A seed is common if its item count exceeds this multiple of the item count of the rarest seed in its window.
COMMON_SEED_THRESHOLD = 16
# Longer items are aligned in overlapping windows of this many words, which limits passage and alignment sizes.
WINDOW_WORDS, _WINDOW_STEP = 128, 96

_FREQUENCY_BITS = 20
# The seed Bloom filter prunes nearly all n-grams before the join. It is capped at 64 MB for any benchmark size.
_BITMAP_BITS_PER_SEED = 256
_MAX_BITMAP_WORDS = 1 << 23
_SEED_WINDOW_WORDS = 64
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)


class MatchThresholds(NamedTuple):
    """Thresholds for treating an alignment as a match. Scores are in units of consecutive, exactly matching words.

    The required score is ``share`` of the item's word count, with a minimum of ``min_words`` (or the whole item
    if it is shorter) and a maximum of ``enough_words``.

    Words covered by common seeds count as instruction boilerplate if they make up at most ``instruction_share`` of
    the item, or of the window for a long item. Above that they count as content, such as a reading passage shared
    by many questions. For an item with boilerplate, an alignment must also have a seed that is not common, or be
    longer than the boilerplate by ``min_words`` or by ``share`` of the remaining words. Set ``instruction_share``
    to 0 to disable boilerplate filtering.
    """

    share: float = 0.4
    min_words: int = 8
    enough_words: int = 13
    instruction_share: float = 0.5


class _TokenizedTexts(NamedTuple):
    """The words in a chunk of texts.

    Text ``i`` spans words ``offsets[i]:offsets[i + 1]``. ``starts`` and ``ends`` are character offsets in that text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_seed_probability: float = MAX_SEED_PROBABILITY,
) -> DataFrame:
    """Return the best match for each document and each benchmark item (``item_id``, ``text``) found in it.

    Columns: ``doc_id``, ``text_hash``, ``item_id``, ``similarity`` (1 for an exact copy of the item or of one of
    its windows), and the zero-based character range ``[start, end)`` of the match. Texts that are null or have no
    words never match, nor do items that are too short and common to have a seed. Duplicate rows are counted
    once, and null ids are preserved.
    """
    texts = select_text_columns(docs)
    items = benchmark.select("item_id", col("text").cast("string")).withColumn(
        "item", xxhash64("text")
    )
    with scratch_space() as checkpoint:
        windows = checkpoint(
            _build_item_windows(
                items.select("item", "text").distinct(),
                _compute_word_surprisals(texts),
                max_seed_probability,
            )
        )
        seeds = materialize_join_side(_flag_common_seeds(windows))
        # Even a copy with one insertion per matching word lies within this distance of any of its seeds.
        context_size = 2 * (windows.agg(F.max(F.size("words"))).first()[0] or 0)
        candidates = _extract_candidate_passages(
            texts, _build_seed_bloom_filter(seeds), context_size
        )
        occurrences = checkpoint(
            candidates.withColumn("passage", xxhash64("words", "seeds"))
        )
        passages = checkpoint(
            occurrences.select("passage", "words", "seeds").dropDuplicates(["passage"])
        )

        hits = passages.select("passage", explode("seeds").alias("seed")).join(
            seeds, "seed"
        )
        pairs = hits.groupBy("passage", "window").agg(
            bool_and("common").alias("only_common")
        )
        pairs = adaptive_join(pairs, passages.drop("seeds"), "passage", "inner")
        pairs = adaptive_join(
            pairs, _with_common_words(windows, seeds), "window", "inner"
        )
        matches = adaptive_join(
            occurrences.drop("words", "seeds"),
            checkpoint(_align_and_filter_pairs(pairs, thresholds)),
            "passage",
            "inner",
        )

        match_struct = expr(
            "struct(-similarity AS rank, starts[first] AS start, ends[last] AS end)"
        )
        best_matches = matches.groupBy("doc_id", "text_hash", "item").agg(
            F.min(match_struct).alias("copy")
        )
        leaks = adaptive_join(
            best_matches, items.select("item", "item_id").distinct(), "item", "inner"
        )
        columns = (
            "doc_id",
            "text_hash",
            "item_id",
            "-copy.rank AS similarity",
            "copy.start",
            "copy.end",
        )
        return materialize(leaks.selectExpr(*columns))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best match; see ``find_leaks``."""
    match_struct = expr("struct(-similarity AS rank, item_id, similarity, start, end)")
    leaks_by_doc = find_leaks(docs, benchmark, thresholds).groupBy(
        "doc_id", "text_hash"
    )
    best_matches = leaks_by_doc.agg(
        count("*").alias("n_items"), F.min(match_struct).alias("copy")
    )
    report = adaptive_join(
        select_text_columns(docs).select("doc_id", text_hash()),
        best_matches,
        ["doc_id", "text_hash"],
        nulls_match=True,
    )
    return report.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(copy.similarity, 0) AS similarity",
        "copy.item_id",
        "copy.start",
        "copy.end",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns."""
    contaminated = materialize_join_side(
        find_leaks(docs, benchmark, thresholds).select("doc_id", "text_hash").distinct()
    )
    return docs.join(
        contaminated, document_join_condition(docs, contaminated), "left_anti"
    )


def _compute_word_surprisals(texts: DataFrame) -> np.ndarray:
    """Compute each word's negative log frequency in the corpus, as a fixed-size table indexed by hash bucket."""
    normalisation_table = build_normalisation_table()

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(1 << _FREQUENCY_BITS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                _frequency_bucket(_tokenize(batch["text"], normalisation_table).hashes),
                1,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_texts(texts.select("text"), count_words, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(1 << _FREQUENCY_BITS, 0.01)
    counts[np.asarray(totals["bucket"])] += np.asarray(totals["n"])
    return -np.log(counts / counts.sum()).astype(np.float32)


def _build_item_windows(
    items: DataFrame, surprisals: np.ndarray, max_seed_probability: float
) -> DataFrame:
    """Return one row per ``window`` of each ``item``, with hashes of its ``words`` and the ``seeds`` starting in it.

    Seed ``i`` starts at word ``i`` and has ``seed_sizes[i]`` words.
    """
    surprisals_bc = items.sparkSession.sparkContext.broadcast(surprisals)
    normalisation_table = build_normalisation_table()

    def build_windows(batches: Batches) -> Batches:
        for batch in batches:
            words = _tokenize(batch["text"], normalisation_table)
            seeds, seed_sizes, is_seed = _shortest_rare_ngrams(
                words, surprisals_bc.value, max_seed_probability
            )
            word_counts = np.diff(words.offsets)
            max_starts = np.maximum(word_counts - WINDOW_WORDS, 0)
            text_idx, window_numbers = enumerate_groups(
                -(-max_starts // _WINDOW_STEP) + 1
            )
            window_sizes = (word_counts - max_starts)[text_idx]
            window_idx, positions = enumerate_groups(window_sizes)
            word_idx = (
                words.offsets[text_idx]
                + np.minimum(window_numbers * _WINDOW_STEP, max_starts[text_idx])
            )[window_idx] + positions
            seed_mask = is_seed[word_idx]
            seed_counts = np.bincount(window_idx[seed_mask], minlength=len(text_idx))
            yield pa.record_batch(
                {
                    "item": batch["item"].take(text_idx),
                    "window": np.asarray(batch["item"])[text_idx] + window_numbers,
                    "words": to_list_array(
                        _truncate_hashes(words.hashes[word_idx]), window_sizes
                    ),
                    "seeds": to_list_array(seeds[word_idx[seed_mask]], seed_counts),
                    "seed_sizes": to_list_array(
                        seed_sizes[word_idx[seed_mask]].astype(np.int32), seed_counts
                    ),
                }
            )

    return map_texts(
        items,
        build_windows,
        "item long, window long, words array<int>, seeds array<long>, seed_sizes array<int>",
    )


def _shortest_rare_ngrams(
    words: _TokenizedTexts, surprisals: np.ndarray, max_probability: float
) -> tuple[np.ndarray, ...]:
    """Return the hash and length of the shortest rare n-gram starting at each word, and whether it fits in its text."""
    positions = np.arange(len(words.hashes))
    cum_surprisal = np.cumsum(
        np.append(0.0, surprisals[_frequency_bucket(words.hashes)])
    )
    lengths = np.clip(
        np.searchsorted(cum_surprisal, cum_surprisal[:-1] - np.log(max_probability))
        - positions,
        2,
        MAX_SEED_WORDS,
    )
    in_bounds = positions + lengths <= words.offsets[words.text + 1]
    seeds = np.zeros_like(words.hashes)
    ngrams = words.hashes
    for length in range(2, MAX_SEED_WORDS + 1):
        ngrams = extend_ngram_hashes(ngrams, words.hashes)
        seed_positions = positions[in_bounds & (lengths == length)]
        seeds[seed_positions] = ngrams[seed_positions]
    return seeds.view(np.int64), lengths, in_bounds


def _flag_common_seeds(windows: DataFrame) -> DataFrame:
    """Explode each ``window`` into ``seed`` rows with ``first`` and ``last`` word positions and a ``common`` flag."""
    seeds = windows.selectExpr("*", "posexplode(seeds) AS (first, seed)").selectExpr(
        "item",
        "window",
        "seed",
        "first",
        "least(first + seed_sizes[first], size(words)) - 1 AS last",
    )
    with_counts = adaptive_join(
        seeds,
        seeds.groupBy("seed").agg(count_distinct("item").alias("items")),
        "seed",
        "inner",
    )
    is_common = col("items") > COMMON_SEED_THRESHOLD * F.min("items").over(
        Window.partitionBy("window")
    )
    return with_counts.select(
        "window", "seed", "first", "last", is_common.alias("common")
    )


def _with_common_words(windows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each window's ``item_words``, ``common_words`` count and a ``family`` key for windows sharing those."""
    common_positions = seeds.filter("common").selectExpr(
        "window", "seed", "explode(sequence(first, last)) AS place"
    )
    totals = common_positions.groupBy("window").agg(
        F.size(collect_set("place")).alias("n"), F.min("seed").alias("seed")
    )
    return adaptive_join(windows, totals, "window").selectExpr(
        "window",
        "item",
        "words AS item_words",
        "coalesce(n, 0) AS common_words",
        "coalesce(seed, window) AS family",
    )


def _build_seed_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets three bits of a single 64-bit word."""
    num_blocks = min(
        1 << (seeds.count() * _BITMAP_BITS_PER_SEED // 64).bit_length(),
        _MAX_BITMAP_WORDS,
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (40, 46, 52)
    )
    blocks = (
        seeds.groupBy(expr(f"seed & {num_blocks - 1} AS word"))
        .agg(expr(f"bit_or({mask}) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_blocks, np.int64)
    bitmap[np.asarray(blocks["word"])] = blocks["bits"]
    return bitmap


def _probe_bloom_filter(bitmap: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the positions of the n-grams that may be seeds."""
    positions = np.flatnonzero(
        bitmap[ngrams & len(bitmap) - 1] >> (ngrams >> 40 & 63) & 1
    )
    for shift in (46, 52):
        candidates = ngrams[positions]
        positions = positions[
            bitmap[candidates & len(bitmap) - 1] >> (candidates >> shift & 63) & 1 == 1
        ]
    return positions


def _extract_candidate_passages(
    texts: DataFrame, bitmap: np.ndarray, context_size: int
) -> DataFrame:
    """Extract the passages around candidate seeds, with their ``words`` and each word's character offsets."""
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap)
    normalisation_table = build_normalisation_table()

    def extract_passages(batches: Batches) -> Batches:
        for batch in batches:
            words = _tokenize(batch["text"], normalisation_table)
            positions, seeds = _find_seed_hits(words, bitmap_bc.value)
            if not len(positions):
                continue
            is_start = _is_passage_start(positions, words.text[positions])
            text_idx = words.text[positions[is_start]]
            hit_offsets = np.flatnonzero(is_start)
            start = np.maximum(
                positions[is_start] - context_size, words.offsets[text_idx]
            )
            end = np.minimum(
                np.maximum.reduceat(positions, hit_offsets) + context_size,
                words.offsets[text_idx + 1],
            )
            passage_idx, relative_positions = enumerate_groups(end - start)
            word_idx = start[passage_idx] + relative_positions
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "text_hash": batch["text_hash"].take(text_idx),
                    "seeds": to_list_array(
                        seeds, np.diff(hit_offsets, append=len(seeds))
                    ),
                    "words": to_list_array(
                        _truncate_hashes(words.hashes[word_idx]), end - start
                    ),
                    "starts": to_list_array(
                        words.starts[word_idx].astype(np.int32), end - start
                    ),
                    "ends": to_list_array(
                        words.ends[word_idx].astype(np.int32), end - start
                    ),
                }
            )

    schema = "doc_id long, text_hash long, seeds array<long>, words array<int>, starts array<int>, ends array<int>"
    return map_texts(texts.select("*", text_hash()), extract_passages, schema)


def _find_seed_hits(
    words: _TokenizedTexts, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams that pass the Bloom filter, sorted by position."""
    ngrams, positions, seeds = words.hashes, [], []
    for length in range(2, MAX_SEED_WORDS + 1):
        ngrams = extend_ngram_hashes(ngrams, words.hashes)
        hits = _probe_bloom_filter(bitmap, ngrams.view(np.int64))
        positions.append(hits[words.text[hits] == words.text[hits + length - 1]])
        seeds.append(ngrams[positions[-1]].view(np.int64))
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(seeds)[order]


def _is_passage_start(positions: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag the seed hits that start a passage. Nearby hits share one, but long chains are split to limit its size."""
    is_chain_start = is_run_start(text_idx) | (
        np.diff(positions, prepend=0) > _SEED_WINDOW_WORDS
    )
    offset_in_chain = positions - np.maximum.accumulate(positions * is_chain_start)
    return is_chain_start | is_run_start(offset_in_chain // _SEED_WINDOW_WORDS)


def _align_and_filter_pairs(pairs: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Align pairs and keep those meeting the thresholds, with the match's ``first`` and ``last`` passage positions."""

    def align_batches(batches: Batches) -> Batches:
        for batch in batches:
            alignments = []
            for run in runs(np.asarray(batch["passage"])):
                items = [np.asarray(item.values) for item in batch["item_words"][run]]
                alignments += align_all(
                    items, np.asarray(batch["words"][run.start].values)
                )
            metrics = [
                batch["item_words"].value_lengths(),
                *np.array(alignments, np.int32).T,
            ]
            passthrough = batch.select(
                ["passage", "item", "only_common", "common_words"]
            )
            yield pa.record_batch(
                [*passthrough.columns, *metrics],
                [*passthrough.column_names, "size", "score", "first", "end"],
            )

    # Alignment is CPU-intensive relative to its input size, so use all shuffle partitions even for few pairs.
    partitioned = pairs.repartition(
        get_shuffle_partitions(pairs), "passage", "family"
    ).sortWithinPartitions("passage", "family")
    schema = "passage long, item long, only_common boolean, common_words int, size int, score int, first int, end int"
    aligned = partitioned.mapInArrow(align_batches, schema)
    size = col("size")
    word_score = col("score") / MATCH
    min_score = least(
        greatest(thresholds.share * size, lit(thresholds.min_words)),
        lit(thresholds.enough_words),
        size,
    )
    common_words = col("common_words")
    match_length = col("end") - col("first")
    exceeds_boilerplate = match_length - common_words >= least(
        thresholds.share * (size - common_words), lit(thresholds.min_words)
    )
    is_boilerplate = (
        col("only_common")
        & (common_words <= thresholds.instruction_share * size)
        & ~exceeds_boilerplate
    )
    matches = aligned.filter((word_score >= min_score) & ~is_boilerplate).withColumn(
        "similarity", word_score / size
    )
    return matches.selectExpr(
        "passage", "item", "similarity", "first", "end - 1 AS last"
    )


def _tokenize(texts: pa.Array, normalisation_table: np.ndarray) -> _TokenizedTexts:
    code_points, text_offsets = to_code_points(texts)
    chars = normalisation_table.take(code_points, mode="clip")
    keep_mask = chars != IGNORED
    chars = chars[keep_mask]
    is_word_char = chars != 0
    is_spaced_script = is_word_char & (
        (chars < _UNSPACED_SCRIPTS.start) | (chars >= _UNSPACED_SCRIPTS.stop)
    )
    continues_word = is_spaced_script & np.roll(is_spaced_script, 1)
    starts = np.flatnonzero(is_word_char & ~continues_word)
    ends = np.flatnonzero(is_word_char & ~np.roll(continues_word, -1)) + 1
    hashes = hash_words(chars, starts, ends)
    if len(chars) < len(code_points):
        starts, ends = np.flatnonzero(keep_mask)[[starts, ends]]
    word_offsets = np.searchsorted(starts, text_offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    text_starts = text_offsets[text_idx]
    return _TokenizedTexts(
        hashes, word_offsets, text_idx, starts - text_starts, ends - text_starts
    )


def _frequency_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FREQUENCY_BITS)).view(np.int64)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 32 bits, which is enough to distinguish the few hundred words in one alignment."""
    return hashes.astype(np.uint32).view(np.int32)
