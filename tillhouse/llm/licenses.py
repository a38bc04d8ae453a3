"""Detect each file's licence from its own text, falling back to the nearest licence file in its directory tree.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.license_templates import RESERVED, TEMPLATES, Template
from tillhouse.llm.tables import materialize_join_side
from tillhouse.operators.joins import adaptive_join
from tillhouse.storage.scratch import Materialize, materialize, scratch_space

MIN_COSINE = 0.6
# Minimum fraction of a template's squared weight that a notice's terms must cover. This prevents false positives
# from notices that contain only a few of the template's words.
MIN_COVERAGE = 0.5

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_][^/.]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
# Substrings that mark a line as a candidate licence notice.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permi",
    "redistribut",
    "public domain",
    "creative commons",
)
_COPYRIGHT_PATTERN = (
    r"(?:copyright|©) *(?:\(c\)|©|\d{4})(?:(?!all rights|licen)[^\n])*+"
)
_TERM_PATTERN = r"\d++(?:\.\d++)++|[\p{L}\p{N}]+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the applicable licence for each row of ``files`` (``doc_id``, ``path``, ``text``).

    Output columns: ``doc_id``, ``path``, ``license``, ``category``, ``similarity``, ``source_path`` (the file that
    declares the licence), ``all_licenses`` (every licence declared there) and ``origin`` (``header``,
    ``license_file``, ``inherited`` or ``none``). For ``none``, the five licence columns are null. If a file declares
    no licence and the nearest licence file matches no template, ``unrecognised_path`` points to that licence file,
    since its terms may override a licence inherited from a parent directory.

    Licence-related lines and paragraphs anywhere in a text, as well as whole licence files, are compared with
    ``templates`` by TF-IDF cosine similarity. A file's matches are ranked with licence grants ahead of rights-reserved
    notices, then by descending similarity, then by name. Licence files in the same directory are ranked the same way.

    A file with null or empty text can still inherit a licence; a file with a null path cannot. Empty path segments
    are ignored. Duplicate rows are preserved.
    """
    text = lower(col("text").cast("string"))
    path = col("path").cast("string")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    normalized = files.select(
        "doc_id", path, text.alias("text"), is_license_file.alias("governs")
    )
    with scratch_space() as checkpoint:
        with_notices = checkpoint(
            normalized.withColumn(
                "notices", _extract_notices(col("text"), col("governs"))
            ).drop("text")
        )
        # Deduplicate before matching, since most files in a corpus may have identical notices.
        hashed = with_notices.withColumn("wording", xxhash64("notices"))
        notices = hashed.select(
            "wording", explode("notices").alias("notice")
        ).distinct()
        matches = _find_best_matches(notices, templates, min_cosine, checkpoint)
        file_matches = materialize(
            adaptive_join(hashed.drop("notices"), matches, "wording").withColumn(
                "directory", _parent_directory()
            )
        )

    resolved = adaptive_join(
        file_matches, _resolve_directory_licenses(file_matches), "directory"
    )
    match = coalesce("match", "grant.match")
    origin = (
        when(col("match").isNull(), when(match.isNull(), "none").otherwise("inherited"))
        .when(col("governs"), "license_file")
        .otherwise("header")
    )
    source_path = when(col("match").isNull(), col("grant.path")).otherwise(col("path"))
    match_cols = (
        match[name].alias(name) for name in ("license", "category", "similarity")
    )
    provenance_cols = source_path.alias("source_path"), match["all_licenses"].alias(
        "all_licenses"
    )
    unrecognised_path = when(col("match").isNull(), col("unrecognised_path")).alias(
        "unrecognised_path"
    )
    return resolved.select(
        "doc_id",
        "path",
        *match_cols,
        *provenance_cols,
        origin.alias("origin"),
        unrecognised_path,
    )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract the distinct lines and paragraphs with a licence keyword, plus the full text of a licence file."""

    def has_keyword(passage: Column) -> Column:
        return greatest(*(passage.contains(keyword) for keyword in _LICENSE_KEYWORDS))

    passages = concat(
        split(text, "\n"),
        split(text, r"\n[\s#*/;-]*\n"),
        array(when(is_license_file, text)),
    )
    return when(has_keyword(text), array_distinct(F.filter(passages, has_keyword)))


def _find_best_matches(
    notices: DataFrame,
    templates: Sequence[Template],
    min_cosine: float,
    checkpoint: Materialize,
) -> DataFrame:
    """Return the best template ``match`` for each ``wording`` (the hash of a file's notices).

    Vectors have one dimension per template term, weighted by ``1 + log(count)`` times the term's IDF across
    licences, so terms common to all licences get the lowest weight. Out-of-vocabulary terms are ignored, which
    makes a notice's score independent of the surrounding text and of the rest of the corpus.
    """
    literals = (
        struct(lit(index), *map(lit, template))
        for index, template in enumerate(templates)
    )
    templates_df = (
        notices.sparkSession.range(1)
        .select(inline(array(*literals)))
        .toDF("template", *Template._fields)
    )
    template_terms = checkpoint(
        _extract_terms(templates_df, lower("text"), ["template", "license", "category"])
    )
    num_licenses = len({template.license for template in templates})
    idf_expr = log((1 + num_licenses) / count_distinct("license"))
    idf = materialize_join_side(
        template_terms.groupBy("term").agg(idf_expr.alias("idf"))
    )

    postings = materialize_join_side(
        _build_tfidf_vectors(
            template_terms, idf, ["template", "license", "category"], "template_weight"
        )
    )
    notices_with_id = notices.select(
        "wording", xxhash64("notice").alias("notice_id"), "notice"
    )
    notice_terms = _extract_terms(
        notices_with_id, col("notice"), ["wording", "notice_id"]
    )
    shared_terms = _build_tfidf_vectors(
        notice_terms, idf, ["wording", "notice_id"], "weight"
    ).join(postings, "term")
    scores = shared_terms.groupBy(
        "wording", "notice_id", "template", "license", "category"
    ).agg(
        F.round(F.sum(col("weight") * col("template_weight")), 9).alias("similarity"),
        F.round(F.sum(col("template_weight") ** 2), 9).alias("coverage"),
    )
    candidates = scores.filter(
        (col("similarity") >= min_cosine) & (col("coverage") >= MIN_COVERAGE)
    )
    sort_keys = (col("category") == RESERVED).alias("grants_nothing"), (
        -col("similarity")
    ).alias("rank")
    best = F.min(struct(*sort_keys, "license", "category", "similarity")).alias("best")
    match = F.min("best").withField(
        "all_licenses", sort_array(collect_set("best.license"))
    )
    return (
        candidates.groupBy("wording", "notice_id")
        .agg(best)
        .groupBy("wording")
        .agg(match.alias("match"))
    )


def _extract_terms(df: DataFrame, text: Column, key_cols: list[str]) -> DataFrame:
    """Tokenize ``text`` into one row per unigram and bigram. Versions such as 2.0 are normalized to 2."""
    cleaned = regexp_replace(
        regexp_replace(text, _COPYRIGHT_PATTERN, " "), r"(?<=\d)\.0\b", ""
    )
    normalized = replace(cleaned, lit("licenc"), lit("licens"))
    tokenized = df.select(
        *key_cols, regexp_extract_all(normalized, lit(_TERM_PATTERN), 0).alias("words")
    )
    bigrams = expr(
        "transform(words, (word, index) -> word || ' ' || get(words, index + 1))"
    )
    return tokenized.select(
        *key_cols, explode(concat("words", array_compact(bigrams))).alias("term")
    )


def _build_tfidf_vectors(
    terms: DataFrame, idf: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights. Vector size is bounded by the template vocabulary."""
    counts = terms.join(idf, "term").groupBy(*key_cols, "term", "idf").count()
    weighted = counts.withColumn("raw", (1 + log("count")) * col("idf"))
    norm = sqrt(F.sum(col("raw") ** 2).over(Window.partitionBy(*key_cols)))
    return weighted.select(*key_cols, "term", (col("raw") / norm).alias(output_col))


def _parent_directory() -> Column:
    return regexp_replace(
        regexp_replace(concat(lit("/"), "path"), "/+", "/"), "/[^/]*$", ""
    )


def _resolve_directory_licenses(file_matches: DataFrame) -> DataFrame:
    """Resolve each ``directory`` to the nearest recognised licence file in it or an ancestor, as ``grant``.

    If an unrecognised licence file is nearer, it is reported as ``unrecognised_path``.
    """
    best_license = F.min(when(col("match").isNotNull(), struct("match", "path"))).alias(
        "grant"
    )
    license_files = file_matches.filter("governs").groupBy(
        col("directory").alias("ancestor")
    )
    directory_licenses = license_files.agg(
        best_license, F.min("path").alias("first_path")
    )
    depths = explode(sequence(lit(1), size(split("directory", "/")))).alias("depth")
    levels = (
        file_matches.select("directory").dropna().distinct().select("directory", depths)
    )
    ancestors = levels.withColumn(
        "ancestor", expr("substring_index(directory, '/', depth)")
    )
    ancestor_licenses = adaptive_join(
        ancestors, directory_licenses, "ancestor", "inner"
    )
    is_recognised = col("grant").isNotNull()
    return ancestor_licenses.groupBy("directory").agg(
        max_by("grant", when(is_recognised, col("depth"))).alias("grant"),
        max_by(when(~is_recognised, col("first_path")), "depth").alias(
            "unrecognised_path"
        ),
    )
