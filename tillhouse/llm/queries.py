"""Corpus queries over a folder of tables, each exposed as a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    to_json,
)

from tillhouse.llm import (
    attention,
    decontamination,
    language,
    line_dedup,
    packing,
    pii,
    quality,
    simhash,
    tokens,
)
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.neighbour_graph import build_graph
from tillhouse.llm.recall import search_with_target_recall
from tillhouse.llm.tables import read_table, select_text_columns

SURROGATE_SECRET_SETTING = "spark.tillhouse.llm.surrogateSecret"

# DuckDB SQL equivalent of ``deduplicated_lines``.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, using a graph search with a recall target."""
    embeddings = read_table(spark, folder, "embeddings")
    return search_with_target_recall(
        build_graph(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    ).neighbours


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return build_sequence_layout(read_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its character count."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents and return per-document line counts and a hash of the remaining text."""
    docs = line_dedup.remove_repeated_lines(
        select_text_columns(read_table(spark, folder, "documents"))
    )
    return docs.select(
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        sha2("lines.text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages. A third of the documents are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    proportions = to_json("proportions").alias("proportions")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", proportions
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The secret is read from ``spark.tillhouse.llm.surrogateSecret``. The default is public, so use it only for testing.
    """
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, "trial key")
    pseudonymised = pii.replace_personal_data(
        read_table(spark, folder, "documents"), secret
    )
    kinds = array_join(sort_array(array_distinct("entities.kind")), ",")
    return pseudonymised.select(
        "doc_id", "text", size("entities").alias("n_entities"), kinds.alias("kinds")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A quarter of the labels are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    scores = quality.score_quality(
        docs, quality_model(docs, read_table(spark, folder, "labels"))
    )
    predicted = (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the closest match and its position."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.contamination_report(docs, benchmark)


def quality_model(docs: DataFrame, labels: DataFrame) -> attention.Weights:
    """Train the ``document_quality`` model, excluding the held-out labels."""
    return quality.train_quality_model(docs, labels.filter(~_in_fold(2, of=4)))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs`` into the layout that ``packed_sequences`` returns."""
    pieces = tokens.tokenize_documents(docs, tokens.default_tokenizer_path())
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
