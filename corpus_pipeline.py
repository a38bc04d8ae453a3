"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables.
Every stage except the last preserves its input columns. All stages accept null and empty texts, duplicate rows
and empty tables; see the underlying operators for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm import decontamination, line_dedup, quality, simhash
from tillhouse.llm.queries import quality_model, build_sequence_layout
from tillhouse.llm.tables import read_table
from tillhouse.storage.scratch import materialize, scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and update ``n_chars`` for the affected rows."""
    temp_col_name = "_" * (max(map(len, docs.columns)) + 1)
    dedup_result = col(temp_col_name)
    new_values = {"text": dedup_result["text"], "n_chars": length(dedup_result["text"])}
    updates = {
        name: when(
            dedup_result["n_dropped"] > 0, value.cast(docs.schema[name].dataType)
        ).otherwise(col(name))
        for name, value in new_values.items()
        if name in docs.columns
    }
    return (
        line_dedup.remove_repeated_lines(docs, temp_col_name)
        .withColumns(updates)
        .drop(temp_col_name)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece a training sequence and offset."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_space() as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
