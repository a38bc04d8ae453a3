"""Score document quality with an attention model over passage features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    length,
    lit,
)

from tillhouse.llm import attention
from tillhouse.llm.batches import (
    Batches,
    limit_arrow_batch_bytes,
    chunk_slices,
    flatten_list_array,
    to_list_array,
    map_texts,
)
from tillhouse.llm.passages import (
    NUM_FEATURES,
    PASSAGE_CHARS,
    build_char_class_table,
    extract_passage_features,
)
from tillhouse.llm.tables import document_join_condition, text_hash, select_text_columns
from tillhouse.operators.joins import adaptive_join

QUALITY_THRESHOLD = 0.7

# Size limits for the training sample. At the limit, the passage features take about 50 MB.
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_PASSAGES = 100_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> attention.Weights:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) on a bounded sample of whole documents.

    Labelled documents are sampled in ascending text hash order, up to both limits. Duplicate texts are included
    once, with their mean label. Labels other than 0 and 1 are ignored. If there are no labelled documents, the
    model scores every text 0.5.
    """

    def featurize(batches: Batches) -> Batches:
        char_class_table = build_char_class_table()
        for batch in batches:
            features, passage_counts = extract_passage_features(
                batch["text"], char_class_table
            )
            yield batch.drop_columns("text").append_column(
                "features",
                to_list_array(features.ravel(), passage_counts * NUM_FEATURES),
            )

    texts = select_text_columns(docs)
    sample = broadcast(
        _sample_training_documents(texts, labels, max_documents, max_passages)
    )
    examples = (
        texts.join(sample, document_join_condition(texts, sample))
        .select("text_hash", "label", "text")
        .distinct()
    )
    training_data = map_texts(
        examples, featurize, "text_hash long, label float, features array<float>"
    ).toArrow()
    training_data = training_data.sort_by("text_hash")
    features, sizes = flatten_list_array(training_data["features"])
    return attention.fit(
        features.reshape(-1, NUM_FEATURES),
        sizes // NUM_FEATURES,
        np.asarray(training_data["label"]),
    )


def score_quality(docs: DataFrame, model: attention.Weights) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` from 0 to 1, and per-passage ``attention`` weights.

    The score depends only on the text. A null text is scored like an empty one, as a single empty passage.
    """
    predictions = select_text_columns(docs).select(
        "doc_id", _predict_quality(docs.sparkSession, model).alias("assessment")
    )
    return predictions.select("doc_id", "assessment.*")


def drop_low_quality(
    docs: DataFrame, model: attention.Weights, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``. Preserves all columns and requires no shuffle."""
    return docs.filter(_predict_quality(docs.sparkSession, model)["score"] >= threshold)


def _predict_quality(spark: SparkSession, model: attention.Weights) -> Column:
    @arrow_udf("score double, attention array<float>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_class_table = build_char_class_table()
        for texts in batches:
            for chunk in chunk_slices(texts):
                features, passage_counts = extract_passage_features(
                    texts[chunk], char_class_table
                )
                result = attention.forward(model, features, passage_counts)
                fields = pa.array(result.probability, pa.float64()), to_list_array(
                    result.attention, passage_counts
                )
                yield pa.StructArray.from_arrays(fields, ["score", "attention"])

    limit_arrow_batch_bytes(spark)
    return predict(col("text").cast("string"))


def _sample_training_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Select the training sample (``doc_id``, ``text_hash``, ``label``) without shuffling the text column."""
    passage_count = floor(coalesce(length("text"), lit(0)) / PASSAGE_CHARS) + 1
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("float")
    ).filter("quality IN (0, 1)")
    labelled = adaptive_join(
        texts.select("doc_id", text_hash(), passage_count.alias("passages")),
        valid_labels,
        "doc_id",
        "inner",
    )
    deduplicated = labelled.groupBy("text_hash", "passages").agg(
        F.min("doc_id").alias("doc_id"), avg("quality").cast("float").alias("label")
    )
    candidates = (
        deduplicated.filter(col("passages") <= max_passages)
        .orderBy("text_hash")
        .limit(max_documents)
        .toArrow()
    )
    candidates = candidates.sort_by("text_hash")
    sample = candidates.filter(
        pa.array(np.cumsum(np.asarray(candidates["passages"])) <= max_passages)
    )
    return texts.sparkSession.createDataFrame(sample.drop_columns("passages"))
