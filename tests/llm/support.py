"""Helpers that build small DataFrames and synthetic text for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.tables import BROADCAST_BYTES_SETTING

DOCUMENT_SCHEMA = "doc_id long, text string"
# Disable broadcast joins to simulate a large corpus.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "text_hash",
    "hash",
    "digest",
    "line_nos",
    "row",
    "count",
    "score",
    "fingerprint",
    "node",
    "wins",
    "host",
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def generate_text(
    seed: object, n_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    """Generate deterministic synthetic text from the given syllables."""
    rng = Random(str(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([*[""] * 8, ",", "."]) for word in words)
