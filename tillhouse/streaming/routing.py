"""CDC source definitions: topic naming and the rules that route topics to target tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.sql import literal
from tillhouse.streaming.wire import (
    SHOP_TABLES,
    SOURCE_SCHEMA,
    TOPIC_PREFIX,
    TopicTable,
)


class Route(NamedTuple):
    """Maps ``source_topic`` to a ``target`` table, which is named after the routed topic."""

    source_topic: str
    target: TopicTable


@dataclass(frozen=True)
class Source:
    """A database that publishes each of its ``tables`` (``schema.table``) to the topic ``prefix.schema.table``.

    A topic that fully matches ``pattern`` is routed to ``replacement``, where ``$1`` refers to the first capture
    group. Other topics keep their names.
    """

    prefix: str
    tables: tuple[str, ...]
    pattern: str = ""
    replacement: str = ""

    @classmethod
    def from_config(cls, config: Mapping) -> Source:
        """Create a source from ``{"prefix": ..., "tables": [...], "pattern": ..., "replacement": ...}``."""
        return cls(**{**config, "tables": tuple(config["tables"])})

    def topic_of(self, table_name: str) -> str:
        """Return the topic of the first configured table with the given unqualified name."""
        for table in self.tables:
            if table.rpartition(".")[2] == table_name:
                return f"{self.prefix}.{table}"
        raise ValueError(f"source {self.prefix} does not list {table_name}")

    def routes(self, table_specs: Sequence[TopicTable] = SHOP_TABLES) -> list[Route]:
        """Build one route per source table, using the key and columns of the table spec with the same name."""
        specs_by_name = {spec.name: spec for spec in table_specs}
        routes = []
        for table in self.tables:
            topic = f"{self.prefix}.{table}"
            name = table.rpartition(".")[2]
            if name not in specs_by_name:
                raise ValueError(
                    f"the key of {topic} is unknown; describe {name} in the table list"
                )
            match = re.fullmatch(self.pattern, topic)
            target_topic = (
                match.expand(re.sub(r"\$(\d+)", r"\\g<\1>", self.replacement))
                if match
                else topic
            )
            routes.append(
                Route(
                    topic,
                    replace(specs_by_name[name], name=target_topic, topic=target_topic),
                )
            )
        return routes


SHOP_SOURCE = Source(
    TOPIC_PREFIX,
    tuple(f"{SOURCE_SCHEMA}.{table.name}" for table in SHOP_TABLES),
    pattern=rf"{TOPIC_PREFIX}\.([^.]+\.[^.]+)",
    replacement="$1",
)


def apply_routes(records_df: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Filter a batch or streaming DataFrame to the routes' source topics and set ``topic`` to the target topic."""
    when_clauses = " ".join(
        f"WHEN {literal(route.source_topic)} THEN {literal(route.target.topic)}"
        for route in routes
    )
    filtered_df = records_df.filter(
        col("topic").isin([route.source_topic for route in routes])
    )
    return filtered_df.withColumn("topic", expr(f"CASE topic {when_clauses} END"))
