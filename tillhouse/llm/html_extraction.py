"""Extract the main text of web pages using wrapper induction over all pages of each host."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from tillhouse.llm.batches import Batches, limit_arrow_batch_bytes, to_utf8_bytes
from tillhouse.llm.dom import Node, parse
from tillhouse.llm.tables import materialize_join_side
from tillhouse.llm.wrapper import (
    TemplateSlot,
    finished,
    from_json,
    main_blocks,
    merged,
    to_json,
    wrapper_of,
)

_WRAPPER_SCHEMA = "host string, wrapper string"
_MAX_HOSTS_IN_MEMORY = 256
_NUM_SALT_BUCKETS = 64


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce one JSON-encoded ``wrapper`` per ``host`` from the pages' ``url`` and ``html``.

    No HTML is shuffled. Each task aligns the pages in its own partition, and each host's partial wrappers are then
    merged in two stages. The first stage is salted to handle skewed hosts.
    """

    def build_partial_wrappers(batches: Batches) -> Batches:
        pairs_by_batch = (
            zip(_get_hosts(batch), map(wrapper_of, _parse_pages(batch)))
            for batch in batches
        )
        return _merge_wrappers_by_host(
            pair for pairs in pairs_by_batch for pair in pairs
        )

    def merge_partial_wrappers(batches: Batches) -> Batches:
        pairs_by_batch = (
            zip(_get_hosts(batch), map(from_json, batch["wrapper"].to_pylist()))
            for batch in batches
        )
        return _merge_wrappers_by_host(
            pair for pairs in pairs_by_batch for pair in pairs
        )

    def finalise_wrappers(batches: Batches) -> Batches:
        for batch in merge_partial_wrappers(batches):
            merged_wrappers = map(from_json, batch["wrapper"].to_pylist())
            yield _wrappers_to_batch(
                dict(zip(_get_hosts(batch), map(finished, merged_wrappers)))
            )

    wrappers = (
        _with_host(pages)
        .select("host", "html")
        .dropna()
        .mapInArrow(build_partial_wrappers, _WRAPPER_SCHEMA)
    )
    salt = pmod(xxhash64("wrapper"), lit(_NUM_SALT_BUCKETS))
    for partition_keys, merge_fn in (
        (["host", salt], merge_partial_wrappers),
        (["host"], finalise_wrappers),
    ):
        partitioned = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = partitioned.mapInArrow(merge_fn, _WRAPPER_SCHEMA)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the main content blocks joined by blank lines) for every row.

    Each page is aligned with its host's wrapper, which is induced from ``pages`` by default. Text that is constant
    in the wrapper is treated as part of the template. Variable slots in the main region are treated as content,
    except for link lists and elements marked up as navigation, adverts, forms or comments.

    Null HTML produces empty text. If a page has no host, or its host has too few distinct pages to infer a
    template, extraction falls back to the page's own structure, so duplicates of one page keep their content.
    """

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            json_wrappers = batch["wrapper"].to_pylist()
            parsed_wrappers = {
                json_str: from_json(json_str)
                for json_str in set(json_wrappers)
                if json_str
            }
            page_wrapper_pairs = (
                (page, parsed_wrappers.get(json_str) or wrapper_of(page))
                for json_str, page in zip(json_wrappers, _parse_pages(batch))
            )
            texts = [
                "\n\n".join(main_blocks(page, wrapper))
                for page, wrapper in page_wrapper_pairs
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    host_wrappers = (induce_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    pages_with_wrappers = _with_host(pages).join(
        materialize_join_side(host_wrappers, octet_length(concat("host", "wrapper"))),
        "host",
        "left",
    )
    return pages_with_wrappers.drop("host").mapInArrow(
        extract, "page_id long, url string, text string"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    limit_arrow_batch_bytes(pages.sparkSession)
    url = col("url").cast("string")
    html = col("html").cast("string")
    host = nullif(
        lower(regexp_extract(url, r"^(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), lit("")
    )
    return pages.select(col("page_id").cast("long"), url, html, host.alias("host"))


def _get_hosts(batch: pa.RecordBatch) -> list[str]:
    return batch["host"].to_pylist()


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Node]:
    return (
        parse(html.decode(errors="replace")) for html in to_utf8_bytes(batch["html"])
    )


def _merge_wrappers_by_host(
    partial_wrappers: Iterable[tuple[str, TemplateSlot]],
) -> Batches:
    """Merge wrappers by host in a bounded buffer. If the input is sorted by host, each host is emitted once."""
    buffer: dict[str, TemplateSlot] = {}
    for host, wrapper in partial_wrappers:
        if host not in buffer and len(buffer) == _MAX_HOSTS_IN_MEMORY:
            yield _wrappers_to_batch(buffer)
            buffer = {}
        buffer[host] = merged(buffer.get(host), wrapper)
    if buffer:
        yield _wrappers_to_batch(buffer)


def _wrappers_to_batch(wrappers: dict[str, TemplateSlot]) -> pa.RecordBatch:
    return pa.record_batch(
        {"host": list(wrappers), "wrapper": list(map(to_json, wrappers.values()))}
    )
