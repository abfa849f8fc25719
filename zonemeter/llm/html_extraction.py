"""Main-text extraction from web pages, using wrapper induction over pages from the same host.

A host's pages are hash-partitioned into cohorts only to parallelize alignment. The cohorts' wrappers are merged,
and duplicates, template text and the main content slot are identified from host-wide counts. Those counts need
only hashes, so each page is parsed a second time for its text instead of being stored.
"""

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from zonemeter.llm.articles import (
    PassageClassification,
    extract_article_text,
    build_page,
)
from zonemeter.llm.dom import parse_html
from zonemeter.llm.floods import collapse_hot_keys
from zonemeter.llm.storage import materialize_for_joins, workspace
from zonemeter.llm.tasks import batch_by_weight, get_shuffle_partitions
from zonemeter.llm.templates import classify_passages
from zonemeter.llm.url_filters import parse_url
from zonemeter.llm.words import CHUNK_BYTES, chunk_slices
from zonemeter.llm.wrappers import Wrapper
from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lineage import materialize

# ``outer`` is the slot of the passage's container ``element``, and ``doubts`` and ``is_repeated`` describe that
# element. Each distinct text is counted once per page and slot.
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(("place", "slot", "outer", "element", "doubts"), pa.int32())
    | {"text": pa.int64(), "weight": pa.float64()}
    | dict.fromkeys(("is_repeated", "first_in_slot", "first_in_outer"), pa.bool_())
)

# Each row is a page or a cohort's ``wrapper``. ``marks`` hashes a page's article passages and its names (null length).
_ALIGNED_SCHEMA = pa.schema(
    dict.fromkeys(("site", "cohort", "page", "story_length"), pa.int64())
    | {
        "marks": pa.list_(pa.struct({"mark": pa.int64(), "length": pa.int64()})),
        "slots": pa.list_(pa.int32()),
        "passages": pa.list_(_PASSAGE_TYPE),
        "wrapper": pa.string(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "copies": pa.int64(),
    }
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for chunk in chunk_slices(batch["html"])
        for row in batch[chunk].to_pylist()
    )


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


def _aligned(wrapper: Wrapper, html: str) -> dict:
    page = build_page(*parse_html(html), wrapper.root)
    passages = []
    article_passages = []
    slot_by_node = {}
    seen = set()
    for position, passage in enumerate(page.passages):
        text_hash = _hash_text(passage.text)
        container = passage.container
        slot = wrapper.number(passage.slot)
        outer_slot = wrapper.number(container.slot)
        flags = (
            container.is_repeated,
            (slot, text_hash) not in seen,
            (outer_slot, text_hash) not in seen,
        )
        seen.update([(slot, text_hash), (outer_slot, text_hash)])
        passages.append(
            (
                position,
                slot,
                outer_slot,
                container.number,
                container.doubts,
                text_hash,
                passage.weight,
                *flags,
            )
        )
        if passage.is_in_story and not (passage.box and passage.box.is_in_story):
            article_passages.append((text_hash, len(passage.text)))
        node = passage
        while node and node not in slot_by_node:
            slot_by_node[node], node = wrapper.number(node.slot), node.parent
    return {
        "story_length": sum(length for _, length in article_passages),
        "marks": [
            *article_passages,
            *((_hash_text(name), None) for name in page.names),
        ],
        "slots": sorted({0, *slot_by_node.values()}),
        "passages": passages,
    }


def _align_cohorts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (site, cohort, num_cohorts), rows in groupby(
        _rows(batches), itemgetter("site", "cohort", "cohorts")
    ):
        wrapper = Wrapper()
        for page, duplicates in groupby(rows, itemgetter("page")):
            yield {"site": site, "cohort": cohort, "page": page} | _aligned(
                wrapper, next(duplicates)["html"]
            )
        if num_cohorts > 1:
            yield {
                "site": site,
                "cohort": cohort,
                "wrapper": json.dumps(wrapper.numbered_slots()),
            }


def _align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def estimate_bytes(row: dict) -> int:
        return 256 * (len(row.get("passages", ())) + 1) + len(row.get("wrapper", ""))

    for rows in batch_by_weight(_align_cohorts(batches), estimate_bytes, CHUNK_BYTES):
        yield pa.RecordBatch.from_pylist(rows, _ALIGNED_SCHEMA)


def _with_main_text(row: dict) -> dict:
    html = row.pop("html")
    if row["richest"] is None:
        return row | {"text": ""}
    classification = PassageClassification(
        set(row["template"]), set(row["records"]), row["richest"]
    )
    return row | {
        "text": extract_article_text(
            build_page(*parse_html(html)).passages, classification
        )
    }


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in batch_by_weight(
        map(_with_main_text, _rows(batches)),
        lambda page: len(page["text"]) + 256,
        CHUNK_BYTES,
    ):
        yield pa.RecordBatch.from_pylist(pages, _RESULT_SCHEMA)


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the article and its headline, one line per block in document order, with character references
    decoded and whitespace collapsed. It excludes the site template, everything outside the article's slot, and
    elements within that slot marked up as menus, adverts, comments or similar boilerplate. If slots tie on content
    score, the first in document order is chosen as the article.

    Null or empty HTML gives empty text, and malformed HTML is parsed on a best-effort basis. There is no limit on page
    size or depth. A page with no host, or the only page on its host, is classified from its own structure. Duplicate
    rows are all returned, though heavily duplicated rows are parsed only once, and duplicates are not mistaken for
    template text. Other columns are ignored, and empty input gives an empty result.
    """
    html = make_valid_utf8(coalesce("html", lit("")))
    df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        html.alias("html"),
    )
    collapsed = collapse_hot_keys(df, "page_id", cohort_pages)
    df = collapsed.rows.withColumn("host", parse_url(col("url"))[0])
    cohort_counts = (
        df.where(col("host") != "")
        .groupBy("host")
        .agg(ceil(count("*") / cohort_pages).alias("cohorts"))
    )
    large_hosts = broadcast_if_small(
        materialize(cohort_counts.where(col("cohorts") > 1))
    )
    site = when(col("host") != "", xxhash64("host")).otherwise(col("page"))
    df = df.withColumn("page", xxhash64("page_id", "url", "html")).withColumn(
        "site", site
    )
    cohorts = (
        lookup(df, large_hosts, ["host"], "left")
        .fillna({"cohorts": 1})
        .select(
            "site", pmod("page", "cohorts").alias("cohort"), "cohorts", "page", "html"
        )
        .repartition(get_shuffle_partitions(pages), "site", "cohort")
        .sortWithinPartitions("site", "cohort", "page")
    )
    with workspace(pages.sparkSession) as persist:
        aligned = persist(
            cohorts.mapInArrow(_align_partition, from_arrow_schema(_ALIGNED_SCHEMA))
        )
        wrappers = aligned.where(col("page").isNull()).select(
            "site", "cohort", "wrapper"
        )
        classifications = materialize_for_joins(
            classify_passages(aligned.where(col("page").isNotNull()), wrappers, persist)
        )
    texts = (
        lookup(df, classifications, ["site", "page"], "left")
        .select("page_id", "url", "html", "copies", "template", "records", "richest")
        .mapInArrow(_extract_partition, from_arrow_schema(_RESULT_SCHEMA))
    )
    return collapsed.unfold(texts).drop("copy")
