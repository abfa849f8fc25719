"""Detect each site's template from text frequencies across its pages. Only hashes are shuffled, never text.

Text that repeats in the same slot across pages is template boilerplate. Duplicate pages are excluded from the counts.
"""

import json
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonemeter.llm.tasks import batch_by_weight
from zonemeter.llm.words import CHUNK_BYTES
from zonemeter.llm.wrappers import Wrapper
from zonemeter.plans.joins import broadcast_if_small, lookup

PersistFn = Callable[[DataFrame], DataFrame]

# A slot is constant if it appears on at least SLOT_SHARE of the pages and at least CONSTANT_SHARE of its texts repeat.
SLOT_SHARE, CONSTANT_SHARE = 0.25, 0.8

# Articles may quote each other, so within variable content a text is template only if it appears on at least
# LEAST_PAGES pages and on at least USUAL_SHARE of the pages that have the slot.
LEAST_PAGES, USUAL_SHARE = 4, 0.9

_FAN_IN = 256
_BROADCAST_BYTES = 4 << 20
_PAGE, _SLOT = ["site", "page"], ["site", "slot"]
_MERGED_SCHEMA = pa.schema(
    {
        "site": pa.int64(),
        "group": pa.int64(),
        "onward": pa.list_(pa.int32()),
        "wrapper": pa.string(),
    }
)


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (site, parent), children in groupby(rows, itemgetter("site", "parent")):
        wrapper = Wrapper()
        for child in children:
            yield {
                "site": site,
                "group": child["group"],
                "onward": wrapper.absorb(json.loads(child["wrapper"])),
            }
        yield {
            "site": site,
            "group": parent,
            "wrapper": json.dumps(wrapper.numbered_slots()),
        }


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batch_by_weight(
        _merge_groups(batches),
        lambda row: len(row.get("onward") or row["wrapper"]),
        CHUNK_BYTES,
    ):
        yield pa.RecordBatch.from_pylist(rows, _MERGED_SCHEMA)


def _persist_for_joins(df: DataFrame, persist: PersistFn) -> DataFrame:
    return broadcast_if_small(persist(df), _BROADCAST_BYTES)


def _remap_slot(slot: Column) -> Column:
    return coalesce(get("onward", slot), slot)


def _remap_passage_slots(passage: Column) -> Column:
    return passage.withField("slot", _remap_slot(passage["slot"])).withField(
        "outer", _remap_slot(passage["outer"])
    )


def _align_to_site_slots(
    pages: DataFrame, wrappers: DataFrame, persist: PersistFn
) -> DataFrame:
    """Merge each site's wrappers with a tree reduction and remap the slot ids of its pages to match."""
    pages, wrappers = (
        df.withColumnRenamed("cohort", "group") for df in (pages, wrappers)
    )
    parent = expr(f"`group` div {_FAN_IN}")
    passages = transform("passages", _remap_passage_slots)
    max_group_id = wrappers.agg(F.max("group")).first()[0]
    while max_group_id:
        partitioned = wrappers.withColumn("parent", parent).repartition(
            "site", "parent"
        )
        ordered = partitioned.sortWithinPartitions("site", "group")
        merged = persist(
            ordered.mapInArrow(_merge_partition, from_arrow_schema(_MERGED_SCHEMA))
        )
        slot_mapping = _persist_for_joins(
            merged.where(col("wrapper").isNull()).drop("wrapper"), persist
        )
        remapped_cols = {
            "slots": transform("slots", _remap_slot),
            "passages": passages,
            "group": parent,
        }
        pages = (
            lookup(pages, slot_mapping, ["site", "group"], "left")
            .withColumns(remapped_cols)
            .drop("onward")
        )
        wrappers = merged.where(col("wrapper").isNotNull()).drop("onward")
        max_group_id //= _FAN_IN
    return pages


def _find_duplicate_pages(pages: DataFrame, persist: PersistFn) -> DataFrame:
    """Find pages that share a name, or most of their article text, with lower-numbered pages on the same site."""
    fingerprints = pages.select(*_PAGE, "story_length", inline("marks"))
    page_ranges = fingerprints.groupBy("site", "mark").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    shared_fingerprints = _persist_for_joins(
        page_ranges.where(col("first") < col("last")).drop("last"), persist
    )
    matches = lookup(fingerprints, shared_fingerprints, ["site", "mark"]).where(
        col("page") > col("first")
    )
    is_duplicate = bool_or(col("length").isNull()) | (
        2 * F.sum("length") > F.max("story_length")
    )
    return matches.groupBy(*_PAGE).agg(is_duplicate.alias("is_copy")).where("is_copy")


def _find_template_texts(unique_pages: DataFrame, persist: PersistFn) -> DataFrame:
    """Find texts that repeat in a constant slot or appear on nearly all pages that have their slot."""
    slots = unique_pages.select(
        "site", explode("slots").alias("slot"), lit(None).cast("long").alias("text")
    )
    passages = unique_pages.select("site", inline("passages"))
    slot_texts, outer_texts = (
        passages.where(f"first_in_{slot}").select("site", slot, "text")
        for slot in ("slot", "outer")
    )
    counts = persist(
        slots.union(slot_texts).union(outer_texts).groupBy(*_SLOT, "text").count()
    )
    count = col("count")
    has_text = col("text").isNotNull()
    slots = counts.groupBy(*_SLOT).agg(
        F.sum(when(~has_text, count)).alias("pages"),
        F.sum(when(has_text, count)).alias("texts"),
        F.sum(when(has_text & (count > 1), count)).alias("repeated"),
    )
    slots = _persist_for_joins(slots.where(col("pages") > 1), persist)
    site_totals = slots.where(col("slot") == 0).select(
        "site", col("pages").alias("stories")
    )
    is_common_slot = col("pages") >= SLOT_SHARE * col("stories")
    classified = lookup(
        lookup(counts.where(has_text & (count > 1)), slots, _SLOT),
        site_totals,
        ["site"],
    ).select(
        *_SLOT,
        "text",
        (is_common_slot & (col("repeated") >= CONSTANT_SHARE * col("texts"))).alias(
            "is_constant"
        ),
        (count >= greatest(lit(LEAST_PAGES), USUAL_SHARE * col("pages"))).alias(
            "is_usual"
        ),
    )
    return classified.where(col("is_constant") | col("is_usual"))


def _score_containers(content: DataFrame) -> DataFrame:
    """Compute ``has_records`` for each container slot, and a ``richness`` score for those that may hold articles.

    The score is the mean weight of the slot's elements. Duplicate pages count only if no original page fills the slot.
    A slot with markup penalties (``doubts``) is scored only if it has the highest weight on its site, contains a
    multi-passage element, and varies across at least as many pages as it has penalties.
    """
    weight = col("weight")
    is_original = col("is_copy").isNull()
    penalties = col("doubts")
    elements = content.groupBy(
        *_PAGE, "is_copy", "outer", "element", "doubts", "is_repeated"
    ).agg(F.sum(weight).alias("weight"), F.count("*").alias("passages"))
    slot_stats = elements.groupBy("site", "outer").agg(
        coalesce(avg(when(is_original, weight)), avg(weight)).alias("weight"),
        bool_or("is_repeated").alias("has_records"),
        F.min(penalties).alias("doubts"),
        ((count_if(is_original) >= F.min(penalties)) & (F.max("passages") > 1)).alias(
            "is_attested"
        ),
    )
    has_max_weight = weight == F.max(weight).over(Window.partitionBy("site"))
    content_score = when(
        (penalties == 0) | (has_max_weight & col("is_attested")), weight
    )
    return slot_stats.select(
        "site", "outer", "has_records", content_score.alias("richness")
    )


def classify_passages(
    pages: DataFrame, wrappers: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return the ``PassageClassification`` fields for each ``site`` and ``page``.

    ``pages`` must be aligned with the ``wrappers`` of their cohorts. Pages without passages are omitted, and
    ``richest`` is null for pages without an article.
    """
    duplicates = _persist_for_joins(_find_duplicate_pages(pages, persist), persist)
    pages = lookup(
        _align_to_site_slots(pages, wrappers, persist), duplicates, _PAGE, "left"
    )
    template_texts = _persist_for_joins(
        _find_template_texts(pages.where(col("is_copy").isNull()), persist), persist
    )
    constant_texts = template_texts.where("is_constant").drop("is_usual")
    frequent_texts = (
        template_texts.where("is_usual")
        .drop("is_constant")
        .withColumnRenamed("slot", "outer")
    )
    passages = pages.select(*_PAGE, "is_copy", inline("passages"))
    passages = lookup(
        lookup(passages, constant_texts, [*_SLOT, "text"], "left"),
        frequent_texts,
        ["site", "outer", "text"],
        "left",
    )
    is_template = coalesce("is_constant", "is_usual", lit(False))
    position = col("place")
    containers = _persist_for_joins(
        _score_containers(passages.where(~is_template)), persist
    )
    ranking_key = when(
        ~is_template & col("richness").isNotNull(), struct("richness", -position)
    )
    return (
        lookup(passages, containers, ["site", "outer"], "left")
        .groupBy(*_PAGE)
        .agg(
            collect_list(when(is_template, position)).alias("template"),
            collect_list(when(col("has_records"), position)).alias("records"),
            max_by(position, ranking_key).alias("richest"),
        )
    )
