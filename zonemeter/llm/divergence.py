"""Measure vocabulary divergence between a corpus's sources, and find each source's distinctive terms in its language.

Each source assigns a smoothed probability to every term in its language's vocabulary, as a scaled integer so that
sums are exact. All terms absent from a source get the same probability, its floor. The L1 distance between two sources
is therefore the difference of their floors times the vocabulary size, plus a correction for each posting in either one.
Corrections are summed in cells of bounded size: one hash bucket of terms (``piece``) for a pair of source tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from zonemeter.llm.postings import IndexBudget, normalize_documents, term_frequencies
from zonemeter.llm.storage import with_join_hint, stored
from zonemeter.llm.tasks import get_shuffle_partitions
from zonemeter.plans.joins import lookup

_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "low_tile", "high_tile", "piece"]


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing for V terms with N occurrences: ``1 + floor(scale * (count + added) / (N + added * V))``."""

    added: int = 5
    scale: int = 1_000_000_000

    def __post_init__(self):
        if self.added < 1:
            raise ValueError(
                "a source without terms has shares only if something is added to each count"
            )

    def share(self, count: Column, total_col: str) -> Column:
        """Return the scaled probability, or null if ``terms`` is 0. Decimals keep the product exact for any count."""
        scaled = (count + self.added).cast("decimal(19,0)") * lit(self.scale).cast(
            "decimal(18,0)"
        )
        return 1 + call_function(
            "div", scaled, nullif(col(total_col) + self.added * col("terms"), lit(0))
        )


def _compute_source_totals(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each source's ``total`` term count, with its language's ``lang_total``, ``terms`` and ``sources``."""
    zero_counts = normalize_documents(docs).select(
        *_GROUP_KEYS, lit(0).cast("long").alias("count")
    )
    by_source = zero_counts.union(term_counts.select(zero_counts.columns)).groupBy(
        _GROUP_KEYS
    )
    source_totals = stored(by_source.agg(F.sum("count").alias("total")))
    lang_totals = (
        source_totals.groupBy("lang")
        .agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources"))
        .join(
            term_counts.groupBy("lang").agg(count_distinct("term").alias("terms")),
            "lang",
            "left",
        )
    )
    return lookup(source_totals, lang_totals.fillna({"terms": 0}), ["lang"])


def _compute_partial_distances(
    cell: tuple, sources: pa.Table, postings: pa.Table
) -> pa.Table:
    """Compute one term bucket's contribution to the distances between two tiles. Bucket 0 adds the floor differences."""
    lang, low_tile, high_tile, bucket = cell
    names = sources["source"].combine_chunks()
    floors = sources["floor"].to_numpy()
    tiles = sources["tile"].to_numpy()
    terms = postings["term"].combine_chunks().dictionary_encode()
    probs = np.tile(floors, (len(terms.dictionary), 1))
    probs[
        terms.indices.to_numpy(), pc.index_in(postings["source"], names).to_numpy()
    ] = postings["share"].to_numpy()
    is_above_floor = probs > floors
    floor_diffs = np.abs(floors[:, None] - floors)
    corrections = np.zeros_like(floor_diffs)
    source_indices = np.arange(len(names))
    for i in source_indices:
        term_indices = np.flatnonzero(is_above_floor[:, i])
        # To avoid double counting, a term in both sources is corrected only for the one with the lower index.
        mask = ~is_above_floor[term_indices] | (source_indices > i)
        corrections[i] = (
            np.abs(probs[term_indices] - probs[term_indices, i, None]) - floor_diffs[i]
        ).sum(0, where=mask)
    distances = (
        corrections
        + corrections.T
        + (bucket.as_py() == 0) * sources["terms"][0].as_py() * floor_diffs
    )
    group_ids = source_indices if low_tile == high_tile else tiles
    left, right = np.nonzero(group_ids[:, None] != group_ids)
    pairs = {
        "source": names.take(left),
        "item": names.take(right),
        "value": distances[left, right],
    }
    return pa.table({"lang": pa.repeat(lang, len(left))} | pairs)


def _group_by_cell(df: DataFrame, *columns: str) -> GroupedData:
    """Replicate each row once per tile of its language, then group by cell. Requires ``tile`` and ``piece`` columns."""
    exploded_df = df.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    cells_df = exploded_df.withColumns(
        {"low_tile": least("tile", "other"), "high_tile": greatest("tile", "other")}
    )
    return (
        cells_df.select(*_CELL_KEYS, *columns)
        .repartition(get_shuffle_partitions(df), *_CELL_KEYS)
        .groupBy(_CELL_KEYS)
    )


def _compute_distances(sources: DataFrame, term_probs: DataFrame) -> DataFrame:
    replicated_sources = sources.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    postings = term_probs.withColumn("piece", pmod(xxhash64("term"), "pieces"))
    sources_by_cell = _group_by_cell(
        replicated_sources, "source", "tile", "floor", "terms"
    )
    partial_distances = sources_by_cell.cogroup(
        _group_by_cell(postings, "source", "term", "share")
    ).applyInArrow(
        _compute_partial_distances,
        "lang string, source string, item string, value long",
    )
    return partial_distances.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    top_terms: int = 50,
    smoothing: Smoothing = Smoothing(),
    budget: IndexBudget = IndexBudget(),
    tile_sources: int = 128,
    tile_postings: int = 1 << 17,
) -> DataFrame:
    """Rank the pairwise distances and distinctive terms of each source in ``docs`` (``lang``, ``source``, ``text``).

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. A language's vocabulary
    is the terms that occur in at least ``min_documents`` of its documents. Where ``part`` is ``pair``, the items are
    all other sources in the language, and the value is the L1 distance between the smoothed term distributions.
    Where it is ``term``, the items are the ``top_terms`` terms of the source whose probability most exceeds the
    language-wide one. Ranks start at 1 for the highest value, with ties broken by item in UTF-8 order. A cell covers
    two tiles, each with about ``tile_sources`` sources and at most about ``tile_postings`` postings; neither setting
    affects the result.

    Nulls in all three input columns are treated as empty strings. A source with no terms is still compared, and all
    distances are 0 in a language with an empty vocabulary. Texts are never truncated, duplicate rows count as separate
    documents, and other columns are ignored. Empty input produces an empty result.
    """
    term_counts = term_frequencies(docs, min_documents, budget)
    num_sources = col("sources")
    num_tiles = ceil(num_sources / tile_sources)
    layout_columns = {
        "floor": coalesce(smoothing.share(lit(0), "total"), lit(0)),
        "tiles": num_tiles,
        "tile": pmod(xxhash64("source"), num_tiles),
        "pieces": floor(
            col("terms") * least(num_sources, lit(tile_sources)) / tile_postings
        )
        + 1,
    }
    sources = stored(
        _compute_source_totals(docs, term_counts).withColumns(layout_columns)
    )
    term_probs = lookup(term_counts, with_join_hint(sources), _GROUP_KEYS).withColumn(
        "share", smoothing.share(col("count"), "total")
    )
    excess = col("share") - smoothing.share(col("lang_count"), "lang_total")
    distinctive_terms = term_probs.select(
        *_GROUP_KEYS, col("term").alias("item"), excess.alias("value")
    ).filter(col("value") > 0)
    top_terms_df = _rank_values(distinctive_terms, "term").filter(
        col("rank") <= top_terms
    )
    return _rank_values(_compute_distances(sources, term_probs), "pair").union(
        top_terms_df
    )
