"""Compute term frequencies by single-pass in-memory indexing (Heinz and Zobel, 2003).

Each task buffers postings until its in-memory block is full, then spills the block to shared storage as a run that is
sorted by term and split into pages by hash shard. A shard's runs are combined with a heap-based k-way merge. If there
are too many for one merge, they are merged in groups, and each such pass splits the shards further. A task therefore
holds one block, or about one page from each of a bounded number of runs, and a frequent term costs one posting per run
and source.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter, methodcaller

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from zonemeter.llm.storage import stored, workspace
from zonemeter.llm.tasks import count_parts, get_shuffle_partitions, with_memory_release
from zonemeter.llm.words import (
    NOT_LETTERS,
    compile_separator_pattern,
    chunk_slices,
    split_words,
    split_at_boundaries,
)

Batches = Iterator[pa.RecordBatch]

_PAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "run": pa.int64(), "first": pa.binary(), "page": pa.binary()}
)
_FREQUENCY_SCHEMA = pa.schema(
    dict.fromkeys(("lang", "source", "term"), pa.string())
    | dict.fromkeys(("count", "documents", "lang_count"), pa.int64())
)


@dataclass(frozen=True)
class IndexBudget:
    """Memory and partitioning settings for indexing. They never affect the result.

    A block holds ``block_bytes`` of postings and a page holds ``page_postings`` postings. A merge reads about
    ``fan_in`` runs, and each spill or merge partitions its terms across ``fan_out`` shards.
    """

    block_bytes: int = 24 << 20
    page_postings: int = 4096
    fan_in: int = 256
    fan_out: int = 32

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("a merge must read at least two runs")


def _sum_postings(
    tables: Iterable[pa.Table], keys: tuple[str, ...] = ("term", "lang", "source")
) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns({"count_sum": "count", "documents_sum": "documents"})


def _count_postings(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Table:
    """Count occurrences (``count``) and document frequency (``documents``) per ``term``, ``lang`` and ``source``."""
    words = split_words(texts, NOT_LETTERS)
    first_row_by_group = {}
    groups = zip(langs.to_pylist(), sources.to_pylist(), strict=True)
    first_rows = np.array(
        [first_row_by_group.setdefault(group, row) for row, group in enumerate(groups)],
        np.int64,
    )
    doc_term_keys, counts = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    encoded_keys = {
        "code": doc_term_keys & 0xFFFFFFFF,
        "row": first_rows[doc_term_keys >> 32],
    }
    sums = _sum_postings(
        [pa.table(encoded_keys | {"count": counts, "documents": np.ones_like(counts)})],
        ("code", "row"),
    )
    code, row = sums["code"], sums["row"]
    decoded_keys = {
        "term": words.distinct.take(code),
        "lang": langs.take(row),
        "source": sources.take(row),
    }
    return pa.table(
        decoded_keys | {"count": sums["count"], "documents": sums["documents"]}
    )


def _build_postings(docs: pa.RecordBatch) -> pa.Table:
    """Build a chunk's postings. A single-document chunk can be arbitrarily large, so it is processed in segments."""
    if len(docs) > 1:
        return _count_postings(docs["text"], docs["lang"], docs["source"])
    postings = []
    for segment in split_at_boundaries(
        docs["text"][0].as_buffer().to_pybytes(), compile_separator_pattern(NOT_LETTERS)
    ):
        postings = [
            _sum_postings(
                [
                    *postings,
                    _count_postings(pa.array([segment]), docs["lang"], docs["source"]),
                ]
            )
        ]
    return (
        postings[0]
        .drop_columns("documents")
        .append_column("documents", [np.ones(len(postings[0]), np.int64)])
    )


def _build_posting_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of aggregated postings, flushing whenever aggregation no longer frees half the block."""
    buffered = []
    for docs in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        buffered.append(_build_postings(docs))
        if sum(table.nbytes for table in buffered) >= block_bytes:
            buffered = [_sum_postings(buffered)]
            if 2 * buffered[0].nbytes >= block_bytes:
                yield buffered.pop()
    if buffered:
        yield _sum_postings(buffered)


def _serialize_page(page: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, page.schema, options=options) as stream:
        stream.write_table(page)
    return sink.getvalue().to_pybytes()


def _deserialize_page(page: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        page, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _spill_postings(
    postings: pa.Table, shard: int, run: int, level: int, budget: IndexBudget
) -> pa.RecordBatch:
    """Hash-partition the postings into subshards of ``shard`` and serialize them as term-sorted pages of ``run``."""
    postings = postings.combine_chunks()
    terms = postings["term"].combine_chunks().dictionary_encode()
    hashes = map(
        partial(xxhash.xxh3_64_intdigest, seed=level),
        terms.dictionary.to_numpy(zero_copy_only=False),
    )
    subshards = (np.fromiter(hashes, np.uint64) % np.uint64(budget.fan_out)).astype(
        np.int64
    )
    sort_keys = (
        subshards << 32 | pc.rank(terms.dictionary).to_numpy().astype(np.int64)
    )[terms.indices.to_numpy()]
    order, pages = np.argsort(sort_keys), []
    for subshard, rows in enumerate(
        np.split(
            order, np.searchsorted(sort_keys[order], np.arange(1, budget.fan_out) << 32)
        )
    ):
        for start in range(0, len(rows), budget.page_postings):
            page = postings.take(rows[start : start + budget.page_postings])
            partition_keys = {"shard": shard * budget.fan_out + subshard, "run": run}
            pages.append(
                partition_keys
                | {"first": page["term"][0].as_py(), "page": _serialize_page(page)}
            )
    return pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _pop_postings_before(
    heap: list[tuple[bytes, int, pa.Table]], bound: bytes
) -> Iterator[pa.Table]:
    """Pop all postings whose term sorts before ``bound`` from a heap of pages keyed by their next term."""
    while heap and heap[0][0] < bound:
        _, page_index, page = heappop(heap)
        split_index = bisect_left(page["term"], bound, key=methodcaller("as_py"))
        if split_index < len(page):
            heappush(
                heap,
                (page["term"][split_index].as_py(), page_index, page[split_index:]),
            )
        yield page[:split_index]


def _merge_pages(pages: Iterable[dict], chunk_bytes: int) -> Iterator[pa.Table]:
    """Merge pages sorted by their first term into chunks of aggregated postings, covering ascending term ranges.

    No later page contains a term before the next page's first term, so such terms are complete and can be popped.
    """
    heap, loaded_bytes = [], 0
    for page_index, row in enumerate(pages):
        if loaded_bytes >= chunk_bytes and (
            complete := list(_pop_postings_before(heap, row["first"]))
        ):
            yield _sum_postings(complete)
            loaded_bytes = 0
        page = _deserialize_page(row["page"])
        heappush(heap, (row["first"], page_index, page))
        loaded_bytes += page.nbytes
    yield _sum_postings(page for _, _, page in heap)


def _merge_page_groups(
    batches: Batches, budget: IndexBudget
) -> Iterator[tuple[pa.Table, int, int]]:
    rows = (
        row
        for batch in batches
        for chunk in chunk_slices(batch["page"])
        for row in batch[chunk].to_pylist()
    )
    for (shard, run), pages in groupby(rows, itemgetter("shard", "run")):
        for postings in _merge_pages(pages, budget.block_bytes // 2):
            yield postings, shard, run


def _index_partition(budget: IndexBudget, batches: Batches) -> Batches:
    for block_index, block in enumerate(
        _build_posting_blocks(batches, budget.block_bytes)
    ):
        yield _spill_postings(
            block, 0, TaskContext.get().partitionId() << 32 | block_index, 0, budget
        )


def _merge_into_runs(budget: IndexBudget, level: int, batches: Batches) -> Batches:
    return (
        _spill_postings(*merged, level, budget)
        for merged in _merge_page_groups(batches, budget)
    )


def _merge_into_frequencies(
    budget: IndexBudget, min_documents: int, batches: Batches
) -> Batches:
    for postings, _, _ in _merge_page_groups(batches, budget):
        frequent_terms = _sum_postings([postings], ("term", "lang")).filter(
            pc.field("documents") >= min_documents
        )
        frequent_terms = frequent_terms.drop_columns("documents").rename_columns(
            {"count": "lang_count"}
        )
        frequencies = postings.join(
            frequent_terms, ["term", "lang"], join_type="inner", use_threads=False
        )
        yield from frequencies.select(_FREQUENCY_SCHEMA.names).cast(
            _FREQUENCY_SCHEMA
        ).to_batches()


def _repartition_for_merge(pages: DataFrame, num_runs: int) -> DataFrame:
    """Repartition and sort the pages for a merge pass that leaves ``num_runs`` runs in each shard."""
    regrouped_df = pages.withColumn("run", pmod(xxhash64("run"), lit(num_runs)))
    merge_keys = ("shard", "run")
    return regrouped_df.repartition(
        get_shuffle_partitions(pages), *merge_keys
    ).sortWithinPartitions(*merge_keys, "first")


def normalize_documents(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    columns = "lang", "source", "text"
    return docs.select(
        *(make_valid_utf8(coalesce(name, lit(""))).alias(name) for name in columns)
    )


def term_frequencies(
    docs: DataFrame, min_documents: int = 1, budget: IndexBudget = IndexBudget()
) -> DataFrame:
    """Compute and store a table with one row for each combination of ``lang``, ``source`` and ``term`` in ``docs``.

    Each row has the term's occurrence ``count``, its document frequency (``documents``), and its ``lang_count`` across
    all sources. A term is kept for a language if it appears in at least ``min_documents`` of that language's
    documents. Terms are runs of ASCII letters and non-ASCII characters, with A to Z lower-cased.

    Nulls are treated as empty strings in all three input columns. Texts are never truncated, duplicate rows count as
    separate documents, and other columns are ignored. Empty input produces an empty result.
    """
    page_schema = from_arrow_schema(_PAGE_SCHEMA)
    level = 0
    with workspace(docs.sparkSession) as checkpoint:
        pages = checkpoint(
            normalize_documents(docs).mapInArrow(
                with_memory_release(partial(_index_partition, budget)), page_schema
            )
        )
        num_runs = pages.select("run").distinct().count()
        while (num_runs := count_parts(num_runs, budget.fan_in)) > 1:
            level += 1
            pages = checkpoint(
                _repartition_for_merge(pages, num_runs).mapInArrow(
                    with_memory_release(partial(_merge_into_runs, budget, level)),
                    page_schema,
                )
            )
        final_merge = with_memory_release(
            partial(_merge_into_frequencies, budget, min_documents)
        )
        return stored(
            _repartition_for_merge(pages, 1).mapInArrow(
                final_merge, from_arrow_schema(_FREQUENCY_SCHEMA)
            )
        )
