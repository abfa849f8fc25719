"""Train a corpus-wide n-gram language model, stored as a sharded Elias-Fano trie, and score documents with it.

The model uses interpolated absolute discounting with add-one smoothed unigrams as the base distribution. Nothing is
pruned, so it grows with the corpus and is never loaded on a single machine. Each block of documents routes its distinct
n-grams to their shards: with counts for training, or without counts to look up their probabilities. Only hot (skewed)
contexts are broadcast, and each trie level has fewer than ``_MOST_CROWDED`` of them regardless of corpus size.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from zonemeter.llm.arrays import hash_rows, concat_ranges
from zonemeter.llm.ngram_trie import (
    ABSENT,
    ShardLayout,
    TrieShard,
    build_levels,
    dequantise,
    distinct_ngrams,
    quantise,
    write_shard,
)
from zonemeter.llm.post import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Parcel,
    MessageRouter,
    group_messages_by,
)
from zonemeter.llm.storage import stored, workspace
from zonemeter.llm.tasks import (
    repartition_by_group,
    count_parts,
    batch_by_weight,
    share,
    get_shuffle_partitions,
)
from zonemeter.llm.token_blocks import (
    WORD_ID_DTYPE,
    Block,
    count_words,
    split_into_blocks,
    with_word_ids,
)
from zonemeter.plans.joins import broadcast_if_small
from zonemeter.plans.lineage import scratch_folder
from zonemeter.sources.tables import literal_table

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1_000_000

# A context is hot if its count exceeds both 1 / _CROWD_SHARE of a shard and 1 / _MOST_CROWDED of the corpus.
_CROWD_SHARE, _MOST_CROWDED = 4, 1 << 20
_NGRAMS_PER_LOOKUP = 1 << 16
_NGRAMS_PER_REPLY = 1 << 20
_SUMMARY_SCHEMA = "order int, discount double, shards long, word_shards long, documents long, tokens long, distinct_tokens long"


@dataclass(frozen=True)
class ModelSummary:
    """Model parameters and training corpus statistics. Token counts include one end-of-document token per document."""

    order: int
    discount: float
    shards: int
    word_shards: int
    documents: int
    tokens: int
    distinct_tokens: int


def _collect_sums(df: DataFrame, *cols: Column | str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, cols)).first()]


def _read_blocks(
    batches: Iterator[pa.RecordBatch], summary: ModelSummary
) -> Iterator[Block]:
    return (
        block for batch in batches for block in Block.read(batch, summary.documents)
    )


def _find_hot_contexts(blocks: DataFrame, summary: ModelSummary) -> DataFrame:
    """Return the ``key``, ``parent`` key and ``count`` of contexts that are too frequent for a single shard."""
    threshold = summary.tokens // min(summary.shards * _CROWD_SHARE, _MOST_CROWDED)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _read_blocks(batches, summary):
            windows = block.windows(summary.order - 1)
            is_frequent = block.counts > threshold
            mask = block.is_learnt
            for length in range(1, summary.order):
                mask &= is_frequent[windows[length - 1]]
                contexts, inverse = distinct_ngrams(
                    block.word_ids[windows[:length, mask]]
                )
                keys = hash_rows(contexts).view(np.int64)
                parents = (
                    hash_rows(contexts[:-1]).view(np.int64)
                    if length > 1
                    else pa.nulls(len(keys), pa.int64())
                )
                yield pa.record_batch(
                    {"key": keys, "parent": parents, "count": np.bincount(inverse)}
                )

    counts = blocks.mapInArrow(count_contexts, "key long, parent long, count long")
    return (
        counts.groupBy("key", "parent")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > threshold)
    )


def _collect_sorted_by_key(contexts: DataFrame) -> dict[str, np.ndarray]:
    table = contexts.toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    sort_order = np.argsort(keys)
    return {name: table[name].to_numpy()[sort_order] for name in table.column_names} | {
        "key": keys[sort_order]
    }


def _build_shards(
    blocks: DataFrame,
    hot_contexts: DataFrame,
    summary: ModelSummary,
    folder: str,
    fan_out: int,
) -> DataFrame:
    """Write the trie shards. Each task attempt writes its own files; the result lists those of successful attempts."""
    contexts = _collect_sorted_by_key(hot_contexts.select("key", "count"))
    layout = share(
        blocks.sparkSession,
        ShardLayout(summary.shards, contexts["key"], contexts["count"]),
    )
    router = MessageRouter(summary.shards, summary.order + 1, WORD_ID_DTYPE, fan_out)

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for block in _read_blocks(batches, summary) if block.learn.any()
        ):
            ngrams, inverse = block.ngrams(
                block.windows(summary.order).compress(block.is_learnt, axis=1)
            )
            ngram_counts = np.vstack(
                [ngrams, np.bincount(inverse).astype(WORD_ID_DTYPE)]
            )
            yield router.messages(
                Parcel.of(block.number, layout().route(ngrams)[0], ngram_counts)
            )

    def build_shard(shard: int, messages: Iterator[dict]) -> pa.RecordBatch:
        ngram_counts = router.opened(messages).records
        ngrams, inverse = distinct_ngrams(ngram_counts[:-1])
        arrays, successors = build_levels(
            ngrams, np.bincount(inverse, ngram_counts[-1]), layout(), summary.discount
        )
        path = f"{folder}/trie/{shard}-{uuid.uuid4().hex}.arrow"
        write_shard(path, arrays)
        nonzero = np.flatnonzero(successors)
        keys = layout().keys[nonzero].view(np.int64)
        return pa.record_batch(
            {
                "shard": [shard],
                "path": [path],
                "key": [keys],
                "successors": [successors[nonzero]],
            }
        )

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_shard(shard, messages)
            for shard, messages in group_messages_by(batches, "to")
        )

    partitioned = repartition_by_group(
        router.delivered(blocks.mapInArrow(send_counts, MESSAGE_SCHEMA)),
        "to",
        summary.shards,
    )
    return partitioned.mapInArrow(
        build_partition,
        "shard long, path string, key array<long>, successors array<long>",
    )


def _smooth_hot_contexts(
    hot_contexts: DataFrame, shards: DataFrame, discount: float
) -> DataFrame:
    """Compute ``probability`` and ``backoff`` for hot contexts, which requires aggregating across shards."""
    partial_counts = shards.select(inline(arrays_zip("key", "successors")))
    children = partial_counts.union(hot_contexts.select("parent", lit(1)))
    successors = children.groupBy("key").agg(F.sum("successors").alias("kinds"))
    parents = hot_contexts.select(
        col("key").alias("parent"), col("count").alias("parent_count")
    )
    return (
        hot_contexts.join(successors, "key")
        .join(parents, "parent", "left")
        .select(
            "key",
            "count",
            coalesce((col("count") - discount) / col("parent_count"), lit(1.0)).alias(
                "probability"
            ),
            (discount * col("kinds") / col("count")).alias("backoff"),
        )
    )


def _score_documents(
    block: Block, codes: np.ndarray, inverse: np.ndarray, summary: ModelSummary
) -> pa.Table:
    """Compute interpolated scores. ``codes[..., inverse[i]]`` is the trie lookup for the n-gram at token ``i``."""
    starts = block.bounds[:-1]
    lengths = np.diff(block.bounds)
    counts = block.counts[np.roll(block.codes, -1)]
    probabilities = (counts + 1) / (summary.tokens + summary.distinct_tokens + 1)
    base_scores = np.add.reduceat(np.log10(probabilities), starts)
    for level, level_codes in enumerate(codes):
        backoffs, discounted = level_codes.take(np.roll(inverse, level), axis=1)
        missing_context = concat_ranges(starts, np.minimum(lengths, level))
        backoffs[missing_context] = discounted[missing_context] = ABSENT
        probabilities = (
            dequantise(discounted, 0.0) + dequantise(backoffs, 1.0) * probabilities
        )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "learnt": block.learn,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": base_scores,
            "score": np.add.reduceat(np.log10(probabilities), starts),
        }
    )


class LanguageModel:
    """An n-gram model backed by a directory written by ``train_language_model``."""

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = FAN_OUT):
        self._spark = spark
        self.folder = folder
        self._fan_out = fan_out
        self.summary = ModelSummary(*self._table("summary").first())

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.folder}/{name}")

    def score(
        self,
        docs: DataFrame,
        task_words: int = SHARD_TOKENS,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Score every row of ``docs`` (``doc_id``, ``text``), including duplicates and rows with a null id.

        ``score`` is the log10 probability of the text and its end-of-document token; ``base_score`` is the unigram
        equivalent. ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training.
        A null or empty text is scored as just the end token. Other columns are ignored.
        """
        with workspace(self._spark) as persist:
            blocks = persist(split_into_blocks(docs, lit(False), block_bytes))
            vocabulary = self._table("vocabulary")
            word_shards = self.summary.word_shards
            encoded = stored(
                with_word_ids(
                    blocks, vocabulary, word_shards, task_words, self._fan_out
                )
            )
        return self._score_blocks(encoded).drop("learnt")

    def score_corpus(self) -> DataFrame:
        """Like ``score``, for the already encoded training input. ``learnt`` flags the documents trained on."""
        return self._score_blocks(self._table("blocks"))

    def _answers(
        self,
        questions: DataFrame,
        request_router: MessageRouter,
        response_router: MessageRouter,
    ) -> DataFrame:
        def serve_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for path, shard_messages in group_messages_by(batches, "path"):
                # A shard that received no n-grams during training has no file.
                trie = TrieShard(path) if path else None
                for request in map(
                    request_router.opened,
                    batch_by_weight(
                        shard_messages, itemgetter("size"), _NGRAMS_PER_REPLY
                    ),
                ):
                    codes = np.full(
                        (response_router.fields, request.lengths.sum()),
                        ABSENT,
                        np.uint8,
                    )
                    for start in (
                        range(0, codes.shape[1], _NGRAMS_PER_LOOKUP) if trie else ()
                    ):
                        chunk = slice(start, start + _NGRAMS_PER_LOOKUP)
                        codes[:, chunk] = trie.look_up(
                            request.records[:, chunk]
                        ).reshape(response_router.fields, -1)
                    yield response_router.messages(request.answered(codes))

        # Salt the shard key so that a model with few shards has enough parallelism to score a much larger corpus.
        readers_per_shard = max(
            1, get_shuffle_partitions(questions) // request_router.addresses
        )
        salted_key = col("to") * readers_per_shard + pmod(
            xxhash64("runs"), lit(readers_per_shard)
        )
        paths = broadcast_if_small(
            self._table("shards").select(col("shard").alias("to"), "path")
        )
        requests = (
            request_router.delivered(questions)
            .join(paths, "to", "left")
            .withColumn("reader", salted_key)
        )
        return response_router.delivered(
            stored(
                repartition_by_group(
                    requests, "reader", request_router.addresses * readers_per_shard
                ).mapInArrow(serve_lookups, MESSAGE_SCHEMA)
            )
        )

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        summary = self.summary
        contexts = _collect_sorted_by_key(self._table("crowded"))
        layout = share(
            self._spark, ShardLayout(summary.shards, contexts["key"], contexts["count"])
        )
        hot_codes = share(
            self._spark,
            (quantise(contexts["backoff"]), quantise(contexts["probability"])),
        )
        request_router = MessageRouter(
            summary.shards, summary.order, WORD_ID_DTYPE, self._fan_out
        )
        response_router = MessageRouter(
            blocks.count(), 2 * (summary.order - 1), np.uint8, self._fan_out
        )

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _read_blocks(batches, summary):
                ngrams, _ = block.ngrams(block.windows(summary.order))
                yield request_router.messages(
                    Parcel.of(block.number, layout().route(ngrams)[0], ngrams)
                )

        def score_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = Block.read(block_row, summary.documents)
            ngrams, inverse = block.ngrams(block.windows(summary.order))
            shards, hot_indices = layout().route(ngrams)
            codes = (
                response_router.opened(responses.to_pylist())
                .in_order_of(shards)
                .reshape(summary.order - 1, 2, -1)
            )
            backoffs, probabilities = hot_codes()
            for level, context_indices in enumerate(hot_indices):
                hot_ngrams = np.flatnonzero(context_indices >= 0)
                codes[level, 0, hot_ngrams] = backoffs[context_indices[hot_ngrams]]
                if level:
                    codes[level - 1, 1, hot_ngrams] = probabilities[
                        context_indices[hot_ngrams]
                    ]
            return _score_documents(block, codes, inverse, summary)

        responses = self._answers(
            blocks.mapInArrow(send_requests, MESSAGE_SCHEMA),
            request_router,
            response_router,
        )
        schema = "doc_id long, learnt boolean, n_tokens long, n_known long, base_score double, score double"
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("to"))
            .applyInArrow(score_block, schema)
        )


def train_language_model(
    docs: DataFrame,
    learn: Column | None = None,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train an n-gram model on the ``docs`` (``doc_id``, ``text``) that match the ``learn`` predicate (default: all).

    The model is written to ``folder``, which must be new and accessible to all executors. Each shard covers about
    ``shard_tokens`` tokens and needs roughly 150 bytes per token to build, so use larger shards on larger executors.
    With more than ``fan_out`` shards or blocks, messages between them are routed through intermediate relays.

    Null text is treated as empty, and duplicate rows are counted each time. A model trained on no documents
    has an empty vocabulary and scores every text as 0.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "language-model")
    with workspace(spark) as persist:
        raw_blocks = persist(
            split_into_blocks(docs, lit(True) if learn is None else learn, block_bytes)
        )
        n_docs, n_entries = _collect_sums(
            raw_blocks,
            size(F.filter("learn", lambda is_training: is_training)),
            "n_words",
        )
        word_shards = count_parts(n_entries, shard_tokens)
        vocabulary = stored(
            count_words(raw_blocks, word_shards, fan_out), f"{folder}/vocabulary"
        )
        blocks = stored(
            with_word_ids(raw_blocks, vocabulary, word_shards, shard_tokens, fan_out),
            f"{folder}/blocks",
        )

    n_occurrences, vocab_size = _collect_sums(vocabulary, "uses", "n_words")
    n_tokens = n_occurrences + n_docs
    n_distinct = vocab_size + (n_docs > 0)
    summary = ModelSummary(
        order,
        discount,
        count_parts(n_tokens, shard_tokens),
        word_shards,
        n_docs,
        n_tokens,
        n_distinct,
    )
    with workspace(spark) as persist:
        hot_contexts = persist(_find_hot_contexts(blocks, summary))
        shards = stored(
            _build_shards(blocks, hot_contexts, summary, folder, fan_out),
            f"{folder}/shards",
        )
        stored(
            _smooth_hot_contexts(hot_contexts, shards, discount), f"{folder}/crowded"
        )
    stored(
        literal_table(spark, [asdict(summary).values()], _SUMMARY_SCHEMA),
        f"{folder}/summary",
    )
    return LanguageModel(spark, folder, fan_out)
