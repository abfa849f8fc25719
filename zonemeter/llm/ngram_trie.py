"""A sharded n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Level ``n`` lists the n-grams in sorted order. Each node stores its last word id, offset by the value preceding its
parent's first child so that the whole level is monotonic; a pointer to its own first child; and one byte each for
its discounted probability and its backoff weight. N-grams are passed as the columns of a matrix of word ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from zonemeter.llm import elias_fano
from zonemeter.llm.arrays import lengths_to_offsets, hash_rows, is_run_start, mix64
from zonemeter.llm.elias_fano import EliasFano
from zonemeter.sources.whole_files import resolve_filesystem

# Code 0 marks an unseen n-gram. The other codes represent values from 1 down to 1e-14, with finer steps near 1.
ABSENT = 0
_DECADES, _STEPS = 14, 254


def quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled_neg_log = np.clip(-np.log10(probabilities) / _DECADES, 0, 1)
    return (1 + np.rint(_STEPS * np.sqrt(scaled_neg_log))).astype(np.uint8)


def dequantise(codes: np.ndarray, absent_value: float) -> np.ndarray:
    return np.append(
        absent_value, 10 ** (-_DECADES * np.linspace(0, 1, _STEPS + 1) ** 2)
    )[codes]


def _argsort_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the n-grams, using a radix sort from the last word to the first.

    Each pass packs as many words as fit into one integer key along with the index, because sorting plain integers is
    several times faster than ``argsort``.
    """
    index_bits = ngrams.shape[1].bit_length()
    indices = np.arange(ngrams.shape[1])
    order = indices
    keys = indices
    used_bits = index_bits
    for words in ngrams[::-1]:
        word_bits = int(words.max(initial=0)).bit_length()
        if used_bits + word_bits > 63:
            order = order.take(np.sort(keys) & ((1 << index_bits) - 1))
            keys = indices
            used_bits = index_bits
        keys = keys | np.left_shift(words.take(order), used_bits, dtype=np.int64)
        used_bits = used_bits + word_bits
    return order.take(np.sort(keys) & ((1 << index_bits) - 1))


def distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    order = _argsort_ngrams(ngrams)
    sorted_ngrams = ngrams.take(order, axis=1)
    is_new = np.logical_or.reduce([is_run_start(words) for words in sorted_ngrams])
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_ngrams.compress(is_new, axis=1), inverse


@dataclass(frozen=True)
class ShardLayout:
    """Assigns each n-gram to a shard by hashing its shortest prefix that is not a hot context.

    Hot contexts, listed by their sorted ``keys`` with their ``counts``, are too frequent for a single task. Their
    subtrees are therefore spread across all shards, while every other subtree stays within one shard.
    """

    shards: int
    keys: np.ndarray
    counts: np.ndarray

    def route(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard and, for each of its proper prefixes, the index among the hot contexts or -1."""
        keys = hash_rows(ngrams[:1])
        hot_indices = np.full((len(ngrams) - 1, len(keys)), -1, np.int32)
        active = np.arange(len(keys) if len(self.keys) else 0)
        for level, words in enumerate(ngrams[1:]):
            positions = np.searchsorted(self.keys[:-1], keys[active])
            is_hot = self.keys[positions] == keys[active]
            active = active[is_hot]
            hot_indices[level, active] = positions[is_hot]
            keys[active] = mix64(keys[active] ^ words[active].astype(np.uint64))
        return (keys % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        ), hot_indices


def build_levels(
    ngrams: np.ndarray, counts: np.ndarray, layout: ShardLayout, discount: float
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Build a shard's byte arrays from its sorted distinct n-grams, smoothed by absolute discounting.

    Also returns the number of successors of each hot context in this shard, excluding those that are themselves hot.
    """
    hot_indices = np.vstack(
        [layout.route(ngrams)[1], np.full(len(counts), -1, np.int32)]
    )
    arrays = {}
    successor_counts = np.zeros(len(layout.keys), np.int64)
    is_first = np.arange(len(counts)) == 0
    parents = np.zeros(1, np.int64)
    parent_totals = None
    for level, words in enumerate(ngrams):
        is_first |= is_run_start(words)
        nodes = np.flatnonzero(is_first)
        pointers = np.append(np.cumsum(is_first)[parents] - 1, len(nodes))
        child_counts = np.diff(pointers)
        last_words = words[nodes].astype(np.int64)
        bases = lengths_to_offsets(last_words[pointers[1:] - 1])[:-1]
        arrays[f"words_{level}"] = elias_fano.encode(
            np.repeat(bases, child_counts) + last_words
        )

        totals = np.add.reduceat(counts, nodes)
        node_hot_indices = hot_indices[level, nodes]
        totals[node_hot_indices >= 0] = layout.counts[
            node_hot_indices[node_hot_indices >= 0]
        ]
        if level:
            arrays[f"pointers_{level}"] = elias_fano.encode(pointers)
            arrays[f"backoffs_{level}"] = quantise(
                discount * child_counts / parent_totals
            )
            arrays[f"probabilities_{level}"] = quantise(
                (totals - discount) / np.repeat(parent_totals, child_counts)
            )
            contexts = hot_indices[level - 1, nodes[node_hot_indices < 0]]
            successor_counts += np.bincount(
                contexts[contexts >= 0], minlength=len(successor_counts)
            )
        parents, parent_totals = nodes, totals
    return arrays, successor_counts


def write_shard(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write the levels to an Arrow IPC file, which supports zero-copy reads."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(data)], data)
            for name, data in arrays.items()
        }
    )
    filesystem, path = resolve_filesystem(path)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


class TrieShard:
    """A stored trie shard, memory-mapped from a local or mounted filesystem, or read in full from remote storage."""

    def __init__(self, path: str):
        filesystem, path = resolve_filesystem(path)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        self._arrays = {
            name: batch[name].values.to_numpy() for name in batch.schema.names
        }
        self._sequences = {
            name: EliasFano(data)
            for name, data in self._arrays.items()
            if name.startswith(("words", "pointers"))
        }

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each parent's child node for its word, or -1, by successor search relative to the context's base."""
        values = self._sequences[f"words_{level}"]
        pointers = (
            self._sequences[f"pointers_{level}"]
            if level
            else np.array([0, len(values)])
        )
        starts = pointers[parents]
        ends = pointers[parents + 1]
        targets = values[np.maximum(starts - 1, 0)] * (starts > 0) + words
        nodes = values.successor(targets, starts, ends - 1)
        return np.where(values[nodes] == targets, nodes, -1)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the quantised backoff weights and probabilities for each n-gram.

        ``codes[n - 1]`` holds the backoff weight of the first ``n`` words and the probability of the next word.
        Adjacent n-grams share the lookups for their common prefix.
        """
        codes = np.full((len(ngrams) - 1, 2, ngrams.shape[1]), ABSENT, np.uint8)
        active = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for level, all_words in enumerate(ngrams):
            words, parents = all_words[active], nodes
            is_new = is_run_start(parents) | is_run_start(words)
            nodes = self._children(level, parents[is_new], words[is_new])[
                np.cumsum(is_new) - 1
            ]
            found = np.flatnonzero(nodes >= 0)
            if level:
                codes[level - 1, 0, active] = self._arrays[f"backoffs_{level}"][parents]
                codes[level - 1, 1, active[found]] = self._arrays[
                    f"probabilities_{level}"
                ][nodes[found]]
            active, nodes = active[found], nodes[found]
        return codes
