"""Word shingling, SuperMinHash signatures and exact Jaccard comparison over a bounded number of sets."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from zonemeter.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from zonemeter.llm.words import WHITE_SPACE, split_words

_ELEMENTS_AT_ONCE = 1 << 16
_FRACTION_BITS = 40


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A short, non-empty text yields a single shingle."""
    words = split_words(texts, WHITE_SPACE)
    # Zero-pad each text so that shingles never cross into the next text and short texts fill a whole shingle.
    offsets = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()[words.codes]
    hashes = hash_rows(
        padded[shift : len(padded) - shingle_size + shift]
        for shift in range(shingle_size)
    )
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets[:-1], counts, strict=True)
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update the signature minima in place from a batch of elements, using a vectorized Fisher-Yates shuffle."""
    slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * slots
    active_sets = np.unique(set_ids)
    for rank in range(slots):
        lower_bound = np.uint64(rank << _FRACTION_BITS)
        can_improve = np.zeros(len(signatures), bool)
        can_improve[active_sets] = signatures[active_sets].max(axis=1) > lower_bound
        active_sets = active_sets[can_improve[active_sets]]
        is_active = can_improve[set_ids]
        if not len(active_sets):
            return
        elements = mix64(elements[is_active])
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
        swap_distances = (elements >> np.uint64(_FRACTION_BITS)).astype(np.int64) * (
            slots - rank
        ) >> (64 - _FRACTION_BITS)
        swap_indices = offsets + rank + swap_distances
        targets = set_ids * slots + permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            targets,
            elements & np.uint64((1 << _FRACTION_BITS) - 1) | lower_bound,
        )


def super_min_hash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """Compute one signature per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element seeds a permutation of the slots and generates a candidate value in ``[j, j + 1)`` for the slot
    at rank ``j``. A single element is unlikely to be the minimum in many slots, so estimates have lower variance
    than with independent hashes. Iteration stops at the first rank that exceeds every value in the signature
    (Ertl, "SuperMinHash", 2017).
    """
    signatures = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    elements = np.concatenate(sets)
    set_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(shingles) for shingles in sets])
    )
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        _update_signatures(
            signatures,
            elements[start : start + _ELEMENTS_AT_ONCE],
            set_ids[start : start + _ELEMENTS_AT_ONCE],
        )
    return signatures


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Compute LSH bucket keys by hashing each signature band together with its band index."""
    bands = signatures.reshape(len(signatures), -1, band_size)
    return hash_rows([np.arange(bands.shape[1]), *np.moveaxis(bands, 2, 0)]).view(
        np.int64
    )


def select_prefix_shingles(
    shingles: np.ndarray, usual: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return a set's prefix for prefix filtering, with the frequent shingles (``usual``) ordered last.

    The prefix has one more shingle than a similar set can be missing, so prefixes of similar sets always overlap.
    """
    min_overlap = -(-len(shingles) * similarity.numerator // similarity.denominator)
    order = np.argsort(np.isin(shingles, usual, assume_unique=True), kind="stable")
    return shingles[order[: len(shingles) - min_overlap + 1]]


def find_spanning_links(
    sets: list[np.ndarray], groups: np.ndarray, similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the spanning forest edges of the similarity graph, starting from the known components in ``groups``.

    Uses union-find by relabelling. Sets already in the same component are not compared, so a large cluster of
    near-duplicates takes a single pass.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, codes, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    num_shared = np.diff(offsets)
    groups = groups.copy()
    in_current_set = np.zeros(len(doc_freqs), bool)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return similarity.denominator * overlap >= similarity.numerator * (
            size_sum - overlap
        )

    for i, (start, end) in enumerate(pairwise(offsets[:-1])):
        candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(num_shared[i], num_shared[candidates]),
                sizes[i] + sizes[candidates],
            )
        ]
        if not len(candidates):
            continue
        in_current_set[codes[start:end]] = True
        matches = in_current_set[
            codes[concat_ranges(offsets[candidates], num_shared[candidates])]
        ]
        in_current_set[codes[start:end]] = False
        overlap = np.add.reduceat(
            matches, lengths_to_offsets(num_shared[candidates])[:-1], dtype=np.int64
        )
        for j in candidates[meets_threshold(overlap, sizes[i] + sizes[candidates])]:
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                yield i, j
