"""Tokenize batches of texts into words without allocating a Python object per token."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from zonemeter.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

# Approximate chunk size for processing texts. Each row adds a fixed overhead, even if it is empty.
CHUNK_BYTES = 2 << 20
_ROW_BYTES = 128

# Memory overhead of a dict entry, excluding the contents of its key and value.
_ENTRY_BYTES = 144

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return offsets_to_parent_indices(self.bounds)

    def spellings(self) -> np.ndarray:
        """Return the distinct words as ``bytes``."""
        return self.distinct.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.distinct),
        )


class WordCache(dict):
    """Cache of ``compute`` results per word, limited to approximately ``max_bytes`` of memory.

    When the cache is full, the newest half is evicted, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable[[AnyStr], bytes], max_bytes: int):
        self._compute = compute
        self._most_bytes = max_bytes
        self.held_bytes = 0

    def __missing__(self, word: AnyStr) -> bytes:
        if self.held_bytes > self._most_bytes:
            while 2 * self.held_bytes > self._most_bytes:
                self.held_bytes -= _ENTRY_BYTES + sum(map(len, self.popitem()))
        self[word] = value = self._compute(word)
        self.held_bytes += _ENTRY_BYTES + len(word) + len(value)
        return value


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices under ``2 * chunk_bytes``. Any text over ``chunk_bytes`` gets its own slice."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(lengths + _ROW_BYTES)[:-1]
    chunk_starts = np.flatnonzero(
        is_run_start(offsets // chunk_bytes) | (lengths > chunk_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def compile_separator_pattern(separators: bytes) -> re.Pattern[bytes]:
    return re.compile(b"[" + re.escape(separators) + b"]")


def split_at_boundaries(
    text: AnyStr, boundary: re.Pattern[AnyStr], min_length: int = CHUNK_BYTES
) -> Iterator[AnyStr]:
    """Split a text into chunks, ending each before the first ``boundary`` match at least ``min_length`` into it."""
    start = 0
    while match := boundary.search(text, start + min_length):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes, keep_case: bool = False, endings: bytes = b""
) -> TokenizedTexts:
    """Split texts on the ASCII ``separators``, lowercasing A-Z unless ``keep_case`` is set.

    Null texts yield no words. A byte in ``endings`` starts a new word when it follows an ASCII letter.
    """
    data, text_offsets = _concat_bytes(texts)
    in_word = ~_byte_membership_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    if endings:
        continues_word[1:-1] &= ~(
            _byte_membership_mask(data, ascii_letters.encode())[:-1]
            & _byte_membership_mask(data, endings)[1:]
        )
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = data.translate(None if keep_case else _LOWER_CASE, separators)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
