"""Encode texts as token ids, with a per-word cache to avoid re-tokenizing frequent words."""

import json
import re
import struct
from collections.abc import Callable
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from zonemeter.llm.arrays import lengths_to_offsets, hash_rows
from zonemeter.llm.words import (
    WHITE_SPACE,
    compile_separator_pattern,
    split_words,
    split_at_boundaries,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Capacity of a cache slot, which holds a word and its token ids, each followed by a length byte.
_WORD_BYTES = 23
_IDS_BYTES = 8 * TOKEN_ID_DTYPE.itemsize

_PUNCTUATION = b".,;:!?"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_LATIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_PUNCTUATION.decode()}]?)")
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text into the pieces passed to the tokenizer's model."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check that a tokenizer splits into independent pieces at whitespace (which it drops) and before punctuation."""
    normalizer = json.loads(tokenizer.to_str())["normalizer"]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    if tokenizer.pre_tokenizer is None or any(
        step not in _LOCAL_NORMALIZERS for step in steps
    ):
        return False
    return all(
        _pieces(tokenizer, f"{space}ab{space}cd{punct}{space}{punct}")
        == ["ab", "cd", punct, punct]
        for space in WHITE_SPACE.decode()
        for punct in _PUNCTUATION.decode()
    )


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters to their normalized forms, or return an empty map if words need the full tokenizer."""
    letter_map = {
        ord(letter): "".join(_pieces(tokenizer, letter)) for letter in _LATIN_LETTERS
    }
    probes = _LATIN_LETTERS, _LATIN_LETTERS[::-1]
    matches_tokenizer = all(
        _pieces(tokenizer, word) == [word.translate(letter_map)] for word in probes
    )
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return letter_map if matches_tokenizer and not has_added_words else {}


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _ids_to_bytes(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _encode_word(tokenizer: Tokenizer, letters: dict[int, str], word: bytes) -> bytes:
    """Encode a word. Plain Latin words go directly to the model, which is four times as fast as the full tokenizer."""
    if not (match := letters and _LATIN_WORD.fullmatch(word.decode(errors="replace"))):
        return _encode_text(tokenizer, word)
    model = tokenizer.model
    tokens = model.tokenize(match[1].translate(letters))
    return _ids_to_bytes(
        [
            token.id
            for token in (tokens + model.tokenize(match[2]) if match[2] else tokens)
        ]
    )


def _to_padded_rows(values: np.ndarray | list[bytes], width: int) -> np.ndarray:
    """Pack byte strings into fixed-width rows with a trailing length byte, set to ``width + 1`` on overflow."""
    rows = np.array(values, f"S{width + 1}").view(np.uint8).reshape(-1, width + 1)
    rows[:, -1] = np.minimum(np.fromiter(map(len, values), np.int64), width + 1)
    return rows


class _TokenIdCache:
    """Direct-mapped cache of token ids in two fixed-size arrays, which fit several times as many words as a dict.

    Each word hashes to one slot and evicts the previous entry. The few entries too large for a slot are not cached.
    """

    def __init__(self, encode: Callable[[bytes], bytes], max_bytes: int):
        n_slots = max_bytes // (_WORD_BYTES + _IDS_BYTES + 2) + 1
        self._encode = encode
        self._words, self._ids = (
            np.zeros((n_slots, width + 1), np.uint8)
            for width in (_WORD_BYTES, _IDS_BYTES)
        )

    def ids_of(self, words: np.ndarray) -> pa.Array:
        """Return the token ids of each word, encoding cache misses. Words must be distinct and non-empty."""
        keys = _to_padded_rows(words, _WORD_BYTES)
        slots = (
            hash_rows(keys.view(np.uint64).T) % np.uint64(len(self._words))
        ).astype(np.int64)
        is_miss = (
            self._words.take(slots, axis=0).view(np.uint64) != keys.view(np.uint64)
        ).any(axis=1)
        hit_rows = self._ids.take(slots[~is_miss], axis=0)
        buffers = (
            lengths_to_offsets(hit_rows[:, -1]),
            hit_rows[np.arange(_IDS_BYTES + 1) < hit_rows[:, -1:]],
        )
        cached_ids = pa.Array.from_buffers(
            pa.large_binary(), len(hit_rows), [None, *map(pa.py_buffer, buffers)]
        )

        new_ids = list(map(self._encode, words[is_miss]))
        self._keep(slots[is_miss], keys[is_miss], _to_padded_rows(new_ids, _IDS_BYTES))
        indices = (
            np.where(is_miss, len(cached_ids) + np.cumsum(is_miss), np.cumsum(~is_miss))
            - 1
        )
        return pa.concat_arrays([cached_ids, pa.array(new_ids, cached_ids.type)]).take(
            indices
        )

    def _keep(self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            (keys[:, -1] <= _WORD_BYTES) & (ids[:, -1] <= _IDS_BYTES)
        )
        unique_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._words[unique_slots], self._ids[unique_slots] = (
            keys[cacheable[first_idx]],
            ids[cacheable[first_idx]],
        )


class TextEncoder:
    """Encode texts exactly as a ``tokenizers`` file does, without added special tokens, truncation or padding.

    If word-level encoding is supported, ids are cached in about ``memo_bytes``. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_file: str, memo_bytes: int = 64 << 20):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self.word_by_word = _supports_word_level_encoding(self._tokenizer)

    @cached_property
    def _memo(self) -> _TokenIdCache:
        """The token id cache. It has no reference to the encoder, so it is freed as soon as a worker drops the encoder."""
        return _TokenIdCache(
            partial(_encode_word, self._tokenizer, _build_letter_map(self._tokenizer)),
            self._memo_bytes,
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's ids as packed ``TOKEN_ID_DTYPE`` values. Null texts have no ids.

        With word-level encoding, a batch containing a single text is processed in chunks.
        """
        if self.word_by_word and len(texts) > 1:
            return self._by_words(texts)
        return list(
            map(
                self._encode_one,
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist(),
            )
        )

    def _encode_one(self, text: bytes) -> bytes:
        if not self.word_by_word:
            return _encode_text(self._tokenizer, text)
        return b"".join(
            self._by_words(pa.array([chunk]))[0]
            for chunk in split_at_boundaries(
                text, compile_separator_pattern(WHITE_SPACE)
            )
        )

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts, WHITE_SPACE, keep_case=True, endings=_PUNCTUATION)
        _, offsets, ids = (
            self._memo.ids_of(words.spellings()).take(words.codes).buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64, len(words.codes) + 1)[
            words.bounds
        ]
        return [
            ids[start:end].to_pybytes()
            for start, end in pairwise(text_offsets.tolist())
        ]
