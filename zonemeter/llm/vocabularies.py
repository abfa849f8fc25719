"""Tokenizers whose tokens map to byte sequences of the input: byte-level BPE and SentencePiece.

Both expect text with a leading space and treat special token strings as plain text. If a tokenizer is known
to split at every ``_SPLIT_BOUNDARY``, text can be passed to it word by word, so that a frequent word is
encoded only once.
"""

import json
import re
from itertools import count
from pathlib import Path
from typing import Protocol

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_LETTER = "[A-Za-zÀ-ÖØ-öø-ſ]"
_MARK = "[.,;:!?]"
_SPLIT_BOUNDARY = re.compile(rf"\S |{_LETTER}{_MARK}|\n{_LETTER}")
_PLAIN_WORD = re.compile(f" ?{_LETTER}+")

# Matches cover the entire text and break only at split boundaries.
WORD = re.compile(
    rf" ?{_LETTER}++(?= |{_MARK})|{_MARK}?\n(?={_LETTER})|\s*+\S++(?:(?! )\s++\S*+)*+|\s+"
)
WORD_BOUNDARY = re.compile(r"(?<=\S) ")

_SPACE_MARKER = "▁"


class Vocabulary(Protocol):
    """Tokenizer interface exposing each token id's bytes and whether ``encode`` supports word-level input."""

    spellings: list[bytes]
    word_by_word: bool

    def encode(self, text: str) -> list[int]: ...


def _byte_alphabet() -> list[str]:
    """Return each byte's character in a byte-level vocabulary: itself if visible, else the next from U+0100 on."""
    placeholders = map(chr, count(0x100))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


class ByteLevelVocabulary:
    """Vocabulary backed by a ``tokenizers`` file that uses the byte-level alphabet."""

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_bytes())
        added_tokens = {token["id"]: token for token in spec["added_tokens"]}
        non_special_tokens = [
            token for token in added_tokens.values() if not token["special"]
        ]
        self._tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"added_tokens": non_special_tokens})
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(self._alphabet)}
        id_to_piece = {
            token_id: piece for piece, token_id in self._tokenizer.get_vocab().items()
        }
        self.spellings = [
            (
                piece.encode()
                if token_id in added_tokens
                else piece.translate(char_to_byte).encode("latin-1")
            )
            for token_id in range(max(id_to_piece) + 1)
            for piece in [id_to_piece.get(token_id, "")]
        ]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_standard = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
        )
        self.word_by_word = (
            is_standard and not spec["normalizer"] and not non_special_tokens
        )

    def encode(self, text: str) -> list[int]:
        if self.word_by_word and _PLAIN_WORD.fullmatch(text):
            # The pre-tokenizer never splits a run of letters, and calling the model directly is three times as fast.
            piece = text.encode().decode("latin-1").translate(self._alphabet)
            return [token.id for token in self._tokenizer.model.tokenize(piece)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class PieceVocabulary:
    """Vocabulary backed by a SentencePiece model that adds its own leading space."""

    def __init__(self, model_file: str):
        self._model = model = SentencePieceProcessor(model_file=model_file)
        pieces = [
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            for token_id in range(model.get_piece_size())
        ]
        self.spellings = [
            bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
            for token_id, piece in enumerate(pieces)
        ]
        probe = "\n a  ﬁ é\t\xa0A "
        is_lossless = (
            b"".join(self.spellings[token_id] for token_id in model.encode(probe))
            == f" {probe}".encode()
        )
        self.word_by_word = is_lossless and not any(
            "\n" in piece or _SPLIT_BOUNDARY.search(piece) for piece in pieces
        )

    def encode(self, text: str) -> list[int]:
        if self.word_by_word:
            # No piece contains a newline, so prepending one separates the text from the model's leading space.
            # The space and the newline take one token each, which the slice drops.
            return self._model.encode("\n" + text)[2:]
        return self._model.encode(text[1:])
