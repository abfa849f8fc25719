import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from zonemeter.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    WordCache,
    compile_separator_pattern,
    chunk_slices,
    split_words,
    split_at_boundaries,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aZ9É_.\x00\x0b\x1c\xa0 \n😀", max_size=12),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_tokenization(texts):
    patterns = {
        WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
        NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for separators, pattern in patterns.items():
        words = split_words(
            pa.array(["sliced off", *texts], pa.string())[1:], separators
        )
        actual = [
            list(part)
            for part in np.split(words.spellings()[words.codes], words.bounds[1:-1])
        ]
        assert actual == [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]


def test_chunks_contain_each_text_once_without_splitting_it():
    texts = pa.array(["x" * 5000, None, *["short"] * 20, "y" * 3000])
    chunks = [texts[chunk] for chunk in chunk_slices(texts, 1000)]
    assert pa.concat_arrays(chunks) == texts
    assert max(map(len, chunks)) <= 8
    assert len(chunks[0]) == len(chunks[-1]) == 1


def test_segments_end_only_at_separators():
    assert list(
        split_at_boundaries(
            b"ab cdefgh i j k", compile_separator_pattern(WHITE_SPACE), 3
        )
    ) == [b"ab cdefgh", b" i j", b" k"]
    assert list(
        split_at_boundaries(b"", compile_separator_pattern(WHITE_SPACE), 3)
    ) == [b""]


def test_word_cache_retains_earliest_entries_within_byte_limit():
    cache = WordCache(bytes.upper, 10_000)
    words = [b"w%d" % i * (i % 50 + 1) for i in range(2000)]
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert words[0] in cache
    assert sum(map(len, [*cache, *cache.values()])) < cache.held_bytes < 11_000
