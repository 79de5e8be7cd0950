"""Tests for the Arrow batch helpers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm.batches import (
    ROW_BYTES,
    rebatch_by_size,
    split_words,
    rebatch_by_key,
)
from tests.llm.support import tokenize_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(st.sampled_from("aZ09 _-\x00\x7f\x80éÉ\U00020bb7\n"))),
    st.integers(0, 2),
)
def test_split_words_matches_regex_tokenizer(texts, slice_start):
    vocabulary, codes, offsets = split_words(pa.array(texts, pa.string())[slice_start:])
    actual = [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [tokenize_words(text) for text in texts[slice_start:]]


def test_rebatch_by_size_limits_bytes_and_rows():
    texts = [""] * 50 + ["x" * 50 * ROW_BYTES, "y"]
    batches = list(rebatch_by_size([pa.record_batch({"text": texts})], 10 * ROW_BYTES))
    assert [len(batch) for batch in batches] == [10] * 5 + [1, 1]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"k": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")]
    assert sum(rebatched, []) == keys
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(rebatched, rebatched[1:])
    )
