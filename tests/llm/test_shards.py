"""Tests for token shards: lossless round trips, bijective shuffling and resumable reads."""

from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import queries
from tallyfold.llm.feistel import FeistelPermutation
from tallyfold.llm.shards import (
    read_layout,
    read_sequences,
    shard_name,
    write_training_shards,
)
from tallyfold.llm.vocabularies import byte_pair_encoder, read_ranks, tokenizer_file
from tallyfold.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

PUBLISHED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text("long", 3000)]),
    *[(20 + n, generate_text(n, 30)) for n in range(20)],
    *[(50, "a repeated row")] * 40,
    (None, "no id"),
]


@pytest.fixture(scope="module")
def ranks_path():
    return tokenizer_file(queries.TRAINING_VOCABULARY)


@pytest.fixture(scope="module")
def published(ranks_path):
    return tiktoken.Encoding(
        "",
        pat_str=PUBLISHED_PATTERN,
        mergeable_ranks=read_ranks(ranks_path),
        special_tokens={},
    )


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 64, 65, 10_001])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(10_001)
    first, second = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    for a, b in [(indices, first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.05
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**15 - 1]))
    ) == [0, 10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([10**15])


def test_bpe_encoder_matches_tiktoken_with_published_pattern(ranks_path, published):
    encode = byte_pair_encoder(read_ranks(ranks_path))
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]

    @settings(deadline=None, database=None, max_examples=1000)
    @given(st.text(st.sampled_from([*"  \n\nas't1.é\u200b\ufeff" * 3, *whitespace])))
    def check_encoding(text):
        assert list(encode(text)) == published.encode_ordinary(text)

    check_encoding()


def test_shards_round_trip_to_original_documents(
    spark, tmp_path, ranks_path, published
):
    shard_dir = str(tmp_path / "my shards")
    index = write_training_shards(
        documents(spark, ROWS), shard_dir, ranks_path, "k", 64, 10
    ).collect()
    layout = read_layout(shard_dir)
    sequences = list(read_sequences(shard_dir))
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    assert {len(shard) for shard in read_shard_bytes(shard_dir)[:-1]} == {10 * 64 * 2}

    slots = FeistelPermutation(len(sequences), "k").forward(np.arange(len(sequences)))
    stream = np.concatenate([sequences[slot] for slot in slots])
    assert set(stream[layout.n_tokens - 1 :]) == {layout.end_token}
    end_offsets = np.flatnonzero(stream[: layout.n_tokens] == layout.end_token)
    texts = [
        published.decode(part[:-1].tolist())
        for part in np.split(stream, end_offsets + 1)[:-1]
    ]
    assert Counter(texts) == Counter(text for _, text in ROWS if text)

    doc_id_by_text = {text: doc_id for doc_id, text in ROWS}
    for row in index:
        sequence_bytes = Path(shard_dir, shard_name(row.shard)).read_bytes()[
            row.byte_offset :
        ][: 64 * 2]
        assert row.sha256 == sha256(sequence_bytes).hexdigest()
        assert row.slot == slots[row.sequence]
        first, last = np.searchsorted(
            end_offsets, row.sequence * 64 + np.array([0, row.n_tokens - 1])
        )
        assert row.doc_ids == [doc_id_by_text[text] for text in texts[first : last + 1]]

    for slot in (7, 10, len(sequences) - 1, len(sequences), 10**6):
        assert np.array_equal(list(read_sequences(shard_dir, slot)), sequences[slot:])


def test_shard_bytes_depend_on_key_but_not_partitioning(
    spark, as_if_large, tmp_path, ranks_path
):
    def write_and_read_shards(docs_df, key):
        write_training_shards(docs_df, str(tmp_path / "out"), ranks_path, key, 64, 1000)
        return read_shard_bytes(tmp_path / "out")

    baseline = write_and_read_shards(documents(spark, ROWS, 1), "k")
    assert (
        write_and_read_shards(documents(spark, ROWS[::-1]).repartition(7), "k")
        == baseline
    )
    assert write_and_read_shards(documents(spark, ROWS, 1), "another") != baseline


def test_large_vocabulary_uses_four_bytes_per_token(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 70000\n")
    shard_dir = str(tmp_path / "out")
    write_training_shards(
        documents(spark, [(1, "aa")]), shard_dir, str(tmp_path / "ranks"), "k", 4
    )
    assert np.array_equal(
        list(read_sequences(shard_dir)), [[70000, 70000, 70001, 70001]]
    )


def test_empty_table_writes_manifest_without_shards(spark, tmp_path, ranks_path):
    shard_dir = str(tmp_path / "out")
    assert write_training_shards(documents(spark, []), shard_dir, ranks_path).isEmpty()
    assert list(read_sequences(shard_dir)) == []


def test_total_tokens_match_tiktoken_on_sample_tables(spark, small_tables, published):
    texts = [row.text for row in read_table(spark, small_tables, "documents").collect()]
    index = queries.training_shards(spark, small_tables).collect()
    expected = sum(len(published.encode_ordinary(text)) + 1 for text in texts if text)
    assert sum(row.n_tokens for row in index) == expected
