"""Tests comparing trie-based token counts with full-text Viterbi and the Hugging Face Unigram tokenizer."""

from random import Random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tallyfold.llm import queries
from tallyfold.llm.token_counts import BYTE_PENALTY, SPACE_MARKER, count_tokens
from tallyfold.llm.vocabularies import read_unigram_scores, tokenizer_file
from tallyfold.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, get_physical_plan


def add_space_markers(text):
    return f" {text}".replace(" ", SPACE_MARKER) if text else ""


def viterbi_count(text, scores):
    text = add_space_markers(text)
    byte_score = min(scores.values()) - BYTE_PENALTY
    best = [(0.0, 0)]
    for end, char in enumerate(text, 1):
        n_bytes = len(char.replace(SPACE_MARKER, " ").encode())
        candidates = [(best[-1][0] + n_bytes * byte_score, best[-1][1] - n_bytes)]
        for start in range(max(end - 4, 0), end):
            if text[start:end] in scores:
                candidates.append(
                    (best[start][0] + scores[text[start:end]], best[start][1] - 1)
                )
        best.append(max(candidates))
    return -best[-1][1]


@pytest.mark.parametrize("seed", range(3))
def test_counts_match_viterbi_with_ties_and_unknown_characters(spark, seed):
    rng = Random(seed)
    pieces = [
        SPACE_MARKER * rng.randrange(2)
        + "".join(rng.choices("abé", k=rng.randint(1, 3)))
        for _ in range(30)
    ]
    scores = {piece: -float(rng.randint(1, 5)) for piece in [*pieces, SPACE_MARKER * 2]}
    texts = [
        "".join(rng.choices("aabbé  \n字", k=rng.randrange(80))) for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, f"a{SPACE_MARKER}b", "ab ba " * 20_000])
    ]
    rows += [(None, "ab"), (None, "ab")]
    counts_df = count_tokens(documents(spark, rows), scores).select(
        "doc_id", "n_tokens"
    )
    assert_rows_equal(
        counts_df, [(doc_id, viterbi_count(text, scores)) for doc_id, text in rows]
    )


def test_counts_match_huggingface_unigram_on_sample_tables(spark, small_tables):
    scores = read_unigram_scores(tokenizer_file(queries.COUNTING_VOCABULARY))
    byte_pieces = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    reference_tokenizer = Tokenizer(
        Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, True)
    )
    rows = read_table(spark, small_tables, "documents").collect()
    counts_df = queries.token_counts(spark, small_tables)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [
            (row.doc_id, len(reference_tokenizer.encode(add_space_markers(row.text))))
            for row in rows
        ],
    )


def test_very_long_word_is_not_truncated(spark):
    row = count_tokens(documents(spark, [(1, "字" * 500_000)]), {"字": -1.0}).first()
    assert (row.n_pre_tokens, row.n_tokens) == (1, 500_001)


def test_counts_are_exact_for_splittable_and_unsplittable_long_words(spark):
    rng = Random(0)
    scores = {
        "aaa": -1.0,
        "aa": -3.0,
        "ab": -2.0,
        "ba": -2.0,
        "bbb": -2.0,
        "é字": -1.0,
        "a": -4.0,
    }
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "ab", "aabé字", "ab" * 2000 + "é")
        for length in (1022, 1023, 1024, 1025, 4097, 30_000)
    ]
    counts_df = count_tokens(documents(spark, enumerate(texts)), scores)
    assert_rows_equal(
        counts_df, [(n, 1, viterbi_count(text, scores)) for n, text in enumerate(texts)]
    )


def test_handles_empty_inputs_and_rejects_pieces_spanning_words(spark):
    assert count_tokens(documents(spark, []), {"a": -1.0}).isEmpty()
    assert_rows_equal(
        count_tokens(documents(spark, [(1, None), (2, "é")]), {}),
        [(1, 0, 0), (2, 1, 3)],
    )
    with pytest.raises(ValueError, match="into the next"):
        count_tokens(documents(spark, []), {f"a{SPACE_MARKER}b": -1.0})
