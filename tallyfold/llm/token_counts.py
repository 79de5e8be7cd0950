"""Unigram token counting, using the Viterbi algorithm over a trie of pre-tokens.

A unigram tokenizer segments a text into the pieces with the highest total log-probability. The best
segmentation of a prefix does not depend on what follows, so each batch of documents inserts its
distinct pre-tokens into a trie, computes the forward score and piece count once per node, and reads
each pre-token's count from its terminal node. No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfold.llm.batches import (
    MIB,
    binary_array,
    rebatch_by_size,
    slice_by_cost,
    ranges,
    run_offsets,
    sum_runs,
    utf8_bytes,
)
from tallyfold.llm.corpus import select_texts

# The character that represents a space in vocabularies.
SPACE_MARKER = "▁"

# Subtracted from the lowest piece score to get the byte-fallback score.
BYTE_PENALTY = 10.0

_SPACE = ord(" ")
_TRIE_BYTES = MIB // 2

# The trie is built level by level, which is only efficient at depths that many paths reach.
_TRIE_DEPTH = 1024


class _PieceAutomaton(NamedTuple):
    """A byte-level automaton whose states are the prefixes of the vocabulary's pieces.

    ``edges`` holds ``state * 256 + byte`` in ascending order, and edge ``i`` leads to state
    ``i + 1``. A state that is not a complete piece has a score of ``-inf``. ``joins[a, b]`` is true
    if byte ``b`` follows byte ``a`` in any piece.
    """

    edges: np.ndarray
    scores: np.ndarray
    joins: np.ndarray


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` for every row, including duplicates.

    ``scores`` maps each piece to its log-probability. As in SentencePiece, a space is prepended to
    the text, a pre-token is a word with its leading spaces, and an out-of-vocabulary character
    falls back to one token per byte. Ties go to the segmentation with the fewest pieces. Null or
    empty text has no tokens, and counts are exact for words of any length.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_automaton(scores))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _PieceAutomaton(*automaton_bc.value)
        for batch in rebatch_by_size(batches, 12 * MIB):
            data, text_offsets, starts = _pre_tokenize(batch["text"])
            split_offsets = _split_long_pre_tokens(data, starts, automaton)
            segments = binary_array(data, split_offsets).dictionary_encode()
            counts = _count_pieces(segments.dictionary, automaton)[
                segments.indices.to_numpy()
            ]
            n_pre_tokens = np.diff(np.searchsorted(starts, text_offsets))
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    n_pre_tokens,
                    sum_runs(counts, np.searchsorted(split_offsets, text_offsets)),
                ],
                ["doc_id", "n_pre_tokens", "n_tokens"],
            )

    return select_texts(docs).mapInArrow(
        count_partition, "doc_id long, n_pre_tokens long, n_tokens long"
    )


def _build_automaton(scores: Mapping[str, float]) -> _PieceAutomaton:
    fallback_score = min(scores.values(), default=0.0) - BYTE_PENALTY
    vocab = {bytes([byte]): fallback_score for byte in range(256)}
    vocab |= {
        piece.replace(SPACE_MARKER, " ").encode(): score
        for piece, score in scores.items()
    }
    if any(re.search(b"[^ ] ", piece) for piece in vocab):
        raise ValueError("A piece reaches from one word into the next")
    prefixes = {piece[:end] for piece in vocab for end in range(len(piece) + 1)}
    states = {
        prefix: i
        for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
    }
    adjacency = np.zeros((256, 256), bool)
    for prefix in prefixes:
        if len(prefix) > 1:
            adjacency[prefix[-2], prefix[-1]] = True
    # Multiples of 2 ** -20 sum without rounding error, so equally good segmentations tie exactly.
    return _PieceAutomaton(
        np.array(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix]
        ),
        np.round(np.array([vocab.get(prefix, -np.inf) for prefix in states]) * 2**20)
        / 2**20,
        adjacency,
    )


def _pre_tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the text offsets and the pre-token offsets."""
    data, text_offsets = utf8_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
    has_text = np.diff(text_offsets) > 0
    data = np.insert(data, text_offsets[:-1][has_text], _SPACE)
    text_offsets = text_offsets + np.concatenate(([0], np.cumsum(has_text)))

    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    return data, text_offsets, np.flatnonzero(is_boundary)


def _split_long_pre_tokens(
    data: np.ndarray, starts: np.ndarray, automaton: _PieceAutomaton
) -> np.ndarray:
    """Split long pre-tokens at offsets that no piece can span, leaving token counts unchanged."""
    split_offsets = [starts]
    for i in np.flatnonzero(np.diff(starts) > _TRIE_DEPTH):
        pre_token = data[starts[i] : starts[i + 1]]
        safe_splits = np.flatnonzero(~automaton.joins[pre_token[:-1], pre_token[1:]])
        split_offsets.append(starts[i] + 1 + safe_splits[::8])
    return np.sort(np.concatenate(split_offsets), kind="stable")


def _count_pieces(pre_tokens: pa.BinaryArray, automaton: _PieceAutomaton) -> np.ndarray:
    """Count the pieces in each distinct pre-token, building one trie per sorted chunk."""
    counts = np.zeros(len(pre_tokens), np.int64)
    is_long = pc.binary_length(pre_tokens).to_numpy() > _TRIE_DEPTH
    if is_long.any():
        counts[is_long] = list(
            _walk_chains(pre_tokens.filter(is_long).to_pylist(), automaton)
        )

    order = pc.sort_indices(pre_tokens).to_numpy()
    order = order[~is_long[order]]
    data, offsets = utf8_bytes(pre_tokens.take(order))
    for chunk in slice_by_cost(np.diff(offsets), _TRIE_BYTES):
        counts[order[chunk]] = _walk_trie(
            data, offsets[:-1][chunk], offsets[1:][chunk], automaton
        )
    return counts


def _walk_chains(pre_tokens: list[bytes], automaton: _PieceAutomaton) -> Iterator[int]:
    """Apply the ``_walk_trie`` recurrence to each pre-token, in linear time and constant memory."""
    transitions = {
        edge: state for state, edge in enumerate(automaton.edges.tolist(), 1)
    }
    scores = automaton.scores.tolist()
    for pre_token in pre_tokens:
        # Counts are negated so that max() picks the highest score, then the fewest pieces.
        best, active = (0.0, 0), {}
        for byte in pre_token:
            active[0] = best
            active = {
                transitions.get(state * 256 + byte): base
                for state, base in active.items()
            }
            active.pop(None, None)
            best = max(
                (score + scores[state], n - 1) for state, (score, n) in active.items()
            )
        yield -best[1]


def _walk_trie(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: _PieceAutomaton
) -> np.ndarray:
    """Count the pieces in sorted pre-tokens by building and scoring a trie level by level.

    Each node tracks *active matches*, one per suffix of its path that is a prefix of some piece.
    A match holds the automaton state, plus the forward score and count of the ancestor where the
    suffix starts. A child advances its parent's matches by one byte and takes its score from the
    best match that is a complete piece.
    """
    piece_counts = np.zeros(len(starts), np.int64)
    word_idx = np.arange(len(starts))
    node = np.zeros(len(starts), np.int64)
    cursor = starts
    active_offsets = np.array([0, 1])
    state = np.zeros(1, np.int64)
    score = np.zeros(1)
    count = np.zeros(1, np.int64)
    while len(word_idx):
        child_keys = node * 256 + data[cursor]
        child_offsets = run_offsets(child_keys)
        parent, byte = np.divmod(child_keys[child_offsets[:-1]], 256)
        node = np.repeat(np.arange(len(parent)), np.diff(child_offsets))

        sizes = np.diff(active_offsets)[parent]
        source = ranges(active_offsets[parent], sizes)
        child = np.repeat(np.arange(len(sizes)), sizes)
        edge_keys = state[source] * 256 + byte[child]
        edge = np.searchsorted(automaton.edges, edge_keys)
        matched = np.flatnonzero(automaton.edges.take(edge, mode="clip") == edge_keys)
        source = source[matched]
        child = child[matched]
        state = edge[matched] + 1
        score, count = score[source], count[source]

        # Every single byte is a piece, so each child has at least one complete match.
        offsets = run_offsets(child)
        final_scores = score + automaton.scores[state]
        best_score = np.maximum.reduceat(final_scores, offsets[:-1])
        candidates = np.where(
            final_scores == best_score[child], count + 1, np.iinfo(np.int64).max
        )
        min_count = np.minimum.reduceat(candidates, offsets[:-1])

        state = np.insert(state, offsets[1:], 0)
        score = np.insert(score, offsets[1:], best_score)
        count = np.insert(count, offsets[1:], min_count)
        active_offsets = offsets + np.arange(len(offsets))

        piece_counts[word_idx] = min_count[node]
        has_next = cursor + 1 < ends[word_idx]
        word_idx = word_idx[has_next]
        node = node[has_next]
        cursor = cursor[has_next] + 1
    return piece_counts
