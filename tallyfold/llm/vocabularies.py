"""Vocabulary loaders for pretrained tokenizers."""

import base64
import math
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

# The standard byte-level BPE split pattern without the \s+(?!\S) alternative, whose lookahead would
# require a backtracking regex engine for the whole text. It attaches the last character of a
# whitespace run to the next word; splitting the text at that position has the same effect.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

# The characters with the Unicode property White_Space.
_BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary in tiktoken format as a token-to-id mapping."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def byte_pair_encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text to token ids, treating special tokens as plain text."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    whitespace_re = re.compile(f"{_BLANK}{_BLANK}+")

    def encode(text: str) -> np.ndarray:
        offsets = [
            m.end() - 1 for m in whitespace_re.finditer(text) if m.end() < len(text)
        ]
        parts = [text[start:end] for start, end in zip([0, *offsets], [*offsets, None])]
        return np.concatenate(
            [encoding.encode_to_numpy(p, disallowed_special=()) for p in parts]
        )

    return encode


def read_unigram_scores(path: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log-probabilities.

    A unigram model stores log-probabilities directly. A BPE model's scores are integers that only
    rank pieces by frequency, so probabilities are estimated using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }
