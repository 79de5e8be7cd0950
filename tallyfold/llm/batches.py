"""NumPy helpers for the work inside a task, on batches of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIB = 1024 * 1024

# What a row costs besides its text, so that a batch of tiny texts is bounded too.
ROW_BYTES = 1024

# A word is a run of ASCII letters, digits and anything beyond ASCII. This table lowers A-Z and
# turns every byte that separates words into zero.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower()


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word in turn, the same in every batch."""
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split at every ASCII character but letters and digits, and lower-case A-Z."""
    data, bounds = utf8_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    folded = np.insert(folded, bounds, 0)
    in_word = folded != 0
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = binary_array(
        folded[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy(),
        np.searchsorted(starts, bounds + np.arange(len(bounds))),
    )


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, end to end, and the offsets that part them."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The values that ``offsets`` cut out of the bytes of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and then where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)`` for each start in turn."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and then where the last ends."""
    is_edge = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_edge[1:-1])
    return np.flatnonzero(is_edge)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The total of each run of integers, 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, by the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each cost under ``limit``, not counting their last element."""
    cuts = run_offsets(lengths_to_offsets(costs)[:-1] // limit).tolist()
    return map(slice, cuts[:-1], cuts[1:])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``limit`` bytes in the column ``text``.

    After the last one, the memory that working on them has freed is handed back.
    """
    for batch in batches:
        costs = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        for rows in slice_by_cost(costs, limit):
            yield batch[rows]
    release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that none ends within a key's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_group = run_offsets(batch[key].to_numpy(zero_copy_only=False))[-2]
        if last_group or (held and held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def release_memory() -> None:
    """Hand freed memory back. A worker outlives its task, and would hold on to it while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
