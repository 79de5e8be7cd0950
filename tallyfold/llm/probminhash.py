"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions" (2018). With equal weights it reduces to the standard Jaccard index.
Signatures follow Ertl, "ProbMinHash" (2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfold.llm.batches import (
    mix,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    split_words,
)

# The increment of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)

# How many of an arrival's 64 random bits select its register. The rest determine its waiting time.
_REGISTER_BITS = 24


class WeightedSets(NamedTuple):
    """Set ``i`` is ``elements[offsets[i]:offsets[i + 1]]``: sorted, distinct and never empty."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def between(self, start: int, end: int) -> "WeightedSets":
        """Return the sets from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        element_slice = slice(offsets[0], offsets[-1])
        return WeightedSets(
            self.elements[element_slice],
            self.weights[element_slice],
            offsets - offsets[0],
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each set's elements and weights."""
        pairs = np.stack([self.elements, self.weights.view(np.uint64)], axis=1)
        return [
            xxhash.xxh3_128_digest(part) for part in np.split(pairs, self.offsets[1:-1])
        ]


def weighted_shingles(texts: pa.Array, ngram_size: int) -> WeightedSets:
    """Return each text's hashed word n-grams, ignoring case and ASCII punctuation.

    A shingle that occurs n times has weight 1 + ln n, so repeated shingles count for more without
    dominating. A text shorter than ``ngram_size`` words is a single shingle. So is a text with no
    words, which matches only its exact duplicates.
    """
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(np.maximum(lengths, ngram_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], lengths)] = words.hashes()
    for text_idx in np.flatnonzero(lengths == 0):
        padded[starts[text_idx]] = xxhash.xxh3_64_intdigest(
            texts[text_idx].as_py().encode()
        )

    shingles = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        shingles = shingles * _STEP + padded[offset : offset + len(shingles)]
    counts = np.diff(starts) - ngram_size + 1
    shingles = mix(shingles[ranges(starts[:-1], counts)])
    bounds = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()

    is_run_start = np.concatenate(([True], shingles[1:] != shingles[:-1], [True]))
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    # Round so that last-bit differences in the logarithm don't make weights platform-dependent.
    weights = (1 + np.log(np.diff(run_starts))).round(9)
    return WeightedSets(
        shingles[run_starts[:-1]], weights, np.searchsorted(run_starts, bounds)
    )


def compute_signatures(sets: WeightedSets, n_registers: int) -> np.ndarray:
    """Compute one signature row per set. Per-register collision probability equals set similarity.

    Each element generates arrivals from a Poisson process seeded by its hash, with its weight as
    the rate. Each arrival is assigned to a random register, which keeps the earliest element. An
    element stops once its arrival time exceeds the times in all of its set's registers, so n
    elements and m registers take about n + m ln m arrivals instead of n * m.
    """
    shape = (len(sets.offsets) - 1, n_registers)
    min_times = np.full(shape, np.inf)
    signatures = np.zeros(shape, np.uint64)
    elements = sets.elements
    rates = sets.weights
    set_ids = offsets_to_run_ids(sets.offsets)
    last_times, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        batch_size = min(max(n_draws // 2, 1), 64)
        draws = np.arange(n_draws + 1, n_draws + batch_size + 1, dtype=np.uint64)
        bits = mix(elements + draws[:, None] * _STEP)
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2.0 ** (
            64 - _REGISTER_BITS
        )
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        low_bits = bits.view(np.int64) & (1 << _REGISTER_BITS) - 1
        register_idx = set_ids * n_registers + (
            low_bits * n_registers >> _REGISTER_BITS
        )

        np.minimum.at(min_times.ravel(), register_idx.ravel(), times.ravel())
        min_idx = np.nonzero(min_times.take(register_idx) == times)
        signatures.ravel()[register_idx[min_idx]] = elements[min_idx[1]]

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
        elements = elements[active]
        rates = rates[active]
        set_ids = set_ids[active]
        last_times = times[-1][active]
        n_draws += batch_size
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit key per LSH band of each signature, salted so keys differ across bands."""
    salts = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * _STEP
    salted = mix(signatures + salts).reshape(len(signatures), n_bands, -1)
    return salted.sum(axis=2).view(np.int64)


def probability_jaccard(
    x: np.ndarray, y: np.ndarray, x_total: float, y_total: float
) -> float:
    """Compute the exact similarity from each set's weights on the intersection and total weight.

    This is the sum over common i of 1 / (sum over all j of max(x[j] / x[i], y[j] / y[i])). Sorted
    by x / y, the max is the y term before i and the x term from i on, so prefix sums suffice.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = x_total - (np.cumsum(x) - x)
    y_prefix_sum = y_total - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_upper_bound(x_overlap: np.ndarray, y_overlap: np.ndarray) -> np.ndarray:
    """Return the maximum similarity of sets that share at most these fractions of their weight."""
    product = x_overlap * y_overlap
    return product / np.maximum(x_overlap + y_overlap - product, np.finfo(float).tiny)
