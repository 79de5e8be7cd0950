"""Exact similarity verification of candidate documents, in work units of bounded size.

Candidates arrive as *neighbourhoods*: each row has a ``pivot``, a ``doc_id`` that may be similar to
the pivot or any other member, and that document's ``cost`` in bytes. A neighbourhood is partitioned
into *blocks*, and a *tile* consists of one or two blocks. A task compares the documents in a tile
and emits at most one edge per document rather than every similar pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyfold.llm.batches import (
    MIB,
    rebatch_by_size,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    run_offsets,
    rebatch_by_key,
)
from tallyfold.llm.corpus import join_aggregate
from tallyfold.llm.probminhash import (
    WeightedSets,
    probability_jaccard,
    similarity_upper_bound,
    weighted_shingles,
)
from tallyfold.operators.joins import join_lookup
from tallyfold.sources.scratch import materialize


def build_pivot_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build one tile per block of each neighbourhood, replicating the pivot to every tile."""
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("cost") / block_bytes).alias("blocks")
    )
    num_blocks = col("blocks")
    block_ids = when(
        col("doc_id") == col("pivot"), _range_array(lit(0), num_blocks)
    ).otherwise(array(_block_id(num_blocks)))
    return (
        join_aggregate(members, block_counts)
        .withColumn("block", explode(block_ids))
        .withColumns({"tile": concat_ws("/", "pivot", "block"), "label": col("doc_id")})
    )


def build_block_pair_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering all member pairs in a neighbourhood, except those ``camp`` excludes.

    ``camp`` is a two-bit mask. Members whose masks share a set bit do not need to be compared.
    """
    mask = col("camp")
    counts = col("counts")
    mask_values = range(4)
    costs = [F.sum(when(mask == n, col("cost")).otherwise(0)) for n in mask_values]
    block_counts = members.groupBy("pivot").agg(
        array(*[ceil(cost / block_bytes) for cost in costs]).alias("counts")
    )
    offsets = [sum((counts[i] for i in range(n)), lit(0)) for n in mask_values]
    partners = [
        _range_array(offsets[n], when(mask.bitwiseAND(n) == 0, counts[n]))
        for n in mask_values
    ]
    tile_id = concat_ws(
        "/", "pivot", least("block", "partner"), greatest("block", "partner")
    )
    return (
        join_aggregate(members, block_counts)
        .withColumn("block", array(*offsets)[mask] + _block_id(counts[mask]))
        .withColumn("partner", explode(concat(*partners)))
        .withColumn("tile", tile_id)
    )


def verified_links(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return edges (a, b) between the labels connected by similar documents within each tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(rebatch_by_size(batches, MIB), "tile"):
            sets = weighted_shingles(batch["text"], width)
            blocks = batch["block"].to_numpy()
            labels = batch["label"].to_numpy().copy()
            tile_offsets = run_offsets(
                batch["tile"].to_numpy(zero_copy_only=False)
            ).tolist()
            for start, end in zip(tile_offsets, tile_offsets[1:]):
                tile = slice(start, end)
                _merge_similar(
                    sets.between(start, end), blocks[tile], labels[tile], threshold
                )
            yield pa.record_batch({"a": batch["label"], "b": labels})

    tiles = materialize(
        tiles.select("doc_id", "pivot", "tile", "block", "label"), "tiles"
    )
    return (
        join_lookup(texts, tiles)
        .repartition("tile")
        .sortWithinPartitions("tile", "block", col("doc_id") != col("pivot"))
        .mapInArrow(verify_partition, "a long, b long")
        .filter("a != b")
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _range_array(start: Column, count: Column) -> Column:
    return when(count > 0, sequence(start.cast("long"), start + count - 1)).otherwise(
        array()
    )


def _merge_similar(
    sets: WeightedSets, blocks: np.ndarray, labels: np.ndarray, threshold: float
) -> None:
    """Merge the ``labels`` of similar sets in place, keeping the minimum label.

    In a two-block tile, only cross-block pairs are compared. A pair is skipped if it is already
    connected, or if shingles that occur nowhere else in the tile put the threshold out of reach.
    """
    totals = np.add.reduceat(sets.weights, sets.offsets[:-1])
    sizes = np.diff(sets.offsets)
    _, codes, doc_freqs = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    weights = sets.weights[is_shared]
    set_ids = offsets_to_run_ids(sets.offsets)[is_shared]
    shared_sizes = np.bincount(set_ids, minlength=len(labels))
    shared_totals = np.bincount(set_ids, weights, minlength=len(labels))
    offsets = lengths_to_offsets(shared_sizes)

    def max_shared_fraction(rows: np.ndarray | int, overlap: np.ndarray) -> np.ndarray:
        # Every shingle outside the intersection has a weight of at least 1.
        return (
            np.minimum(shared_totals[rows], totals[rows] - sizes[rows] + overlap)
            / totals[rows]
        )

    second_block_start = np.searchsorted(blocks, blocks[-1])
    weight_in_a = np.zeros(len(doc_freqs))
    for a in range(second_block_start or len(labels)):
        start = second_block_start or a + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[a])
        overlap = np.minimum(shared_sizes[a], shared_sizes[candidates])
        upper_bound = similarity_upper_bound(
            max_shared_fraction(a, overlap), max_shared_fraction(candidates, overlap)
        )
        candidates = candidates[(upper_bound >= threshold) & (overlap > 0)]
        if not len(candidates):
            continue

        a_slice = slice(*offsets[a : a + 2])
        candidate_idx = ranges(offsets[candidates], shared_sizes[candidates])
        weight_in_a[codes[a_slice]] = weights[a_slice]
        x = weight_in_a[codes[candidate_idx]]
        weight_in_a[codes[a_slice]] = 0
        y = weights[candidate_idx] * (x > 0)
        bounds = lengths_to_offsets(shared_sizes[candidates])
        x_fraction = np.add.reduceat(x, bounds[:-1]) / totals[a]
        y_fraction = np.add.reduceat(y, bounds[:-1]) / totals[candidates]
        for i in np.flatnonzero(
            similarity_upper_bound(x_fraction, y_fraction) >= threshold
        ):
            b = candidates[i]
            common_idx = bounds[i] + np.flatnonzero(x[bounds[i] : bounds[i + 1]])
            low, high = sorted((labels[a], labels[b]))
            if (
                low != high
                and probability_jaccard(x[common_idx], y[common_idx], *totals[[a, b]])
                >= threshold
            ):
                labels[labels == high] = low
