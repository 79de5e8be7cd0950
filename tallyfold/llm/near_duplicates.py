"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

1. Documents with identical weighted shingles are deduplicated, so copies add no further cost.
2. Signatures are split into bands. Each LSH bucket is assigned to its *pivot*, the member with the
   most collisions overall. A pivot's buckets form its *candidate group*, which lists a set of near
   duplicates once instead of once per band.
3. Each candidate group is verified in tiles built around its pivot. This fully resolves small
   groups and connects a large set of near duplicates in linear time.
4. A large candidate group may still span several clusters, such as pages with shared boilerplate.
   Counting the shingles that occur in multiple clusters rules out cross-cluster matches for most
   documents. The rest are compared in a second round of tiles, so no candidate is missed.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    min_by,
    struct,
    when,
)

from tallyfold.functions.columns import row_struct
from tallyfold.llm.batches import MIB, ROW_BYTES, rebatch_by_size, offsets_to_run_ids
from tallyfold.llm.corpus import (
    limit_arrow_batch_size,
    select_texts,
    semi_join_ids,
    join_aggregate,
    anti_join_ids,
)
from tallyfold.llm.probminhash import band_keys, compute_signatures, weighted_shingles
from tallyfold.llm.tiles import (
    build_pivot_tiles,
    build_block_pair_tiles,
    verified_links,
)
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import join_lookup
from tallyfold.sources.scratch import materialize, materialize_result

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


class MatchConfig(NamedTuple):
    """Similarity, LSH banding and block size settings for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    block_bytes: int = 4 * MIB

    def miss_probability(self) -> float:
        """Return the LSH false negative rate for a pair at the threshold (0.00006 by default)."""
        return (1 - self.threshold**self.rows_per_band) ** self.bands


def near_duplicate_classes(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the lowest id in its cluster.

    Two documents are linked if the probability Jaccard similarity of their ``weighted_shingles``
    meets the threshold, and clusters are the connected components. Null text is treated as empty.
    Rows with the same id form one document and are counted in ``n_rows``. Null ids are excluded.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")

    def build() -> DataFrame:
        sketch_batches = partial(_compute_sketches, matching=matching)
        schema = "doc_id long, cost long, digest binary, buckets array<long>"
        sketches = materialize(texts.mapInArrow(sketch_batches, schema), "sketches")
        labels = _label_components(texts, sketches, matching).toDF("doc_id", "label")
        row_counts = sketches.groupBy("doc_id").agg(count("*").alias("n_rows"))
        class_id = coalesce("label", "doc_id").alias("class_id")
        return row_counts.join(labels, "doc_id", "left").select(
            "doc_id", class_id, "n_rows"
        )

    with limit_arrow_batch_size(docs.sparkSession):
        return materialize_result(docs.sparkSession, "classes", build)


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, unchanged.

    Among rows with the same id, keep one whose text sorts first. Rows with a null id are all kept.
    """
    clusters = near_duplicate_classes(docs, matching)
    unique_docs = anti_join_ids(
        docs, clusters.filter("doc_id != class_id OR n_rows > 1")
    )
    duplicate_ids = clusters.filter("doc_id = class_id AND n_rows > 1")
    if duplicate_ids.isEmpty():
        return unique_docs
    first_row = min_by(row_struct(docs.columns), struct("text")).alias("row")
    return unique_docs.union(
        semi_join_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, MIB):
        shingle_sets = weighted_shingles(batch["text"], matching.shingle_words)
        keys = band_keys(
            compute_signatures(shingle_sets, matching.bands * matching.rows_per_band),
            matching.bands,
        )
        offsets = np.arange(len(batch) + 1) * matching.bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "cost": pc.add(
                    pc.binary_length(batch["text"]).cast(pa.int64()), ROW_BYTES
                ),
                "digest": shingle_sets.digests(),
                "buckets": pa.ListArray.from_arrays(offsets, keys.ravel()),
            }
        )


def _label_components(
    texts: DataFrame, sketches: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the ``connected_components`` of all verified pairs."""
    shingle_words = matching.shingle_words
    threshold = matching.threshold - _TOLERANCE
    unique_sketches = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"),
            count("*").alias("n_rows"),
            F.max("cost").alias("cost"),
            first("buckets").alias("buckets"),
        ),
        "originals",
    )
    duplicates = join_lookup(
        sketches, unique_sketches.filter("n_rows > 1").select("digest", "original")
    )
    members = materialize(_build_candidate_groups(unique_sketches), "members")
    tiles = build_pivot_tiles(members, matching.block_bytes)
    edges = verified_links(tiles, texts, shingle_words, threshold).union(
        duplicates["doc_id", "original"]
    )
    labels = materialize(connected_components(materialize(edges, "links")), "labels")

    multi_block_groups = tiles.filter(
        "blocks > 1 AND (doc_id != pivot OR block = 0)"
    ).select(*members.columns)
    if (
        multi_block_groups.isEmpty()
        or (
            mixed_groups := _find_multi_cluster_groups(multi_block_groups, labels)
        ).isEmpty()
    ):
        return labels
    candidates = _find_cross_cluster_candidates(
        mixed_groups, texts, shingle_words, threshold
    )
    tiles = build_block_pair_tiles(candidates, matching.block_bytes)
    edges = materialize(verified_links(tiles, texts, shingle_words, threshold), "links")
    return labels if edges.isEmpty() else connected_components(edges.union(labels))


def _build_candidate_groups(unique_sketches: DataFrame) -> DataFrame:
    doc_buckets = unique_sketches.select(
        col("original").alias("doc_id"), "cost", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    n_collisions = F.sum("others").over(Window.partitionBy("doc_id"))
    candidates = materialize(
        join_aggregate(doc_buckets, shared_buckets).withColumn(
            "collisions", n_collisions
        ),
        "colliding",
    )
    pivot_id = min_by("doc_id", struct(-col("collisions"), "doc_id")).alias("pivot")
    pivots = candidates.groupBy("bucket").agg(pivot_id)
    return (
        join_aggregate(candidates, pivots).select("pivot", "doc_id", "cost").distinct()
    )


def _find_multi_cluster_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of groups that span several clusters, with ``label`` and ``pivot_label``."""
    labelled = join_lookup(members, labels.toDF("doc_id", "label"), "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
    group_summary = labelled.groupBy("pivot").agg(
        F.max(when(col("doc_id") == col("pivot"), col("label"))).alias("pivot_label"),
        (F.min("label") != F.max("label")).alias("is_mixed"),
    )
    return materialize(
        join_aggregate(labelled, group_summary.filter("is_mixed")), "contested"
    )


def _find_cross_cluster_candidates(
    mixed_groups: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return members that may match another cluster, with ``camp`` for ``build_block_pair_tiles``.

    A document's ``overlap`` is the fraction of its weight in shingles that also occur in another
    cluster. By ``similarity_upper_bound``, both overlaps of a matching pair are at least the
    threshold t, and one of them is at least 2t / (1 + t).
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, MIB):
            shingle_sets = weighted_shingles(batch["text"], shingle_words)
            row_ids = offsets_to_run_ids(shingle_sets.offsets)
            shares = (
                shingle_sets.weights
                / np.bincount(row_ids, shingle_sets.weights)[row_ids]
            )
            rows = batch.select(["doc_id", "label"]).take(row_ids)
            rows = rows.append_column(
                "shingle", pa.array(shingle_sets.elements.view(np.int64))
            )
            yield rows.append_column("share", pa.array(shares))

    shingles = join_lookup(
        texts, mixed_groups.select("doc_id", "label").distinct()
    ).mapInArrow(
        explode_shingles, "doc_id long, label long, shingle long, share double"
    )
    cross_cluster_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_spread")
    )
    overlaps = (
        join_aggregate(shingles, cross_cluster_flags.filter("is_spread"))
        .groupBy("doc_id")
        .agg(F.sum("share").alias("overlap"))
        .filter(col("overlap") >= threshold)
    )
    has_low_overlap = col("overlap") < 2 * threshold / (1 + threshold)
    in_pivot_cluster = col("label") == col("pivot_label")
    blocking_key = has_low_overlap.cast("int") + 2 * in_pivot_cluster.cast("int")
    return join_aggregate(mixed_groups, overlaps).withColumn("camp", blocking_key)
