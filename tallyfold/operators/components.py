"""Connected components by iterative graph contraction."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallyfold.operators.joins import join_lookup
from tallyfold.operators.skew import max_rows_per_task
from tallyfold.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the materialized edges (a, b) with its component's minimum ID as ``label``.

    In each iteration, every node selects its lowest-ranked neighbour, or itself, and nodes with the
    same selection merge. Ranks are node IDs at first and hashes later, which shrinks even a sorted
    chain by a constant factor. All steps are aggregations or joins that salt hot keys. Once the
    edge count is small enough, a single task finishes with union-find.
    """
    label_mappings: list[DataFrame] = []
    while not label_mappings or edges.count() > max_rows_per_task(edges):
        label_mappings.append(_compute_merge_labels(edges, len(label_mappings)))
        edges = materialize(_relabel_edges(edges, label_mappings[-1]), "links")

    labels = edges.coalesce(1).mapInArrow(_union_find, edges.schema)
    for label_mapping in reversed(label_mappings):
        final_labels = materialize(labels, "labels").toDF("label", "final")
        label = coalesce("final", "label").alias("label")
        labels = join_lookup(label_mapping, final_labels, "left").select("node", label)
    return labels


def _compute_merge_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's ``label`` for this iteration, preserving each component's minimum ID."""
    endpoints = array("a", "b")
    rank = xxhash64("other", lit(iteration)) if iteration else col("other")
    merge_targets = materialize(
        edges.withColumn("node", explode(endpoints))
        .withColumn("other", explode(endpoints))
        .groupBy("node")
        .agg(min_by("other", rank).alias("pick")),
        "picks",
    )
    if not iteration:
        return merge_targets.toDF("node", "label")
    min_labels = materialize(
        merge_targets.groupBy("pick").agg(F.min("node").alias("label")), "lowest"
    )
    return materialize(join_lookup(merge_targets, min_labels).drop("pick"), "names")


def _relabel_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(edges, label_mapping.toDF(endpoint, f"new_{endpoint}"))
    return (
        edges.filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from every node to the minimum node ID in its component."""
    parent = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        yield pa.record_batch(
            [list(parent), list(map(find_root, parent))], schema=batch.schema
        )
