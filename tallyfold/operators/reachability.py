"""Descendant aggregates for graphs with many multi-parent nodes, without a transitive closure.

A depth-first search labels a group's nodes so that each node and its descendants form a few label
ranges (Agrawal, Borgida and Jagadish, "Efficient Management of Transitive Relationships", 1989).
Transitively implied edges add no ranges, and the nodes of a strongly connected component share one
label. Each range is then split into aligned power-of-two blocks. Spark aggregates each block once,
then merges the block aggregates for each node.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode
from pyspark.sql.types import ArrayType, LongType

from tallyfold.operators.subtotals import Measure, merge_aggregates
from tallyfold.sources.scratch import materialize

Range = tuple[int, int]


def aggregate_by_ranges(
    edges_df: DataFrame, node_measures_df: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute ``aggregate_descendants`` from distinct (group, node, parent) edges.

    Each group must fit in a single task.
    """
    schema = edges_df.select("group", "node").schema
    for col_name in ("lies_in", "owns"):
        schema = schema.add(col_name, ArrayType(LongType()))
    partitioned_df = edges_df.select("group", "node", "parent").repartition("group")
    assignments_df = partitioned_df.sortWithinPartitions("group").mapInArrow(
        _assign_blocks, schema
    )
    blocks_df = materialize(assignments_df, "blocks")
    block_totals_df = (
        blocks_df.join(node_measures_df, "node", "left")
        .withColumn("block", explode("lies_in"))
        .groupBy("group", "block")
        .agg(count("*").alias("members"), *merge_aggregates(measures))
    )
    return (
        blocks_df.select("group", "node", explode("owns").alias("block"))
        .join(block_totals_df, ["group", "block"])
        .groupBy("node")
        .agg(F.sum("members").alias("members"), *merge_aggregates(measures))
    )


def _assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the block assignments for each node.

    ``lies_in`` lists the used blocks that contain the node, and ``owns`` lists the blocks that
    cover the node and its descendants.
    """
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    rows = []
    for group, group_edges in groupby(edges, itemgetter(0)):
        labels, descendant_ranges = _compute_descendant_ranges(
            [edge[1:] for edge in group_edges]
        )
        # Block IDs use binary heap indexing, with the node labels as leaves.
        num_leaves = 1 << len(descendant_ranges).bit_length()
        descendant_blocks = [
            list(_aligned_blocks(ranges, num_leaves)) for ranges in descendant_ranges
        ]
        used_blocks = set().union(*descendant_blocks)
        for node, label in labels.items():
            path_to_root = (
                (num_leaves + label) >> level
                for level in range(num_leaves.bit_length())
            )
            containing_blocks = [
                block for block in path_to_root if block in used_blocks
            ]
            rows.append(
                {
                    "group": group,
                    "node": node,
                    "lies_in": containing_blocks,
                    "owns": descendant_blocks[label],
                }
            )
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _compute_descendant_ranges(edges: list[tuple]) -> tuple[dict, list[list[Range]]]:
    """Return each node's label and, per label, the ranges covering it and its descendants.

    Uses Tarjan's strongly connected components algorithm.
    """
    children = defaultdict(list)
    for node, parent in sorted(edges):
        children[parent].append(node)
    # Start from the roots to keep descendant ranges contiguous. Randomize their order, since
    # sorted order can fragment the ranges.
    non_roots = {node for node, _ in edges}
    start_nodes = sorted(
        Random(0).sample(list(children), len(children)), key=non_roots.__contains__
    )

    labels, descendant_ranges, stack_index, lowlink, scc_stack = {}, [], {}, {}, []
    dfs_stack = [(None, iter(start_nodes))]
    while dfs_stack:
        node, remaining_children = dfs_stack[-1]
        child = next(
            (child for child in remaining_children if child not in stack_index), None
        )
        if child is not None:
            stack_index[child] = lowlink[child] = len(scc_stack)
            scc_stack.append(child)
            dfs_stack.append((child, iter(children[child])))
            continue
        dfs_stack.pop()
        if not dfs_stack:
            break
        lowlink[node] = min(
            lowlink[n] for n in (node, *children[node]) if n not in labels
        )
        if lowlink[node] == stack_index[node]:
            component, label = scc_stack[stack_index[node] :], len(descendant_ranges)
            del scc_stack[stack_index[node] :]
            child_labels = {
                labels[c]
                for member in component
                for c in children[member]
                if c in labels
            }
            labels |= dict.fromkeys(component, label)
            child_ranges = [
                span
                for child_label in child_labels
                for span in descendant_ranges[child_label]
            ]
            descendant_ranges.append(_merge_ranges([(label, label + 1), *child_ranges]))
    return labels, descendant_ranges


def _merge_ranges(ranges: list[Range]) -> list[Range]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _aligned_blocks(ranges: list[Range], num_leaves: int) -> Iterator[int]:
    for start, end in ranges:
        while start < end:
            block_size = min(
                start & -start or num_leaves, 1 << (end - start).bit_length() - 1
            )
            yield (num_leaves + start) // block_size
            start += block_size
