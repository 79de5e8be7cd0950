"""Traverse hierarchies of any depth, including those with cycles and multi-parent nodes.

Both operators take ``edges``, a table of ``node`` and ``parent``. Self-loops and rows with a null
are ignored as edges, but still define nodes. Long chains are traversed by pointer doubling: each
iteration jumps twice as far as the previous one, so a million-edge chain takes twenty iterations,
each with one row per node. Every iteration is materialized in the shared scratch directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from tallyfold.functions.columns import columns, row_struct
from tallyfold.operators.columns import union_by_name
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import anti_join, join, semi_join
from tallyfold.operators.reachability import aggregate_by_ranges
from tallyfold.operators.skew import max_rows_per_task
from tallyfold.operators.subtotals import Measure, merge_aggregates
from tallyfold.sources.scratch import materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its root (``top``) and its ``depth`` below that root.

    A multi-parent node follows its minimum parent. If the chain reaches a cycle, both are null.
    """
    traversal = _PointerDoubling(
        _parent_range(edges).select("node", col("least_parent").alias("parent"))
    )
    return union_by_name([traversal.arrived(), traversal.under_way[-1].select("node")])


def aggregate_descendants(
    edges: DataFrame, node_values: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate the measures over each ``node`` and its descendants, counting them in ``members``.

    ``node_values`` has at most one row per node, with that node's own measures. A node's descendants
    are all nodes with a path to it. The node and each descendant are counted once.

    Enumerating all ancestor-descendant pairs would be quadratic for a long chain or a large cycle.
    Connected components small enough for one task are encoded as ranges instead, regardless of
    their structure. Larger components use pointer doubling.
    """
    valid_edges = materialize(_drop_self_loops(edges).distinct(), "links")
    components = connected_components(valid_edges.toDF("a", "b")).toDF("node", "group")
    component_edges = materialize(
        join(valid_edges, components, ["node"], hot="left"), "grouped-links"
    )
    # An edge costs a task about as much as ten ordinary rows.
    large_components = (
        component_edges.groupBy("group")
        .count()
        .filter(col("count") > max_rows_per_task(valid_edges) // 10)
    )
    large_components = materialize(large_components, "large-groups")
    totals = aggregate_by_ranges(
        anti_join(component_edges, large_components, ["group"]), node_values, measures
    )
    if not large_components.isEmpty():
        large_component_edges = materialize(
            semi_join(component_edges, large_components, ["group"]).drop("group"),
            "links",
        )
        totals = totals.unionByName(
            _aggregate_by_doubling(large_component_edges, node_values, measures)
        )

    nodes = edges.select(explode(array("node", "parent")).alias("node")).distinct()
    isolated_nodes = anti_join(
        nodes.join(node_values, "node", "full").dropna(subset="node"),
        components,
        ["node"],
    )
    isolated_totals = isolated_nodes.groupBy("node").agg(
        count("*").alias("members"), *merge_aggregates(measures)
    )
    return totals.unionByName(isolated_totals)


def _aggregate_by_doubling(
    edges: DataFrame, node_values: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute ``aggregate_descendants`` by pointer doubling for the nodes in ``edges``.

    The graph is split into trees at the forks (nodes with multiple parents). Within a tree, totals
    are propagated upwards. Only forks are paired with each of their ancestors, which then count
    the fork's entire tree once.
    """
    measures = {"members": Measure(count("*"), F.sum), **measures}
    nodes = materialize(_parent_range(edges), "nodes")
    is_fork = col("least_parent") != col("greatest_parent")
    traversal = _PointerDoubling(
        nodes.select("node", when(~is_fork, col("least_parent")).alias("parent"))
    )
    tree_nodes = materialize(
        union_by_name(
            [traversal.arrived().withColumn("on_cycle", lit(False)), traversal.cycles()]
        )
        .join(node_values, "node", "left")
        .withColumn("members", lit(1))
        .select("node", col("top").alias("tree"), "on_cycle", *columns(measures)),
        "trees",
    )
    fork_edges = semi_join(_drop_self_loops(edges), nodes.filter(is_fork), ["node"])
    cycle_roots = tree_nodes.filter(col("on_cycle") & (col("node") == col("tree")))
    whole_tree_refs = _entry_points(fork_edges, tree_nodes).union(
        cycle_roots.select("node", "tree")
    )

    contributions = union_by_name(
        [
            tree_nodes.filter(~col("on_cycle"))
            .drop("on_cycle")
            .withColumn("whole", lit(False)),
            whole_tree_refs.withColumn("whole", lit(True)),
        ]
    )
    contributions = _propagate_to_ancestors(
        contributions, traversal, tree_nodes.filter("on_cycle"), measures
    )

    tree_totals = tree_nodes.groupBy("tree").agg(
        struct(*merge_aggregates(measures)).alias("of_tree")
    )
    contribution = when(col("whole"), col("of_tree")).otherwise(row_struct(measures))
    descendant_totals = (
        join(contributions, tree_totals, ["tree"], hot="left")
        .select(col("node").alias("at"), contribution.alias("counted"))
        .select("at", "counted.*")
        .groupBy("at")
        .agg(*merge_aggregates(measures))
    )
    # All nodes in a cycle have the same descendants, so the cycle's root represents them.
    representative = when(col("on_cycle"), col("tree")).otherwise(col("node"))
    representatives = tree_nodes.select("node", representative.alias("at"))
    return join(representatives, descendant_totals, ["at"], hot="left").drop("at")


class _PointerDoubling:
    """Pointer doubling over a table with at most one ``parent`` per ``node``.

    ``under_way[k]`` holds the nodes with an ancestor 2**k edges up. ``target`` is that ancestor and
    ``least`` is the minimum node ID visited. Iteration stops once all pending nodes lead to cycles.
    """

    def __init__(self, parents: DataFrame):
        self.under_way: list[DataFrame] = []
        self._at_top: list[DataFrame] = []
        is_root = col("parent").isNull()
        self._store(
            parents.select(
                "node",
                coalesce("parent", "node").alias("target"),
                col("parent").alias("least"),
                (~is_root).cast("long").alias("depth"),
                is_root.alias("at_top"),
            )
        )
        # Iteration k resolves all depths below 2**k. If no node is at max_depth, none is deeper.
        max_depth = 0
        while not self._at_top[-1].filter(col("depth") == max_depth).isEmpty():
            self._double()
            max_depth = 2 * max_depth + 1

    def arrived(self) -> DataFrame:
        """Return ``node``, ``top`` and ``depth`` for the nodes that reach a root."""
        return union_by_name(self._at_top).select(
            "node", col("target").alias("top"), col("depth").cast("int")
        )

    def cycles(self) -> DataFrame:
        """Return each ``node`` reaching a cycle, the cycle's minimum ID as ``top``, and ``on_cycle``."""
        while True:
            pending_df = self.under_way[-1]
            jump_targets = semi_join(pending_df, pending_df, ["node"], ["target"])
            # The targets are exactly the cycle nodes once a jump only permutes them, and the
            # jump spans a full cycle once every minimum ID has propagated back to its own node.
            has_converged = (count("*") == count_distinct("target")) & (
                count_if(col("least") == col("node")) == count_distinct("least")
            )
            if jump_targets.select(has_converged).first()[0]:
                break
            self._double()
        cycle_roots = jump_targets.select(
            col("node").alias("target"), col("least").alias("top")
        )
        return (
            join(pending_df, cycle_roots, ["target"], hot="left")
            .join(
                jump_targets.select("node", lit(True).alias("on_cycle")), "node", "left"
            )
            .select("node", "top", col("on_cycle").isNotNull().alias("on_cycle"))
        )

    def _double(self) -> None:
        pending_df = self.under_way[-1]
        next_pointers = union_by_name([pending_df, *self._at_top])
        next_pointers = next_pointers.select(
            col("node").alias("target"), struct("*").alias("ahead")
        )
        self._store(
            join(pending_df, next_pointers, ["target"], hot="left").select(
                "node",
                "ahead.target",
                least("least", "ahead.least").alias("least"),
                (col("depth") + col("ahead.depth")).alias("depth"),
                "ahead.at_top",
            )
        )

    def _store(self, pointers: DataFrame) -> None:
        materialized_df = materialize(pointers.hint("rebalance"), "climb")
        self._at_top.append(materialized_df.filter(col("at_top")))
        self.under_way.append(materialized_df.filter(~col("at_top")))


def _entry_points(fork_edges: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Pair each fork's ``tree`` with every ``node`` where its paths enter a tree, and their roots."""
    parent_roots = tree_nodes.select(
        col("node").alias("parent"), col("tree").alias("top")
    )
    cross_edges = join(
        fork_edges.withColumnRenamed("node", "fork"),
        parent_roots,
        ["parent"],
        hot="left",
    )
    cross_edges = materialize(cross_edges.distinct(), "crossings")
    fork_graph = semi_join(
        cross_edges.select("fork", "top"), cross_edges, ["top"], ["fork"]
    )
    reachable_df = cross_edges.unionByName(
        _compose_paths(_transitive_closure(fork_graph), cross_edges)
    )
    entry_nodes = explode(array("parent", "top"))
    return reachable_df.select(entry_nodes.alias("node"), col("fork").alias("tree"))


def _transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each ``fork`` with every ``top`` reachable from it.

    Iteration k has all pairs fewer than 2**k edges apart and extends only the frontier, the pairs
    exactly 2**k apart. Along a chain, each pair is therefore found once.
    """
    closure = edges.limit(0)
    frontier = materialize(edges.distinct(), "farthest")
    while not frontier.isEmpty():
        extended_paths = union_by_name(
            [closure, frontier, _compose_paths(frontier, closure)]
        )
        closure = materialize(extended_paths.distinct(), "reached")
        next_frontier = (
            _compose_paths(frontier, frontier)
            .distinct()
            .join(closure, ["fork", "top"], "anti")
        )
        frontier = materialize(next_frontier, "farthest")
    return closure


def _compose_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate paths by joining ``top`` in ``first`` to ``fork`` in ``second``."""
    next_paths = second.withColumnRenamed("fork", "via")
    return join(first.withColumnRenamed("top", "via"), next_paths, ["via"]).drop("via")


def _propagate_to_ancestors(
    contributions: DataFrame,
    traversal: _PointerDoubling,
    cycle_nodes: DataFrame,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add each node's contributions to all ancestors in its tree, excluding nodes on a cycle.

    After the jumps of length 2**k, a node has the contributions from under 2**(k+1) edges below it.
    """
    for level in traversal.under_way[:-1]:
        jumps = anti_join(level, cycle_nodes, ["target"], ["node"]).select(
            "node", "target"
        )
        contributions = (
            contributions.join(jumps, "node", "left")
            .withColumn("node", explode(array("node", "target")))
            .filter(col("node").isNotNull())
            .groupBy("node", "tree")
            .agg(bool_or("whole").alias("whole"), *merge_aggregates(measures))
        )
    return materialize(contributions, "parts")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").filter(col("node") != col("parent"))


def _parent_range(edges: DataFrame) -> DataFrame:
    """Return every node in ``edges`` with its minimum and maximum parent, null if it has none."""
    valid_parent = when(col("node") != col("parent"), col("parent"))
    child_nodes = edges.select("node", valid_parent.alias("parent"))
    parent_nodes = edges.select(col("parent").alias("node"))
    return (
        union_by_name([child_nodes, parent_nodes])
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min("parent").alias("least_parent"),
            F.max("parent").alias("greatest_parent"),
        )
    )
