"""Connected components and longest paths over edge tables.

Both algorithms shrink the graph iteratively without adding edges, stage each iteration's changes in
the shared directory, and use salted joins to handle skew from high-degree nodes.
"""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.operators.skew import salted_join
from duewise.workspace import release_staged, stage, stage_counted

_MAX_PATH_WEIGHT = 1 << 38


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges `a, b` with no self-loops.

    A component is identified by an arbitrary one of its nodes. Each iteration contracts nearby nodes
    and keeps the edges that remain between them. Contraction uses a newly seeded hash each time, so
    an iteration removes a constant fraction of the nodes on average regardless of id order, and the
    number of iterations is logarithmic in the size of the largest component.
    """
    edges, n_edges = stage_counted(edges.select("a", "b"))
    mappings = []
    while n_edges:
        node_mapping, n_nodes = stage_counted(
            _contract_nodes(edges, len(mappings), n_edges)
        )
        mappings.append((node_mapping, n_nodes))
        remaining_edges, n_edges = stage_counted(
            _contract_edges(edges, node_mapping, n_edges)
        )
        release_staged(edges)
        edges = remaining_edges
    if not mappings:
        return edges.toDF("node", "component")

    components, _ = mappings.pop()
    for node_mapping, n_rows in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        joined = salted_join(
            node_mapping,
            final_mapping,
            ["component"],
            "left",
            spread_by="node",
            n_rows=n_rows,
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def longest_paths(
    constraints: DataFrame, apply_weight: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the smallest `value` per `node` that satisfies all constraints `node, floor, parent, weight`.

    A node's value is at least each of its lower bounds (`floor`), and at least
    `apply_weight(parent value, weight)` for each row with a parent. Every parent needs its own row.
    `apply_weight` must be increasing in both arguments, and applying two weights in turn must equal
    applying their sum. Nodes in or downstream of a cycle have no value and are omitted.

    Initially, each iteration converts edges to resolved parents into lower bounds and bypasses any
    parent that has only one parent itself (pointer jumping). A logarithmic number of iterations
    reduces all chains to one step. Any remaining depth is processed one frontier at a time.
    """
    pending, n_edges = stage_counted(
        constraints.select("node", "floor", "parent", "weight"), "parent"
    )
    resolved, prev_n_edges, max_iterations = [], None, n_edges.bit_length() + 1
    while n_edges and n_edges != prev_n_edges and len(resolved) < max_iterations:
        prev_n_edges = n_edges
        relaxed, n_edges = stage_counted(
            _relax_edges(pending, apply_weight, n_edges), "parent"
        )
        resolved.append(relaxed.filter("is_retired"))
        pending = relaxed.filter(~F.col("is_retired")).drop("is_retired")

    nodes = pending.groupBy("node").agg(
        F.max("floor").alias("floor"), F.count("parent").alias("n_parents")
    )
    # If an iteration removed no edges, all remaining edges lead to cycles.
    if n_edges in (0, prev_n_edges):
        resolved.append(nodes.filter("n_parents = 0"))
    else:
        resolved += _iter_frontiers(
            stage(nodes),
            pending.filter(F.isnotnull("parent")).drop("floor"),
            apply_weight,
            n_edges,
        )
    return reduce(
        DataFrame.union, (df.select("node", "floor") for df in resolved)
    ).toDF("node", "value")


def add_weights(first: Column, second: Column) -> Column:
    """Add two weights, capped far above any real path weight because cycles accumulate without bound."""
    total = first + second
    return F.when(total > _MAX_PATH_WEIGHT, _MAX_PATH_WEIGHT).otherwise(total)


def _contract_nodes(edges: DataFrame, seed: int, n_edges: int) -> DataFrame:
    """Hop twice to the neighbour with the lowest hash and map each node to the lower-hash node of the two.

    Excluding the node itself from the neighbours collapses a star graph in a single iteration.
    """

    def node_hash(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    symmetric_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    hops = symmetric_edges.groupBy("node").agg(
        F.min_by("neighbour", node_hash("neighbour")).alias("first")
    )
    paths = salted_join(
        hops, hops.toDF("first", "second"), ["first"], spread_by="node", n_rows=n_edges
    )
    representative = F.when(
        node_hash("first") < node_hash("second"), F.col("first")
    ).otherwise(F.col("second"))
    return paths.select("node", representative.alias("component"))


def _contract_edges(
    edges: DataFrame, node_mapping: DataFrame, n_edges: int
) -> DataFrame:
    """Return the distinct edges between contracted nodes, excluding self-loops."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_mapping = node_mapping.toDF(endpoint, f"new_{endpoint}")
        edges = salted_join(
            edges,
            endpoint_mapping,
            [endpoint],
            spread_by=other_endpoint,
            n_rows=n_edges,
        )
    endpoints = ("new_a", "new_b")
    contracted_edges = edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return contracted_edges.filter(F.col("a") != F.col("b")).distinct()


def _iter_frontiers(
    nodes: DataFrame,
    edges: DataFrame,
    apply_weight: Callable[[Column, Column], Column],
    n_edges: int,
) -> Iterator[DataFrame]:
    """Yield successive frontiers: the nodes whose last parent has just been resolved.

    The edges are staged once. Each iteration stages only the pending nodes with at least one resolved parent.
    """
    edges = stage(
        salted_join(edges, nodes, ["node"], spread_by="parent", n_rows=n_edges)
    )
    is_resolved = F.col("n_arrived") == F.col("n_parents")
    active_nodes = nodes.filter("n_parents = 0").withColumn("n_arrived", F.lit(0))
    n_resolved = None
    while n_resolved != 0:
        yield active_nodes.filter(is_resolved)
        parents = (
            active_nodes.filter(is_resolved)
            .select("node", "floor")
            .toDF("parent", "value")
        )
        lower_bound = F.greatest("floor", apply_weight(F.col("value"), F.col("weight")))
        updates = edges.join(parents, "parent").select(
            "node", lower_bound, "n_parents", F.lit(1)
        )
        pending = active_nodes.filter(~is_resolved).select(
            "node", "floor", "n_parents", "n_arrived"
        )
        merged = pending.union(updates).groupBy("node", "n_parents")
        merged = merged.agg(
            F.max("floor").alias("floor"), F.sum("n_arrived").alias("n_arrived")
        )
        active_nodes, n_resolved = stage_counted(
            merged.withColumn("settles", F.when(is_resolved, True)), "settles"
        )


def _relax_edges(
    pending: DataFrame, apply_weight: Callable[[Column, Column], Column], n_rows: int
) -> DataFrame:
    """Relax each edge against its parent, and append one row per node with its current lower bound.

    A node is marked `is_retired` once it has no incoming or outgoing edges.
    """
    edges = pending.filter(F.isnotnull("parent")).select("node", "parent", "weight")
    parent_refs = edges.select(
        F.col("parent").alias("node"), F.lit(True).alias("is_awaited")
    )
    node_refs = pending.unionByName(parent_refs, allowMissingColumns=True)
    nodes = node_refs.groupBy("node").agg(
        (F.count("parent") + F.count("is_awaited") == 0).alias("is_retired"),
        F.max("floor").alias("floor"),
        F.min("parent").alias("first_parent"),
        F.max("parent").alias("last_parent"),
        F.max(F.when(F.isnotnull("parent"), F.col("weight"))).alias("parent_weight"),
    )
    parents = nodes.withColumnRenamed("node", "parent")
    joined = salted_join(
        edges, parents, ["parent"], "left", spread_by="node", n_rows=n_rows
    )

    can_skip_parent = F.col("first_parent").eqNullSafe(F.col("last_parent"))
    combined_weight = add_weights(F.col("weight"), F.col("parent_weight"))
    relaxed_edges = joined.select(
        "node",
        apply_weight(F.col("floor"), F.col("weight")).alias("floor"),
        F.when(can_skip_parent, F.col("first_parent"))
        .otherwise(F.col("parent"))
        .alias("parent"),
        F.when(can_skip_parent, combined_weight)
        .otherwise(F.col("weight"))
        .alias("weight"),
        F.lit(False).alias("is_retired"),
    )
    return relaxed_edges.unionByName(
        nodes.select("node", "floor", "is_retired"), allowMissingColumns=True
    )
