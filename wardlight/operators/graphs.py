"""Traverse chains and find connected components in a logarithmic number of joins."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.skew import broadcast_if_small, materialize_with_size
from wardlight.scratch import materialize, materialize_with_metrics


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every node reachable from `start_nodes`, including the start nodes themselves.

    `start_nodes` has columns (chain, node) and `edges` has (chain, node, next), with at most one
    outgoing edge per node and no cycles. Pointer jumping builds jumps of 1, 2, 4, ... steps, and
    each iteration keeps the reached nodes and adds their jump targets. No task has to traverse or
    hold a whole chain.
    """
    reached, jumps = start_nodes, edges
    while True:
        reached = (
            reached.join(jumps, ["chain", "node"], "left")
            .select("chain", F.explode(F.array("node", "next")).alias("node"))
            .filter(F.col("node").isNotNull())
        )
        next_jumps = jumps.selectExpr("chain", "node AS next", "next AS beyond")
        doubled_jumps = jumps.join(next_jumps, ["chain", "next"])
        jumps, metrics = materialize_with_metrics(
            doubled_jumps.selectExpr("chain", "node", "beyond AS next"), "jumps"
        )
        if not metrics["rows"]:
            return reached


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by hash if `seed` is given."""
    neighbours = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (node, other)"
    )
    if seed is None:
        return neighbours.groupBy("node").agg(
            F.expr("min(least(node, other)) AS leader")
        )
    node_key, neighbour_key = (
        f"struct(xxhash64({column}, {seed}) AS lot, {column} AS node)"
        for column in ("node", "other")
    )
    return neighbours.groupBy("node").agg(
        F.expr(f"min(least({node_key}, {neighbour_key})).node AS leader")
    )


def connected_components(edges: DataFrame, stars: bool = False) -> DataFrame:
    """Return (node, component) for each endpoint of the edges (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into a neighbour chosen by hash, which shrinks the graph by a constant factor regardless of
    topology. Using hashes instead of random numbers keeps task retries deterministic. A component
    is identified by one of its nodes. Nodes whose only edge is a self-loop are excluded.

    Set `stars` if the edges mostly form stars around their minimum node, to contract each star in
    one iteration.
    """
    mappings = []
    edges = materialize(_canonicalize_edges(edges), "edges")
    for seed in count():
        selected = _select_representatives(edges, None if stars and seed == 0 else seed)
        representatives, node_metrics = materialize_with_size(selected, "leaders")
        mappings.append(representatives)
        lookup = broadcast_if_small(representatives, node_metrics["bytes"])
        contracted = (
            edges.join(lookup.selectExpr("node AS a", "leader AS leader_a"), "a")
            .join(lookup.selectExpr("node AS b", "leader AS leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )
        edges, edge_metrics = materialize_with_metrics(
            _canonicalize_edges(contracted), "edges"
        )
        if not edge_metrics["rows"]:
            break

    components = mappings.pop().withColumnRenamed("leader", "component")
    for representatives in reversed(mappings):
        component_lookup = components.withColumnRenamed("node", "leader")
        components = representatives.join(component_lookup, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
