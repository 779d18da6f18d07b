"""Connected components of a graph of any size or diameter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for every node with an edge ``a, b`` to another node.

    ``component`` is the smallest reachable node. Randomised contraction
    (Bögeholz, Brand and Todor, 2020) is applied until no edges remain: every node merges into its
    lowest-ranked neighbour. This removes a constant fraction of the nodes even on a long chain, so
    the number of iterations is logarithmic in the size of the largest component.
    """
    workspace = Workspace(edges.sparkSession)
    edges = workspace.keep("edges", _normalize_edges(edges))
    contractions = []
    while not contractions or not edges.isEmpty():
        iteration = len(contractions)
        # Use each ranking twice to fully collapse star graphs; a new ranking would merge only half.
        node_mapping = workspace.keep(
            f"merges{iteration}", _find_min_neighbours(edges, iteration // 2)
        )
        edges = workspace.keep("edges", _contracted(edges, node_mapping))
        contractions.append(node_mapping)

    labels = contractions.pop()
    for node_mapping in reversed(contractions):
        final_labels = labels.selectExpr("node AS target", "target AS final")
        resolved = lookup_join(node_mapping, final_labels, ["target"], spread_by="node")
        labels = workspace.keep(
            "labels", resolved.selectExpr("node", "coalesce(final, target) AS target")
        )
    components = labels.groupBy("target").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    components = workspace.keep("components", components)
    return lookup_join(labels, components, ["target"], spread_by="node").drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    Seed 0 ranks by node id instead of by hash, which suits edges that already point to the
    smallest member of a group.
    """
    rank_template = f"xxhash64({seed}, {{}})" if seed else "0"
    endpoints = [
        f"struct({rank_template.format(endpoint)} AS rank, {endpoint} AS node)"
        for endpoint in ("a", "b")
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(endpoints)}) AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).node AS target"))


def _contracted(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        targets = node_mapping.selectExpr(
            f"node AS {endpoint}", f"target AS {endpoint}_target"
        )
        edges = lookup_join(edges, targets, [endpoint], spread_by=other_endpoint)
    return _normalize_edges(edges.selectExpr("a_target AS a", "b_target AS b"))
