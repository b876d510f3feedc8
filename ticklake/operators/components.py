"""Connected components via graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.salting import salted_join
from ticklake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` has the columns ``node`` and ``neighbour``, lists each edge in both directions, and
    should be materialized. In each iteration, every node takes the minimum of itself and its
    neighbours as its parent, and the resulting trees are contracted to their roots. On any graph,
    two iterations at least halve the number of nodes with edges. All lookups use salted joins to
    avoid skew from high-degree nodes and large components.
    """
    labels = roots = _find_roots(edges)
    while not (edges := _contract_edges(edges, roots)).isEmpty():
        roots = _find_roots(edges)
        labels = _relabel_components(labels, roots)
    return labels


def _find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping, which doubles the distance covered at each step."""
    min_node = F.least("node", F.min("neighbour")).alias("component")
    ancestors = materialize(edges.groupBy("node").agg(min_node), "labels")
    while True:
        parents = ancestors.select(F.col("component").alias("node")).distinct()
        inner_nodes = materialize(
            ancestors.filter("node != component").join(parents, "node"), "inner-nodes"
        )
        if inner_nodes.isEmpty():
            return ancestors
        ancestors = _relabel_components(ancestors, inner_nodes)


def _relabel_components(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap the components in ``labels`` using ``mapping``, leaving unmatched ones unchanged."""
    joined = salted_join(
        labels, mapping.toDF("component", "into"), "component", "node", "left"
    )
    relabelled = joined.select(
        "node", F.coalesce("into", "component").alias("component")
    )
    return materialize(relabelled, "labels")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Contract each tree to its root and return the remaining edges in both directions."""
    joined = canonical_edges = edges.filter("node < neighbour")
    for endpoint, other in (("node", "neighbour"), ("neighbour", "node")):
        joined = salted_join(
            joined,
            roots.toDF(endpoint, f"{endpoint}_root"),
            endpoint,
            other,
            keys=canonical_edges,
        )
    root_pairs = F.create_map(
        "node_root", "neighbour_root", "neighbour_root", "node_root"
    )
    cross_edges = joined.filter("node_root != neighbour_root")
    symmetric_edges = cross_edges.select(
        F.explode(root_pairs).alias("node", "neighbour")
    )
    return materialize(symmetric_edges.distinct(), "links")
